-- Samples with their time t, in hours since 1970.
SELECT *, (sample_date - DATE '1970-01-01')::BIGINT * 24 + sample_hour AS t FROM player_samples
