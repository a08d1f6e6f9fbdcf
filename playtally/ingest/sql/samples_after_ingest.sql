-- uses: ingested_samples
SELECT * FROM player_samples UNION ALL BY NAME SELECT * FROM ingested_samples
