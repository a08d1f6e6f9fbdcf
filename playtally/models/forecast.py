"""Forecast each game's hourly player counts.

The log count is modelled as the game's current level plus an hour-of-day effect and a weekday
effect. All three are medians, which makes the forecast robust to past spikes and outages. A game
has at most one sample per hour, so the input size of each median is bounded by the date range.

A game with less than a week's worth of samples still gets its own level, but falls back to
seasonal effects pooled across all games.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.runtime import portioned
from playtally.schemas import SAMPLE_KEY

# Minimum number of samples for a game to get its own seasonal effects and be backtested.
FULL_SERIES_SAMPLES = clock.HOURS_PER_WEEK
# Default number of most recent samples used to estimate a game's level.
LEVEL_SAMPLES = 2 * clock.HOURS_PER_DAY


def _log_count(count: Column | str) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _compute_pooled_effects(samples: DataFrame) -> tuple[Column, Column]:
    """Return a row's pooled hour and weekday effects: games' average deviation from their mean."""
    y = _log_count("player_count")
    hour = F.col("sample_hour")
    weekday = F.weekday("sample_date")
    buckets = [hour == n for n in range(clock.HOURS_PER_DAY)] + [
        weekday == n for n in range(7)
    ]
    deviations = F.array(
        *(F.avg(F.when(bucket, y)) - F.avg(y) for bucket in buckets)
    ).alias("swings")
    per_game = samples.groupBy("game_id").agg(F.count("*").alias("weight"), deviations)
    observed = per_game.select(
        "weight", F.posexplode("swings").alias("cell", "swing")
    ).dropna()
    weighted_mean = F.sum(F.col("swing") * F.col("weight")) / F.sum("weight")
    bucket_means = dict(observed.groupBy("cell").agg(weighted_mean).collect())
    effects = F.lit([bucket_means.get(i, 0.0) for i in range(len(buckets))])
    return F.get(effects, hour), F.get(effects, clock.HOURS_PER_DAY + weekday)


def fit(
    samples: DataFrame, pooled_effects: tuple[Column, Column], level_samples: int
) -> DataFrame:
    """Return one row of model parameters per game. Short series use ``pooled_effects``."""

    def median_by(value: Column, *partition_cols: Column | str) -> Column:
        return F.median(value).over(Window.partitionBy("game_id", *partition_cols))

    def collect_effect_map(key_col: str, effect_col: str) -> Column:
        entry = F.when(F.col("is_full"), F.struct(key_col, effect_col))
        return F.map_from_entries(F.collect_set(entry)).alias(f"{effect_col}s")

    newest_first = Window.partitionBy("game_id").orderBy(
        clock.slot_to_epoch_hour().desc()
    )
    # Detrend by measuring seasonal effects against the median of each week-sized block of samples.
    week = F.floor(F.col("age") / clock.HOURS_PER_WEEK)
    y = _log_count("player_count")
    detrended = F.col("swing")
    fitted = (
        samples.withColumn("age", F.row_number().over(newest_first) - 1)
        .withColumns(
            {"swing": y - median_by(y, week), "weekday": F.weekday("sample_date")}
        )
        .withColumn(
            "is_full",
            F.count("*").over(Window.partitionBy("game_id")) >= FULL_SERIES_SAMPLES,
        )
        .withColumn("hour_effect", median_by(detrended, "sample_hour"))
        .withColumn(
            "weekday_effect", median_by(detrended - F.col("hour_effect"), "weekday")
        )
    )
    seasonal_effect = F.col("hour_effect") + F.col("weekday_effect")
    level = y - F.when(F.col("is_full"), seasonal_effect).otherwise(sum(pooled_effects))
    return fitted.groupBy("game_id").agg(
        F.count("*").alias("samples"),
        F.avg(F.greatest("player_count", F.lit(0))).alias("baseline"),
        F.median(F.when(F.col("age") < level_samples, level)).alias("level"),
        collect_effect_map("sample_hour", "hour_effect"),
        collect_effect_map("weekday", "weekday_effect"),
    )


def _build_forecast_column(pooled_effects: tuple[Column, Column]) -> Column:
    """Build the forecast expression for rows with slot columns and model parameters."""
    hour_effect = F.try_element_at("hour_effects", F.col("sample_hour"))
    weekday_effect = F.try_element_at("weekday_effects", F.weekday("sample_date"))
    log_forecast = F.col("level") + sum(
        map(F.coalesce, (hour_effect, weekday_effect), pooled_effects)
    )
    return F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast")


def _get_latest_date(samples: DataFrame) -> Column:
    """Return the latest sample date as a literal, so that filters on it can prune files by date."""
    return F.lit(samples.select(F.max("sample_date")).first()[0]).cast("date")


def backtest(samples: DataFrame, level_samples: int = LEVEL_SAMPLES) -> DataFrame:
    """Return the last seven days of samples with a ``forecast`` fitted on earlier samples only.

    Only games with a full series before the test week are included. ``baseline`` is the game's
    mean count over the training period.
    """
    is_test = F.col("sample_date") > F.date_sub(_get_latest_date(samples), 7)
    zero_effects = F.lit(0.0), F.lit(0.0)
    series = portioned(samples, "game_id")
    models = fit(series.where(~is_test), zero_effects, level_samples)
    # Spark's size estimate assumes one entry per map, so it would broadcast far too many models.
    models = models.where(F.col("samples") >= FULL_SERIES_SAMPLES).hint("shuffle_hash")
    test_df = series.where(is_test).join(models, "game_id")
    return test_df.select(
        *SAMPLE_KEY, "player_count", _build_forecast_column(zero_effects), "baseline"
    )


def next_week(samples: DataFrame, level_samples: int = LEVEL_SAMPLES) -> DataFrame:
    """Return each game's hourly ``forecast`` for the seven days after the latest sample date."""
    first_hour = (F.unix_date(_get_latest_date(samples)) + 1) * clock.HOURS_PER_DAY
    hours = F.explode(F.sequence(first_hour, first_hour + clock.HOURS_PER_WEEK - 1))
    series = portioned(samples, "game_id")
    pooled_effects = _compute_pooled_effects(series)
    slots = fit(series, pooled_effects, level_samples).withColumn("hour", hours)
    return slots.withColumns(clock.epoch_hour_to_slot_columns(F.col("hour"))).select(
        *SAMPLE_KEY, _build_forecast_column(pooled_effects)
    )


def score(backtest_df: DataFrame) -> DataFrame:
    """Return the mean absolute log error of a ``backtest`` and of its baseline."""
    actual = _log_count("player_count")
    return backtest_df.select(
        F.count("*").alias("samples"),
        F.avg(F.abs(_log_count("forecast") - actual)).alias("error"),
        F.avg(F.abs(_log_count("baseline") - actual)).alias("baseline_error"),
    )
