"""Gap and outlier detection for each game's hourly time series.

A game has at most one sample per hour, so a window partitioned by game holds at most 8,784 rows
per year, regardless of the game's popularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.ranking import with_row_number
from playtally.schemas import SAMPLE_KEY


def _with_next_sample_deltas(samples: DataFrame) -> DataFrame:
    """Add the epoch ``hour``, the ``step`` in hours to the game's next sample, and its count."""
    game_window = Window.partitionBy("game_id").orderBy("hour")
    return samples.withColumn("hour", clock.slot_to_epoch_hour()).withColumns(
        {
            "step": F.lead("hour").over(game_window) - F.col("hour"),
            "next_count": F.lead("player_count").over(game_window),
        }
    )


def find_gaps(samples: DataFrame) -> DataFrame:
    """Return one row per gap of missing hours between consecutive samples of a game.

    ``idle_hours`` counts the hours in which no game was sampled, which indicates a polling outage
    rather than a problem with the game.
    """
    hour, step = F.col("hour"), F.col("step")
    gaps = (
        _with_next_sample_deltas(samples)
        .where(step > 1)
        .withColumn("next_hour", hour + step)
    )
    # Number the hours that have any sample, so counting those within a gap is a subtraction.
    # With at most one row per calendar hour, the result is small enough to broadcast.
    sampled_hours = with_row_number(
        samples.select(clock.slot_to_epoch_hour().alias("hour")).distinct(),
        [],
        ["hour"],
    )
    gaps = gaps.join(F.broadcast(sampled_hours), "hour").join(
        F.broadcast(sampled_hours.toDF("next_hour", "next_place")), "next_hour"
    )
    return gaps.select(
        "game_id",
        clock.date_of(hour + 1).alias("gap_date"),
        clock.hour_of_day(hour + 1).alias("gap_hour"),
        (step - 1).alias("missing_hours"),
        (step - (F.col("next_place") - F.col("place"))).alias("idle_hours"),
    )


def fill_gaps(samples: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Return the samples with gaps of up to ``max_missing_hours`` linearly interpolated."""
    step = F.col("step")
    offset = F.col("offset")
    player_count = F.col("player_count").cast("double")
    hours_to_fill = F.when(step <= max_missing_hours + 1, step - 1).otherwise(0)
    exploded = _with_next_sample_deltas(samples).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), hours_to_fill))
    )
    delta = F.when(
        offset > 0, (F.col("next_count") - player_count) * offset / step
    ).otherwise(0)
    return exploded.withColumns(
        clock.epoch_hour_to_slot_columns(F.col("hour") + offset)
    ).select(
        *SAMPLE_KEY,
        (player_count + delta).alias("players"),
        (offset > 0).alias("is_filled")
    )


def detect_anomalies(
    samples: DataFrame, threshold: float = 6, min_samples: int = 7
) -> DataFrame:
    """Find samples more than ``threshold`` MADs from their game's median for that hour of day.

    The median and median absolute deviation (MAD) are used because they are robust to outliers.
    """
    game_hour_window = Window.partitionBy("game_id", "sample_hour")
    player_count = F.col("player_count")
    deviation = player_count - F.col("usual")
    return (
        samples.withColumn("peers", F.count("*").over(game_hour_window))
        .withColumn("usual", F.median(player_count).over(game_hour_window))
        .where(F.col("peers") >= min_samples)
        .withColumn(
            "spread",
            F.greatest(F.median(F.abs(deviation)).over(game_hour_window), F.lit(1.0)),
        )
        .select(
            *SAMPLE_KEY,
            player_count,
            "usual",
            "spread",
            (deviation / F.col("spread")).alias("score")
        )
        .where(F.abs("score") > threshold)
    )
