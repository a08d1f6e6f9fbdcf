"""Player count trends over time. Missing hours are never treated as zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.reports.rollups import roll_up_totals, daily_totals, aggregate_samples
from playtally.runtime import portioned
from playtally.schemas import SAMPLE_KEY

# Regression results within this tolerance of zero are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def compute_weekly_growth(samples: DataFrame) -> DataFrame:
    """Compute each game's average players per calendar week and the ratio to the previous week."""
    samples_with_week = samples.withColumn("week_start", F.trunc("sample_date", "week"))
    weekly = aggregate_samples(samples_with_week, "game_id", "week_start").drop(
        "total_players", "peak_players"
    )
    game_window = Window.partitionBy("game_id").orderBy(F.unix_date("week_start"))
    previous_week = game_window.rangeBetween(-7, -7)
    with_previous = weekly.withColumn(
        "previous_avg", F.max("avg_players").over(previous_week)
    )
    return with_previous.withColumn(
        "growth_factor", F.try_divide("avg_players", "previous_avg")
    )


def compute_rolling_averages(samples: DataFrame) -> DataFrame:
    """Compute per-game rolling metrics for each sample over 24-hour and 7-day range windows."""
    game_window = Window.partitionBy("game_id").orderBy("hour")
    window_24h = game_window.rangeBetween(1 - clock.HOURS_PER_DAY, 0)
    window_7d = game_window.rangeBetween(1 - clock.HOURS_PER_WEEK, 0)
    return samples.withColumn("hour", clock.slot_to_epoch_hour()).select(
        *SAMPLE_KEY,
        F.avg("player_count").over(window_24h).alias("avg_24h"),
        F.avg("player_count").over(window_7d).alias("avg_7d"),
        F.max("player_count").over(window_7d).alias("peak_7d"),
        F.count("*").over(window_7d).cast("int").alias("samples_7d"),
    )


def fit_trend_lines(samples: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a least-squares line to each game's daily averages, with its first date as day zero."""
    day = F.unix_date("sample_date")
    players = F.col("avg_players")
    slope = F.regr_slope(players, day)
    intercept = F.avg(players) - slope * (
        F.sum(day) - F.count("*") * F.min(day)
    ) / F.count("*")
    r_squared = F.when(F.min(players) < F.max(players), F.regr_r2(players, day))

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)

    trend_lines = (
        daily_totals(samples)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("day_count"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(intercept).alias("intercept"),
            snap_to_zero(r_squared).alias("r_squared"),
        )
    )
    return trend_lines.where(F.col("day_count") >= min_days)


def compute_cohort_retention(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the mean ratio of weekly to launch-week average players, by release month cohort."""
    days_since_release = F.datediff("sample_date", "release_date")
    daily = daily_totals(samples).join(games, "game_id").where(days_since_release >= 0)
    daily = daily.withColumns(
        {
            "release_month": F.trunc("release_date", "month"),
            "week_no": F.floor(days_since_release / 7).cast("int"),
        }
    )
    weekly = roll_up_totals(daily, "game_id", "release_month", "week_no")
    launch_week_avg = F.max(F.when(F.col("week_no") == 0, F.col("avg_players")))
    return (
        weekly.withColumn(
            "at_launch", launch_week_avg.over(Window.partitionBy("game_id"))
        )
        .where(F.col("at_launch") > 0)
        .groupBy("release_month", "week_no")
        .agg(
            F.count("*").alias("games"),
            F.avg(F.col("avg_players") / F.col("at_launch")).alias("mean_retention"),
        )
    )


def decompose_player_change(samples: DataFrame, lag_days: int = 7) -> DataFrame:
    """Decompose each date's change in total players versus ``lag_days`` earlier by cause.

    Hourly slots present on both dates measure real change. Unmatched slots are attributed to games
    that joined or left, or to polls that were gained or missed. Samples are shuffled once by game
    and then exploded into current and baseline rows, which avoids a self-join.
    """
    player_count = F.col("player_count").cast("bigint")
    partitioned = portioned(
        samples.repartition("game_id"), "game_id", size=samples.count()
    )
    lagged = partitioned.withColumn("lag", F.explode(F.lit([0, lag_days])))
    comparison_date = F.date_add("sample_date", F.col("lag")).alias("sample_date")
    per_slot = lagged.groupBy("game_id", comparison_date, "sample_hour").agg(
        F.max(F.when(F.col("lag") == 0, player_count)).alias("later"),
        F.max(F.when(F.col("lag") == lag_days, player_count)).alias("earlier"),
    )
    current = F.col("later")
    baseline = F.col("earlier")
    per_game = per_slot.groupBy("game_id", "sample_date").agg(
        F.sum(current).alias("total_players"),
        F.sum(baseline).alias("base_players"),
        F.count(current - baseline).alias("matched_slots"),
        F.sum(current - baseline).alias("real_change"),
        F.sum(F.when(baseline.isNull(), current)).alias("gained"),
        F.sum(F.when(current.isNull(), baseline)).alias("lost"),
    )
    has_joined = F.col("base_players").isNull()
    has_left = F.col("total_players").isNull()
    causes = {
        "real_change": F.col("real_change"),
        "joined_players": F.when(has_joined, F.col("gained")),
        "gained_poll_players": F.when(~has_joined, F.col("gained")),
        "left_players": F.when(has_left, F.col("lost")),
        "missed_poll_players": F.when(~has_left, F.col("lost")),
    }
    per_date = per_game.groupBy("sample_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_players", "base_players", "matched_slots")
        ),
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in causes.items()
        ),
    )
    return per_date.dropna(subset=["total_players", "base_players"])
