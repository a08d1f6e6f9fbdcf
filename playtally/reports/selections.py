"""Compute the charts for many saved filter selections at once.

Samples are aggregated once, to one row per name or genre, and selections are joined to the result.
A null list selects everything and an empty list selects nothing. Windows partitioned by selection
are bounded by the length of its list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.joins import skew_join
from playtally.reports.charts import genre_totals, totals_by_game_name
from playtally.reports.rollups import roll_up_totals, aggregate_samples

# Sentinel join keys for the hour-of-day chart. Real names are prefixed to avoid collisions.
ALL_GAMES, NAMELESS_GAMES = "all", "nameless"


def _explode_selections(
    selections: DataFrame, array_col: Column | str, name: str
) -> DataFrame:
    return selections.select(
        "selection_id", F.explode(F.array_distinct(array_col)).alias(name)
    )


def _name_join_key(name: Column) -> Column:
    return F.coalesce(F.concat(F.lit("name:"), name), F.lit(NAMELESS_GAMES))


def hourly_profiles(
    selections: DataFrame, games: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute the hour-of-day chart per selection. A null element selects games with no name."""
    join_keys = F.explode(F.array(_name_join_key(F.col("game_name")), F.lit(ALL_GAMES)))
    per_game = aggregate_samples(samples, "game_id", "sample_hour").join(
        games, "game_id"
    )
    per_key = roll_up_totals(
        per_game.withColumn("choice", join_keys), "choice", "sample_hour"
    )
    profiles = per_key.groupBy("choice").agg(
        F.collect_list(F.struct("sample_hour", "samples", "total_players")).alias(
            "hours"
        )
    )
    selected_keys = F.coalesce(
        F.transform("picked_names", _name_join_key), F.lit([ALL_GAMES])
    )
    selected_profiles = skew_join(
        _explode_selections(selections, selected_keys, "choice"), profiles, "choice"
    )
    return (
        selected_profiles.select("selection_id", F.inline("hours"))
        .groupBy("selection_id", "sample_hour")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("total_players") / F.sum("samples")).alias("avg_players"),
        )
    )


def game_daily_shares(
    selections: DataFrame, games: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute the per-game chart for each explicit list of names, with shares within that list."""
    selected_names = _explode_selections(selections, "picked_names", "game_name")
    totals = totals_by_game_name(games, samples)
    selection_total = F.sum("avg_players_per_day").over(
        Window.partitionBy("selection_id")
    )
    share = F.try_divide("avg_players_per_day", selection_total).alias("share")
    matched = skew_join(selected_names, totals, "game_name").dropna(subset="day_count")
    return matched.select("selection_id", *totals.columns, share)


def genre_rankings(
    selections: DataFrame, games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Rank the genres within each selection."""
    ranking = genre_totals(games, genres, samples)
    rank = F.row_number().over(Window.partitionBy("selection_id").orderBy("place"))
    selected_genres = _explode_selections(selections, "picked_genres", "genre")
    filtered_rankings = (
        skew_join(selected_genres, ranking, "genre")
        .dropna(subset="place")
        .withColumn("place", rank)
    )

    # Salt the join so that unfiltered selections do not all end up in one task: replicate the
    # ranking a few times per core and join each of these selections to one replica.
    num_salts = 4 * selections.sparkSession.sparkContext.defaultParallelism
    salted_selections = selections.where(F.col("picked_genres").isNull()).select(
        "selection_id", F.pmod(F.hash("selection_id"), F.lit(num_salts)).alias("copy")
    )
    replicated_ranking = ranking.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        salted_selections.join(replicated_ranking, "copy")
        .drop("copy")
        .unionByName(filtered_rankings)
    )
