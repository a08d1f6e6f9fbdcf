"""Publish the dashboard's four charts as tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.maintenance.rollup import Rollup
from playtally.reports import charts
from playtally.runtime import run_concurrently
from playtally.store import Store
from playtally.store.table import publish

# Maps each report to the (label, value) columns of its chart.
CHART_COLUMNS = {
    "hour": ("sample_hour", "avg_players"),
    "game": ("game_name", "avg_players_per_day"),
    "weekday": ("weekday_name", "avg_players_per_day"),
    "genre": ("genre", "total_players"),
}


def publish_reports(store: Store) -> dict[str, DataFrame]:
    """Overwrite the tables under ``reports/`` in the store and return them by name.

    Each source table is read once, so all four reports use the same snapshot. Tables are read in
    the reverse of the ingestion write order, so no sample is missing its game or genres.
    Rolled-up samples are included through their aggregates.
    """
    history = Rollup(store).history()
    builders = charts.make_chart_builders(
        store.games.read(), store.genres.read(), *history
    )

    def refresh_report(name: str) -> DataFrame:
        return publish(builders[name](), store.path(f"reports/{name}"))

    return dict(
        zip(
            builders,
            run_concurrently(
                store.spark, *(partial(refresh_report, n) for n in builders)
            ),
        )
    )


def combine_chart_points(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame with columns ``report``, ``label`` and ``figure``."""
    points = [
        reports[name].select(
            F.lit(name).alias("report"),
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("figure"),
        )
        for name, (label_col, value_col) in CHART_COLUMNS.items()
    ]
    return reduce(DataFrame.union, points)
