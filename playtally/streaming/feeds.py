"""Event feeds that append each event exactly once. Responses are applied in ``seq`` order.

A feed compares each response with the earlier ones in its batch and with a state table of one row
per app. A batch's events are always written before the state is updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import (
    FETCH_ORDER,
    filter_by_origin,
    get_valid_counts,
    get_valid_details,
)
from playtally.operators.joins import skew_join
from playtally.operators.picking import first_per_group
from playtally.operators.running import max_before, with_running_metrics
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.store import Store
from playtally.streaming.job import HISTORY, StreamJob


class RecordAlerts(StreamJob):
    """Emits an alert when a count exceeds its app's all-time peak, seeded from ``samples``."""

    name = "record_alerts"

    def __init__(self, store: Store, samples: DataFrame):
        super().__init__(store)
        self.history = samples.withColumnRenamed("game_id", "appid")
        self.records = store.table(
            "player_records", "appid bigint, record int", key=["appid"]
        )
        self.alerts = store.table(
            self.name,
            "seq bigint, appid bigint, fetched_at timestamp, player_count int, previous_record int",
            key=["seq"],
        )

    def prepare(self) -> None:
        if not self.records.versions():
            counts_df = self.history.withColumnRenamed("player_count", "record")
            self.records.replace(self._highest(counts_df), HISTORY)

    def select(self, responses_df: DataFrame) -> DataFrame:
        return get_valid_counts(filter_by_origin(responses_df, COUNTS_ORIGIN)).drop(
            "landed_at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        player_count = F.col("player_count")
        stored_peak = F.col("record")
        # Only the first occurrence of each count above the stored peak can trigger an alert.
        counts_df = skew_join(batch_df, self.records.read(), "appid")
        above_peak_df = counts_df.where(
            stored_peak.isNull() | (player_count > stored_peak)
        )
        candidates_df = first_per_group(
            above_peak_df, ["appid", "player_count"], ["seq"]
        )
        candidates_df = with_running_metrics(
            candidates_df, ["appid"], ["seq"], in_batch=max_before(player_count)
        )
        if not self.alerts.has(label):
            with_previous_df = candidates_df.withColumn(
                "previous_record", F.greatest(stored_peak, "in_batch")
            )
            self.alerts.append(
                with_previous_df.where(player_count > F.col("previous_record")), label
            )
        self.records.merge(
            candidates_df.withColumn("record", player_count), self._highest, label
        )

    @staticmethod
    def _highest(peaks_df: DataFrame) -> DataFrame:
        return peaks_df.groupBy("appid").agg(F.max("record").alias("record"))

    def result(self) -> DataFrame:
        return self.alerts.read()


class PriceChanges(StreamJob):
    """Emits an event for each price change, seeded with the prices in ``games``.

    An out-of-order response, arriving after one that was fetched later, is stale and ignored.
    """

    name = "price_changes"

    def __init__(self, store: Store, games: DataFrame):
        super().__init__(store)
        self.games = games
        self.prices = store.table(
            "known_prices",
            "appid bigint, known struct<fetched_at: timestamp, seq: bigint, price: decimal(6,2)>",
            key=["appid"],
        )
        self.changes = store.table(
            self.name,
            "seq bigint, appid bigint, changed_at timestamp, "
            "old_price decimal(6,2), new_price decimal(6,2)",
            key=["seq"],
        )

    def prepare(self) -> None:
        if not self.prices.versions():
            # Nulls sort first, so an initial price is treated as older than any response.
            initial_quote = F.struct(
                *(F.lit(None).alias(name) for name in FETCH_ORDER), "price"
            )
            initial_prices_df = self.games.select(
                F.col("game_id").alias("appid"), initial_quote.alias("known")
            )
            self.prices.replace(initial_prices_df, HISTORY)

    def select(self, responses_df: DataFrame) -> DataFrame:
        quote = F.struct(*FETCH_ORDER, "price").alias("quote")
        return get_valid_details(filter_by_origin(responses_df, DETAILS_ORIGIN)).select(
            "appid", "seq", quote
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        quotes_df = skew_join(batch_df.distinct(), self.prices.read(), "appid")
        quote = F.col("quote")
        # The previous non-stale response is the running max by fetch order.
        quotes_df = with_running_metrics(
            quotes_df, ["appid"], ["seq"], in_batch=max_before(quote)
        )
        previous_quote = F.greatest("known", "in_batch")
        if not self.changes.has(label):
            changes_df = quotes_df.where(
                (quote > previous_quote) & (quote["price"] != previous_quote["price"])
            ).select(
                "seq",
                "appid",
                quote["fetched_at"].alias("changed_at"),
                previous_quote["price"].alias("old_price"),
                quote["price"].alias("new_price"),
            )
            self.changes.append(changes_df, label)
        self.prices.merge(quotes_df.withColumn("known", quote), self._latest, label)

    @staticmethod
    def _latest(prices_df: DataFrame) -> DataFrame:
        return prices_df.groupBy("appid").agg(F.max("known").alias("known"))

    def result(self) -> DataFrame:
        return self.changes.read()
