"""Table definitions and storage layout for a tracker."""

from functools import cached_property, partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import folders, schemas
from playtally.runtime import new_scratch_path, run_concurrently
from playtally.store.landing import LandingZone
from playtally.store.table import Table, Version

# Write label for rows imported from an existing tracker.
LOADED_MARKER = "loaded"

# Label prefix for writes that migrate all samples to another time zone.
MOVED_TO_PREFIX = "moved-to-"


class TimeZoneMismatchError(ValueError):
    """Raised when a job's time zone differs from the time zone of the store's samples."""


def sanitize_zone_name(zone: str) -> str:
    """Encode a time zone name for use in labels and file names."""
    return quote(zone, safe="").replace("%", ".")


class Store:
    """Game, genre and hourly sample tables, plus their raw responses, under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def working_copy(cls, spark: SparkSession, **tables: DataFrame) -> "Store":
        """Create a scratch store in the shared folder, for jobs that must not modify their input."""
        store = cls(spark, new_scratch_path(spark, "store"))
        store.load(**tables)
        return store

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str, **table_options) -> Table:
        """Return a table in this store, forwarding ``table_options`` to ``Table``."""
        return Table(self.spark, self.path(name), schema, **table_options)

    @cached_property
    def games(self) -> Table:
        """One row per game, with its first-seen attributes."""
        return self.table("game_information", schemas.GAME_SCHEMA, key=["game_id"])

    @cached_property
    def genres(self) -> Table:
        """One row per game and genre."""
        return self.table("game_genres", schemas.GENRE_SCHEMA, key=["genre_id"])

    @cached_property
    def samples(self) -> Table:
        """At most one player count per game and hour."""
        return self.table(
            "player_samples",
            schemas.SAMPLE_SCHEMA,
            key=schemas.SAMPLE_KEY,
            by_date="sample_date",
        )

    @cached_property
    def rejects(self) -> Table:
        """Quarantine table of responses rejected during ingestion, with the rejection reason."""
        return self.table(
            "rejects",
            schemas.REJECT_SCHEMA,
            key=["origin", "seq"],
            by_date="fetch_date",
        )

    @cached_property
    def landing(self) -> LandingZone:
        """Raw responses from both services."""
        return LandingZone(self.spark, self.path("landing"))

    def archive(self, origin: str) -> Table:
        """Return the table of one service's deduplicated responses archived from ``landing``."""
        schema = f"entry_id bigint, {schemas.RESPONSE_SCHEMA}, landing_date date"
        return self.table(
            f"archive/{origin}", schema, key=["seq"], by_date="landing_date"
        )

    def land(
        self,
        responses_df: DataFrame,
        rows_per_file: int | None = None,
        label: str | None = None,
    ) -> None:
        """Append externally fetched responses, which must include ``origin``, to ``landing``."""
        landing = LandingZone(self.spark, self.landing.path, rows_per_file)
        landing.land(responses_df.withColumn("entry_id", F.lit(None)), label)

    def clock(self, zone: str | None = None) -> str:
        """Return the time zone of the sample dates and hours, or UTC if none is recorded.

        A store with no samples and no recorded time zone adopts ``zone``. Otherwise, a different
        ``zone`` raises ``TimeZoneMismatchError``, so time zones are never mixed.
        """
        zone_markers = folders.matching(
            self.spark, self.path(f"clock/{MOVED_TO_PREFIX}*")
        )
        zone_markers = zone_markers or [
            version.label for version in self.samples.versions(self._moves())
        ]
        store_zone = (
            unquote(zone_markers[-1].rpartition(MOVED_TO_PREFIX)[2].replace(".", "%"))
            if zone_markers
            else "UTC"
        )
        if zone in (None, store_zone):
            return store_zone
        if zone_markers or self.samples.versions():
            raise TimeZoneMismatchError(
                f"{self.folder} keeps its samples in {store_zone}, not in {zone}."
            )
        self.record_zone(zone)
        return zone

    def record_zone(self, zone: str) -> None:
        """Write the time zone to a marker file outside the tables, so it survives version expiry."""
        folders.write_text(
            self.spark,
            self.path(f"clock/{MOVED_TO_PREFIX}{sanitize_zone_name(zone)}"),
            zone,
        )

    def _moves(self) -> list[Version]:
        return [
            version
            for version in self.samples.begun()
            if version.label.startswith(MOVED_TO_PREFIX)
        ]

    def create(self) -> None:
        """Create the game, genre and sample tables if they don't exist."""
        run_concurrently(
            self.spark, self.games.create, self.genres.create, self.samples.create
        )

    def load(self, **tables: DataFrame) -> None:
        """Import a tracker's ``games``, ``genres`` or ``samples`` into tables with no versions."""
        dfs_by_table = {getattr(self, name): df for name, df in tables.items()}
        if used_paths := [table.path for table in dfs_by_table if table.versions()]:
            raise ValueError(f"Only unused tables can be loaded, unlike {used_paths}")
        run_concurrently(
            self.spark,
            *(
                partial(table.append, dfs_by_table[table], LOADED_MARKER)
                for table in dfs_by_table
            ),
        )
