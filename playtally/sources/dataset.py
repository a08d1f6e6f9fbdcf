"""Read a tracker's tables from a folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import folders, schemas
from playtally.runtime import spread
from playtally.store import Store


class Dataset:
    """Reader for the tables in a folder, using their explicit schemas.

    Each table is read from the Parquet file or folder ``<name>.parquet``. If that path is missing
    and the folder is a ``Store``, the store's table is read instead, so every query also runs
    against a live store. Responses read from a store include archived responses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def games(self) -> DataFrame:
        return self._read(
            "game_information", schemas.GAME_SCHEMA, lambda store: store.games.read()
        )

    @property
    def genres(self) -> DataFrame:
        return self._read(
            "game_genres", schemas.GENRE_SCHEMA, lambda store: store.genres.read()
        )

    @property
    def samples(self) -> DataFrame:
        return self._read(
            "player_samples", schemas.SAMPLE_SCHEMA, lambda store: store.samples.read()
        )

    @property
    def details(self) -> DataFrame:
        return spread(self._responses(schemas.DETAILS_ORIGIN))

    @property
    def counts(self) -> DataFrame:
        return self._responses(schemas.COUNTS_ORIGIN)

    @property
    def tracked_apps(self) -> DataFrame:
        return self._read("tracked_apps", schemas.TRACKED_APP_SCHEMA)

    @property
    def list_files(self) -> DataFrame:
        return self._read("list_files", schemas.LIST_FILE_SCHEMA)

    @property
    def selections(self) -> DataFrame:
        return self._read("dashboard_selections", schemas.SELECTION_SCHEMA)

    def copy_of_store(self, *table_names: str) -> Store:
        """Copy tables to a scratch store. Defaults to ``games``, ``genres`` and ``samples``."""
        table_names = table_names or ("games", "genres", "samples")
        return Store.working_copy(
            self.spark, **{name: getattr(self, name) for name in table_names}
        )

    def _responses(self, origin: str) -> DataFrame:
        def read_store_responses(store: Store) -> DataFrame:
            landing_df = (
                store.landing.read().where(F.col("origin") == origin).drop("origin")
            )
            return landing_df.unionByName(store.archive(origin).read()).drop(
                "entry_id", "landing_date"
            )

        return self._read(
            f"raw_{origin}", schemas.RESPONSE_SCHEMA, read_store_responses
        )

    def _read(
        self,
        name: str,
        schema: str,
        store_reader: Callable[[Store], DataFrame] | None = None,
    ) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if store_reader and not folders.exists(self.spark, path):
            store = Store(self.spark, self.folder)
            if folders.exists(self.spark, store.games.path):
                return store_reader(store)
        return self.spark.read.schema(schema).parquet(path)
