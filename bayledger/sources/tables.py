"""Read the input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from bayledger import schemas
from bayledger.sources.folders import Folder
from bayledger.sources.history_csv import read_history
from bayledger.sources.versioned import VersionedTable


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read table ``name`` with its declared schema, detecting the storage format at ``path``.

    Supports plain Parquet, versioned tables and, for history tables, a directory of CSV part files.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists:
        return versioned_table.read().select(*schema.names)
    feed = name.removesuffix("_history")
    if feed in schemas.FEEDS and Folder(spark, path).holds("part-*.{csv,csv.gz}"):
        return read_history(spark, path, feed)
    return spark.read.schema(schema).parquet(path)


class TableReader:
    """Reads the tables in one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self._spark, name, f"{self._data_dir}/{name}.parquet")

    @property
    def captures(self) -> DataFrame:
        """One row per run with its three responses; a null response is a failed fetch."""
        return self.read("captures")

    @property
    def parking_history(self) -> DataFrame:
        """One row per run and car park entry, with no unique key."""
        return self.read("parking_history")

    @property
    def parking_archive(self) -> DataFrame:
        """Earlier months of the parking history, downsampled and without the totals."""
        return self.read("parking_archive")

    @property
    def traffic_history(self) -> DataFrame:
        """One row per run and forecast hour, with no unique key."""
        return self.read("traffic_history")

    @property
    def fallback_regions(self) -> DataFrame:
        """Each centre's manually maintained mapping from region id to letter."""
        return self.read("fallback_regions")

    @property
    def car_parks(self) -> DataFrame:
        """The documented name of each car park."""
        return self.read("car_parks")

    @property
    def landed_files(self) -> DataFrame:
        """An archive of response files, one row per file."""
        return self.read("landed_files")

    @property
    def history_files(self) -> DataFrame:
        """An archive of single-centre CSV histories, one row per file."""
        return self.read("history_files")
