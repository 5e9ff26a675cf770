"""Read tables by name."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import get_schema_ddl
from scorebook.sources.files import list_archive_folder, read_file_folder
from scorebook.sources.filesystem import Location

RAW_FILE_READERS = {
    "match_archives": list_archive_folder,
    "match_files": read_file_folder,
}


class Tables(ABC):
    """Storage-independent access to warehouse and raw tables. Tables are opened lazily."""

    spark: SparkSession

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return all rows of a table. Raise `ValueError` if the name is unknown."""

    @property
    def players(self) -> DataFrame:
        return self.read("players")

    @property
    def match_info(self) -> DataFrame:
        return self.read("match_info")

    @property
    def innings(self) -> DataFrame:
        return self.read("innings")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    @property
    def match_archives(self) -> DataFrame:
        return self.read("match_archives")

    @property
    def match_files(self) -> DataFrame:
        # JSON compresses so well that a scan may have fewer partitions than there are cores to
        # parse it. Repartition only in that case; larger scans are left unchanged.
        files = self.read("match_files")
        num_cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            len(files.inputFiles()) < num_cores
            and files.rdd.getNumPartitions() < num_cores
        )
        return files.repartition(num_cores) if needs_repartition else files

    @property
    def ball_feed(self) -> DataFrame:
        return self.read("ball_feed")


class TableFolder(Tables):
    """A folder that stores each warehouse or raw table as `<name>.parquet`.

    `match_archives` and `match_files` fall back to plain `.zip` and `.json` files in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def read(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        if name in RAW_FILE_READERS and not Location(self.spark, path).exists():
            return RAW_FILE_READERS[name](self.spark, self._folder)
        return self.spark.read.schema(get_schema_ddl(name)).parquet(path)
