"""Default job parameters."""

from pyspark.sql import SparkSession

from scorebook.operators.scratch import new_folder_path
from scorebook.warehouse.store import TableStore

BOWLER = "T Quorvane"
# Seasons are string labels: "2019" and "2019/20", which spans the new year, are different seasons.
TEAM_SEASON = "2019"
BATTING_SEASON = "2019/20"
LEADERBOARD_SIZE = 10


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_folder_path(spark, "output")


def get_output_store(spark: SparkSession, out_dir: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, out_dir))
