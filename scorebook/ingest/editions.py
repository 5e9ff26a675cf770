"""Version history of match files. Files that share a path are versions, in publication order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_blank
from scorebook.ingest.staging import deduplicate_staged_documents, stage_files
from scorebook.ingest.unnest import listed_balls
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize

VERSION_ORDER = ["modified_at", "file_id"]
BALL_POSITION = ["innings_no", "over_pos", "ball_pos"]


def build_version_history(files_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each path, regardless of the order in which files arrived.

    A file identical to its predecessor is not a new version, but a revert to older content is.
    Unreadable files neither open nor close a validity interval.
    """
    staged_df = stage_files(
        files_df.withColumn("digest", F.sha2("body", 256)), "heading"
    )
    documents_df = deduplicate_staged_documents(staged_df)
    documents_df = documents_df.select(
        "path", *VERSION_ORDER, "digest", "heading.winner"
    )
    versions = (
        order_groups(documents_df, ["path"], VERSION_ORDER, sized_by=staged_df)
        .lag(previous_digest="digest")
        .where(~F.col("digest").eqNullSafe(F.col("previous_digest")))
        .numbered("edition")
        .lag(-1, valid_to="modified_at")
    )
    return versions.rows.select(
        "path",
        F.col("edition").cast("int"),
        "file_id",
        F.col("modified_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "winner",
    )


def diff_ball_versions(files_df: DataFrame) -> DataFrame:
    """Return the balls that each version added, removed or changed relative to the previous one.

    A ball is keyed by its position. It counts as changed if any of its three players, its runs or
    its wicket count differ; formatting and all other fields are ignored.
    """
    staged_df = stage_files(files_df, "balls")
    documents_df = deduplicate_staged_documents(staged_df).select(
        "path", *VERSION_ORDER, "doc_key"
    )
    version_pairs = (
        order_groups(documents_df, ["path"], VERSION_ORDER, sized_by=staged_df)
        .lag(previous_file_id="file_id", previous_doc_key="doc_key")
        .where(F.col("previous_file_id").isNotNull())
    )
    version_pairs = materialize(version_pairs.rows)
    join_keys = ["file_id", *BALL_POSITION, "previous_file_id"]

    def get_version_balls(doc_key_col: str, output_col: str) -> DataFrame:
        doc_keys_df = version_pairs.select(
            "file_id", "previous_file_id", F.col(doc_key_col).alias("doc_key")
        )
        version_df = doc_keys_df.join(staged_df.select("doc_key", "balls"), "doc_key")
        compared_fields = F.struct(
            *(or_blank(role) for role in ("batter", "bowler", "non_striker")),
            "runs_batter",
            "runs_total",
            F.size("wickets").alias("wickets"),
        )
        balls_df = listed_balls(version_df, "file_id", "previous_file_id")
        return balls_df.select(*join_keys, compared_fields.alias(output_col))

    old, new = F.col("old"), F.col("new")
    joined_df = get_version_balls("previous_doc_key", "old").join(
        get_version_balls("doc_key", "new"), join_keys, "full"
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined_df.where(~old.eqNullSafe(new)).select(
        *join_keys,
        change_kind.alias("change_kind"),
        old.runs_total.alias("old_total"),
        new.runs_total.alias("new_total"),
    )
