"""File system access from Python tasks, for formats that Spark has no reader or writer for."""

from urllib.parse import quote

from pyarrow.fs import FileSystem

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
