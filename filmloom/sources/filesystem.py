"""Small-file I/O and directory listings on any Hadoop file system configured for Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Marker and metadata files that writers and file managers create alongside the data.
MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|(spark_|common_)?metadata|(started|committed)_.*)|\.(DS_Store|.*\.crc)"
)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, without URI escaping."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def count(self, pattern: str) -> int:
        """Count the files and directories matching a path or glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return 0 if matches is None else len(matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def hidden_data(self, pattern: str) -> Iterator[str]:
        """Recursively yield non-empty, non-marker paths Spark skips (``_`` or ``.`` prefix)."""
        hidden_filter = self._name_filter("[_.]*")
        while self.count(pattern):
            for status in (
                self._hadoop.globStatus(self._path(pattern), hidden_filter) or ()
            ):
                path = status.getPath()
                is_marker = MARKER_FILE_PATTERN.fullmatch(path.getName())
                if not is_marker and self._hadoop.getContentSummary(path).getLength():
                    yield path.toString()
            pattern += "/*"

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if ``target`` already exists."""
        target_path = self._path(target)
        if self._hadoop.exists(target_path):
            raise FileExistsError(target)
        self._hadoop.mkdirs(target_path.getParent())
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any of ``paths`` that do not exist."""
    missing = [path for path in paths if not FileSystem(spark, path).count(path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")
