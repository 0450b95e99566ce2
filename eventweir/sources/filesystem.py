"""Directory listing helpers for local, HDFS and object store paths.

Spark's readers skip empty files and fail on missing directories. The jobs need to detect both.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or directory."""

    path: str
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, directory: str) -> Iterator[Entry]:
    """Yield the direct children of `directory`, or nothing if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield Entry(status.getPath().toString(), modified_at)


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names in `directory` in descending order, fetching them lazily from the JVM."""
    fs, hadoop_path = _resolve(spark, directory)
    if fs.exists(hadoop_path):
        listing = fs.listStatus(hadoop_path)
        java = spark._jvm.java
        statuses = spark.sparkContext._gateway.new_array(java.lang.Object, len(listing))
        java.lang.System.arraycopy(listing, 0, statuses, 0, len(listing))
        java.util.Arrays.sort(statuses)
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return `path` in the absolute, percent-encoded form used in ``_metadata.file_path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def escape_glob(path: str) -> str:
    """Escape wildcards in `path`, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
