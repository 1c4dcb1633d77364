"""File system helpers for jobs, compatible with any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI such as those from ``DataFrame.inputFiles``."""
    filesystem, hadoop_path = _resolve_path(spark, unquote(uri))
    return filesystem.getFileStatus(hadoop_path).getLen()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, non-recursively. Return an empty list if the folder does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]
        if exists(spark, folder)
        else []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def get_task_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Convert a ``qualify_path`` result to a PyArrow file system and path for use in Python tasks."""
    return fs.FileSystem.from_uri(
        quote(qualified_path.replace("s3a:", "s3:", 1), safe="/:@")
    )


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a unique staging path and rename it to ``output`` if the block succeeds.

    Raises ``FileExistsError`` before any work is done if ``output`` exists. A failed or interrupted run leaves no
    ``output`` behind, so it is safe to retry. This relies on the file system renaming folders atomically.
    """
    filesystem, output_path = _resolve_path(spark, output)

    def raise_if_output_exists() -> None:
        if filesystem.exists(output_path):
            raise FileExistsError(f"{output} already exists")

    raise_if_output_exists()
    staging_path = output_path.suffix(f".unfinished-{uuid.uuid4().hex}")
    try:
        yield staging_path.toString()
        filesystem.create(staging_path.suffix("/_SUCCESS")).close()
        raise_if_output_exists()
        if not filesystem.rename(staging_path, output_path):
            raise OSError(f"could not rename {staging_path} to {output}")
    except Exception:
        filesystem.delete(staging_path, True)
        raise


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)
