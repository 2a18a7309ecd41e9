"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a local path or a URI."""
    return posixpath.join(str(folder), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_unique_folder(
    spark: SparkSession, folder: str, prefix: str, keep: bool
) -> str:
    """Create a uniquely named subfolder of ``folder``. It is deleted on application exit unless ``keep`` is true."""
    path = join(folder, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if not keep:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_child(spark: SparkSession, folder: str, prefix: str) -> Iterator[str]:
    """Yield a temporary subfolder of ``folder`` that is deleted when the context exits."""
    path = create_unique_folder(spark, folder, prefix, keep=False)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read the top-level column names directly from a Parquet file's footer, which avoids a Spark job."""
    parquet_package = "org.apache.parquet.hadoop"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file = getattr(spark._jvm, f"{parquet_package}.util.HadoopInputFile").fromPath(
        _get_filesystem_and_path(spark, path)[1], hadoop_conf
    )
    with closing(
        getattr(spark._jvm, f"{parquet_package}.ParquetFileReader").open(file)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
