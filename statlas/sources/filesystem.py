"""Small-file I/O and directory listings on any file system Spark supports, using the Hadoop FileSystem API."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from statlas.errors import MissingInputError


def join(base_path: str, *parts: str) -> str:
    """Join path components onto `base_path`, which may be a URI."""
    return posixpath.join(str(base_path), *parts)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, length and modification time of each data file at or under `path`, without opening it."""
    if not exists(spark, path):
        raise MissingInputError(f"input not found at {path}")
    return spark.read.load(str(path), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of `list_data_files` that changes when a file is added, removed or rewritten."""
    files = list_data_files(spark, path)
    count, checksum = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{checksum}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Register a temporary directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
