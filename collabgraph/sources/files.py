"""Utilities for Parquet tables and folders on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PATHS_PER_TASK = 5_000


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path` with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str, compressed: bool = True) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting any existing table, and return the written table."""
    df.write.mode("overwrite").parquet(path, compression=None if compressed else "none")
    return read_table(df.sparkSession, path, df.schema)


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of `df` is under `folder`."""
    prefix = qualify_uri(df.sparkSession, folder) + "/"
    return any(
        _normalize_uri(uri).startswith(_normalize_uri(prefix))
        for uri in df.inputFiles()
    )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df`. Avoids `df.inputFiles()`, which makes one JVM call per path."""
    return len(df._jdf.inputFiles())


def input_files(df: DataFrame) -> DataFrame:
    """Return `df.inputFiles()` as a DataFrame with a `path` column, without passing the paths through Python."""
    spark = df.sparkSession
    scala = df.sparkSession._jvm.scala
    java_paths = scala.jdk.javaapi.CollectionConverters.asJava(
        scala.Predef.genericWrapArray(df._jdf.inputFiles())
    )
    paths_rdd = spark._jsc.parallelize(
        java_paths, len(java_paths) // _PATHS_PER_TASK + 1
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd.rdd(), string_encoder).toDF(),
        spark,
    ).toDF("path")


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def n_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or return an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


class TemporaryFolder:
    """A uniquely named folder under `parent` that is deleted by `discard` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/collabgraph-{uuid.uuid4().hex}"
        self._system, self._own_folder = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)
        self._spark, self._handed_out = spark, set()

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path inside the folder."""
        self._handed_out.add(path := f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        return path

    def remove(self, path: str) -> None:
        """Delete a path allocated by `new_path`. Raises `KeyError` for any other path."""
        self._handed_out.remove(path)
        self._system.delete(_get_fs_and_path(self._spark, path)[1], True)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._own_folder)
        self._system.delete(self._own_folder, True)


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
