"""Stored tables and run folders on the cluster's shared file system.

Jobs that keep state between runs (checkpoints, stored reports, ingested
tables) put it under the shared folder the cluster names in
`spark.checkpoint.dir`.  File-system calls go through Hadoop's FileSystem API
so that the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, or the session's checkpoint folder."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return value.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared folder and continue from the written copy.

    This cuts the lineage: later plans start from the stored rows, so chained
    scans do not grow the plan, and a lost executor recomputes from the copy
    rather than from the original input.  Spark deletes the copy once nothing
    refers to it, if `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    return df.checkpoint()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of `name`."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside `path` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, whole or not at all (fails if it exists)."""
    fs, hpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller made itself in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Give a finished folder its final name in one step; fails if that exists."""
    fs, source = _fs(spark, draft)
    _, target = _fs(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


VERSION = "version"


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Store `df` as version `version` of a versioned table; rewriting a version replaces only it.

    Each version is a partition, so a replayed write (the same version after a
    restart) replaces its own earlier attempt and leaves other versions alone.
    """
    (
        df.withColumn(VERSION, _lit_long(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(table)
    )


def version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION}={version}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = [
        int(name.split("=", 1)[1])
        for name in list_children(spark, table)
        if name.startswith(f"{VERSION}=")
    ]
    return max(versions) if versions else None


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The newest version of a versioned table (partition pruning reads only it)."""
    from pyspark.sql import functions as F

    version = latest_version(spark, table)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no stored version in {table}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).where(F.col(VERSION) == version).drop(VERSION)


def _lit_long(value: int):
    from pyspark.sql import functions as F

    return F.lit(int(value)).cast("bigint")
