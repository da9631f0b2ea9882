"""A versioned table store on plain Parquet.

Parquet tables cannot be updated in place, so every change writes a whole new
version into a folder of its own: ``<root>/<table>/version=<nnnn>-<random>/``.
The ``_SUCCESS`` marker is written last, and a version counts as committed only
once the marker exists. Readers take the newest committed version, which makes a
replacement atomic for them: they see the old version or the new one, never a
half-written folder.

Writers never share a folder. Two that start from the same version write two
complete versions with the same number, and the one committed last is current.

Paths go through Hadoop's FileSystem API, so the same code runs on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLDER = re.compile(r"version=([0-9]+)(?:-.*)?")
MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the committed versions, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
        if FOLDER.fullmatch(name) and fs.exists(marker):
            committed_at = fs.getFileStatus(marker).getModificationTime()
            versions.append((_number(name), committed_at, f"{table_dir.rstrip('/')}/{name}"))
    return [path for _, _, path in sorted(versions)]


def _number(folder: str) -> int:
    return int(FOLDER.fullmatch(folder.rpartition("/")[2])[1])


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_dir: str, check: Callable[[DataFrame], object] | None = None) -> str:
    """Write ``df`` as the next version of the table; returns its path.

    ``check`` gets the written rows before the version is committed. When it or
    the write fails, readers never see the version, and its folder is removed.
    """
    spark = df.sparkSession
    latest = latest_path(spark, table_dir)
    number = _number(latest) + 1 if latest else 1
    path = f"{table_dir.rstrip('/')}/version={number:04d}-{uuid.uuid4().hex}"
    fs, folder, jvm = _fs(spark, path)
    try:
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        if check:
            check(spark.read.schema(df.schema).parquet(path))
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, MARKER)).close()
    except BaseException:
        fs.delete(folder, True)
        raise
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    if path is None:
        return None
    return spark.read.schema(schema).parquet(path)


def write_and_read_back(df: DataFrame, table_dir: str) -> DataFrame:
    """Commit ``df`` as a new version and return the committed rows."""
    path = write_version(df, table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)
