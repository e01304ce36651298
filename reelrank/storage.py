"""Writing result tables so later steps read them instead of recomputing.

A written table cuts the lineage of the plan that produced it; reading it
back gives later stages a plain Parquet scan with column pruning and filter
pushdown. Tables are versioned: every write goes to a new ``v=<n>`` folder and
readers take the highest completed version, so a rerun never deletes or
rewrites data a reader may be using.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, jpath, jvm = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        match = _VERSION.search(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else None


def write_table(df: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table and return it read back.

    Without ``version`` the next number is used; an explicit version that is
    already committed is left as it is (the write is skipped).
    """
    spark = df.sparkSession
    versions = _versions(spark, table_dir)
    if version is not None and version in versions:
        return spark.read.parquet(f"{table_dir.rstrip('/')}/v={version}")
    number = version if version is not None else (versions[-1] + 1 if versions else 0)
    path = f"{table_dir.rstrip('/')}/v={number}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest completed version of a table, or None if none was written."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={versions[-1]}")


def _committed_parts(spark: SparkSession, table_dir: str) -> dict[str, str]:
    fs, jpath, jvm = _fs(spark, table_dir)
    parts: dict[str, str] = {}
    if not fs.exists(jpath):
        return parts
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not name.startswith("part=") or "." not in name:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            key = name[len("part="):].split(".", 1)[0]
            path = status.getPath().toString()
            if key not in parts or path < parts[key]:
                parts[key] = path
    return parts


def append_part(df: DataFrame, table_dir: str, part: str) -> None:
    """Write one named part of an append-only table, at most once.

    Streaming sinks use the micro-batch id as the part name. A batch replayed
    after a restart finds its part already committed and adds nothing; an
    attempt that died mid-write is left in place and ignored by readers, since
    only folders holding ``_SUCCESS`` count.
    """
    spark = df.sparkSession
    if part in _committed_parts(spark, table_dir):
        return
    df.write.mode("errorifexists").parquet(
        f"{table_dir.rstrip('/')}/part={part}.{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, table_dir: str, schema, keep=None) -> DataFrame:
    """All committed parts of an append-only table (one attempt per part).

    ``keep``: optional predicate on the part name selecting which parts to read.
    """
    parts = _committed_parts(spark, table_dir)
    paths = sorted(path for name, path in parts.items() if keep is None or keep(name))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
