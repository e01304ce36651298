"""Typed readers for the recommendation tables.

Every table is read with an explicit schema so that a file with a drifted
type fails loudly instead of silently changing results, and so no job pays
for schema inference. Reads are lazy: Catalyst prunes the columns each job
selects and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "tags": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagged_at", T.TimestampNTZType()),
    ]),
    "movie_texts": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "title_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("choice", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "catalog_feed": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Timestamps are stored without a zone; they are read as TIMESTAMP_NTZ and
    cast to the session's timestamp type (the session runs in UTC), which keeps
    the wall-clock values unchanged.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select([
        df[f.name].cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else df[f.name]
        for f in schema.fields
    ])


# RFC 4180: quotes are doubled inside quoted fields, spaces belong to the field.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_ABSENT = "\x00absent\x00"  # what the parser puts in empty unquoted fields, so that "" stays a text


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files the way catalog and rating exports are written.

    An empty unquoted field is null, a quoted one the empty string; the text ``NA``
    stays text. Columns take the names and types of ``schema`` by position; pass
    one in production, as type inference scans the data an extra time. Fields may
    hold line breaks, so each file is read by one task; without ``line_breaks``
    Spark splits large files.
    """
    reader = spark.read.options(**_CSV, nullValue=_ABSENT, emptyValue="", multiLine=line_breaks,
                                mode="FAILFAST" if schema is not None else "PERMISSIVE")
    reader = reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    return reader.csv(path)


def load_csv_dataset(spark: SparkSession, movies_path: str, ratings_path: str) -> tuple[DataFrame, DataFrame]:
    """The catalog and the ratings (user, movie, stars) from headed CSV files, as typed tables."""
    ratings = T.StructType(SCHEMAS["ratings"].fields[:3])
    return (scan_csv(spark, movies_path, SCHEMAS["movies"]),
            scan_csv(spark, ratings_path, ratings, line_breaks=False))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that ``scan_csv`` reads back unchanged."""
    df.write.options(**_CSV, nullValue="", emptyValue='""').csv(path)
