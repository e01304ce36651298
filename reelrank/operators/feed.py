"""Catalog feed: parse raw CSV lines, merge updates, keep history.

Feed files arrive as raw lines (one RFC 4180 record per line). Parsing is
done with column expressions: one regular expression extracts the fields, each
either quoted (quotes doubled inside) or free of quotes and commas, and a line
is well quoted when those fields, joined by commas, are the whole line. No
per-line Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One field and the comma after it (the line gets a comma at its end), so an
# empty field is still a match. Possessive runs keep long quoted fields off
# the regex engine's stack.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_INTEGER = r"^[+-]?[0-9]+$"
_BOM = "﻿"
HEADER = "movieId,title,genres"

PARSED_COLUMNS = ["file_name", "line_no", "received_at", "movie_id", "title", "genres"]


def _unquote(field):
    """The field's text without its quotes; null if empty or missing."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value != "", value)


def check_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that are records, with parsed fields and a failure reason.

    Empty lines and header lines (after an optional byte-order mark) are
    skipped. ``reason`` is null for valid records, else the first of
    bad_quote, field_count, bad_id.
    """
    line = F.col("line")
    body = F.when(line.startswith(_BOM), F.expr("substring(line, 2)")).otherwise(line)
    records = feed.where((line != "") & (body != HEADER))
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    # characters outside every field (a stray or open quote) are missing from the joined fields
    parsed = (records.withColumn("f", fields)
              .withColumn("f", F.when(F.array_join("f", ",") == line, F.col("f"))))
    id_text = F.trim(_unquote(F.get("f", F.lit(0))))
    movie_id = F.when(id_text.rlike(_INTEGER), id_text.try_cast("long"))
    reason = (F.when(F.col("f").isNull(), "bad_quote")
              .when(F.size("f") != 3, "field_count")
              .when(movie_id.isNull(), "bad_id"))
    out = parsed.select("file_name", "line_no", "line", "received_at", reason.alias("reason"),
                        movie_id.alias("movie_id"),
                        _unquote(F.get("f", F.lit(1))).alias("title"),
                        _unquote(F.get("f", F.lit(2))).alias("genres"))
    return out.select("file_name", "line_no", "line", "received_at", "reason",
                      F.when(F.col("reason").isNull(), F.col("movie_id")).alias("movie_id"),
                      "title", "genres")


def parse_catalog_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): typed update records and rejected lines with reason."""
    checked = check_lines(feed)
    records = checked.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return records, quarantine


def latest_updates(records: DataFrame) -> DataFrame:
    """The winning record per movie_id: latest received_at, file_name, line_no."""
    best = F.max(F.struct("received_at", "file_name", "line_no", "title", "genres")).alias("b")
    return (records.groupBy("movie_id").agg(best)
            .select("movie_id", "b.title", "b.genres", F.col("b.received_at").alias("updated_at")))


def upsert_catalog(movies: DataFrame, records: DataFrame) -> DataFrame:
    """The catalog after the merge, with source ('feed' or 'catalog') and updated_at."""
    updates = latest_updates(records)
    kept = (movies.join(updates.select("movie_id"), "movie_id", "left_anti")
            .select("movie_id", "title", "genres", F.lit("catalog").alias("source"),
                    F.lit(None).cast("timestamp").alias("updated_at")))
    fed = updates.select("movie_id", "title", "genres", F.lit("feed").alias("source"), "updated_at")
    return kept.unionByName(fed)


def catalog_feed_changes(movies: DataFrame, records: DataFrame) -> DataFrame:
    """Inserted ids and changed titles or genres, with old and new values."""
    updates = latest_updates(records)
    old = movies.select("movie_id", F.col("title").alias("old_title"),
                        F.col("genres").alias("old_genres"), F.lit(True).alias("known"))
    j = updates.join(old, "movie_id", "left")
    change = (F.when(F.col("known").isNull(), "insert")
              .when(~F.col("title").eqNullSafe(F.col("old_title"))
                    | ~F.col("genres").eqNullSafe(F.col("old_genres")), "update"))
    return (j.select("movie_id", change.alias("change"), "old_title",
                     F.col("title").alias("new_title"), "old_genres",
                     F.col("genres").alias("new_genres"))
            .where(F.col("change").isNotNull()))


def catalog_history(movies: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each catalog entry with its validity interval.

    Version 0 is the current catalog row (valid_from null); each feed record,
    in (received_at, file_name, line_no) order, adds a version when its title
    or genres differ from the version before it.
    """
    base = movies.select("movie_id", "title", "genres",
                         F.lit(None).cast("timestamp").alias("received_at"),
                         F.lit(None).cast("string").alias("file_name"),
                         F.lit(None).cast("int").alias("line_no"), F.lit(0).alias("origin"))
    feed = records.select("movie_id", "title", "genres", "received_at", "file_name", "line_no",
                          F.lit(1).alias("origin"))
    order = Window.partitionBy("movie_id").orderBy("origin", "received_at", "file_name", "line_no")
    steps = (base.unionByName(feed)
             .withColumn("prev_title", F.lag("title").over(order))
             .withColumn("prev_genres", F.lag("genres").over(order))
             .withColumn("first", F.row_number().over(order) == 1))
    changed = steps.where(F.col("first")
                          | ~F.col("title").eqNullSafe(F.col("prev_title"))
                          | ~F.col("genres").eqNullSafe(F.col("prev_genres")))
    versions = Window.partitionBy("movie_id").orderBy("origin", "received_at", "file_name", "line_no")
    return (changed
            .withColumn("version", (F.row_number().over(versions) - 1).cast("int"))
            .withColumn("valid_to", F.lead("received_at").over(versions))
            .withColumn("is_current", F.lead("movie_id").over(versions).isNull())
            .select("movie_id", "version", "title", "genres",
                    F.col("received_at").alias("valid_from"), "valid_to", "is_current"))
