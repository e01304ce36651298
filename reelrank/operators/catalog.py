"""Catalog operators: feature text, title search, seed choice and clean-up.

Title search is a substring test with no equality key, so a naive plan
compares every request with every title. Instead, a title is found by its
parts, the substrings of up to three characters: a query is joined only to the
titles holding its rarest part (an equi-join, so it partitions across the
cluster and avoids hot parts), and the literal test runs on those candidates
alone. A query shorter than three characters is a part itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import normal_form

DEFAULT_K = 10
PART_LENGTH = 3
SLICES = 16  # the titles holding one part are tested in up to this many tasks


def item_features(movies: DataFrame) -> DataFrame:
    """movie_id, title and ``title + ' ' + genres`` (a null part is left out)."""
    return movies.select(
        "movie_id", "title",
        F.concat_ws(" ", F.col("title"), F.col("genres")).alias("features"))


def with_titles(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Answers to requests (request_id, position, movie_id, score) with the title of each movie."""
    # A compressed catalog looks small enough to broadcast, and then passes whole through the driver: ask for a merge join.
    return (ranked.join(movies.select("movie_id", "title").hint("merge"), "movie_id", "left")
            .select("request_id", "position", "movie_id", "title", "score"))


def in_catalog(factors: DataFrame, movies: DataFrame) -> DataFrame:
    """The rows of a factor table (id, vec) whose id is a movie of the catalog."""
    return factors.join(movies.select(F.col("movie_id").alias("id")).hint("merge"), "id", "left_semi")


def _with_parts(titles: DataFrame) -> DataFrame:
    """A row for each title and distinct substring (``part``) of up to three characters of its text ``t``."""
    at, size, part = F.col("at"), F.col("size"), F.col("part")
    return (titles.where(F.length("t") > 0)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("t"))))
            .withColumn("size", F.explode(F.array(*[F.lit(n + 1) for n in range(PART_LENGTH)])))
            .withColumn("part", F.substring(F.col("t"), at, size))
            .where((F.length(part) == size) & (F.instr(F.col("t"), part) == at))
            .drop("at", "size"))


def _parts_of_query(q):
    last = F.greatest(F.length(q) - PART_LENGTH + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(q, i, PART_LENGTH)))


def _lowered(requests: DataFrame) -> DataFrame:
    return (requests.where(F.col("query").isNotNull() & (F.col("query") != ""))
            .select("request_id", F.lower("query").alias("q")))


def _titles_containing(movies: DataFrame, queries: DataFrame) -> DataFrame:
    """``queries`` (with a lower-cased text ``q``) joined to movie_id and title of every title containing it."""
    titles = (movies.where(F.col("title").isNotNull())
              .select("movie_id", "title", F.lower("title").alias("t")))
    query_parts = queries.select("q").distinct().select("q", F.explode(_parts_of_query(F.col("q"))).alias("part"))
    # Lists of distinct parts are bounded by the alphabet, not by the requests, so they may be broadcast.
    asked = F.broadcast(query_parts.select("part").distinct())
    held_by = (_with_parts(titles.select("t")).join(asked, "part", "left_semi")
               .groupBy("part").agg(F.count(F.lit(1)).alias("titles")))
    rarest = (query_parts.join(held_by, "part", "left")
              .groupBy("q").agg(F.min(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "part")).alias("best"))
              .where(F.col("best.titles") > 0)
              .select("q", F.col("best.part").alias("part")))
    candidates = (_with_parts(titles).join(F.broadcast(rarest.select("part").distinct()), "part", "left_semi")
                  .withColumn("slice", F.pmod(F.xxhash64("movie_id"), F.lit(SLICES)).cast("int")))
    searches = (queries.join(rarest, "q")
                .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))))
    # Spark takes the exploded titles to be as small as the catalog and would broadcast them: ask for a merge join.
    return (candidates.hint("merge").join(searches, ["part", "slice"])
            .where(F.col("t").contains(F.col("q")))
            .select(*queries.columns, "movie_id", "title"))


def match_titles(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (request, movie) whose lower-cased title contains the lower-cased query.

    The query is taken literally (no regex, trimming or normal form); null or
    empty queries and null titles never match. Returns request_id, movie_id and
    the title as stored.
    """
    return _titles_containing(movies, _lowered(requests)).select("request_id", "movie_id", "title")


def first_with_same_text(requests: DataFrame) -> DataFrame:
    """request_id and first_id, the smallest request_id that searches for the same text, for every request with one."""
    asked = _lowered(requests)
    return (asked.join(asked.groupBy("q").agg(F.min("request_id").alias("first_id")), "q")
            .select("request_id", "first_id"))


def resolve_seed(movies: DataFrame, requests: DataFrame,
                 matches: DataFrame | None = None) -> DataFrame:
    """Per request with a match: match_count, choice_used and the chosen seed.

    Matches are numbered from 1 in ascending movie_id order; ``choice`` null
    means 1; an out-of-range choice gives a null seed.
    """
    choices = requests.select("request_id",
                              F.coalesce("choice", F.lit(1)).cast("int").alias("choice_used"))
    key = "request_id"
    if matches is None:  # many requests ask for the same text: search and count it once
        key = "q"
        queries = _lowered(requests)
        matches = _titles_containing(movies, queries.select("q").distinct())
        choices = choices.join(queries, "request_id")
    counts = matches.groupBy(key).agg(F.count(F.lit(1)).alias("match_count"))
    # Only the first max(choice) matches of a request can be chosen. A literal
    # limit lets Spark keep that many rows per request in each task before the
    # shuffle, so a query matching a third of the catalog is never sorted whole.
    max_choice = choices.agg(F.max("choice_used")).first()[0] or 0
    numbered = (matches.select(key, F.col("movie_id").alias("seed_movie_id"))
                .withColumn("choice_used", F.row_number().over(
                    Window.partitionBy(key).orderBy("seed_movie_id")))
                .where(F.col("choice_used") <= F.lit(max(int(max_choice), 0))))
    return (choices.join(counts, key)
            .join(numbered, [key, "choice_used"], "left")
            .select("request_id", "match_count", "choice_used", "seed_movie_id"))


def validate_requests(movies: DataFrame, requests: DataFrame,
                      resolved: DataFrame | None = None, default_k: int = DEFAULT_K) -> DataFrame:
    """Status of every request: ok, or the first reason it cannot be answered.

    Reasons in order: no_query, bad_k (k below 1, null k meaning ``default_k``),
    no_match, bad_choice. Also returns k_used, match_count and seed_movie_id.
    """
    if resolved is None:
        resolved = resolve_seed(movies, requests)
    r = requests.join(resolved.select("request_id", "match_count", "seed_movie_id"),
                      "request_id", "left")
    k_used = F.coalesce(F.col("k"), F.lit(default_k)).cast("int")
    match_count = F.coalesce(F.col("match_count"), F.lit(0)).cast("long")
    choice = F.coalesce(F.col("choice"), F.lit(1))
    status = (F.when(F.col("query").isNull() | (F.col("query") == ""), "no_query")
              .when(k_used < 1, "bad_k")
              .when(match_count == 0, "no_match")
              .when((choice < 1) | (choice > match_count), "bad_choice")
              .otherwise("ok"))
    return r.select("request_id", status.alias("status"), k_used.alias("k_used"),
                    match_count.alias("match_count"), "seed_movie_id")


def answerable_requests(movies: DataFrame, requests: DataFrame,
                        default_k: int = DEFAULT_K) -> DataFrame:
    """request_id, seed_movie_id and k for requests that pass validation."""
    return (validate_requests(movies, requests, default_k=default_k)
            .where(F.col("status") == "ok")
            .select("request_id", "seed_movie_id", F.col("k_used").alias("k")))


def title_duplicates(movies: DataFrame) -> DataFrame:
    """Normal-form titles held by two or more movies, with their sorted ids."""
    return (movies.select("movie_id", normal_form(F.col("title")).alias("title_norm"))
            .where(F.col("title_norm").isNotNull())
            .groupBy("title_norm")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movies") >= 2))


_WS_EDGES = r"^(?U)\s+|(?U)\s+$"
_YEAR_AT_END = r"(?s)^(.*)\(([0-9]{4})(-[0-9]{4})?\)\z"


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Split titles into name and release year, from a trailing ``(YYYY)`` or ``(YYYY-YYYY)``."""
    t = F.regexp_replace(F.col("title"), r"(?U)\s+$", "")
    has_year = t.rlike(_YEAR_AT_END)
    name = F.when(has_year, F.regexp_extract(t, _YEAR_AT_END, 1)).otherwise(t)
    year = F.when(has_year, F.regexp_extract(t, _YEAR_AT_END, 2).cast("int"))
    return movies.select("movie_id", F.regexp_replace(name, _WS_EDGES, "").alias("name"),
                         year.alias("year"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre: trimmed, lower-cased, placeholders dropped."""
    genre = F.lower(F.regexp_replace(F.col("g"), _WS_EDGES, ""))
    return (movies.where(F.col("genres").isNotNull())
            .select("movie_id", F.explode(F.split("genres", r"\|")).alias("g"))
            .select("movie_id", genre.alias("genre"))
            .where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
            .distinct())
