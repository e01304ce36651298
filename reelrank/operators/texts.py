"""Overview texts and user tags: current versions, copies and near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import normal_form


def latest_movie_texts(texts: DataFrame) -> DataFrame:
    """The newest row per movie (max updated_at) plus its number of versions."""
    best = F.max(F.struct("updated_at", "lang", "overview", "keywords")).alias("b")
    return (texts.groupBy("movie_id")
            .agg(best, F.countDistinct("updated_at").cast("int").alias("versions"))
            .select("movie_id", "b.lang", "b.overview", "b.keywords", "b.updated_at", "versions"))


def duplicate_overviews(current: DataFrame) -> DataFrame:
    """Normal-form overview texts shared by two or more movies."""
    return (current.select("movie_id", normal_form(F.col("overview")).alias("text"))
            .where(F.col("text").isNotNull())
            .groupBy("text")
            .agg(F.min("movie_id").alias("first_movie_id"), F.count(F.lit(1)).alias("movies"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movies") >= 2)
            .select("first_movie_id", "movies", "movie_ids", F.length("text").alias("chars")))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per (movie, normalized tag): rows, distinct users and last tagging time."""
    return (tags.select("movie_id", "user_id", "tagged_at", normal_form(F.col("tag")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("movie_id", "tag")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"),
                 F.max("tagged_at").alias("last_tagged_at")))


def words_of(text):
    """Lower-cased words of ``text`` split on white space (no empty words)."""
    trimmed = F.regexp_replace(F.lower(text), r"^(?U)\s+|(?U)\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"(?U)\s+"))


def word_shingles(words, size: int = 5):
    """Distinct runs of ``size`` consecutive words of a word-array column.

    ``words`` must be a column reference (not an expression): the per-position
    lambda reads it once per run, so an expression would be re-evaluated per run.
    """
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))),
                       lambda i: F.array_join(F.slice(words, i + 1, size), " "))
    return F.array_distinct(F.when(n < size, F.array(F.array_join(words, " "))).otherwise(runs))


def near_duplicate_overviews(current: DataFrame, threshold: float = 0.8, bands: int = 20,
                             rows_per_band: int = 5, shingle: int = 5) -> DataFrame:
    """Pairs of movies whose overviews have word-shingle Jaccard >= ``threshold``.

    Candidates come from MinHash banding (``bands`` × ``rows_per_band`` hash
    functions): two texts become candidates when all hashes of some band agree,
    with probability 1 - (1 - J^r)^b — above 0.9996 at J = 0.8 with the defaults,
    and 1 for identical texts. Only candidates get their exact Jaccard.
    """
    texts = (current.where(F.col("overview").isNotNull())
             .select("movie_id", words_of(F.col("overview")).alias("words"))
             .select("movie_id", F.array_sort(word_shingles(F.col("words"), shingle)).alias("sh"))
             .select("movie_id", "sh", F.sha2(F.to_json("sh"), 256).alias("text_id"))
             .checkpoint())  # read for the distinct texts and for their movies
    members = texts.select("text_id", "movie_id")
    docs = texts.groupBy("text_id").agg(F.first("sh").alias("sh"))  # copies are compared once
    n_hash = bands * rows_per_band
    hashes = F.array(*[F.xxhash64(F.lit(seed), F.col("s")) for seed in range(n_hash)])
    per_shingle = docs.select("text_id", F.explode("sh").alias("s")).select("text_id", hashes.alias("h"))
    signature = per_shingle.groupBy("text_id").agg(
        *[F.min(F.col("h")[i]).alias(f"m{i}") for i in range(n_hash)])
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * rows_per_band + j}") for j in range(rows_per_band)])
                 .alias("key"))
        for b in range(bands)])
    buckets = (signature.select("text_id", F.explode(band_keys).alias("bk"))
               .select("text_id", "bk.band", "bk.key")
               .checkpoint())  # both sides of the band join read it
    pairs = (buckets.alias("a").join(buckets.alias("b"), ["band", "key"])
             .where(F.col("a.text_id") < F.col("b.text_id"))
             .select(F.col("a.text_id").alias("text_a"), F.col("b.text_id").alias("text_b"))
             .distinct())
    linked = (pairs.join(docs.select(F.col("text_id").alias("text_a"), F.col("sh").alias("sa")), "text_a")
              .join(docs.select(F.col("text_id").alias("text_b"), F.col("sh").alias("sb")), "text_b")
              .select("text_a", "text_b",
                      (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
                      .alias("jaccard"))
              .where(F.col("jaccard") >= threshold))
    copied = members.groupBy("text_id").count().where("count > 1").select(
        F.col("text_id").alias("text_a"), F.col("text_id").alias("text_b"), F.lit(1.0).alias("jaccard"))
    first, second = (members.select(F.col("text_id").alias(f"text_{x}"), F.col("movie_id").alias(x)) for x in "ab")
    return (linked.unionByName(copied).join(first, "text_a").join(second, "text_b")
            .where((F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("movie_a"), F.greatest("a", "b").alias("movie_b"), "jaccard"))
