"""Rating ingestion, sampling, splitting and cold-start handling.

Validation attaches the first failing reason to each raw row; valid rows are
collapsed to one current rating per (user, movie) with a max over a struct
(latest rated_at, then latest loaded_at, then highest rating). That is a
plain aggregation, so Spark combines map-side before the shuffle and a hot
movie or a heavy user never gathers its rows in one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.keys import key_hash

# The valid star values: half steps from 0.5 to 5.0.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
CLEAN_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
SPLIT_SALT = "42"
SAMPLE_SALT = "sample"
SAMPLE_FRACTION = 0.00255
ROWS_PER_TASK = 250_000


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is neither null nor NaN (copies kept): model input."""
    return ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


def with_reason(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every raw row plus ``reason``: null when valid, else the first failure.

    Order of checks: bad_rating (null, NaN or not a half step in 0.5..5.0),
    no_time (rated_at null), future_time (rated_at after loaded_at),
    unknown_movie (movie_id absent from the catalog).
    """
    known = movies.select("movie_id", F.lit(True).alias("known")).distinct()
    r = ratings.join(known, "movie_id", "left")
    good_rating = (F.col("rating").isNotNull() & ~F.isnan("rating")
                   & F.col("rating").isin(STAR_VALUES))
    reason = (F.when(~F.coalesce(good_rating, F.lit(False)), "bad_rating")
              .when(F.col("rated_at").isNull(), "no_time")
              .when(F.col("rated_at") > F.col("loaded_at"), "future_time")
              .when(F.col("known").isNull(), "unknown_movie"))
    return r.select(*[F.col(c) for c in ratings.columns], reason.alias("reason"))


def current_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user, movie): latest rated_at, then loaded_at, then rating."""
    best = F.max(F.struct("rated_at", "loaded_at", "rating")).alias("best")
    return (valid.groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", "best.rating", "best.rated_at", "best.loaded_at"))


@dataclass
class Ingested:
    """Result of validating a batch of raw ratings."""

    checked: DataFrame

    @property
    def quarantine(self) -> DataFrame:
        return self.checked.where(F.col("reason").isNotNull())

    @property
    def valid(self) -> DataFrame:
        return self.checked.where(F.col("reason").isNull()).drop("reason")

    @property
    def clean(self) -> DataFrame:
        return current_per_pair(self.valid)

    def report(self) -> dict[str, int]:
        """Rows read and quarantined (one pass) and clean rows written."""
        row = self.checked.agg(F.count(F.lit(1)).alias("read"),
                               F.count("reason").alias("quarantined")).first()
        return {"read": row["read"], "quarantined": row["quarantined"],
                "written": self.clean.count()}


def ingest(ratings: DataFrame, movies: DataFrame) -> Ingested:
    return Ingested(with_reason(ratings, movies))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The clean table: one current valid rating per (user, movie)."""
    return current_per_pair(valid_by_pair(ratings, movies))


def valid_by_pair(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The valid rows, dealt out by (user, movie) so that a task sorts about ``ROWS_PER_TASK`` of them at any size."""
    valid = ingest(ratings, movies).valid
    tasks = -(-ratings.count() // ROWS_PER_TASK)
    return valid.repartition(tasks, "user_id", "movie_id") if tasks > 1 else valid


def merge_increment(target: DataFrame, increment: DataFrame, movies: DataFrame) -> Ingested:
    """Validate ``increment`` and upsert its valid rows into the clean ``target``.

    The winner rule is a max, so merging is associative and idempotent: the
    result equals ingesting everything at once, and re-applying an increment
    changes nothing. Returns the merged table as ``clean`` of the result.
    """
    checked = with_reason(increment, movies)
    merged_input = target.select(*CLEAN_COLUMNS, F.lit(None).cast("string").alias("reason"))
    return Ingested(merged_input.unionByName(checked))


def sample_ratings(ratings: DataFrame, fraction: float = SAMPLE_FRACTION,
                   salt: str = SAMPLE_SALT) -> DataFrame:
    """Rows whose key hash falls below ``fraction``; copies stay together."""
    return ratings.where(key_hash(salt, F.col("user_id"), F.col("movie_id")) < F.lit(fraction))


def split_ratings(ratings: DataFrame, cuts: tuple[float, float] = (0.6, 0.8),
                  salt: str = SPLIT_SALT) -> DataFrame:
    """Usable rows labelled train / validation / test by key hash ranges."""
    h = key_hash(salt, F.col("user_id"), F.col("movie_id"))
    split = (F.when(h < F.lit(cuts[0]), "train")
             .when(h < F.lit(cuts[1]), "validation").otherwise("test"))
    return usable_ratings(ratings).select("user_id", "movie_id", "rating", split.alias("split"))


def split_frames(ratings: DataFrame, cuts: tuple[float, float] = (0.6, 0.8),
                 salt: str = SPLIT_SALT) -> dict[str, DataFrame]:
    labelled = split_ratings(ratings, cuts, salt)
    return {name: labelled.where(F.col("split") == name).drop("split")
            for name in ("train", "validation", "test")}


def drop_cold_start(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Rows whose user and movie both occur somewhere in ``train``."""
    users = train.select("user_id").distinct()
    items = train.select("movie_id").distinct()
    kept = pairs.join(users, "user_id", "left_semi").join(items, "movie_id", "left_semi")
    return kept.select(*pairs.columns)


def cold_start_report(test: DataFrame, train: DataFrame) -> DataFrame:
    """test_rows, kept_rows and the rows lost to a new user, movie or both."""
    users = train.select("user_id", F.lit(True).alias("seen_user")).distinct()
    items = train.select("movie_id", F.lit(True).alias("seen_movie")).distinct()
    t = test.join(users, "user_id", "left").join(items, "movie_id", "left")
    new_user = F.col("seen_user").isNull()
    new_movie = F.col("seen_movie").isNull()
    return t.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(~new_user & ~new_movie, 1)).alias("kept_rows"),
        F.count(F.when(new_user, 1)).alias("new_user_rows"),
        F.count(F.when(new_movie, 1)).alias("new_movie_rows"),
        F.count(F.when(new_user & new_movie, 1)).alias("new_both_rows"))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids referenced by ratings but absent from the catalog."""
    return (ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("user_id").alias("users"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")))


def dense_index(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Number the distinct ids 0, 1, 2, ... in ascending order, without gaps.

    A global row_number would pull every id into one task. Instead ids are
    range-partitioned and sorted, each partition numbers its rows locally
    (``monotonically_increasing_id`` keeps the in-partition position in its
    low bits), and per-partition offsets come from a table with one row per
    partition.
    """
    spark = ids.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (ids.select(F.col(id_col).alias("id")).distinct()
              .repartitionByRange(n_parts, "id").sortWithinPartitions("id")
              .select("id", F.spark_partition_id().alias("pid"),
                      F.monotonically_increasing_id().alias("mid")))
    ranged = ranged.checkpoint()  # fixes partition contents for both passes below
    offsets = (ranged.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
               .select("pid", (F.sum("n").over(Window.orderBy("pid")) - F.col("n")).alias("offset")))
    local = F.col("mid") - F.shiftleft(F.col("pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "pid")  # one row per partition
            .select(F.col("id").alias(id_col), (F.col("offset") + local).cast("int").alias("dense_id")))


def dense_id_index(ratings: DataFrame) -> DataFrame:
    """(side, id, dense_id) for the user and movie ids of ``ratings``."""
    users = dense_index(ratings.select(F.col("user_id").alias("id")))
    movies = dense_index(ratings.select(F.col("movie_id").alias("id")))
    return (users.select(F.lit("user").alias("side"), "id", "dense_id")
            .unionByName(movies.select(F.lit("movie").alias("side"), "id", "dense_id")))
