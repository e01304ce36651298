"""Rating analytics over the clean ratings table.

All of these are grouped aggregations with map-side partial aggregation, so
a hot movie or a heavy user is pre-combined in every task before the
shuffle. Genre lists are small per movie and join by movie id; Spark picks a
broadcast join when the genre table's measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_k_per_group


def movie_rating_stats(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.avg("rating").alias("mean_rating"),
                 F.stddev_samp("rating").alias("stddev_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def user_genre_affinity(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (user, genre): ratings, mean rating and share of the user's ratings.

    One pass over the clean ratings: each rating is joined to its movie's
    genre list (a few entries per movie) and exploded, its first entry (or a
    null genre for a movie without genres) marking it for the user's total.
    The total is then summed over the user's aggregated genre rows — a handful
    per user — so even a heavy user's ratings are never gathered in one task.
    """
    lists = genres.groupBy("movie_id").agg(F.collect_list("genre").alias("gs"))
    exploded = (clean.select("user_id", "movie_id", "rating")
                .join(lists, "movie_id", "left")
                .select("user_id", "rating", F.posexplode_outer("gs").alias("pos", "genre")))
    per_genre = (exploded.groupBy("user_id", "genre")
                 .agg(F.count(F.col("genre")).alias("ratings"),
                      F.avg(F.when(F.col("genre").isNotNull(), F.col("rating"))).alias("mean_rating"),
                      F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("firsts")))
    total = F.sum("firsts").over(Window.partitionBy("user_id"))
    return (per_genre.withColumn("total", total)
            .where(F.col("genre").isNotNull())
            .select("user_id", "genre", "ratings", "mean_rating",
                    (F.col("ratings") / F.col("total")).alias("share")))


def user_top_genres(clean: DataFrame, genres: DataFrame, top: int = 3) -> DataFrame:
    """Each user's favourite genres: most ratings, then the higher mean, then the name."""
    ranked = top_k_per_group(user_genre_affinity(clean, genres), "user_id", top,
                             [F.desc("ratings"), F.desc("mean_rating"), F.asc("genre")])
    return ranked.select("user_id", "position", "genre", "ratings", "mean_rating")


def weighted_top_movies(clean: DataFrame, movies: DataFrame, m: float = 50.0,
                        top: int = 100) -> DataFrame:
    """Movies ranked by (v·R + m·C) / (v + m): shrinks sparse means toward C."""
    overall = clean.agg(F.avg("rating")).scalar()
    per_movie = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                              F.avg("rating").alias("mean_rating"))
    score = F.round((F.col("ratings") * F.col("mean_rating") + F.lit(m) * overall)
                    / (F.col("ratings") + F.lit(m)), 6)
    ranked = (per_movie.select("movie_id", "ratings", "mean_rating", score.alias("score"))
              .orderBy(F.desc("score"), F.asc("movie_id")).limit(top))
    return (ranked.withColumn("position", F.row_number().over(
                Window.orderBy(F.desc("score"), F.asc("movie_id"))).cast("int"))  # top rows only
            .join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("position", "movie_id", "title", "ratings", "mean_rating", "score"))


def genre_stats(clean: DataFrame, genres: DataFrame) -> DataFrame:
    catalog = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    rated = (clean.join(genres, "movie_id")
             .groupBy("genre")
             .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                  F.countDistinct("user_id").alias("raters")))
    return (catalog.join(rated, "genre", "left")
            .select("genre", "movies", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                    "mean_rating", F.coalesce("raters", F.lit(0)).alias("raters")))


def top_movies_per_genre(clean: DataFrame, genres: DataFrame, top: int = 10) -> DataFrame:
    per_movie = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                              F.avg("rating").alias("mean_rating"))
    ranked = top_k_per_group(per_movie.join(genres, "movie_id"), "genre", top,
                             [F.desc("ratings"), F.desc("mean_rating"), F.asc("movie_id")])
    return ranked.select("genre", "position", "movie_id", "ratings", "mean_rating")


def user_activity(valid: DataFrame) -> DataFrame:
    """Per user: clean ratings, mean, first/last rating time, movies re-rated.

    Computed from the valid rows in one pass: per (user, movie) the current
    row (max over latest rated_at, loaded_at, rating) and the number of
    distinct (rating, rated_at) versions; then per user. A movie counts as
    re-rated when its valid rows differ in rating or rated_at.
    """
    per_pair = (valid.groupBy("user_id", "movie_id")
                .agg(F.max(F.struct("rated_at", "loaded_at", "rating")).alias("best"),
                     F.countDistinct("rating", "rated_at").alias("versions")))
    return (per_pair.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.avg("best.rating").alias("mean_rating"),
                 F.min("best.rated_at").alias("first_rated_at"),
                 F.max("best.rated_at").alias("last_rated_at"),
                 F.count(F.when(F.col("versions") > 1, 1)).alias("movies_rerated")))


def ratings_sparsity(raw: DataFrame, clean: DataFrame, movies: DataFrame) -> DataFrame:
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    catalog = movies.agg(F.count(F.lit(1))).scalar()
    unrated = movies.join(clean.select("movie_id").distinct(), "movie_id", "left_anti") \
        .agg(F.count(F.lit(1))).scalar()
    c = clean.agg(F.count(F.lit(1)).alias("clean_rows"),
                  F.countDistinct("user_id").alias("users"),
                  F.countDistinct("movie_id").alias("rated_movies"))
    density = F.when((F.col("users") > 0) & (F.col("rated_movies") > 0),
                     F.col("clean_rows") / (F.col("users") * F.col("rated_movies")))
    return c.select(raw_rows.alias("raw_rows"), "clean_rows", "users", "rated_movies",
                    density.alias("density"), catalog.alias("catalog_movies"),
                    unrated.alias("unrated_movies"))


def rating_histogram(clean: DataFrame) -> DataFrame:
    return clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows"))


def monthly_rating_volume(clean: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("rated_at"), "month")
    return (clean.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"),
                 F.countDistinct("movie_id").alias("movies"), F.avg("rating").alias("mean_rating")))


def rating_sessions(valid: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's rating events split by gaps over ``gap_minutes``.

    A heavy user's events are not sorted in one task: sessions are first cut
    within each (user, UTC day) group, then joined across day boundaries using
    one summary row per (user, day) — a bounded number per user — and finally
    aggregated by (user, session number).
    """
    gap = gap_minutes * 60
    events = (valid.select("user_id", "movie_id", "rating", "rated_at").distinct()
              .withColumn("day", F.to_date("rated_at"))
              .withColumn("ts", F.unix_micros("rated_at")))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    flagged = events.withColumn(
        "starts", F.when(F.lag("ts").over(in_day).isNull()
                         | (F.col("ts") - F.lag("ts").over(in_day) > gap * 1_000_000), 1).otherwise(0))
    local = flagged.withColumn("local_idx", F.sum("starts").over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = (local.groupBy("user_id", "day")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max("local_idx").alias("n_local")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (days.withColumn("cont", F.when(
                F.col("first_ts") - F.lag("last_ts").over(by_day) <= gap * 1_000_000, 1).otherwise(0))
            .withColumn("starts_before", F.coalesce(F.sum(F.col("n_local") - F.col("cont")).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    sessions = (local.join(days.select("user_id", "day", "cont", "starts_before"), ["user_id", "day"])
                .withColumn("session", F.col("starts_before") + F.col("local_idx") - F.col("cont")))
    return (sessions.groupBy("user_id", "session")
            .agg(F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("movie_id").alias("movies"))
            .select("user_id", "session_start", "session_end", "events", "movies"))


def arrival_delay_report(ratings: DataFrame) -> DataFrame:
    """Per arrival month: rows, late rows, negative delays, max and p99 delay.

    p99 is exact: rows are counted per (month, delay) first, so the ordered
    pass runs over distinct delays (bounded by the delay range), not rows.
    """
    rows = (ratings.where(F.col("rated_at").isNotNull())
            .select(F.trunc(F.to_date("loaded_at"), "month").alias("month"),
                    F.floor((F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / 1_000_000)
                    .cast("long").alias("delay")))
    summary = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > 86_400, 1)).alias("late_rows"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_rows"),
        F.max("delay").alias("max_delay_s"))
    per_delay = rows.groupBy("month", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month").orderBy("delay")
    cum = per_delay.withColumn("cum", F.sum("n").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    p99 = (cum.join(summary.select("month", "rows"), "month")
           .where(F.col("cum") * 100 >= F.col("rows") * 99)
           .groupBy("month").agg(F.min("delay").alias("p99_delay_s")))
    return summary.join(p99, "month").select("month", "rows", "late_rows", "negative_rows",
                                             "max_delay_s", "p99_delay_s")


def approx_distinct_raters_per_genre(clean: DataFrame, genres: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per genre (1% standard error)."""
    return (clean.join(genres, "movie_id").groupBy("genre")
            .agg(F.approx_count_distinct("user_id", rsd).alias("raters_estimate")))


def approx_rating_quantiles(clean: DataFrame) -> DataFrame:
    """Median and 90th percentile per movie: the lowest ratings that half and nine tenths of its ratings don't exceed.

    Ratings are first counted per movie and value. The counts merge like quantile sketches, but take a few
    bytes where a sketch takes kilobytes, and leave no rank error.
    """
    counts = clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows"))
    of_movie = Window.partitionBy("movie_id").orderBy("rating")  # a row for each value that the movie was given
    ranked = counts.select(
        "movie_id", "rating",
        F.sum("rows").over(of_movie.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("rank"),
        F.sum("rows").over(of_movie.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("ratings"))
    return (ranked.groupBy("movie_id", "ratings")
            .agg(F.min(F.when(F.col("rank") * 2 >= F.col("ratings"), F.col("rating"))).alias("median"),
                 F.min(F.when(F.col("rank") * 10 >= F.col("ratings") * 9, F.col("rating"))).alias("p90"))
            .select("movie_id", "ratings", "median", "p90"))
