"""Top-k selection per group, with ties broken by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(scored: DataFrame, group_col: str, k: int | Column,
                    order: list[Column], position_col: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    With a literal ``k`` Spark plans a partial per-group limit before the
    shuffle (WindowGroupLimit), so each map task ships at most ``k`` rows per
    group even for a hot group. ``k`` may also be a column (a per-row limit).
    """
    numbered = scored.withColumn(position_col, F.row_number().over(
        Window.partitionBy(group_col).orderBy(*order)).cast("int"))
    limit = F.lit(k) if isinstance(k, int) else k
    return numbered.where(F.col(position_col) <= limit)


def smallest_ids(ids: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` smallest ids with their rank (1-based): a bounded, sorted list.

    Used to fill result lists with zero-score candidates without pairing every
    request with every item: a request needing f zero-score items can always
    find them among the first f + excluded smallest ids.
    """
    head = ids.select(id_col).distinct().orderBy(id_col).limit(n)
    return head.withColumn("id_rank", F.row_number().over(Window.orderBy(id_col)))


def list_quality(top: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Precision, recall and NDCG at ``k`` of each user's list, a row for each user in ``relevant``.

    ``top``: user_id, movie_id and position, at most ``k`` rows per user; ``relevant``: distinct pairs of
    user_id and movie_id. A user without a list scores 0.
    """
    counts = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"))
    hits = (top.select("user_id", "movie_id", "position").join(relevant, ["user_id", "movie_id"]).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(F.lit(1.0) / F.log2(F.col("position") + 1)).alias("dcg")))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("relevant"))), F.lit(0.0),
                       lambda total, place: total + F.lit(1.0) / F.log2(place + 1))
    found = F.coalesce("hits", F.lit(0))
    return counts.join(hits, "user_id", "left").select(
        "user_id", (found / F.lit(float(k))).alias("precision"), (found / F.col("relevant")).alias("recall"),
        (F.coalesce("dcg", F.lit(0.0)) / best).alias("ndcg"))
