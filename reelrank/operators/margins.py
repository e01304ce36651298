"""How far a measured error may lie from the true one: a bootstrap over users.

Each replicate draws the users again, a user as often as a Poisson number says that comes
from a hash, so results repeat on any cluster. A user's ratings are drawn together, as
their errors are alike. Users first add up in ``GROUPS`` groups in one aggregation; only
those sums are drawn, so the number of replicates costs nothing on the ratings themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 4096
REPLICATES = 400


def _poisson(uniform: Column) -> Column:
    """A Poisson number of mean 1 from a uniform one."""
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum(((uniform >= bound).cast("int") for bound in below[1:]), (uniform >= below[0]).cast("int"))


def rmse_with_margin(predictions: DataFrame, by: str, user_col: str = "user_id", level: float = 0.95,
                     replicates: int = REPLICATES) -> DataFrame:
    """scored_pairs and rmse per value of ``by``, and the interval rmse_low to rmse_high.

    ``predictions``: rating, prediction, ``by`` and ``user_col``. The interval holds the true
    error in about ``level`` of all cases if there are some hundred users; a single user
    gives one of no width. Rows without a rating or prediction are left out, and a value of
    ``by`` with no other rows is missing from the result. Rows without a user count as one user's.
    """
    error = F.pow(F.col("prediction").cast("double") - F.col("rating"), 2)
    sums = (predictions.where(error.isNotNull() & ~F.isnan(error))
            .groupBy(F.col(by), F.pmod(F.xxhash64(user_col), F.lit(GROUPS)).alias("part"))
            .agg(F.sum(error).alias("sse"), F.count(F.lit(1)).alias("n")))
    # replicate 0 is the data itself
    drawn = sums.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    uniform = F.shiftrightunsigned(F.xxhash64("part", "replicate"), 11) * F.lit(2.0 ** -53)
    times = F.when(F.col("replicate") == 0, 1).otherwise(_poisson(uniform))
    errors = (drawn.withColumn("times", times).groupBy(by, "replicate")
              .agg(F.sum(F.col("n") * F.col("times")).alias("n"), F.sum(F.col("sse") * F.col("times")).alias("sse"))
              .where("n > 0").withColumn("rmse", F.sqrt(F.col("sse") / F.col("n"))))
    measured = F.col("replicate") == 0
    again = F.when(~measured, F.col("rmse"))
    return errors.groupBy(by).agg(
        F.max(F.when(measured, F.col("n"))).alias("scored_pairs"), F.max(F.when(measured, F.col("rmse"))).alias("rmse"),
        F.percentile(again, F.lit((1 - level) / 2)).alias("rmse_low"),
        F.percentile(again, F.lit((1 + level) / 2)).alias("rmse_high"))
