"""Mixing sources to target weights by temperature, with DataFrame operations only.

A source with a share p of all tokens gets a weight proportional to p ** exponent. An
exponent of 1 keeps the mixture as it is; smaller ones lift small sources. Bisection
finds the exponent that meets a target: an entropy of the weights, or a limit on how
often the most repeated source is seen. Each step evaluates a row of exponents in one
aggregate over the table of sources, so sources are never collected.

The weights become documents by block permutations. A pass over a source is a
permutation of its documents (the order of a hash), cut into blocks of about
``BLOCK_DOCS``. A source's token budget pays for a number of whole passes and a part
of a last one: whole blocks first, then documents of one block in order. Only that
block's documents are ever sorted, so a source with most of the rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored

BLOCK_DOCS = 1000
STEPS = 32  # exponents tried at once
ROUNDS = 5  # each narrows the exponent by the number of steps
MAX_REPEATS = 4.0


def word_count(text: Column) -> Column:
    """Words between white space, a measure of tokens that needs no tokenizer."""
    return F.when(text.isNull(), 0).otherwise(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def _entropy(share: Column, exponent: float) -> Column:
    raw = F.pow(share, F.lit(exponent))
    total = F.sum(raw)
    return F.log(total) - F.sum(raw * F.log(share)) * exponent / total


def _repeats(tokens: Column, exponent: float) -> Column:
    """Passes over the smallest source while the largest is seen once."""
    return F.pow(F.max(tokens).cast("double") / F.min(tokens), F.lit(1 - exponent))


def find_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent from 0 to 1 that gives weights of the target entropy (in nats), or the
    smallest with at most ``max_repeats`` passes over any source.

    ``sources``: tokens, above 0. Both measures fall as the exponent rises; a target out of
    reach gives 0 or 1. With no sources the exponent is 1.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(total)))
    target = entropy if entropy is not None else max_repeats
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        measured = shares.agg(*[
            (_entropy(F.col("share"), x) if entropy is not None else _repeats(F.col("tokens"), x)).alias(f"m{i}")
            for i, x in enumerate(tried)]).first()
        below = next((i for i, m in enumerate(measured) if m <= target + 1e-12), STEPS)
        low, high = tried[max(below - 1, 0)], tried[below]
    return high


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                tokens: Column | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Documents repeated, or left out, so that each source has its target weight.

    ``docs``: doc_id, source and text, with any further columns. A null source is a source
    of its own. ``tokens`` measures a document, by default its words; one without
    tokens is seen as often as every document of its source is seen in whole passes.
    ``budget`` is the number of tokens to draw; by default it is what lets the largest
    source be seen exactly once, so that no document is left out. A draw goes over its
    budget by less than one document for each source.

    Returns a row for each time a document is seen: the columns of ``docs`` and
    ``_mix``, a struct of pass (from 0), block and order (a place in the pass), tokens,
    and the source's weight. Reading by pass, block and order gives the permutations.
    Rows equal in doc_id have the same place and are seen together.
    """
    size = tokens if tokens is not None else word_count(F.col("text"))
    own = docs.columns
    sized = docs.withColumn("_tokens", size.cast("bigint"))
    sources = stored(sized.groupBy(F.col("source").alias("_source")).agg(
        F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "sources")
    filled = sources.where("tokens > 0")
    exponent = find_exponent(filled, entropy, max_repeats)
    raw = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    totals = filled.agg(F.sum(raw), F.max("tokens")).first()
    total, largest = totals[0] or 1.0, totals[1] or 1
    drawn = float(budget) if budget is not None else total * largest ** (1 - exponent)
    # passes beyond a whole number by a rounding error are none
    plan = sources.select(
        "_source", (F.when(F.col("tokens") > 0, raw).otherwise(0.0) / total).alias("_weight"),
        F.ceil(F.col("docs") / BLOCK_DOCS).alias("_blocks"), "tokens").withColumn(
        "_quota", F.when(F.col("tokens") > 0, F.round(F.col("_weight") * drawn, 3)).otherwise(0.0)).withColumn(
        "_whole", F.when(F.col("tokens") > 0, F.floor((F.col("_quota") + 0.01) / F.col("tokens"))).otherwise(1)
        .cast("int")).withColumn("_rest", F.greatest(F.col("_quota") - F.col("_whole") * F.col("tokens"), F.lit(0.0)))

    def place(pass_: Column) -> Column:
        return F.xxhash64(F.col("doc_id"), F.lit(seed), pass_)

    def block(pass_: Column) -> Column:
        return F.pmod(F.shiftright(place(pass_), 20), F.col("_blocks")).cast("int")

    last = block(F.col("_whole"))
    # how far the rest of the budget reaches into the last pass: the block that it ends in, and the document there
    short = (sized.select("doc_id", "source", "_tokens").join(plan.drop("tokens"), F.col("source").eqNullSafe(F.col("_source")))
             .where("_rest > 0").select("_source", "_rest", "_tokens", "doc_id", last.alias("_block"),
                                        place(F.col("_whole")).alias("_place")))
    sums = short.groupBy("_source", "_block").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("_rest"))
    upto = F.sum("n").over(Window.partitionBy("_source").orderBy("_block"))
    cuts = stored(sums.withColumn("before", upto - F.col("n")).where(F.col("before") + F.col("n") > F.col("_rest"))
                  .groupBy("_source").agg(F.min(F.struct("_block", "before")).alias("_cut"))
                  .select(F.col("_source").alias("_cut_source"), "_cut.*"), "cuts")
    in_order = Window.partitionBy("_source").orderBy("_place", "doc_id")
    ends = stored(short.join(cuts.withColumnRenamed("_block", "_cut_block"),
                             F.col("_source").eqNullSafe(F.col("_cut_source")) & (F.col("_block") == F.col("_cut_block")))
                  .withColumn("_before", F.col("before") + F.sum("_tokens").over(in_order) - F.col("_tokens"))
                  .where(F.col("_before") < F.col("_rest"))
                  .groupBy("_source").agg(F.max(F.struct("_place", "doc_id")).alias("_end"))
                  .withColumnRenamed("_source", "_end_source"), "ends")
    plan = stored(plan.drop("tokens").join(cuts.drop("before"), F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
                  .join(ends, F.col("_source").eqNullSafe(F.col("_end_source")), "left")
                  .select("_source", "_weight", "_blocks", "_whole", "_rest", "_block", "_end"), "mixing_plan")

    reached = (F.col("_rest") > 0) & (F.col("_block").isNull() | (last < F.col("_block")) | (last == F.col("_block")) & F.coalesce(
        F.struct(place(F.col("_whole")).alias("_place"), F.col("doc_id")) <= F.col("_end"), F.lit(False)))
    pass_ = F.col("_pass")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_passes", F.col("_whole") + reached.cast("int")).where("_passes > 0")
            .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
            .select(*own, F.struct(pass_.cast("int").alias("pass"), block(pass_).alias("block"), place(pass_).alias("order"),
                                   F.col("_tokens").alias("tokens"), F.col("_weight").alias("weight")).alias("_mix")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and where each document is seen when no source is repeated over four times."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix_sources(docs, max_repeats=MAX_REPEATS, tokens=F.col("n_words")).select("doc_id", "source", "_mix.*")
