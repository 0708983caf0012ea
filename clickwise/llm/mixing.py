"""Mixing sources by temperature, under a token budget.

Each source gets a weight in proportion to its share of the tokens raised to an exponent: 1
keeps the shares, 0 makes all sources equal. The exponent is found by bisection, so that no
source is repeated too often or the mix reaches a wanted entropy. The weights become token
budgets, and a source spends its own by passing over its blocks of documents in a new random
order each time: whole passes first, then as many blocks and documents of one more pass as
the rest pays for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.session import cut_lineage

BLOCK_TOKENS = 1_000_000
_POINTS = 32


def _figures(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float, float, float]]:
    """Per exponent: sum of the powers of the shares, entropy of the mix, and the greatest and
    the smallest ratio of a source's weight to its share."""
    powers = [F.pow("share", F.lit(a)) for a in exponents]
    row = totals.agg(F.max("share"), F.min("share"), *[F.sum(p) for p in powers],
                     *[F.sum(p * F.log("share") * a) for p, a in zip(powers, exponents)]).first()
    return [(total, math.log(total) - logs / total, row[1] ** (a - 1) / total, row[0] ** (a - 1) / total)
            for a, total, logs in zip(exponents, row[2:], row[2 + len(exponents):])]


def find_exponent(totals: DataFrame, passes: float | None, max_repeats: float | None, entropy: float | None) -> float:
    """The smallest exponent in 0..1 that keeps both limits, to nine decimals.

    ``totals`` has a ``share`` per source. ``passes`` is the size of the mix in corpora; without it
    the mix is just large enough to use every document. Entropy and repeats both fall as the exponent rises;
    each round looks at 32 exponents in one aggregation, so the sources stay distributed."""
    def kept(figures: tuple[float, float, float, float]) -> bool:
        repeats = figures[2] * (passes or 1 / figures[3])
        return ((max_repeats is None or repeats <= max_repeats * (1 + 1e-12))
                and (entropy is None or figures[1] <= entropy))

    low, high = 0.0, 1.0
    if kept(_figures(totals, [0.0])[0]):
        return 0.0
    while high - low > 1e-9:
        grid = [low + (high - low) * i / _POINTS for i in range(1, _POINTS + 1)]
        good = [kept(f) for f in _figures(totals, grid)]
        first = good.index(True) if True in good else _POINTS - 1
        low, high = grid[first] - (high - low) / _POINTS, grid[first]
    return high


def _plan(sizes: DataFrame, budget: int | None, max_repeats: float | None, entropy: float | None,
          seed: int) -> DataFrame:
    """Per source: ``full`` passes over its ``blocks``, and the ``last`` document in the order of
    the pass after them that the rest of its budget still pays for (null: none)."""
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("tokens").alias("total")))
    whole = totals.agg(F.sum("total")).first()[0] or 0
    shares = totals.where("total > 0").select((F.col("total") / float(whole or 1)).alias("share"))
    passes = None if budget is None else budget / max(whole, 1)
    exponent = find_exponent(shares, passes, max_repeats, entropy) if whole else 1.0
    power, _, _, least = _figures(shares, [exponent])[0] if whole else (1.0, 0.0, 1.0, 1.0)

    share = F.col("total") / F.lit(float(max(whole, 1)))
    uses = F.pow(share, F.lit(exponent - 1)) / F.lit(power) * F.lit(passes or 1 / least)
    full = F.when(F.col("total") > 0, F.floor(uses + 1e-9)).otherwise(1).cast("int")
    plan = totals.select(
        F.col("source").alias("_source"), F.greatest(F.lit(1), F.ceil(F.col("total") / BLOCK_TOKENS)).alias("blocks"),
        full.alias("full"), F.when(F.col("total") > 0, F.round((uses - full) * F.col("total")).cast("bigint"))
        .otherwise(0).alias("rest"))

    # The last pass takes blocks in their order while the rest lasts; only documents of the block
    # in which it runs out are ordered one by one.
    placed = _placed(sizes, plan, seed)
    blocks = placed.groupBy("source", "full", "turn", "rest").agg(F.sum("tokens").alias("size"))
    before = Window.partitionBy("source").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    reached = (blocks.withColumn("left", F.col("rest") - F.coalesce(F.sum("size").over(before), F.lit(0)))
               .where("left > 0").groupBy("source").agg(F.max(F.struct("turn", "left")).alias("end"))
               .select(F.col("source").alias("_reached"), "end.*").withColumnRenamed("turn", "_turn"))
    within = Window.partitionBy("source").orderBy("inner").rowsBetween(Window.unboundedPreceding, -1)
    last = (placed.join(cut_lineage(reached), F.col("source").eqNullSafe(F.col("_reached"))
                        & (F.col("turn") == F.col("_turn")))
            .withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).where("before < left")
            .groupBy("source").agg(F.max(F.struct("turn", "inner")).alias("last"))
            .withColumnRenamed("source", "_last"))
    return cut_lineage(plan.join(last, F.col("_source").eqNullSafe(F.col("_last")), "left").drop("_last"))


def _placed(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Rows with the plan of their source, their block, and the places of the block (``turn``) and of
    the row within it (``inner``) in the source's last pass."""
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks")))
            .withColumn("turn", F.struct(F.xxhash64(F.lit(seed), "full", "source", "block").alias("hash"), "block"))
            .withColumn("inner", F.struct(F.xxhash64(F.lit(seed), "full", "id").alias("hash"), "id")))


def mix_documents(docs: DataFrame, tokens: Column, id: Column, source: Column, budget: int | None = None,
                  max_repeats: float | None = 4.0, entropy: float | None = None, seed: int = 7) -> DataFrame:
    """(doc, id, source, epoch, position): each use of a document in the mix, the whole row in ``doc``,
    and a random rank that brings blocks of all sources in turn.

    ``tokens`` gives a document's size and ``budget`` that of the mix; by default it is just large
    enough to use every document. Without a limit all sources weigh the same. A null source is a
    source. One without tokens is used once. A source is overspent by less than one document, and
    never underspent. Rows of a source that share an id are used alike. An empty table gives no rows.

    Only ids, sources and sizes are sorted and joined to work out the plan of each source. Whole rows
    then meet nothing but that plan, so they aren't shuffled.
    """
    id, source = id.cast("bigint").alias("id"), source.cast("string").alias("source")
    sizes = cut_lineage(docs.select(id, source, F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")))
    plan = _plan(sizes, budget, max_repeats, entropy, seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), id, source)
    again = F.coalesce(F.struct("turn", "inner") <= F.col("last"), F.lit(False)).cast("int")
    used = (_placed(rows, plan, seed).withColumn("uses", F.col("full") + again).where("uses > 0")
            .select("doc", "id", "source", "block", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch")))
    # Blocks come in random order; documents of a block stay together, shuffled.
    rank = F.shiftleft(F.xxhash64(F.lit(seed), "epoch", "source", "block"), 24).bitwiseOR(
        F.xxhash64(F.lit(seed), "epoch", "id").bitwiseAND(F.lit((1 << 24) - 1)))
    return used.select("doc", "id", "source", "epoch", rank.alias("position"))


def mix_sources(docs: DataFrame, tokens: Column, id_col: str = "doc_id", source_col: str = "source",
                **limits) -> DataFrame:
    """(id, source, epoch, position) of ``mix_documents``, without the rows themselves."""
    return mix_documents(docs, tokens, F.col(id_col), F.col(source_col), **limits).drop("doc")


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as runs of characters other than white space."""
    return F.regexp_count(text, F.lit(r"\S+"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mix of all documents in which no source is passed over more than four times."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs, word_count(F.col("text"))).withColumnRenamed("id", "doc_id")
