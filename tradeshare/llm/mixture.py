"""Mixing of sources by temperature, as budgeted permutations of their documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.llm.text import RANK_BLOCK_ROWS, free_names, word_count
from tradeshare.session import materialize

STEPS = 20
SEED = 17


def _place() -> Column:
    """A document's place in the permutation of its source; equal rows share it."""
    return F.xxhash64(F.lit(SEED), "doc_id", "text")


def _outcome(sources: DataFrame, power: float) -> tuple[float, float]:
    """Entropy in nats of the weights, and how often the most repeated source is read, for shares to this power."""
    weight = F.exp(power * F.log("share"))
    repeats = weight / F.col("share")
    total, spread, high, low = sources.agg(F.sum(weight), F.sum(weight * F.log(weight)), F.max(repeats), F.min(repeats)).first()
    return math.log(total) - spread / total, high / low


def temperature(sources: DataFrame, repetition_limit: float | None = None, entropy: float | None = None) -> float:
    """The power from 0 to 1, found by bisection, to which token ``share`` is raised.

    With an entropy (nats) it is the largest power whose weights reach it, or 0
    if none does. Otherwise it is the smallest one, so the flattest mixture,
    that reads no source more than ``repetition_limit`` times.
    """

    def flat_enough(power: float) -> bool:
        reached, repeats = _outcome(sources, power)
        return repeats > repetition_limit if entropy is None else reached >= entropy

    low, high = 0.0, 1.0
    if not flat_enough(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high if entropy is None else low


def _plan(docs: DataFrame, repetition_limit: float | None, entropy: float | None) -> DataFrame | None:
    """Per source ``_source``: ``full`` readings, and the place ``stop`` before which documents are read once more."""
    rows = materialize(docs.select(F.col("source").alias("_source"), word_count(F.col("text")).alias("tokens"), _place().alias("place")), "mixture-rows")
    count, everything = rows.agg(F.count("*"), F.sum("tokens")).first()
    if not everything:
        return None
    totals = rows.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    sources = materialize(totals.withColumn("share", F.col("tokens") / everything), "mixture-sources")
    repeats = F.exp((temperature(sources, repetition_limit, entropy) - 1) * F.log("share"))
    times = F.round(repeats / sources.agg(F.min(repeats)).first()[0], 4)  # as exact as the bisection
    budgets = sources.select(F.col("_source").alias("_of"), F.floor(times).alias("full"), ((times - F.floor(times)) * F.col("tokens")).alias("budget"))

    # A permutation is cut into blocks; the one where the budget ends is cut row by row.
    block = F.shiftright("place", 64 - max(1, math.ceil(math.log2(1 + count / RANK_BLOCK_ROWS))))
    so_far = F.sum("tokens").over(Window.partitionBy("_source").orderBy("block"))
    blocks = rows.groupBy("_source", block.alias("block")).agg(F.sum("tokens").alias("tokens")).withColumn("before", so_far - F.col("tokens"))
    ends = blocks.join(budgets, F.col("_source").eqNullSafe(F.col("_of"))).where(F.col("before") + F.col("tokens") > F.col("budget"))
    ends = materialize(ends.groupBy("_of", "full").agg(F.min(F.struct("block", (F.col("budget") - F.col("before")).alias("left"))).alias("end")), "mixture-ends")
    inside = rows.join(ends, F.col("_source").eqNullSafe(F.col("_of")) & (block == F.col("end.block")))
    read = F.sum("tokens").over(Window.partitionBy("_source").orderBy("place"))  # rows of one place count together
    stops = inside.withColumn("read", read).where(F.col("read") > F.col("end.left"))
    return materialize(stops.groupBy("_source", "full").agg(F.min("place").alias("stop")), "mixture-plan")


def read_mixture(docs: DataFrame, repetition_limit: float | None = 2.0, entropy: float | None = None, reading: str = "reading", place: str = "place") -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mixture reads it.

    Token shares of the sources are raised to the power that ``temperature``
    finds and normalised. The budget is the smallest that reads every source
    once in full, so no document is lost; sources whose weight exceeds their
    share are read again. The last reading of a source takes its documents in
    the order of its permutation while their tokens fit. Words count as tokens.

    Adds the columns named by ``reading``, from 1, and ``place``, the position
    in the permutation; columns of ``docs`` with these names are replaced. Rows
    with a null source are a source of their own, sources without words are
    read once, and rows equal in id and text are read equally often.
    """
    plan = _plan(docs, repetition_limit, entropy)
    kept = [c for c in docs.columns if c.lower() not in (place.lower(), reading.lower())]
    placed = docs.select(*[F.col(f"`{c}`") for c in kept], _place().alias(place))
    readings = F.lit(1)
    if plan is not None:
        of, full, stop = free_names(placed, "plan_source", "plan_full", "plan_stop")
        plan = plan.select(F.col("_source").alias(of), F.col("full").alias(full), F.col("stop").alias(stop))
        placed = placed.join(plan, F.col("source").eqNullSafe(F.col(of)), "left")
        readings = F.coalesce(F.col(full) + F.when(F.col(place) < F.col(stop), 1).otherwise(0), F.lit(1)).cast("int")
    return placed.select(*[F.col(f"`{c}`") for c in kept], F.explode(F.sequence(F.lit(1), readings)).alias(reading), place)
