"""Shared text and ranking helpers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return. ``bytes.split()`` splits at the same six.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
RANK_BLOCK_ROWS = 10_000


def utf8(values: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column's values; null counts as empty."""
    return [v or b"" for v in values.cast(pa.binary()).to_pylist()]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each changed as far as needed to differ from those of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def gapless_rank(df: DataFrame, keys: list[str], spread: Column, rows: int, name: str) -> DataFrame:
    """Add ``name``, a rank from 0 without gaps within ``keys``, in the pseudo-random order of ``spread``.

    A key may hold any share of the rows: they are dealt into hashed blocks of
    about ``RANK_BLOCK_ROWS``, ranked within their block, and shifted by the
    number of rows in the blocks before. ``df`` is read twice, so it should be
    a written table.
    """
    blocks = max(1, rows // RANK_BLOCK_ROWS)
    dealt = df.withColumn("_order", spread).withColumn("_block", F.pmod(F.col("_order"), F.lit(blocks)))
    at = [*keys, "_block"]
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy(*at).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*at).orderBy("_order")) - 1)
    shift = shift.select(*[F.col(k).alias(f"_s_{k}") for k in at], "_before")
    same = F.lit(True)
    for k in at:
        same = same & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    return ranked.join(shift, same).withColumn(name, (F.col("_rank") + F.col("_before")).cast("long")).select(*df.columns, name)


def columns_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of each batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            yield tuple(batch.column(batch.schema.get_field_index(n)) for n in names)
