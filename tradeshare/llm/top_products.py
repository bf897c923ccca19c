"""Exact top-k search by inner product over integer vectors.

Vectors are stored in ranges of similar ones, and ranges in small blocks. For
every query, the blocks of a range are ordered by a bound on their scores, the
sum over the terms of the query's weight times the block's extreme value.
Blocks are scored in that order until the next bound falls below the k-th score.
The k-th score in the range that holds the query itself, among similar vectors,
is known to all other ranges, so most of their blocks are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.llm.text import columns_of
from tradeshare.session import materialize

RANGE = 8192  # vectors that travel as one row
BLOCK = 128  # vectors that share a bound
SCALE = 1024
CODE_TERMS = 16
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min  # the score of a missing row
PACKED = "ids array<long>, floors array<long>, terms array<long>, width long"


def integer_terms(vector: Column) -> Column:
    """Each component x as floor(1024 x), x taken as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones lack their last terms, which count as zero."""
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    if len(set(sizes.tolist())) == 1:
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max()), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _ranges(size: int):
    """Up to ``size`` rows as one: the vectors as a matrix, each other column as a list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, terms, floors in columns_of(batches, "vec_id", "terms", "floor"):
            for k in range(0, len(ids), size):
                part = _matrix(terms[k : k + size])
                lists = [pa.array([column[k : k + size].to_pylist()], pa.list_(pa.int64())) for column in (ids, floors)]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([part.ravel()]), pa.array([part.shape[1]])], ["ids", "floors", "terms", "width"])

    return run


def search_range(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of each query's ``k`` best rows; -1 with the least integer where there are fewer.

    Rows that score below a query's floor may be left out.
    """
    width = min(rows.shape[1], queries.shape[1])
    rows, queries = rows[:, :width], queries[:, :width]
    none = NONE
    floors = np.full(len(queries), none) if floors is None else floors
    best, names = np.full((len(queries), k), none), np.full((len(queries), k), -1, np.int64)
    if not width:
        rows, queries = np.zeros((len(rows), 1), np.int64), np.zeros((len(queries), 1), np.int64)
    if float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1] < EXACT:
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)  # exact, and much faster to multiply
    starts = np.arange(0, len(rows), BLOCK)
    highest, lowest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), block] >= np.maximum(best[:, -1], floors))
        if not len(open_queries):
            break
        for b in np.unique(block[open_queries]):
            who = open_queries[block[open_queries] == b]
            at = slice(starts[b], starts[b] + BLOCK)
            scores = (queries[who] @ rows[at].T).astype(np.int64)
            own = query_ids[who][:, None] == ids[at]
            scores[own] = none
            scores = np.concatenate([best[who], scores], axis=1)
            found = np.concatenate([names[who], np.where(own, -1, ids[at])], axis=1)
            first = np.lexsort((found, ~scores), axis=-1)[:, :k]
            best[who], names[who] = np.take_along_axis(scores, first, 1), np.take_along_axis(found, first, 1)
    return names, best


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in columns_of(batches, "ids", "terms", "width", "query_ids", "query_floors", "query_terms", "query_width"):
            for ids, terms, width, query_ids, query_floors, query_terms, query_width in zip(*columns, strict=True):
                rows = terms.values.to_numpy().reshape(len(ids.values), width.as_py())
                queries = query_terms.values.to_numpy().reshape(len(query_ids.values), query_width.as_py())
                asked, floors = query_ids.values.to_numpy(), query_floors.values.to_numpy()
                names, scores = search_range(ids.values.to_numpy(), rows, asked, queries, k, floors)
                real = ((scores != NONE) & (scores >= floors[:, None])).ravel()
                out = [np.repeat(asked, k)[real], names.ravel()[real], scores.ravel()[real]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["query_id", "vec_id", "score"])

    return run


def _own_range(k: int):
    """The k-th score of each query in the one range that it is grouped with."""

    def run(asked: pa.Table, ranges: pa.Table) -> pa.Table:
        floors = np.full(len(asked), NONE)
        if len(asked):
            queries = _matrix(asked["terms"].combine_chunks())
            for ids, terms, width in zip(*(ranges[c] for c in ("ids", "terms", "width")), strict=True):
                rows = terms.values.to_numpy().reshape(len(ids.values), width.as_py())
                floors = search_range(ids.values.to_numpy(), rows, asked["vec_id"].to_numpy(), queries, k)[1][:, -1]
        return pa.table({"vec_id": asked["vec_id"], "terms": asked["terms"], "floor": floors})

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the largest integer inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the
    queries among them. Components are used as floor(1024 x). Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query
    with fewer candidates gets them all. The search is exact.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id. Rows that repeat an id are candidates of their
    own, but never for a query with that id; a repeated query counts once. Of
    vectors with different lengths the common terms are multiplied.
    """
    terms = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", integer_terms(F.col("embedding")).alias("terms"), is_query.alias("asks"))
    sign = [F.when(F.try_element_at("terms", F.lit(i + 1)) > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i in range(CODE_TERMS)]
    code = sum(sign[1:], sign[0])
    parts = max(1, -(-vectors.count() // RANGE))
    near = terms.repartitionByRange(parts, code, "vec_id").sortWithinPartitions(code, "vec_id").select("vec_id", "terms")
    pack = lambda rows: rows.mapInArrow(_ranges(RANGE), PACKED).withColumn("part", F.monotonically_increasing_id())
    ranges = materialize(pack(near.withColumn("floor", F.lit(NONE))).drop("floors"), "vector-ranges")
    asked = materialize(terms.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "terms"), "queries")
    # A range holds at most RANGE ids, so no more queries than that meet in one group.
    home = ranges.select("part", F.explode("ids").alias("vec_id")).join(asked, "vec_id").groupBy("vec_id").agg(F.min("part").alias("part"), F.first("terms").alias("terms"))
    with_floor = home.groupBy("part").cogroup(ranges.groupBy("part")).applyInArrow(_own_range(k), "vec_id long, terms array<long>, floor long")
    blocks = max(1, -(-asked.count() // RANGE))  # full blocks, so that the ranges are read as few times as possible
    queries = materialize(pack(with_floor.repartition(blocks)).select("part", *[F.col(c).alias(f"query_{c}") for c in ("ids", "floors", "terms", "width")]), "query-ranges")

    found = None
    for row in queries.select("part").collect():
        one = queries.where(F.col("part") == row.part).drop("part")  # at most RANGE queries, so its size has a bound
        hits = ranges.drop("part").crossJoin(F.broadcast(one)).mapInArrow(_search(k), "query_id long, vec_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
