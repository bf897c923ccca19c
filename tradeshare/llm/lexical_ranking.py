"""Ranked lexical search over an index that is stratified by document length.

BM25 weighs a term by its count ``tf`` in a document and by a length normaliser
``m``. Documents with equal ``m`` form a stratum, in which all postings of a
term with one ``tf`` have the same impact, so an impact is computed once per
``tf``. The largest impacts of a stratum bound its scores: every query visits
the strata from the highest bound down and stops below its k-th score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.llm.text import columns_of, utf8
from tradeshare.session import materialize

# Letters and digits of ASCII and everything beyond ASCII belong to terms; the rest separates them.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
BLOCK_ITEMS = 4096  # query items that one pass over the documents answers
BLOCK_BYTES = 32 << 20  # and the bytes of their texts
PROBE_ROWS = 20_000  # documents that are searched first, for a lower bound of every k-th score


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, with A to Z in lower case."""
    return text.translate(TERM_BYTES).lower().split()


def _count_terms(numbers: dict[bytes, int]):
    """Length of every document and its counts of the asked terms, given with their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in columns_of(batches, "doc_id", "text"):
            sizes, terms, counts = [], [], []
            for text in utf8(texts):
                words = text_terms(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return run


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class _Queries:
    """The terms of a block's items, their weights times repeats, and the best documents found so far."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, k: int, floors: np.ndarray):
        self.terms = [np.array(sorted(i), np.int64) for i in items]
        self.factors = [weights[t] * np.array([i[x] for x in t.tolist()], np.int64) for t, i in zip(self.terms, items, strict=True)]
        self.flat, self.flat_factors = np.concatenate(self.terms), np.concatenate(self.factors)
        self.offsets = np.cumsum([0] + [len(t) for t in self.terms])
        self.k, self.floors = k, floors
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]  # scores, ids

    def least(self, q: int) -> int:
        """The score that a document needs to be among the best of item ``q``."""
        scores = self.best[q][0]
        return max(1, int(self.floors[q]), int(scores[-1]) if len(scores) == self.k else 1)

    def add(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge documents into the best of item ``q``; equal scores go by id."""
        good = np.flatnonzero(scores >= self.least(q))
        if len(good) > self.k:
            good = good[scores[good] >= np.partition(scores[good], -self.k)[-self.k]]
        if len(good):
            scores, ids = np.concatenate([self.best[q][0], scores[good]]), np.concatenate([self.best[q][1], ids[good]])
            first = np.lexsort((ids, -scores))[: self.k]
            self.best[q] = scores[first], ids[first]

    def bounds(self, terms: np.ndarray, impacts: np.ndarray, vocabulary: int) -> np.ndarray:
        """The highest score that each item could reach with these largest impacts of terms."""
        top = np.zeros(vocabulary, np.int64)
        top[terms] = impacts
        sums = np.concatenate([[0], np.cumsum(top[self.flat] * self.flat_factors)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def search_strata(queries: _Queries, ids: np.ndarray, m: np.ndarray, rows: np.ndarray, terms: np.ndarray, tf: np.ndarray, vocabulary: int) -> None:
    """Search documents ``ids`` with normalisers ``m`` in ascending order; postings are (row, term, tf)."""
    edges = np.append(_starts(m), len(m))
    stratum = np.searchsorted(edges, rows, side="right") - 1
    order = np.lexsort((tf, terms, stratum))
    rows, terms, tf, stratum = rows[order], terms[order], tf[order], stratum[order]
    runs = _starts(stratum, terms, tf)
    impacts = 1_000_000_000 * tf[runs] // (1000 * tf[runs] + 12 * m[rows[runs]])
    lists = _starts(stratum, terms)  # one posting list for each term of a stratum
    list_ends = np.append(lists[1:], len(rows))
    largest = impacts[np.searchsorted(runs, list_ends, side="left") - 1]
    impacts = np.repeat(impacts, np.diff(np.append(runs, len(rows))))
    list_terms = terms[lists]
    spans = np.searchsorted(stratum[lists], np.arange(len(edges)))
    bounds = np.array([queries.bounds(list_terms[a:b], largest[a:b], vocabulary) for a, b in zip(spans[:-1], spans[1:], strict=True)])
    for q in range(len(queries.terms)):
        for s in np.argsort(-bounds[:, q], kind="stable").tolist():
            if bounds[s, q] < queries.least(q):
                break
            here = list_terms[spans[s] : spans[s + 1]]
            at = np.searchsorted(here, queries.terms[q])
            there = np.flatnonzero(here[np.minimum(at, len(here) - 1)] == queries.terms[q])
            scores = np.zeros(edges[s + 1] - edges[s], np.int64)
            for p, factor in zip((at[there] + spans[s]).tolist(), queries.factors[q][there].tolist(), strict=True):
                part = slice(lists[p], list_ends[p])
                scores[rows[part] - edges[s]] += factor * impacts[part]
            queries.add(q, scores, ids[edges[s] : edges[s + 1]])


def _search(names: list, items: list[dict[int, int]], weights: np.ndarray, k: int, floors: np.ndarray, documents: int, length: int, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Queries(items, weights, k, floors)
        for ids, n, terms, counts in columns_of(batches, "doc_id", "n", "terms", "counts"):
            m = np.array([75 + 25 * x * documents // length for x in n.to_pylist()], np.int64)
            rows = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            if len(rows):
                search_strata(queries, ids.to_numpy(), m, rows, terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy(), len(weights))
        for name, (scores, found) in zip(names, queries.best, strict=True):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), item_type), pa.array(found), pa.array(scores)], ["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, texts: dict, k: int, item_type: str) -> DataFrame | None:
    """The best documents of every task for a block of items, given as item id to text."""
    numbers: dict[bytes, int] = {}
    items = [Counter(numbers.setdefault(t, len(numbers)) for t in text_terms(text.encode())) for text in texts.values()]
    if not numbers:
        return None
    counted = docs.mapInArrow(_count_terms(numbers), "doc_id long, n long, terms array<int>, counts array<long>")
    counted = materialize(counted.where("n > 0"), "term-counts")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    weights = np.zeros(len(numbers), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each asked term
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))

    index = counted.where(F.size("terms") > 0)
    schema = f"item_id {item_type}, doc_id long, score long"
    kind = pa.int32() if item_type == "int" else pa.int64() if item_type == "bigint" else pa.string()

    def search(rows: DataFrame, floors: np.ndarray) -> DataFrame:
        # The normaliser grows with the length, so this order keeps strata together and may split large ones.
        near = rows.repartitionByRange("n", "doc_id").sortWithinPartitions("n", "doc_id")
        return near.mapInArrow(_search(list(texts), items, weights, k, floors, documents, length, kind), schema)

    floors = np.zeros(len(items), np.int64)
    if documents > 2 * PROBE_ROWS:
        place = {name: i for i, name in enumerate(texts)}
        probe = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(documents // PROBE_ROWS)) == 0)
        for row in _best(search(probe, floors), k).where(F.col("rank") == k).collect():  # at most one row for each item
            floors[place[row.item_id]] = row.score
    return search(index, floors)


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for the text of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` (a whole
    number or a string) and ``text``. Returns ``item_id, rank, doc_id, score``;
    equal scores go by ``doc_id``, and documents that share no term with an
    item aren't returned, so it may have fewer than ``k`` rows or none.

    Scores are whole numbers. A term that ``df`` of ``N`` documents hold weighs
    floor(1000 ln((2N + 2) / (2df + 1))); a document of ``n`` terms, with ``L``
    terms in all documents, has m = 75 + 25 n N div L, and a term found ``tf``
    times adds its weight times 10^9 tf div (1000 tf + 12 m), as often as the
    item repeats it. Documents without terms don't count towards ``N``.

    The items are taken in blocks of bounded size; each block reads all whole
    documents and indexes the terms it asks for. A first search of about
    ``PROBE_ROWS`` documents gives each item a score that its k-th result
    reaches in any case, which spares later strata. Null texts are empty. Rows
    without an id take no part, rows that repeat a ``doc_id`` are documents of
    their own, and the texts of a repeated ``item_id`` count as one text.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    items = items.where("item_id IS NOT NULL").select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = 1 + size.n // BLOCK_ITEMS + size.bytes // BLOCK_BYTES
    found = None
    for block in range(blocks):
        texts: dict = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # bounded by the number of blocks
            texts[item] = f"{texts[item]} {text}" if item in texts else text
        hits = _search_block(docs, texts, k, item_type)
        if hits is not None:
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    return _best(found, k)
