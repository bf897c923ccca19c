"""Removal of passages that repeat across documents.

Every window of consecutive words belongs to its minimiser, the smallest hash
among the short word groups inside it. Neighbouring windows mostly share one,
so they travel to its bucket as one packed string. In a bucket the strings are
sorted by document, and each window is compared, word for word, with those of
smaller documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.llm.text import columns_of, utf8
from tradeshare.session import materialize

GROUP = 3  # words hashed together; the smallest such hash in a window is its minimiser
WORDS_AT_ONCE = 300_000
FILTER_BITS = 27  # 16 MB, whatever the input
BUSY_SHARE = 1_000  # a minimiser in more than one of so many documents is busy
MOST_BUSY = 10_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive entries."""
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return out


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive entries, by doubling spans."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of several documents, with their minimisers."""

    def __init__(self, texts: list[list[bytes]], window: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        flat = [w for words in texts for w in words]
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat))
        least = _least(_rolled(self.hashes, GROUP), window - GROUP + 1) if len(flat) >= window else np.zeros(0, np.uint64)
        doc = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
        whole = np.arange(len(least)) + window <= self.bounds[doc + 1]
        self.at, self.doc, self.minimiser = np.flatnonzero(whole), doc[whole], least[whole].view(np.int64)
        change = (np.diff(self.doc) != 0) | (np.diff(self.minimiser) != 0)
        self.first = np.flatnonzero(np.concatenate(([True], change))) if len(self.at) else self.at


def _some_texts(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Split texts of the batch, a bounded number of words at a time, with the row that they begin at."""
    held, words, start = [], 0, 0
    for k, text in enumerate(utf8(texts)):
        held.append(text.split())
        words += len(held[-1])
        if words >= WORDS_AT_ONCE:
            yield start, held
            held, words, start = [], 0, k + 1
    yield start, held


def _minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in columns_of(batches, "text"):
            for _, words in _some_texts(texts):
                found = Windows(words, window)
                pairs = np.stack([found.doc[found.first], found.minimiser[found.first]])
                order = np.lexsort(pairs)
                pairs = pairs[:, order]
                new = np.concatenate(([True], (np.diff(pairs) != 0).any(axis=0))) if len(order) else order
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1][new])], ["minimiser"])

    return run


def _shared_filter(counts: DataFrame) -> np.ndarray:
    """A bit set with the low bits of every minimiser that two documents have.

    Its size is fixed. On very large inputs it fills up and lets more windows
    travel than need to; it never holds back one that repeats.
    """
    word = F.shiftrightunsigned("minimiser", 6).bitwiseAND(F.lit((1 << FILTER_BITS - 6) - 1)).cast("int")
    bit = F.expr("shiftleft(1L, CAST(minimiser & 63 AS INT))")
    rows = counts.where("count > 1").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _packed(window: int, shared: Broadcast):
    """Packed strings of neighbouring windows for the buckets where they may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, busy = shared.value
        for ids, hashes, texts in columns_of(batches, "doc_id", "text_hash", "text"):
            for row, texts_words in _some_texts(texts):
                found = Windows(texts_words, window)
                if not len(found.at):
                    continue
                low = found.minimiser.view(np.uint64)
                maybe = bits[(low >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (low & np.uint64(63)) & np.uint64(1) == 1
                alone = np.isin(found.minimiser, busy)
                bucket = found.minimiser.copy()
                if alone.any():  # windows of a busy minimiser go one by one, each to a bucket of its own words
                    bucket[alone] = _rolled(found.hashes, window)[found.at[alone]].view(np.int64)
                begins = alone.copy()
                begins[found.first] = True
                begins[1:] |= alone[:-1]
                first = np.flatnonzero(begins)
                last = np.append(first[1:], len(begins)) - 1
                first, last = first[maybe[first]], last[maybe[first]]
                doc = found.doc[first]
                start = found.at[first] - found.bounds[doc]
                stop = found.at[last] - found.bounds[doc] + window
                strings = [b" ".join(texts_words[d][a:b]) for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist(), strict=True)]
                take = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), ids.take(take), hashes.take(take), pa.array(start), pa.array(strings, pa.binary())], ["bucket", "doc_id", "text_hash", "start", "words"])

    return run


def _repeats(window: int):
    """Word ranges of windows that a smaller document has too, for strings sorted by bucket and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, owner = None, {}
        for buckets, ids, hashes, starts, strings in columns_of(batches, "bucket", "doc_id", "text_hash", "start", "words"):
            out: list[tuple[int, int, int]] = []
            keys, docs, begins = buckets.to_pylist(), ids.to_pylist(), starts.to_pylist()
            for k, (key, doc, begin, packed) in enumerate(zip(keys, docs, begins, strings.to_pylist(), strict=True)):
                if key != bucket:
                    bucket, owner = key, {}
                words = packed.split()
                for i in range(len(words) - window + 1):
                    if owner.setdefault(b" ".join(words[i : i + window]), doc) != doc:
                        if out and out[-1][0] == k and out[-1][2] >= begin + i:
                            out[-1] = (k, out[-1][1], begin + i + window)
                        else:
                            out.append((k, begin + i, begin + i + window))
            if out:
                row, start, stop = (pa.array(x, pa.int64()) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([ids.take(row), hashes.take(row), start, stop], ["doc_id", "text_hash", "start", "stop"])

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in the ranges of each row."""
    for ids, texts, ranges in columns_of(batches, "doc_id", "text", "ranges"):
        for k in range(0, len(ids), 500):
            kept, counts, removed = [], [], []
            for text, spans in zip(utf8(texts[k : k + 500]), ranges[k : k + 500].to_pylist(), strict=True):
                words = text.split()
                counts.append(len(words))
                if spans:
                    stay = np.ones(len(words), bool)
                    for span in spans:
                        stay[span["start"] : span["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([ids[k : k + 500], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)], ["doc_id", "kept_text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that a window of ``window`` consecutive words covers if a smaller document has that window.

    Returns ``doc_id, kept_text, n_words, n_removed`` for every row;
    ``kept_text`` holds the remaining words, joined by one space. Windows are
    judged on the texts as given. A first pass over all texts finds the
    minimisers that several documents share; only their windows travel.

    Null texts have no words, and shorter texts than a window stay as they are.
    Rows that share an id never count as smaller than each other; null ids
    count as smaller than all others. Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    counts = materialize(texts.select("text").mapInArrow(_minimisers(window), "minimiser long").groupBy("minimiser").count().where("count > 1"), "shared-minimisers")
    often = counts.where(F.col("count") * BUSY_SHARE > docs.count()).orderBy(F.desc("count")).limit(MOST_BUSY)
    busy = np.array([r.minimiser for r in often.collect()], np.int64)
    shared = spark.sparkContext.broadcast((_shared_filter(counts), busy))

    packed = texts.mapInArrow(_packed(window, shared), "bucket long, doc_id long, text_hash long, start long, words binary")
    sorted_by_doc = packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    ranges = sorted_by_doc.mapInArrow(_repeats(window), "doc_id long, text_hash long, start long, stop long")
    ranges = materialize(ranges.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")), "repeated-passages")
    ranges = ranges.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "ranges")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return texts.join(ranges, same, "left").select("doc_id", "text", "ranges").mapInArrow(_without, "doc_id long, kept_text string, n_words long, n_removed long")
