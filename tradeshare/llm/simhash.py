"""Near-duplicate documents by SimHash, compared in bit-sliced form.

Fingerprints that may be near meet in buckets: the 64 bits are cut into twice
as many parts as bits may differ, and near fingerprints agree on at least half
of them. In a bucket, bit plane b is one long integer that holds bit b of every
fingerprint. Shifting the planes by d lanes and XOR-ing compares all
fingerprints with their d-th successor at once; carry-save counters, three
planes wide, add up the differing bits, and a comparison ends as soon as every
lane has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.llm.components import connected_components
from tradeshare.llm.exact_copies import keep_rows
from tradeshare.llm.text import columns_of, utf8
from tradeshare.session import materialize

SEED = 42
BITS = 64
CHUNK = 1 << 16
SLAB = 4096  # fingerprints of one bucket that one task compares with each other


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()  # ASCII letters only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + CHUNK], ends[k : k + CHUNK], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, text_hash, fp`` for every row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, texts in columns_of(batches, "doc_id", "text_hash", "text"):
            found = np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(found)], ["doc_id", "text_hash", "fp"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, "doc_id long, text_hash long, fp long")


def bucket_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree under at least one."""
    cuts = np.linspace(0, BITS, 2 * radius + 1).round().astype(int) if radius else np.array([0, BITS])
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, len(parts) - radius)]


def _int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _lanes(value: int, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(value.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little"))


def near_groups(fps: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For fingerprints sorted by bucket, the index of each one's group representative.

    Groups join fingerprints of one bucket that are linked, directly or through
    others, by at most ``radius`` differing bits.
    """
    n = len(fps)
    planes = [_int((fps >> np.uint64(b)) & np.uint64(1)) for b in range(BITS)]
    root = np.arange(n)
    width = radius.bit_length()  # counters hold values up to 2**width - 1, one more plane marks what is beyond
    shift = 0
    while True:
        shift += 1
        valid = np.zeros(n, bool)
        valid[: n - shift] = bucket[: n - shift] == bucket[shift:] if shift < n else False
        if not valid.any():
            return root
        alive, counters = _int(valid), [0] * width
        for b, plane in enumerate(planes):
            carry = (plane ^ (plane >> shift)) & alive
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry  # beyond what the counters hold
            if b % 8 == 7:
                alive &= ~_above(counters, radius)
                if not alive:
                    break
        if alive:
            low = _lanes(alive, n)
            root = _merged(root, low, low + shift)


def _above(counters: list[int], radius: int) -> int:
    """Lanes whose counter is larger than ``radius``."""
    above, equal = 0, -1
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Representatives after linking ``a`` with ``b``, element by element."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        up = np.arange(len(root))
        np.minimum.at(up, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up[up] != up).any():
            up = up[up]
        root = up[root]


def _compare(slab: int | None, radius: int):
    """Links within buckets for rows sorted by bucket; larger buckets than ``slab`` are dealt out in pairs of slabs."""

    def flush(fps: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        if slab:
            for s, n in zip(starts[sizes > slab], sizes[sizes > slab], strict=True):
                parts = -(-int(n) // (slab // 2))
                own = np.arange(n) % parts
                for other in range(parts):
                    mine = own != other  # a slab meets itself beside any other
                    low, high = np.minimum(own, other)[mine], np.maximum(own, other)[mine]
                    yield _rows(fps[s : s + n][mine], None, keys[s : s + n][mine], low * parts + high)
            small = np.repeat(sizes <= slab, sizes)
            fps, keys = fps[small], keys[small]
            sizes = sizes[sizes <= slab]
        several = np.repeat(sizes > 1, sizes)
        fps, keys = fps[several], keys[several]
        if len(fps):
            root = near_groups(fps.view(np.uint64), keys, radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield _rows(fps[linked], fps[root[linked]], None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for fps, keys in columns_of(batches, "fp", "bucket"):
            held.append((fps.to_numpy(zero_copy_only=False), keys.to_numpy(zero_copy_only=False)))
            if held[0][1][0] == held[-1][1][-1] or sum(len(k) for _, k in held) < CHUNK:
                continue  # one bucket still goes on, or there is room for more
            all_fps, all_keys = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.searchsorted(all_keys, all_keys[-1]))
            yield from flush(all_fps[:last], all_keys[:last])
            held = [(all_fps[last:], all_keys[last:])]
        if held:
            yield from flush(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def _rows(u, v, bucket, part) -> pa.RecordBatch:
    n = len(u)
    columns = [pa.nulls(n, pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (u, v, bucket, part)]
    return pa.RecordBatch.from_arrays(columns, ["u", "v", "bucket", "part"])


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Every bucket gives a spanning set of links, not all its pairs. A bucket of
    more than ``SLAB`` fingerprints is cut into slabs, and pairs of slabs are
    compared by separate tasks.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in bucket_masks(radius)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    dealt = fps.select("fp", F.explode(keys).alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")
    found = materialize(dealt.mapInArrow(_compare(SLAB, radius), "u long, v long, bucket long, part long"), "near-links")
    slabs = found.where("part IS NOT NULL").select(F.col("u").alias("fp"), F.xxhash64("bucket", "part").alias("bucket"))
    more = slabs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(None, radius), "u long, v long, bucket long, part long")
    return found.where("part IS NULL").unionByName(more).select("u", "v")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns one row per document: ``doc_id, text_hash, fp, component_id``, the
    smallest id reachable over any number of links. Null and empty texts have
    fingerprint zero and are linked like any other; rows that share an id are
    compared by their own texts; null ids never name a component unless it has
    no other. Other columns of ``docs`` play no part.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    roots = connected_components(near_links(nodes.select("fp"), radius)).withColumnsRenamed({"node": "fp"})
    placed = materialize(nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "fingerprint-roots")
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(placed.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "text_hash", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all its columns."""
    pairs = near_duplicates(docs, shingle, radius).groupBy("component_id", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = pairs.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "n")).alias("first"))
    return keep_rows(docs, first.select("first.doc_id", "first.text_hash", "first.n"))
