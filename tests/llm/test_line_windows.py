"""Repeated lines against a direct search over all windows."""

from __future__ import annotations

import random

from tradeshare.llm.line_windows import drop_repeated_lines

SCHEMA = "doc_id long, text string, lines string, first long"


def plain(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        lines = text.split("\n") if text is not None else []
        filled = [k for k, x in enumerate(lines) if x.strip(" \t\r\x0b\x0c")]
        gone = set()
        for k in range(len(filled) - 2):
            at = filled[k : k + 3]
            window = tuple(lines[a].strip(" \t\r\x0b\x0c") for a in at)
            if window in seen:
                gone |= set(at)
            seen.add(window)
        out[i] = (None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone))
    return out


def test_equals_direct_search(spark):
    rng = random.Random(8)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "", " a ", "d", f"own {i}"]) for _ in range(rng.randrange(12)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "x\ny\nz"), (203, "x\ny\nz"), (204, "x\n\ny\r\n z\nw"), (205, "v\n" * 3000)]
    rng.shuffle(docs)
    got = drop_repeated_lines(spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], SCHEMA))
    assert {r.doc_id: (r.kept_text, r.n_lines, r.n_removed) for r in got.collect()} == plain(docs)


def test_repeated_and_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "", 0), (1, "a\nb\nc", "", 0), (None, "a\nb\nc\nd", "", 0)], SCHEMA)
    assert sorted((r.doc_id or 0, r.kept_text) for r in drop_repeated_lines(docs).collect()) == [(0, "a\nb\nc\nd"), (1, ""), (1, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
