"""Exact copies by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.llm.text import free_names
from tradeshare.session import materialize

PREFIX_CHARS = 256
# Every run of white space except a lone space, which already is in normal form.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def exact_copies(docs: DataFrame, **digests: Column) -> DataFrame:
    """Group documents whose normal texts are identical and name the row that stays.

    Documents are grouped by text length, within a length by the hash of their
    first ``PREFIX_CHARS`` characters, and only what is still together has its
    whole text hashed (SHA-256). Counts and smallest ids are partial
    aggregates, so a group may hold any share of the rows.

    Returns ``doc_id, text_hash, keep_id, group_size, kept`` and the
    ``digests``, expressions over the column ``normal_text``. ``text_hash`` is
    the hash of the raw text and tells rows that share an id apart. The row
    with the smallest id stays; null ids come last, and of rows equal in id and
    text one stays. Null texts are empty texts, empty texts are copies of each
    other, and other columns of ``docs`` play no part.
    """
    read = docs.select("doc_id", "text", normal_text(F.col("text")).alias("normal_text"))
    keys = {"size": F.length("normal_text"), "head": F.xxhash64(F.substring("normal_text", 1, PREFIX_CHARS))}
    probe = materialize(read.select(*[c.alias(k) for k, c in keys.items()]), "copy-probe")
    # Counted together, so that texts cut at one length don't meet in one task.
    heads = probe.groupBy("size", "head").count().where("count > 1").select("size", "head", F.lit(True).alias("open"))

    rows = materialize(
        read.withColumns(keys)
        .join(heads, ["size", "head"], "left")
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.when(F.col("open"), F.unhex(F.sha2("normal_text", 256))).alias("full"),
            F.monotonically_increasing_id().alias("row"),
            *[c.alias(k) for k, c in digests.items()],
        ),
        "copy-rows",
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    hashed = rows.where("full IS NOT NULL")
    # Written, so that the join shuffles both sides and a very large group can be split.
    groups = materialize(hashed.groupBy("full").agg(first, F.count("*").alias("n")).where("n > 1"), "copy-groups")
    found = hashed.join(groups, "full", "left")
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    kept = F.coalesce(F.col("row") == F.col("first.row"), F.lit(True))
    found = found.select("doc_id", "text_hash", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"), *digests)
    alone = rows.where("full IS NULL").select("doc_id", "text_hash", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *digests)
    return found.unionByName(alone)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names, with all their columns.

    ``kept`` has ``doc_id``, ``text_hash`` (of the raw text) and ``n``, the
    number of rows that share both. Such repeated rows count as one document,
    so one of them stays.
    """
    doc_id, text_hash, n = free_names(docs, "kept_id", "kept_hash", "kept_n")
    pairs = materialize(kept.select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("n").alias(n)), "kept-pairs")
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    once = docs.join(pairs.where(F.col(n) == 1), same, "left_semi")
    repeated = pairs.where(F.col(n) > 1)
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal normal texts, with all its columns."""
    pairs = exact_copies(docs).groupBy("doc_id", "text_hash").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    return keep_rows(docs, pairs.where("kept"))
