"""The corpus jobs over the tables of one data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.llm import toxicity
from tradeshare.llm.bpe import round_trip_digests
from tradeshare.llm.exact_copies import exact_copies
from tradeshare.llm.lexical_ranking import ranked_search
from tradeshare.llm.line_windows import drop_repeated_lines
from tradeshare.llm.mixture import read_mixture
from tradeshare.llm.page_text import extract_text
from tradeshare.llm.passages import drop_repeated_passages
from tradeshare.llm.shards import balanced_shards
from tradeshare.llm.simhash import near_duplicates
from tradeshare.llm.text import word_count
from tradeshare.llm.top_products import top_products
from tradeshare.llm.web_archives import read_archives, write_archives
from tradeshare.session import scratch_path

SHARDS = 16
REPETITION_LIMIT = 2.0
TOXIC_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that the jobs encode with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards with equal row counts; equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit(""))
    facts = {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary"))}
    placed = balanced_shards(read_table(spark, data_dir, "documents"), F.xxhash64(text), SHARDS, **facts)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visible text of every web page, laid out in blocks, lists and tables."""
    return extract_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of three-line windows that occurred before."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest integer inner product."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document after removing passages of 13 words or more that a smaller one has."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file())


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading schedule of a flattened source mixture: every document once, small sources up to twice."""
    read = read_mixture(read_table(spark, data_dir, "documents"), REPETITION_LIMIT)
    return read.select("doc_id", "source", word_count(F.col("text")).alias("n_words"), "reading", "place")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.add_toxicity(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, the one that stays, and the digest of the normal text."""
    found = exact_copies(read_table(spark, data_dir, "documents"), text_sha256=F.sha2("normal_text", 256))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the 20 documents that rank highest for its text."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives, read these back, and list every page's record."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "page-archives")))
    page = lambda name: F.regexp_extract(name, r"(\d*)$", 1).try_cast("long")
    return records.where("record_type IN ('response', 'revisit')").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
