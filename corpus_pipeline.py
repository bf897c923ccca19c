"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
returns the documents that it keeps, with all their columns; the last returns
token ids. ``run`` writes every stage as Parquet to the shared folder and reads
it again, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.llm import toxicity
from tradeshare.llm.bpe import encode_documents
from tradeshare.llm.exact_copies import drop_exact_copies
from tradeshare.llm.mixture import read_mixture
from tradeshare.llm.queries import REPETITION_LIMIT, TOXIC_SCORE, read_table, tokenizer_file
from tradeshare.llm.simhash import drop_near_duplicates
from tradeshare.llm.text import free_names
from tradeshare.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold; all labels are used for training."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    [score] = free_names(docs, "toxicity")
    return toxicity.add_toxicity(docs, model, score).where(F.col(score) < TOXIC_SCORE).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: shingles of three words, at most three bits apart."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mixture reads it: at least once, small sources up to twice."""
    reading, place = free_names(docs, "reading", "place")
    return read_mixture(docs, REPETITION_LIMIT, reading=reading, place=place).drop(reading, place)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every whole text."""
    return encode_documents(docs, tokenizer_file(), "doc_id", "source")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("source_mixture", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
