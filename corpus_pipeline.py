"""Corpus preparation: toxic documents go, near copies go, personal numbers are
replaced by pseudonyms, and what stays is packed into training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. `run` writes
every stage's result to the shared checkpoint folder and rereads it as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groovelake.llm.jaccard_join import keep_first
from groovelake.llm.packing import pack_documents
from groovelake.llm.pseudonyms import pseudonymise, secret_key
from groovelake.llm.tokens import default_tokenizer
from groovelake.llm.toxicity import drop_toxic, lexicon_from_labels
from groovelake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from `labels` rejects."""
    return drop_toxic(docs, lexicon_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data, columns unchanged."""
    return pseudonymise(docs, secret_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
