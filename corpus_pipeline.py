"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` are applied in order. Each gets what its predecessor kept and returns documents again;
the last one returns packed pieces. Run it with ``run(spark, tables_folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salewise.llm.exact_copies import drop_copies
from salewise.llm.language import drop_unidentified
from salewise.llm.mixing import sample_mixture
from salewise.llm.packing import pack_documents
from salewise.llm.shingle_join import drop_similar
from salewise.sources.scratch import stage
from salewise.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; the classifier learns from their own labels."""
    return drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents with equal text."""
    return drop_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that share most of their five-word shingles."""
    return drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens."""
    return sample_mixture(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their place in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify languages", identified),
    ("drop exact copies", without_copies),
    ("drop similar documents", without_similar),
    ("mix sources", mixed),
    ("pack sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read back before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
