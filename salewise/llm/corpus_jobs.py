"""Corpus jobs over a folder of tables: each is called with a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.llm.byte_pairs import decode_ids, encode_texts
from salewise.llm.exact_copies import mark_copies
from salewise.llm.language import identify_languages
from salewise.llm.lexical_search import search
from salewise.llm.mixing import mix
from salewise.llm.near_vectors import link_vectors
from salewise.llm.packing import pack_documents
from salewise.llm.personal_data import KINDS, find_personal_data
from salewise.llm.phrases import collocations
from salewise.llm.piece_counts import count_pieces
from salewise.llm.secret_ledger import BASE_RULES, find_secrets
from salewise.llm.shingle_join import join_similar
from salewise.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A file of the tokenizer folder, which ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the number of spans of each of ``kinds``, a digest of their list, and the list of all spans."""
    def of(*some: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*some))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents, with the one that stays."""
    return mark_copies(read_table(spark, tables, "documents"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return _span_report(find_secrets(read_table(spark, tables, "documents")), tuple(r.kind for r in BASE_RULES))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables, "documents"))


def vector_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of the same label."""
    return link_vectors(read_table(spark, tables, "embeddings"))


def piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of word pieces of every document."""
    return count_pieces(read_table(spark, tables, "documents"), _tokenizer("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents."""
    return _span_report(find_personal_data(read_table(spark, tables, "documents")), KINDS)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_similar(read_table(spark, tables, "documents"), width=3, percent=90)


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to train on for balanced sources, languages and topics."""
    return mix(read_table(spark, tables, "documents"))


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as byte-level token ids and back: the number of ids, and digests of them and of the decoded text."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, tables, "documents"), ranks)
    decoded = decode_ids(encoded.select("doc_id", "ids"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(read_table(spark, tables, "documents"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that are most like each benchmark item, to see what training texts give away."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
