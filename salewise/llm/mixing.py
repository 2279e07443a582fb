"""Choosing documents so that sources, languages and topics get set shares of all tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

ROUNDS = 30
TOLERANCE = 0.01
TEMPERATURE = 0.7
KEPT_TOKENS = 0.75
COLUMNS = ("source", "lang", "topic")

#: Topics by what a text is about or looks like, the first that fits; anything else is prose.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]e|copyright|warranty|all rights reserved)\b",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9][0-9 ().-]{7,}",
    "table": r"( \| [^|\n]*){5}",
}


def topic(text: Column) -> Column:
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def tempered_shares(cells: DataFrame, column: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target shares (``column, share``) that lift small values: each share to the power ``temperature``, rescaled."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("raised"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("raised").alias("all")))).select(column, (F.col("raised") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Iterative proportional fitting: scale ``cells`` (``tokens`` by the columns of ``targets``) to all target shares.

    ``targets`` has, for each column, a table of its values and their ``share``. Each step scales
    the cells of every value of one column to its share; rounds go on until no factor is further
    than ``tolerance`` from 1. Returns the cells with ``fitted``, which sums to 1. A value without
    a target gets none.
    """
    fitted = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for _ in range(rounds):
        moved = F.lit(0.0)
        for column, target in targets.items():
            have = fitted.groupBy(column).agg(F.sum("fitted").alias("have"))
            factor = have.join(target, have[column].eqNullSafe(target[column]), "left").select(
                have[column].alias("value"), F.coalesce(F.col("share") / F.nullif("have", F.lit(0.0)), F.lit(0.0)).alias("factor"))
            fitted = (fitted.join(factor, fitted[column].eqNullSafe(F.col("value")))
                      .withColumn("fitted", F.col("fitted") * F.col("factor"))
                      .withColumn("moved", F.greatest(moved, F.abs(F.col("factor") - 1))).drop("value", "factor"))
            moved = F.col("moved")
        fitted = stage(fitted, "raked")
        furthest = fitted.agg(F.max("moved")).first()[0]
        fitted = fitted.drop("moved")
        if furthest is None or furthest <= tolerance:
            break
    return fitted


def expected_copies(cells: DataFrame, temperature: float, kept_tokens: float) -> DataFrame:
    """How often a document of each cell belongs in the sample: ``of_source, of_lang, of_topic, expected``.

    Cells get their fitted part of ``kept_tokens`` of all tokens. That is above 1 where a share must
    rise further than the documents there are can fill, so that every target is met.
    """
    fitted = rake(cells, {c: stage(tempered_shares(cells, c, temperature), "targets") for c in COLUMNS})
    sums = fitted.agg(F.sum("tokens").alias("all_tokens"), F.sum("fitted").alias("all_fitted"))
    expected = F.lit(kept_tokens) * F.col("all_tokens") * F.col("fitted") / F.col("all_fitted") / F.col("tokens")
    return stage(fitted.crossJoin(F.broadcast(sums)).select(*[F.col(c).alias(f"of_{c}") for c in COLUMNS], expected.alias("expected")), "expected")


def _draw(sized: DataFrame, expected: DataFrame, salt: str) -> DataFrame:
    """Add ``expected`` and ``copies``, which is ``expected`` rounded up or down by a hash of ``doc_id``."""
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in COLUMNS]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)
    whole = F.floor("expected")
    return (sized.join(expected, same, "left").drop(*[f"of_{c}" for c in COLUMNS])
            .withColumn("expected", F.when(F.col("tokens") > 0, F.col("expected")).otherwise(1.0))
            .withColumn("copies", whole + (drawn < F.col("expected") - whole).cast("long")))


def _sized(documents: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", "source", "lang", topic(text).alias("topic"),
                            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), *more)


def _cells(sized: DataFrame) -> DataFrame:
    return stage(sized.groupBy(*COLUMNS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")


def mix(documents: DataFrame, temperature: float = TEMPERATURE, kept_tokens: float = KEPT_TOKENS, salt: str = "mixture") -> DataFrame:
    """Decide how often to take each document so that token shares move to tempered targets.

    Returns one row per document: ``doc_id, source, lang, topic, tokens, probability, kept, copies``.
    The sample holds ``copies`` of each document, about ``kept_tokens`` of all tokens in total;
    ``kept`` tells whether it holds any, and ``probability`` how likely that was. Documents of small
    sources, languages and topics are repeated if they are too few for their target.
    Tokens are words here; null sources and languages are values of their own, and documents
    without words are always kept once. See :func:`rake` and :func:`expected_copies`. ``copies``
    follows from the cell and a hash of ``doc_id``, so it stays the same when the job is repeated.
    An empty table gives no row.
    """
    sized = stage(_sized(documents), "sized")
    drawn = _draw(sized, expected_copies(_cells(sized), temperature, kept_tokens), salt)
    return drawn.select("doc_id", *COLUMNS, "tokens", F.least(F.lit(1.0), "expected").alias("probability"),
                        (F.col("copies") > 0).alias("kept"), "copies")


def sample_mixture(documents: DataFrame, temperature: float = TEMPERATURE, kept_tokens: float = KEPT_TOKENS, salt: str = "mixture") -> DataFrame:
    """The sample itself: each of ``documents`` as often as :func:`mix` says."""
    expected = expected_copies(_cells(_sized(documents)), temperature, kept_tokens)
    drawn = _draw(_sized(documents, F.struct("*").alias("document")), expected, salt).where("copies > 0")
    return drawn.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")
