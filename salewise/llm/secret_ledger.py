"""Secrets in document versions, with a ledger so that no content is scanned twice for a rule."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.sources.scratch import new_run_folder

LEDGER = "blob string, rules array<string>, spans array<struct<rule: string, kind: string, start: int, end: int>>"
SPANS = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Rule:
    """Non-overlapping matches of ``pattern`` that pass ``accept``. A change needs a new ``version``."""

    kind: str
    pattern: str
    version: int = 1
    accept: Callable[[re.Match], bool] = bool
    flags: int = re.ASCII

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


def _long_value(match: re.Match) -> bool:
    return len(match[2]) >= 8


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         accept=_long_value, flags=re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    # A match starts where a token does, so that a long run of token characters is read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", version=2),
)


def read_ledger(spark, folder: str) -> DataFrame:
    """Everything scanned so far; a folder that isn't there yet is an empty ledger."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def find_secrets(documents: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every whole text of ``documents`` (``doc_id, text``; null counts as empty).

    Returns one row per document: ``doc_id, blob, spans``. ``blob`` is the text's SHA-256; spans
    are ``kind, start, end`` in characters, ``end`` exclusive, ordered by start, then by rule.
    Repeated rows are each returned; an empty table gives none; other columns are ignored.

    ``ledger`` is a folder that later runs share: one row per content and scan, with the rules
    applied. Of equal texts one is scanned, and only for rules (by version) that its content has
    not met. The scan's rows are committed together, so a run that stops leaves nothing half done.
    """
    spark = documents.sparkSession
    ledger = ledger or new_run_folder(spark, "secret-ledger")
    order = {r.name: i for i, r in enumerate(rules)}
    versions = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))

    applied = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("applied"))
    every_rule = F.array(*[F.lit(r.name) for r in rules])
    pending = (versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(applied, "blob", "left")
               .withColumn("pending", F.array_except(every_rule, F.coalesce("applied", F.array().cast("array<string>"))))
               .where(F.size("pending") > 0).select("doc_id", "blob", "pending"))
    # Ids and contents are spread evenly, so this join has no hot key; its kind is the same at every size.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).alias("d").join(
        pending.hint("merge").alias("p"), F.expr("d.doc_id <=> p.doc_id"))
    scan = _scanner({r.name: r for r in rules})
    found = texts.where(F.sha2("text", 256) == F.col("blob")).select("blob", "pending", "text").mapInArrow(scan, LEDGER)
    found.write.mode("append").parquet(ledger)

    known = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    place = F.create_map(*[F.lit(x) for item in order.items() for x in item])
    current = F.array_distinct(F.filter("spans", lambda s: place[s.rule].isNotNull()))
    sortable = F.transform(current, lambda s: F.struct(s.start.alias("start"), place[s.rule].alias("at"), s.kind.alias("kind"), s.end.alias("end")))
    ordered = known.select("blob", F.transform(F.sort_array(sortable), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))
    return versions.join(ordered, "blob").select("doc_id", "blob", "spans")


def _scanner(rules: dict[str, Rule]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {name: re.compile(r.pattern, r.flags) for name, r in rules.items()}
        for batch in batches:
            spans = [[{"rule": name, "kind": rules[name].kind, "start": m.start(), "end": m.end()}
                      for name in pending for m in patterns[name].finditer(text) if rules[name].accept(m)]
                     for pending, text in zip(batch.column("pending").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("pending"), pa.array(spans, SPANS)],
                                             ["blob", "rules", "spans"])
    return scan
