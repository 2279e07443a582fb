"""Personal data in documents: fixed rules, and identifiers found by the words they follow."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 4
LEAST_CONFIDENCE = 0.8
LEAST_SEEDS = 5

LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What an identifier outside the fixed rules may look like: at least six digits, with single separators.
IDENTIFIER = re.compile(r"(?<![\w+])(?:[A-Za-z]{0,3}[0-9](?:[ ./-]?[0-9]){5,})(?!\w)")
#: The two words before an identifier, for a text read backwards.
WORDS_BEFORE = re.compile(r"[^\w+]{1,3}([^\W\d_]++)\W{1,3}([^\W\d_]++)")

FOUND = ("doc_id long, spans array<struct<kind: string, start: int, end: int>>, "
         "hints array<struct<pattern: string, instance: long, kind: string, start: int, end: int>>")
SPAN = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


def _passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so long runs of letters without one cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of e-mail addresses, IP addresses, card and phone numbers, by start, then kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in ADDRESS.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _hints(text: str, spans: list[tuple[int, int, str]]) -> Iterator[dict]:
    """The two words before each span, and before each further thing that looks like an identifier."""
    taken, i = sorted((a, b) for a, b, _ in spans), 0
    others = []
    for m in IDENTIFIER.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            others.append((m.start(), m.end(), None))
    backwards = text[::-1] if spans or others else ""
    for start, end, kind in [*spans, *others]:
        if before := WORDS_BEFORE.match(backwards, len(text) - start):
            yield {"pattern": f"{before[2][::-1]} {before[1][::-1]}".lower(), "kind": kind, "start": start, "end": end,
                   "instance": xxhash.xxh3_64_intdigest(text[start:end].lower()) - (1 << 63)}


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hints_type = pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.int64()), *SPAN]))
    for b in batches:
        spans, hints = [], []
        for text in b.column("text").to_pylist():
            found = base_spans(text or "")
            spans.append([{"kind": k, "start": s, "end": e} for s, e, k in found])
            hints.append(list(_hints(text or "", found)))
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, pa.list_(pa.struct(SPAN))), pa.array(hints, hints_type)],
                                         ["doc_id", "spans", "hints"])


def trusted_patterns(links: DataFrame, least_confidence: float, least_seeds: int, rounds: int = ROUNDS, prior: float = 1.0) -> DataFrame:
    """Patterns that known instances usually follow, from the graph ``links`` (``pattern, instance, seeds, n``).

    A pattern is as sure as its instances are on average, with ``prior`` doubtful ones added; an
    instance that is no seed is as sure as the patterns it occurs with, taken together. A pattern is
    trusted if it reaches ``least_confidence`` and has ``least_seeds`` different known instances:
    seeds, and those that follow a trusted pattern. This goes on until ``rounds`` rounds in a row
    trust no new pattern. Returns ``pattern, confidence, n_known``.
    """
    is_trusted = (F.col("confidence") >= least_confidence) & (F.col("n_known") >= least_seeds)
    seed = F.sum("seeds") > 0
    sure = links.groupBy("instance").agg(F.when(seed, 1.0).otherwise(0.0).alias("sure"), seed.alias("known"))
    quiet = n_trusted = 0
    while True:
        patterns = stage(links.join(sure, "instance").groupBy("pattern").agg(
            (F.sum("sure") / (F.count(F.lit(1)) + prior)).alias("confidence"),
            F.count_if("known").alias("n_known")), "patterns")
        trusted = patterns.where(is_trusted)
        before, n_trusted = n_trusted, trusted.count()
        quiet = 0 if n_trusted > before else quiet + 1
        if quiet == rounds:
            return trusted
        doubt = F.exp(F.sum(F.log1p(-F.least("confidence", F.lit(0.999999)))))
        sure = links.join(patterns, "pattern").groupBy("instance").agg(
            F.when(seed, 1.0).otherwise(1 - doubt).alias("sure"), (seed | F.bool_or(is_trusted)).alias("known"))


def find_personal_data(documents: DataFrame, least_confidence: float = LEAST_CONFIDENCE, least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """Find personal data in every whole text of ``documents`` (``doc_id, text``; null counts as empty).

    Returns one row per document: ``doc_id, spans`` with ``kind, start, end`` in characters,
    ``end`` exclusive, ordered by start and kind. Kinds are ``email``, ``ip``, ``card`` and
    ``phone`` by fixed rules, and ``context``: numbers that no rule covers but that follow the
    same two words as known personal data usually does. Such words must have been seen before
    ``least_seeds`` different known items and reach ``least_confidence``; both count over all
    documents, and numbers found this way are known items for further words. Repeated rows are each returned; an empty table gives none.
    """
    found = stage(documents.select("doc_id", "text").mapInArrow(_scan, FOUND), "personal-data")
    hints = found.select(F.inline("hints"))
    links = stage(hints.groupBy("pattern", "instance").agg(F.count("kind").alias("seeds"), F.count(F.lit(1)).alias("n")), "links")
    trusted = trusted_patterns(links, least_confidence, least_seeds).select("pattern")
    new = (found.select("doc_id", F.inline("hints")).where("kind is null").join(trusted, "pattern", "left_semi")
           .groupBy("doc_id").agg(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("new")))
    order = F.create_map(*[F.lit(x) for i, k in enumerate([*KINDS, "context"]) for x in (k, i)])
    every = F.transform(F.concat("spans", F.coalesce("new", F.array().cast("array<struct<kind: string, start: int, end: int>>"))),
                        lambda s: F.struct(s.start.alias("start"), order[s.kind].alias("at"), s.kind.alias("kind"), s.end.alias("end")))
    return found.join(new, "doc_id", "left").select("doc_id", F.transform(
        F.sort_array(every), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))
