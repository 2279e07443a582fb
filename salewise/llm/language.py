"""Language identification with a string kernel: texts are alike if they share short letter sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

COLUMN_BITS = 18
COLUMNS = 1 << COLUMN_BITS
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # odd, with evenly spread bits
LANDMARKS_PER_LANGUAGE = 32
LANDMARKS = 512
SAMPLES_PER_LANGUAGE = 400
SUMMING_TASKS = 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)], bool)


def present(text: str) -> np.ndarray:
    """Which letter sequences of length 1, 2 and 3 a text contains: a flag for each of ``COLUMNS`` hash values.

    Letters of all scripts count as they are. Other characters separate words.
    """
    s = _code_points(text)
    s = np.where(_letters()[s], s, 0).astype(np.uint32)
    s = np.concatenate([[0], s[(s > 0) | np.concatenate([[True], s[:-1] > 0])], [0, 0]]).astype(np.uint32) if len(s) else np.zeros(3, np.uint32)
    flags, mixed = np.zeros(COLUMNS, bool), np.zeros(len(s) - 2, np.uint32)
    for k, factor in enumerate(FACTORS):
        mixed = (mixed ^ (mixed >> 15)) * factor + s[k:len(s) - 2 + k] * FACTORS[0] + factor
        flags[mixed >> (32 - COLUMN_BITS)] = True
    return flags


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")


@dataclass
class Kernel:
    """Normalised presence kernel of texts with the landmarks: shared sequences over the geometric mean of their counts.

    A text with fewer sequences than usual can't share many, so there the part of them that is shared counts.
    """

    used: np.ndarray  # the sequences that any landmark has
    landmarks: np.ndarray  # (used sequences, landmarks), each column divided by the root of the landmark's count
    usual: float  # the landmarks' mean count

    @classmethod
    def of(cls, texts: list[str]) -> Kernel:
        found = [np.flatnonzero(present(t)) for t in texts]
        used = np.unique(np.concatenate(found))
        landmarks = np.zeros((len(used), len(texts)), np.float32)
        for i, columns in enumerate(found):
            landmarks[np.searchsorted(used, columns), i] = 1 / np.sqrt(len(columns))
        return cls(used, landmarks, float(np.mean([len(columns) for columns in found])))

    def __call__(self, texts: list[str]) -> np.ndarray:
        flags = np.zeros((len(texts), len(self.used)), np.float32)
        norms = np.ones((len(texts), 1))
        for i, text in enumerate(texts):
            found = present(text)
            count = np.count_nonzero(found)
            flags[i], norms[i] = found[self.used], np.sqrt(count * min(1, count / self.usual))
        return (flags @ self.landmarks) / norms


@dataclass
class LanguageModel:
    """Kernel ridge regression on a Nyström approximation, one output per language."""

    kernel: Kernel
    languages: list[str]
    weights: np.ndarray  # (landmarks, languages)

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and score (0 to 1); ``und`` and 0 for null and for texts without a letter."""
        for i in range(0, len(texts), 256):
            some = texts[i:i + 256]
            scores = self.kernel([t or "" for t in some]) @ self.weights
            for text, row in zip(some, scores, strict=True):
                if text is None or not any(map(str.isalpha, text)):
                    yield UNKNOWN, 0.0
                else:
                    best = int(row.argmax())
                    yield self.languages[best], float(min(1.0, max(0.0, row[best])))


def train(labelled: DataFrame, samples: int = SAMPLES_PER_LANGUAGE, landmarks: int = LANDMARKS_PER_LANGUAGE,
          ridge: float = 1e-3, all_landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Fit the classifier to ``labelled`` (``doc_id, text, lang``), for all languages in it.

    The fit uses at most ``samples`` texts of each language, chosen by a hash of ``doc_id``, the
    first ``landmarks`` of them as landmarks. With many languages each has fewer, so that there are
    ``all_landmarks`` in all: the regression's matrices, summed where the samples are, have that
    many rows whatever the number of languages, and one column for each language.
    Rows without language or letter are left out. Returns None if no row is left.
    """
    spark = labelled.sparkSession
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    counts = usable.groupBy("lang").count().toPandas()  # one row for each column of the model
    if not len(counts):
        return None
    languages = sorted(counts["lang"])
    # A cut by hash leaves about twice the sample, whatever the language's size, to be ranked.
    shares = spark.createDataFrame([(lang, min(1.0, 2 * (samples + 50) / n)) for lang, n in counts.itertuples(index=False)],
                                   "lang string, share double")
    order = F.xxhash64("doc_id", F.lit("language sample"))
    # As small as the model itself, which every task gets too; a shuffle by language would put most texts into one task.
    drawn = usable.join(F.broadcast(shares), "lang").where(F.pmod(order, F.lit(1 << 20)) < F.col("share") * (1 << 20)).drop("share")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "text"))
    sample = stage(drawn.withColumn("rank", rank).where(F.col("rank") <= samples), "language-sample")

    kernel = Kernel.of([r.text for r in sample.where(F.col("rank") <= landmarks).orderBy("rank", order, "lang").limit(all_landmarks).collect()])

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The products of all kernel rows with each other, under no name, and the sum of each language's."""
        m = kernel.landmarks.shape[1]
        products, by_language = np.zeros((m, m)), {}
        for b in batches:
            langs = np.array(b.column("lang").to_pylist(), object)
            for i in range(0, len(b), 256):
                k = kernel(b.column("text").slice(i, 256).to_pylist()).astype(float)
                products += k.T @ k
                for lang in set(langs[i:i + 256]):
                    by_language[lang] = by_language.get(lang, 0) + k[langs[i:i + 256] == lang].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([None, *by_language], pa.string()),
                                          pa.array([x.tobytes() for x in (products, *by_language.values())], pa.binary())], ["lang", "sums"])

    m = kernel.landmarks.shape[1]
    products, by_language = np.zeros((m, m)), np.zeros((m, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    for r in sample.select("lang", "text").repartition(SUMMING_TASKS).mapInArrow(sums, "lang string, sums binary").toLocalIterator():
        if r.lang is None:
            products += np.frombuffer(r.sums).reshape(m, m)
        else:
            by_language[:, column[r.lang]] += np.frombuffer(r.sums)
    among = (kernel.landmarks.T @ kernel.landmarks).astype(float)
    values, vectors = np.linalg.eigh(among)
    keep = values > 1e-6 * values[-1]
    to_space = vectors[:, keep] / np.sqrt(values[keep])
    solved = np.linalg.solve(to_space.T @ products @ to_space + ridge * sample.count() * np.eye(to_space.shape[1]), to_space.T @ by_language)
    return LanguageModel(kernel, languages, to_space @ solved)


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``documents``.

    Only the text counts. Null texts and texts without a letter are ``und`` with score 0, and so
    is every text without a model. Repeated rows are each returned.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = list(model.predict(b.column("text").to_pylist())) if model else [(UNKNOWN, 0.0)] * len(b)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out():
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out, then predict all: ``doc_id, held_out, lang_pred, score``."""
    model = train(documents.where(~held_out()))
    return predict_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(documents: DataFrame, least_score: float = 0.2) -> DataFrame:
    """``documents`` without those in no language: no letter, or unlike every language learned.

    Where no document has a label to learn from, all with a letter stay.
    """
    model = train(documents.where(~held_out()))
    fields = documents.schema

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([lang != UNKNOWN and score >= least_score
                                     for lang, score in model.predict(b.column("text").to_pylist())], pa.bool_()))

    return documents.mapInArrow(keep, fields) if model else documents.where("text rlike '\\\\p{L}'")
