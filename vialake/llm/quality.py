"""Score the quality of documents with two classifiers that teach each other.

One classifier sees what a text consists of: how often hashed pairs of bytes and
each sign occur, and how much it repeats itself; the other sees the page around it: source, language, length and layout.
Both start from the labelled documents.  In each round, either names the
unlabelled documents it is surest of, and these join the training rows of the
other one.  At last both are calibrated on labelled documents kept aside and
combined into one probability, which is computed for every document.

The classifiers are fitted on at most ``SAMPLE`` labelled and as many
unlabelled documents, chosen by a hash of their ids from all of them.

A document without text, or with an empty one, scores 0.  If the labels don't
hold both classes, every other document scores the share of good ones among
them, or 1 without any.  Labels of unknown documents, null labels and null
``doc_id``s are left out of the training; of a document's differing labels the
lowest counts.  No documents, no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.sources.tables import read_table

SAMPLE = 10_000
ROUNDS = 4
#: Rows that a classifier hands to the other one in a round, at most, and how sure it must be of them.
SHARED_ROWS = 500
SURE = 0.95
#: Documents that score at least this are good enough.
GOOD = 0.3

_PAIRS, _REPEATS = 256, 4
#: ASCII characters other than letters.
_SIGNS = np.array([c for c in range(128) if not chr(c).isalpha()])
TEXT_FEATURES = _PAIRS + len(_SIGNS) + _REPEATS
_SOURCES, _LANGUAGES, _LAYOUT = 64, 16, 5
PAGE_FEATURES = _SOURCES + _LANGUAGES + _LAYOUT


def text_features(raw: bytes) -> np.ndarray:
    """Square roots of the frequencies of hashed byte pairs and of signs, and measures of repetition."""
    b = np.frombuffer(raw, np.uint8)
    wide = b.astype(np.uint16)
    pairs = (wide[:-1] * np.uint16(40503) + wide[1:] * np.uint16(30011)) >> 8
    signs = np.bincount(b, minlength=256)[_SIGNS]
    words = raw.split() or [b""]
    used = Counter(words)
    repeats = [
        len(zlib.compress(raw, 1)) / (len(raw) + 20),
        used.most_common(1)[0][1] / len(words),
        len(used) / len(words),
        np.log(len(used) + 1) / np.log(len(words) + 1.01),
    ]
    shares = np.concatenate([np.bincount(pairs, minlength=_PAIRS), signs]) / max(len(b), 1)
    return np.concatenate([np.sqrt(shares), repeats])


def page_features(raw: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language by hash, length, and how lines and words are laid out."""
    x = np.zeros(PAGE_FEATURES)
    x[zlib.crc32((source or "").encode("utf-8")) % _SOURCES] = 1
    x[_SOURCES + zlib.crc32((lang or "").encode("utf-8")) % _LANGUAGES] = 1
    lines, spaces, size = raw.count(b"\n") + 1, raw.count(b" ") + 1, len(raw) + 1
    x[-_LAYOUT:] = np.log([size, lines, size / lines, size / spaces, spaces / lines])
    return x


@dataclass
class Classifier:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> Classifier:
    """Newton's method on the penalised likelihood."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = 1
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    penalty = np.full(z.shape[1], ridge)
    penalty[0] = 1e-6
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (y - p) - penalty * w
        curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return Classifier(mean, scale, w)


@dataclass
class QualityModel:
    """The two classifiers and how their calibrated views combine; ``constant`` where there was nothing to learn."""

    text: Classifier | None = None
    page: Classifier | None = None
    combined: Classifier | None = None
    constant: float = 1.0

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        if self.combined is None:
            return np.full(len(text), self.constant)
        views = np.column_stack([self.text.logit(text), self.page.logit(page)])
        return 1 / (1 + np.exp(-self.combined.logit(views)))


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit on rows labelled 0 or 1; rows labelled -1 are the ones that the classifiers label for each other."""
    known = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        return QualityModel(constant=float(labels[known].mean()) if len(known) else 1.0)
    aside = known[::4]  # for calibration; rows come in order of a hash
    training = np.setdiff1d(known, aside)
    if min(len(np.unique(labels[aside])), len(np.unique(labels[training]))) < 2:
        aside = training = known
    views = [text, page]
    rows, given = [training, training], [labels[training], labels[training]]
    free = np.flatnonzero(labels < 0)
    good = labels[training].mean()
    models = [fit(v[r], y) for v, r, y in zip(views, rows, given)]
    for _ in range(rounds):
        for own, other in ((0, 1), (1, 0)):
            left = np.setdiff1d(free, rows[other])
            p = 1 / (1 + np.exp(-models[own].logit(views[own][left])))
            for label, sure, share in ((1, p, good), (0, 1 - p, 1 - good)):
                surest = np.argsort(-sure, kind="stable")[: max(1, round(SHARED_ROWS * share))]
                surest = surest[sure[surest] >= SURE]
                rows[other] = np.concatenate([rows[other], left[surest]])
                given[other] = np.concatenate([given[other], np.full(len(surest), label)])
        models = [fit(v[r], y) for v, r, y in zip(views, rows, given)]
    logits = np.column_stack([m.logit(v[aside]) for m, v in zip(models, views)])
    return QualityModel(models[0], models[1], fit(logits, labels[aside]))


def _features(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, page = np.zeros((len(texts), TEXT_FEATURES)), np.zeros((len(texts), PAGE_FEATURES))
    for i, (t, s, lang) in enumerate(zip(texts, sources, languages)):
        raw = (t.as_py() or "").encode("utf-8")
        text[i], page[i] = text_features(raw), page_features(raw, s.as_py(), lang.as_py())
    return text, page


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``docs`` and the ``quality`` (0 or 1) that ``labels`` gives some of them."""
    labelled = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chance = F.xxhash64("doc_id")
    ids = docs.where(F.col("doc_id").isNotNull() & (F.coalesce(F.length("text"), F.lit(0)) > 0)).select("doc_id").distinct()
    marked = ids.join(labelled, "doc_id", "left")
    chosen = marked.where("quality is not null").orderBy(chance).limit(sample).unionAll(
        marked.where("quality is null").orderBy(chance).limit(sample)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = np.column_stack(_features(b.column("text"), b.column("source"), b.column("lang"))).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("quality"), pa.array([x.tobytes() for x in both], pa.binary())],
                ["doc_id", "quality", "features"],
            )

    rows = (
        docs.select("doc_id", "text", "source", "lang")
        .join(F.broadcast(chosen), "doc_id")  # at most twice ``sample`` ids
        .select("doc_id", "text", "source", "lang", F.coalesce("quality", F.lit(-1)).cast("int").alias("quality"))
        .mapInArrow(describe, "doc_id long, quality int, features binary")
        .orderBy(chance, "features")
        .toArrow()
    )
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), "<f4").reshape(-1, TEXT_FEATURES + PAGE_FEATURES)
    features = features.astype(np.float64)
    return co_train(features[:, :TEXT_FEATURES], features[:, TEXT_FEATURES:], rows.column("quality").to_numpy())


def quality_of(spark: SparkSession, model: QualityModel) -> Column:
    """The probability that a document is good, from its ``text``, ``source`` and ``lang``."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sources, languages in batches:
            scores = [np.zeros(0)]
            for i in range(0, len(texts), 1000):
                part = [c.slice(i, 1000) for c in (texts, sources, languages)]
                scores.append(shared.value.score(*_features(*part)))
            yield pa.array(np.concatenate(scores))

    has_text = F.coalesce(F.length("text"), F.lit(0)) > 0
    return F.when(has_text, F.arrow_udf(score, "double")("text", "source", "lang")).otherwise(0.0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``score`` and whether the document is ``good``, for every document."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", quality_of(spark, model).alias("score")).withColumn("good", F.col("score") >= GOOD)
