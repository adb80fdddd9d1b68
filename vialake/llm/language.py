"""Name the language of each document by its words.

Known words are scored by how often each language uses them.  An unseen word is
scored by its character n-grams instead: by the longest that are known, else by
the next shorter ones, down to single letters.  A document's language is the
one under which its words are likeliest.

Words and n-grams are counted over all training documents.  Known are those
that make up at least a given share of a language's words, so the model's size
is bounded by that share and not by the corpus.

A text fits its language as far as it consists of words and n-grams that are
common there, measured by how far the language's labelled documents do.

Null texts and texts without letters get the language ``und`` and score 0; so
do all texts if no training document has a language.  Documents without a
``doc_id`` are trained on.  No documents, no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm.tables import keep, small_batches
from vialake.sources.tables import read_table

UNKNOWN = "und"
#: Words known at most, over all languages: a word is known if it makes up this part of its language's share.
KNOWN_WORDS = 200_000
#: The same for the n-grams of each length.
KNOWN_NGRAMS = 50_000
LONGEST_NGRAM = 4

#: Texts that fit less are in none of the languages; all 2,499 documents kept from training fitted by 0.6 at least.
FITS = 0.5

#: Runs of letters, and of numerals that Python also takes for parts of words.
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = regex.compile(r"\p{L}+")
#: Unseen words that a worker remembers, and words of a text that are added up at a time.
_REMEMBERED, _AT_ONCE = 100_000, 50_000
_PREDICTION = "struct<lang_pred: string, score: double>"


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    words = _WORD.findall(text.lower()) if text else []
    if words and not text.isascii() and not all(map(str.isalpha, words)):
        return [letters for w in words for letters in ((w,) if w.isalpha() else _LETTERS.findall(w))]
    return words


def sum_rows(table: np.ndarray, rows: list[int]) -> np.ndarray:
    """The sum of the given rows, some of which may repeat; takes a bounded number of them at a time."""
    parts = [table.take(rows[i : i + _AT_ONCE], axis=0).sum(axis=0) for i in range(0, len(rows), _AT_ONCE)]
    return parts[0] if len(parts) == 1 else np.sum(parts, axis=0) if parts else np.zeros(table.shape[1])


class _Sums:
    """Adds up what words stand for: rows of a table, to which unseen words are added as they come."""

    def __init__(self, rows: dict[str, int], known: np.ndarray, unseen: Callable[[str], np.ndarray]) -> None:
        self.rows, self.known, self.unseen = rows, len(known), unseen
        self.values = np.concatenate([known, np.zeros((_REMEMBERED, known.shape[1]))])
        self.more: dict[str, int] = {}

    def _row(self, word: str) -> int:
        at = self.more.get(word)
        if at is None:
            at = self.more[word] = self.known + len(self.more)
            self.values[at] = self.unseen(word)
        return at

    def of(self, words: list[str]) -> np.ndarray:
        total = np.zeros(self.values.shape[1])
        for start in range(0, len(words), _AT_ONCE):
            some = words[start : start + _AT_ONCE]
            if len(self.more) + len(some) > _REMEMBERED:
                self.more.clear()
            rows = list(map(self.rows.get, some))
            if None in rows:
                rows = [self._row(w) if at is None else at for w, at in zip(some, rows)]
            total += sum_rows(self.values, rows)
        return total


@dataclass
class LanguageModel:
    """Log frequencies by language of known words and n-grams; these are marked by a leading space.

    ``common`` tells in which languages each is common.
    """

    languages: list[str]
    rows: dict[str, int]
    logs: np.ndarray
    common: np.ndarray

    def _known_ngrams(self, word: str, n: int) -> list[int]:
        """Rows of a word's known n-grams."""
        text = f"<{word}>" if n > 1 else word
        found = map(self.rows.get, [" " + text[i : i + n] for i in range(len(text) - n + 1)])
        return [at for at in found if at is not None]

    def _unseen_logs(self, word: str) -> np.ndarray:
        for n in range(LONGEST_NGRAM, 0, -1):
            if found := self._known_ngrams(word, n):
                return sum_rows(self.logs, found) / len(found)
        return np.zeros(len(self.languages))

    def _unseen_share(self, word: str) -> np.ndarray:
        return sum_rows(self.common, self._known_ngrams(word, LONGEST_NGRAM)) / max(len(word) + 3 - LONGEST_NGRAM, 1)

    @cached_property
    def _logs(self) -> _Sums:
        return _Sums(self.rows, self.logs, self._unseen_logs)

    @cached_property
    def _shares(self) -> _Sums:
        return _Sums(self.rows, self.common, self._unseen_share)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = self._logs.of(words)
        likelihood = np.exp(total - total.max())
        best = int(likelihood.argmax())
        return self.languages[best], float(likelihood[best] / likelihood.sum())

    def common_share(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and how far the text consists of words and n-grams that are common there."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        best = int(self._logs.of(words).argmax())
        return self.languages[best], float(self._shares.of(words)[best] / len(words))


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's CRC-32 falls into ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def _frequent(
    counts: DataFrame, key: str, names: list[str], totals: list[int], most: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Keys that make up enough of a language's total, at most ``most``; their log frequencies, and which languages those are."""
    share = F.greatest(*[F.col(c) / t for c, t in zip(names, totals)], F.lit(0.0))
    rows = counts.where(share >= len(names) / most).select(key, F.array(*names).alias("n")).toArrow()
    numbers = np.array(rows.column("n").to_pylist(), np.float64).reshape(-1, len(names))
    logs = np.log((numbers + 0.5) / (np.array(totals, np.float64) + 1))
    return rows.column(key).to_pylist(), logs, numbers / totals >= len(names) / most


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the words of ``text`` by ``lang`` over all ``docs`` that have both."""
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0), bool))
    names = [f"n{i}" for i in range(len(languages))]
    words = docs.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counts = keep(
        words.groupBy("word").agg(*[F.count_if(F.col("lang") == lang).alias(n) for lang, n in zip(languages, names)]),
        "language_words",
    )
    lengths = range(1, LONGEST_NGRAM + 1)
    texts = {n: F.concat(F.lit("<"), "word", F.lit(">")) if n > 1 else F.col("word") for n in lengths}
    # A word's length tells how many n-grams it has, so their totals need no list of them.
    each = [F.lit(1), *[F.greatest(F.length(texts[n]) - (n - 1), F.lit(0)) for n in lengths]]
    sums = [n or 1 for n in counts.agg(*[F.sum(F.col(c) * times) for times in each for c in names]).first()]
    totals = [sums[i : i + len(names)] for i in range(0, len(sums), len(names))]
    keys, *tables = _frequent(counts, "word", names, totals[0], KNOWN_WORDS)
    parts = [tables]
    for n, text in texts.items():
        grams = F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i: F.substring(text, i, F.lit(n)))
        of_words = counts.where(F.length(text) >= n).select(F.explode(grams).alias("gram"), *names)
        by_gram = of_words.groupBy("gram").agg(*[F.sum(c).alias(c) for c in names])
        found, *tables = _frequent(by_gram, "gram", names, totals[n], KNOWN_NGRAMS)
        keys += [" " + g for g in found]
        parts.append(tables)
    return LanguageModel(languages, {k: i for i, k in enumerate(keys)}, *map(np.concatenate, zip(*parts)))


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A column with ``lang_pred`` and ``score`` (0 to 1) of each text."""
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, _PREDICTION)(text)


def common_share_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A column with ``lang_pred`` of each text and the ``share`` of it that is common in that language."""
    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.common_share(t.as_py()) for t in texts]
            languages, shares = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "share"])

    return F.arrow_udf(measure, "struct<lang_pred: string, share: double>")(text)


def with_fit(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the ``fit`` of each text to its likeliest language: about 1 if it fits as well as others do.

    What is usual in a language is the mean share over all its labelled
    documents.  Texts are measured once, and the measures kept beside them.
    """
    with small_batches(spark):
        measured = keep(docs.withColumn("found", common_share_of(spark, model)), "language_shares")
    right = measured.where("lang = found.lang_pred and found.share > 0")
    usual = {r["lang"]: r["share"] for r in right.groupBy("lang").agg(F.avg("found.share").alias("share")).collect()}
    of_language = F.lit(1.0)
    for lang, share in usual.items():
        of_language = F.when(F.col("found.lang_pred") == lang, share).otherwise(of_language)
    return measured.select(*docs.columns, (F.col("found.share") / of_language).alias("fit"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, trained on three quarters of them.

    ``doc_id``, ``held_out`` (not trained on), ``lang_pred`` and ``score``.
    """
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
