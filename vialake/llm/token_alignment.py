"""Align the tokens of two tokenizers: which tokens of one cover the bytes of which of the other.

Both tokenizers cover the same bytes, a space and the text.  Every token points to
the farthest-right token of the other tokenizer that it overlaps; following
these pointers, twice as far each time, leads every token of a group to the same
last token.  Groups are thus the smallest runs of bytes at whose ends both
tokenizers end a token.  Each overlap is a link; links are counted by pair of ids
over all documents, and each document's links are then looked up in these counts.

Neither tokenizer joins a space to what stands before it, nor a punctuation mark to a
letter, so texts are cut there and every distinct piece is aligned once for as long as a
worker remembers it.  The counts
of pairs are broadcast in parts of at most ``PAIRS``, each adding what it knows.

The first tokenizer is a byte-level one of the ``tokenizers`` library, the second a
``sentencepiece`` model that puts a space before the text.  Strings of special tokens
are plain text.  Texts that are null or empty, or that the tokens of either don't
spell exactly, have no tokens, groups or links.  Repeated rows count as often as they
occur.  Without documents there are no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vialake.llm.bpe import byte_characters, tokenizer_path
from vialake.llm.near_duplicates import file_row
from vialake.llm.tables import keep
from vialake.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Pairs of ids whose counts are broadcast at once.
PAIRS = 3_000_000
#: Pieces of text that a worker remembers, about, and characters of texts that it aligns at a time.
REMEMBERED = 600_000
BLOCK_CHARACTERS = 2_000_000

#: Texts are cut before a space that follows no white space, and before a punctuation mark that follows a letter.
_PIECE = re.compile(
    r"(?s:.)[^ .,;:!?]*"
    r"(?:(?:(?<=[\t-\r \x85\xa0  -     　]) |(?<![A-Za-zÀ-ÖØ-öø-ÿ])[.,;:!?])[^ .,;:!?]*)*"
)
_JOINED = re.compile(r"[^▁]▁|[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]|\n")
_TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
_COUNTED = ["n_best", "count_sum"]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either tokenizer the last B token of its group, by pointer jumping.

    Tokens are given by the offsets where they end.
    """
    # The farthest-right token that one overlaps is the one that holds its last byte.  An A
    # token points to it; so does a B token, unless both end there: then it is the last.
    from_a = np.searchsorted(b_ends, a_ends)
    over = np.searchsorted(a_ends, b_ends)
    from_b = np.where(a_ends[over] == b_ends, np.arange(len(b_ends)), len(b_ends) + over) if len(over) else over
    to = np.concatenate([from_b, from_a])
    while not np.array_equal(further := to[to], to):
        to = further
    return to[len(b_ends) :], to[: len(b_ends)]


class Aligner:
    """Both tokenizers, and the alignment of the pieces of text seen lately; ``written`` tells whether to keep it as text."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes, written: bool) -> None:
        self.written = written
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda t: t[1])
        self.a_bytes = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t, _ in vocabulary]
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(_JOINED.search(p) for p in pieces):
            raise ValueError("the piece model joins what texts are cut between")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.texts: list[str] = []
        self.exact = np.zeros(0, bool)
        self.totals = np.zeros((0, len(_TOTALS)), np.int64)
        self.links = np.zeros(0, np.int64)
        self.counted, self.counted_by = np.zeros((0, len(_COUNTED)), np.int64), None

    def rows_of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The remembered pieces of all texts, in order, and how many each text has."""
        pieces = [_PIECE.findall(" " + t) if t else [] for t in texts]
        new = list({p for some in pieces for p in some if p not in self.rows})
        if new:
            self._align(new)
        rows = [self.rows[p] for some in pieces for p in some]
        return np.array(rows, np.int64), np.array([len(some) for some in pieces])

    def _align(self, pieces: list[str]) -> None:
        a = [e.ids for e in self.a.encode_batch(pieces, add_special_tokens=False)]
        # The space that the model adds and the line end stay tokens of their own.
        b = [ids[2:] for ids in self.b.encode(["\n" + p for p in pieces], num_threads=1)]
        raw = [p.encode() for p in pieces]
        exact = [
            b"".join(map(self.a_bytes.__getitem__, x)) == t == b"".join(map(self.b_bytes.__getitem__, y)) for t, x, y in zip(raw, a, b)
        ]
        a, b = ([ids if good else [] for ids, good in zip(side, exact)] for side in (a, b))
        (a_ids, a_sizes), (b_ids, b_sizes) = (
            (np.array([i for ids in side for i in ids], np.int64), np.array([len(ids) for ids in side])) for side in (a, b)
        )
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_last, b_last = last_of_group(a_ends, b_ends)
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a_ids], "right")
        overlaps = np.searchsorted(b_ends, a_ends) - first + 1
        links = (np.repeat(a_ids, overlaps) << 32) + b_ids[_spread(first, overlaps)]
        a_of, b_of = (np.repeat(np.arange(len(pieces)), sizes) for sizes in (a_sizes, b_sizes))
        groups = np.bincount(b_of[b_last == np.arange(len(b_last))], minlength=len(pieces))
        n_links = np.bincount(a_of, overlaps, len(pieces)).astype(np.int64)

        self.rows.update(zip(pieces, range(len(self.exact), len(self.exact) + len(pieces))))
        if self.written:
            self.texts += self._written(a_ids, a_last, b_ids, b_last, groups)
        self.exact = np.append(self.exact, exact)
        self.totals = np.concatenate([self.totals, np.column_stack([a_sizes, b_sizes, groups, n_links])])
        self.links = np.append(self.links, links)

    @staticmethod
    def _written(a_ids: np.ndarray, a_last: np.ndarray, b_ids: np.ndarray, b_last: np.ndarray, groups: np.ndarray) -> list[str]:
        """The groups of each piece of text: ``a1,a2|b1;a3|b2,b3``."""

        def by_group(ids: np.ndarray, last: np.ndarray) -> list[str]:
            joined, bounds = list(map(str, ids.tolist())), np.flatnonzero(np.diff(last, prepend=-1, append=-1)).tolist()
            return [",".join(joined[i:j]) for i, j in zip(bounds, bounds[1:])]

        both = [f"{x}|{y}" for x, y in zip(by_group(a_ids, a_last), by_group(b_ids, b_last), strict=True)]
        ends = np.cumsum(groups).tolist()
        return [";".join(both[i:j]) for i, j in zip([0, *ends], ends)]

    def pair_counts(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of linked ids and how often they occur, if each remembered piece occurs so many ``times``."""
        weights = np.repeat(times, self.totals[: len(times), 3])
        used = weights > 0
        pairs, at = np.unique(self.links[: len(weights)][used], return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, at, weights[used])
        return pairs, counts

    def count_links(self, part: str, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
        """``n_best`` and ``count_sum`` of every remembered piece, by the counts of one part of the pairs.

        ``pairs`` rise from -1, which stands for none.
        """
        if self.counted_by != part:
            self.counted, self.counted_by = np.zeros((0, len(_COUNTED)), np.int64), part
        done = len(self.counted)
        if done < len(self.totals):
            links = self.links[self.totals[:done, 3].sum() :]
            at = np.searchsorted(pairs, links, "right") - 1
            known = pairs[at] == links
            values = np.column_stack([known & best[at], np.where(known, counts[at], 0)]).astype(np.int64)
            self.counted = np.concatenate([self.counted, _sums(values, self.totals[done:, 3])])
        return self.counted


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of ``values``, so many at a time."""
    running = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return running[ends] - running[ends - sizes]


_LOADED: dict[tuple[int, bool], Aligner] = {}


def _aligner(files: Broadcast, written: bool) -> Aligner:
    """The worker's aligner, kept with what it remembers for the next tasks of the same kind."""
    key = hash(files.value), written
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(*files.value, written)
    return _LOADED[key]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows with about ``BLOCK_CHARACTERS`` characters at a time, and their texts."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BLOCK_CHARACTERS or i + 1 == len(batch):
                yield batch.slice(start, i + 1 - start), texts
                texts, start, size = [], i + 1, 0


def count_pairs(docs: DataFrame, files: Broadcast) -> DataFrame:
    """``pair`` (the A id times 2**32, plus the B id), ``n`` links of it in all ``docs``, and whether it is its B id's ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = _aligner(files, False), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in aligner.pair_counts(times)], ["pair", "n"])

        for _, texts in _blocks(batches):
            if len(aligner.rows) > REMEMBERED:
                yield counted()
                aligner.forget()
                times = np.zeros(0, np.int64)
            rows, sizes = aligner.rows_of(texts)
            good = _sums(~aligner.exact[rows][:, None].astype(bool), sizes)[:, 0] == 0
            more = np.bincount(rows[np.repeat(good, sizes)], minlength=len(aligner.exact))
            more[: len(times)] += times
            times = more
        yield counted()

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = keep(found, "token_pairs").withColumn("b", F.col("pair") % (1 << 32))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # one row for each id of the vocabulary
    return pairs.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align each ``text``: numbers of tokens, groups and links, what the links' counts tell, and the ``groups`` themselves.

    ``docs`` has ``doc_id``, ``text`` and ``row``, a number that tells rows apart.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    pairs = keep(count_pairs(docs, files), "token_pair_counts")
    parts = max(1, -(-pairs.count() // PAIRS))
    part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    aligned = [_align_with(docs, files, pairs.where(part == p)) for p in range(parts)]
    if parts == 1:
        return aligned[0].drop("row")
    same = [F.first(c).alias(c) for c in ["doc_id", *_TOTALS]]  # every part has them
    sums = [F.sum(c).alias(c) for c in _COUNTED]
    others = [t.withColumn("groups", F.lit(None).cast("string")) for t in aligned[1:]]
    return reduce(DataFrame.union, [aligned[0], *others]).groupBy("row").agg(*same, *sums, F.max("groups").alias("groups")).drop("row")


def _align_with(docs: DataFrame, files: Broadcast, pairs: DataFrame) -> DataFrame:
    """Alignments of all texts, with what one part of the pairs' counts tells."""
    table = pairs.orderBy("pair").toArrow()
    columns = [np.append(none, table.column(c).to_numpy()) for c, none in (("pair", -1), ("n", 0), ("best", False))]
    shared = docs.sparkSession.sparkContext.broadcast((os.urandom(8).hex(), *columns))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files, True)
        for batch, texts in _blocks(batches):
            if len(aligner.rows) > REMEMBERED:
                aligner.forget()
            rows, sizes = aligner.rows_of(texts)
            counted = aligner.count_links(*shared.value)
            values = np.column_stack([~aligner.exact[rows], aligner.totals[rows], counted[rows]]).astype(np.int64)
            sums = _sums(values, sizes)
            good = (sums[:, 0] == 0) & (sizes > 0)
            sums[~good] = 0
            written, ends = list(map(aligner.texts.__getitem__, rows.tolist())), np.cumsum(sizes).tolist()
            groups = [";".join(written[e - n : e]) if g else None for e, n, g in zip(ends, sizes.tolist(), good)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, sums[:, 1:].T.copy()), pa.array(groups, pa.string())],
                ["row", "doc_id", *_TOTALS, *_COUNTED, "groups"],
            )

    numbers = ", ".join(f"{c} long" for c in [*_TOTALS, *_COUNTED])
    return docs.select("row", "doc_id", "text").mapInArrow(align, f"row long, doc_id long, {numbers}, groups string")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every text of ``documents``; the groups are given by their digest, none by an empty one."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text", file_row().alias("row"))
    aligned = align_texts(docs, tokenizer_path(name=BYTE_TOKENIZER), tokenizer_path(name=PIECE_TOKENIZER))
    digest = F.when(F.col("groups").isNull(), "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", *_TOTALS, *_COUNTED, digest.alias("groups_sha256"))
