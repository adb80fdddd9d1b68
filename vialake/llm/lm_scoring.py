"""Score texts by how likely a language model finds them, bit by bit.

A text's bytes are its words, lower-cased from A to Z and parted by single
spaces, and an end.  Each bit is predicted by several models, each from counts
under the hash of the preceding bytes that it looks at: a fixed number, across
the bounds of words, or those of the word so far.  A logistic mixer combines their predictions with weights chosen by the
bit's place and by how much the longer contexts have seen; it learns online,
with a bit's own occurrence taken out of the counts.  Last, an adaptive map
corrects each mixed probability by how often bits predicted so have been 1.  A
text's score is the sum over all its bits.

All counts come from all training texts.  The tables that every task gets have
fixed sizes.  A byte's prediction depends on the few bytes before it only, so
equal runs of bytes are counted, learned from and predicted together.

Null texts count as empty and consist of an end.  Documents without a
``doc_id`` are trained on.  Without training texts every bit is even.
No documents, no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm.language import held_out
from vialake.llm.tables import keep
from vialake.sources.tables import read_table

#: Preceding bytes that each model looks at, less than ``REACH``; ``WORD``: those of the word so far.
WORD = -1
ORDERS = (WORD, 1, 2, 3, 4, 6)
REACH = 7
#: Bytes of the word so far that its model looks at, at most.
WORD_BYTES = 6
#: Counts that each model has for either bit, a power of two.
SLOTS = 1 << 21
#: Characters of text whose words are looked up together.
BLOCK_CHARACTERS = 30_000_000
#: Bytes of text cut into runs together, and runs that are predicted as one array, which fits a core's cache.
SLICE_BYTES, SLICE_RUNS = 250_000, 5_000
#: Bytes of text whose runs are counted together.
COUNTED_BYTES = 500_000
#: Runs that the mixer learns from at a time.
STEP_RUNS = 1_000
#: Distinct runs whose counts or scores a task has a place for.
HELD_RUNS = 1 << 22
#: Parts that distinct runs are dealt over by hash, to be added up.
RUN_PARTS = 1 << 10
#: The training texts' rest: one document in ``FOLDS`` is kept aside.
FOLDS, FOLD = 7, 2

#: Marks a free place, as no run has all bits set.
NO_RUN = ~np.uint64(0)

_END = b""  # no word is empty
_GATES = 2 * 8 * (len(ORDERS) + 1)
_STEPS = 33  # of the adaptive map, over log odds from -8 to 8
_COUNT_SLICE = 1 << 15


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased from A to Z."""
    return (text or "").encode("utf-8").lower().split()


def runs(texts: list[list[bytes]], at_once: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of ``texts`` (lists of words) behind those before it, as one number, and its text's, in parts of bounded size."""
    spelled = [b" ".join(words) + b"\n" for words in texts]
    ends = np.cumsum([len(t) for t in spelled])
    raw = b"".join(bytes(REACH) + t for t in spelled)  # nothing of one text precedes another
    every = np.ndarray(len(raw) - REACH, ">u8", raw, strides=1)
    reach = np.uint64((1 << 8 * (max(*ORDERS, WORD_BYTES) + 1)) - 1)
    for at in range(0, ends[-1], at_once):
        stop = min(at + at_once, ends[-1])
        first, last = np.searchsorted(ends, [at, stop - 1], side="right")
        run = every[at + REACH * first : stop + REACH * last].astype(np.uint64)
        inner = ends[first:last]  # each is followed by the gap before the next text
        gaps = (inner + REACH * np.arange(first, last) - at - REACH * first)[:, None] + np.arange(REACH)
        sizes = np.diff(inner, prepend=at, append=stop)
        yield np.delete(run, gaps.ravel()) & reach, np.repeat(np.arange(first, last + 1), sizes)


def word_so_far(run: np.ndarray) -> np.ndarray:
    """The bytes before each run's last one that belong to the same word."""
    before = run >> np.uint64(8)
    kept = np.full(len(run), (1 << 8 * WORD_BYTES) - 1, np.uint64)
    for i in reversed(range(WORD_BYTES)):
        byte = before >> np.uint64(8 * i) & np.uint64(255)
        kept[byte == ord(" ")] = (1 << 8 * i) - 1
    return before & kept


def contexts(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each model for the 8 bits of each run's last byte, and the bits."""
    byte = (run & np.uint64(255)).astype(np.uint8)[:, None]
    bits = np.unpackbits(byte, axis=1)
    # The bits of the byte so far, with a leading 1.
    partial = (byte | np.uint32(256)) >> np.arange(8, 0, -1, dtype=np.uint32)
    partial *= np.uint32(0x85EBCA77)
    slots = np.empty((len(ORDERS), len(run), 8), np.int32)
    for i, order in enumerate(ORDERS):
        before = word_so_far(run) if order == WORD else run >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)
        hashed = (before * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        mixed = (hashed[:, None] ^ partial) * np.uint32(0xC2B2AE3D)
        slots[i] = (mixed ^ mixed >> np.uint32(15)) & np.uint32(SLOTS - 1)
    return slots.reshape(len(ORDERS), -1), bits.ravel()


def merge_counts(
    found: np.ndarray, times: np.ndarray, new: np.ndarray, new_times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of distinct runs as one, with their added counts; ``times`` is changed in place.

    Only the new ones are looked up, so that little more than the result is held in memory.
    """
    at = np.searchsorted(found, new)
    there = at < len(found)
    there[there] = found[at[there]] == new[there]
    times[at[there]] += new_times[there]
    return np.insert(found, at[~there], new[~there]), np.insert(times, at[~there], new_times[~there])


def _place(run: np.ndarray, places: int) -> np.ndarray:
    hashed = run * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashed * np.uint64(places) >> np.uint64(32)).astype(np.int64)


def remember(known: np.ndarray, values: np.ndarray, new: np.ndarray, new_values: np.ndarray) -> np.ndarray:
    """Put distinct ``new`` runs and their values at their places among ``known`` ones; return which had to be left out.

    A place stays with the first run that takes it, as frequent ones come early.
    """
    at, one = np.unique(_place(new, len(known)), return_index=True)
    free = known[at] == NO_RUN
    at, one = at[free], one[free]
    known[at], values[at] = new[one], new_values[one]
    left = np.ones(len(new), bool)
    left[one] = False
    return left


def count_runs(docs: DataFrame) -> DataFrame:
    """Each distinct ``run`` of bytes of every ``text`` and how many ``times`` it occurs."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[bytes]]]:
        texts, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                texts.append(split_words(text.as_py()))
                size += len(text.as_py() or "") + 1
                if size >= COUNTED_BYTES:
                    yield texts
                    texts, size = [], 0
        if texts:
            yield texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_times = np.full(HELD_RUNS, NO_RUN), np.zeros(HELD_RUNS, np.int64)
        found, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # those without a place
        for texts in gathered(batches):
            for run, _ in runs(texts, COUNTED_BYTES):
                at = _place(run, HELD_RUNS)
                there = known[at] == run
                np.add.at(known_times, at[there], 1)
                new, new_times = np.unique(run[~there], return_counts=True)
                left = remember(known, known_times, new, new_times)
                found, times = merge_counts(found, times, new[left], new_times[left])
                if len(found) >= HELD_RUNS:
                    yield parted(found, times)
                    found, times = found[:0], times[:0]
        yield parted(found, times)
        for at in range(0, HELD_RUNS, HELD_RUNS // 16):  # places of a part are neighbours
            held, held_times = known[at : at + HELD_RUNS // 16], known_times[at : at + HELD_RUNS // 16]
            yield parted(held[held_times > 0], held_times[held_times > 0])

    def parted(run: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        part = _place(run, RUN_PARTS).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        run, times = run[order], times[order]
        used, first = np.unique(part[order], return_index=True)
        cuts = [slice(*c) for c in zip(first, [*first[1:], len(run)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([run[c].tobytes() for c in cuts], pa.binary()), pa.array([narrow(times[c]) for c in cuts], pa.binary())],
            ["part", "runs", "times"],
        )

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in parts:
            for raw, raw_times in zip(batch.column("runs"), batch.column("times")):
                run = np.frombuffer(raw.as_buffer(), np.uint64)
                order = np.argsort(run)
                found, times = merge_counts(found, times, run[order], widen(raw_times.as_buffer(), len(run))[order])
        mixed = np.argsort(_place(found, 1 << 32))  # the mixer learns from them in this order
        yield pa.RecordBatch.from_arrays([pa.array(found[mixed].astype(np.int64)), pa.array(times[mixed])], ["run", "times"])

    found = docs.select("text").mapInArrow(count, "part int, runs binary, times binary")
    return found.groupBy("part").applyInArrow(add, "run long, times long")


def narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def widen(raw: pa.Buffer, n: int) -> np.ndarray:
    """The ``n`` counts that :func:`narrow` wrote."""
    return np.frombuffer(raw, f"<u{raw.size // n}").astype(np.int64)


def bits_of(batches: Iterator[pa.RecordBatch], at_once: int = SLICE_RUNS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots and bits of the last bytes of counted runs, ``at_once`` runs at most, and how often each occurs."""
    for whole in batches:
        for start in range(0, whole.num_rows, at_once):
            batch = whole.slice(start, at_once)
            times = batch.column("times").to_numpy()
            yield *contexts(batch.column("run").to_numpy().astype(np.uint64)), np.repeat(times, 8)


@dataclass
class BitModel:
    """Counts of 0 and 1 by model and slot, mixing weights by gate, and the adaptive map."""

    counts: np.ndarray | None  # not needed once ``tables`` are made
    weights: np.ndarray
    refined: np.ndarray | None = None

    @cached_property
    def tables(self) -> list[np.ndarray]:
        """What :meth:`look_up` gives for each slot of each model."""
        return [self.look_up(i, *(c.astype(np.float32) for c in both)) for i, both in enumerate(self.counts)]

    def look_up(self, i: int, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Log odds by counts of model ``i``, as the bits of single floats.

        The last two bits, too small to matter, say whether the slot has been seen
        at least twice and whether the word so far is frequent.  So a slot costs one access to memory.
        """
        seen = zeros + ones
        odds = np.log((np.maximum(ones, 0) + np.float32(0.05)) / (np.maximum(zeros, 0) + np.float32(0.05)))
        found = odds.view(np.uint32) & np.uint32(0xFFFFFFFC) | (seen >= 2) * np.uint32(2)
        return found | (seen >= 30) if ORDERS[i] == WORD else found

    def predict(self, slots: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds by model, gate and mixed log odds of each bit; ``own`` bits are taken out of the counts."""
        found = np.empty(slots.shape, np.uint32)
        gate = np.zeros(slots.shape[1], np.uint32)
        for i, s in enumerate(slots):
            if own is None:
                self.tables[i].take(s, out=found[i], mode="clip")
            else:
                zeros, ones = (c.take(s, mode="clip").astype(np.float32) for c in self.counts[i])
                found[i] = self.look_up(i, zeros - (own == 0), ones - (own == 1))
            np.maximum(gate, (found[i] & np.uint32(2)) * np.uint32(i + 1), out=gate)
        gate |= found[ORDERS.index(WORD)] & np.uint32(1)
        gate = (gate.reshape(-1, 8) * np.intp(8) + np.arange(8)).ravel()
        odds = found.view(np.float32)
        mixed = sum(o * w.take(gate, mode="clip") for o, w in zip(odds, np.ascontiguousarray(self.weights.T)))
        return odds, gate, np.clip(mixed, -12, 12)

    def run_scores(self, run: np.ndarray) -> np.ndarray:
        """Log10 probability of each run's last byte after the others."""
        scores = np.empty(len(run))
        for at in range(0, len(run), SLICE_RUNS):
            slots, bits = contexts(run[at : at + SLICE_RUNS])
            p = self.refine(*self.predict(slots)[1:])
            scores[at : at + SLICE_RUNS] = np.log10(np.where(bits == 1, p, 1 - p).reshape(-1, 8).prod(axis=1))
        return scores

    def text_scores(self, texts: list[list[bytes]], known: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, given as a list of words.

        ``known`` runs and their ``scores``, placed by hash, are remembered from call to call.
        """
        total = np.zeros(len(texts))
        for run, text in runs(texts):
            at = _place(run, len(known))
            found = scores[at]
            missed = np.flatnonzero(known[at] != run)
            new, which = np.unique(run[missed], return_inverse=True)
            new_scores = self.run_scores(new)
            found[missed] = new_scores[which]
            remember(known, scores, new, new_scores)
            total += np.bincount(text, found, len(texts))
        return total

    def refine(self, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-mixed.astype(np.float64)))
        if self.refined is None:
            return p
        return (p + self.refined[gate % 8 * _STEPS + _step(mixed)]) / 2


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(mixed, -8, 8) + 8) * 2).astype(np.int64)


def count_bits(counted: DataFrame) -> np.ndarray:
    """Counts of 0 and 1 under each slot of each model, over all ``counted`` runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 2 * SLOTS), np.uint32)
        seen = 0
        for slots, bits, times in bits_of(batches):
            seen += int(times.sum())
            if seen >= 1 << 32 and counts.dtype == np.uint32:  # a slot might overflow
                counts = counts.astype(np.uint64)
            times = times.astype(counts.dtype)
            for i, s in enumerate(slots):
                np.add.at(counts[i], s + bits.astype(np.int32) * SLOTS, times)
        flat = counts.reshape(-1, _COUNT_SLICE)
        used = np.flatnonzero(flat.any(axis=1))
        for i in range(0, len(used), 32):
            some = used[i : i + 32]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), pa.array([narrow(flat[j]) for j in some], pa.binary())], ["part", "counts"]
            )

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNT_SLICE, np.int64)
        for batch in parts:
            for raw in batch.column("counts"):
                total += widen(raw.as_buffer(), _COUNT_SLICE)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    # Each task returns whole tables, so there are only as many as can run at once.
    few = counted.coalesce(counted.sparkSession.sparkContext.defaultParallelism)
    summed = few.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).toArrow()
    counts = np.zeros((len(ORDERS) * 2 * SLOTS // _COUNT_SLICE, _COUNT_SLICE), np.float32)
    for part, raw in zip(summed.column("part").to_pylist(), summed.column("counts")):
        counts[part] = np.frombuffer(raw.as_buffer(), np.float32)
    counts = counts.reshape(len(ORDERS), 2, SLOTS)
    for both in counts:
        # Half the memory: exact up to 2,048, and a slot's two counts keep their ratio.
        both *= np.minimum(1, 60_000 / np.maximum(both.max(axis=0), 1))
    return counts.astype(np.float16)


def learn_mixing(counted: DataFrame, counts: np.ndarray) -> BitModel:
    """Train a mixer in each task, online over its runs, and take their average; fill the adaptive map."""
    model = BitModel(counts, np.full((_GATES, len(ORDERS)), 1 / len(ORDERS), np.float32))
    shared = counted.sparkSession.sparkContext.broadcast(model)
    size = _GATES * len(ORDERS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BitModel(shared.value.counts, shared.value.weights.copy())
        squares = np.full(own.weights.shape, 1e-3)
        refined = np.zeros((2, 8 * _STEPS))
        seen = 0.0
        for slots, bits, times in bits_of(batches, STEP_RUNS):
            odds, gate, mixed = own.predict(slots, bits)
            error = (bits - 1 / (1 + np.exp(-mixed))) * times
            slope = np.stack([np.bincount(gate, error * o, _GATES) for o in odds], axis=1)
            slope /= np.maximum(np.bincount(gate, times, _GATES), 1)[:, None]
            squares += slope**2
            own.weights += (0.05 * slope / np.sqrt(squares)).astype(np.float32)
            at = gate % 8 * _STEPS + _step(mixed)
            refined += np.stack([np.bincount(at, times * (bits == b), 8 * _STEPS) for b in (0, 1)])
            seen += times.sum(dtype=np.float64)
        values = np.concatenate([own.weights.ravel() * seen, refined.ravel(), [seen]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    rows = counted.mapInArrow(train, "at long, value double").groupBy("at").agg(F.sum("value")).orderBy("at").toArrow()
    shared.destroy()  # every executor has a copy of the tables on its disk
    values = rows.column(1).to_numpy()
    if len(values) and values[-1] > 0:
        model.weights = (values[:size] / values[-1]).reshape(_GATES, -1).astype(np.float32)
        zeros, ones = values[size:-1].reshape(2, -1)
        even = 1 / (1 + np.exp(-np.tile(np.arange(_STEPS) / 2 - 8, 8)))
        model.refined = (ones + 2 * even) / (zeros + ones + 2)
    _ = model.tables  # all that predicting needs from now on
    model.counts = None
    return model


def code_words(docs: DataFrame, model: BitModel) -> DataFrame:
    """The texts of ``docs`` as numbers of words within their block, and the words of each block.

    Rows with ``codes`` are documents, with the ``score`` that ``model`` gives them.  Rows with ``words`` list words of a block
    from number ``first`` on and how often its training documents have each.
    """
    schema = "block long, doc_id long, held_out boolean, codes binary, score double, first int, words array<binary>, trained array<int>"
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.float64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int32())]
    names = ["block", "doc_id", "held_out", "codes", "score", "first", "words", "trained"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def scored(rows: list[tuple], texts: list[list[bytes]], remembered: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        scores = shared.value.text_scores(texts, *remembered).tolist()
        return batch_of([(*r, score, None, None, None) for r, score in zip(rows, scores)])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        numbers: dict[bytes, int] = {}
        trained, size = np.zeros(1 << 16, np.int32), 0
        remembered = np.full(HELD_RUNS, NO_RUN), np.zeros(HELD_RUNS, np.float32)

        def listed() -> Iterator[pa.RecordBatch]:
            words = list(numbers)
            for i in range(0, len(words), 50_000):
                yield batch_of([(block, None, None, None, None, i, words[i : i + 50_000], trained[i : min(i + 50_000, len(words))])])

        for batch in batches:
            rows, texts = [], []
            for doc_id, aside, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), batch.column("text")):
                texts.append(split_words(text.as_py()))
                codes = np.array([numbers.setdefault(w, len(numbers)) for w in (*texts[-1], _END)], "<i4")
                if len(numbers) > len(trained):
                    trained = np.concatenate([trained, np.zeros(len(numbers), np.int32)])
                if not aside:
                    np.add.at(trained, codes, 1)
                rows.append((block, doc_id, aside, codes.tobytes()))
                size += len(text.as_py() or "") + 1
                if len(rows) >= 250 or size >= BLOCK_CHARACTERS:
                    yield scored(rows, texts, remembered)
                    rows, texts = [], []
                if size >= BLOCK_CHARACTERS:
                    yield from listed()
                    numbers.clear()
                    trained[:] = 0
                    block, size = block + 1, 0
            if rows:
                yield scored(rows, texts, remembered)
        if numbers:
            yield from listed()

    return docs.select("doc_id", "held_out", "text").mapInArrow(code, schema)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``docs``, trained on those that aren't ``held_out``.

    ``n_tokens`` and ``n_known`` count all tokens and those of the training texts,
    ``train_tokens`` the latter's length.  ``base_score`` is the log10 probability
    by smoothed word counts, ``score`` the model's.
    """
    counted = keep(count_runs(docs.where("not held_out")), "byte_runs")
    coded = keep(code_words(docs, learn_mixing(counted, count_bits(counted))), "coded_texts")
    listed = coded.where("words is not null").select("block", "first", F.posexplode(F.arrays_zip("words", "trained")).alias("at", "w"))
    listed = listed.select("block", (F.col("first") + F.col("at")).alias("code"), F.col("w.words").alias("word"), F.col("w.trained").alias("n"))
    counts = keep(listed.groupBy("word").agg(F.sum("n").alias("c")), "word_counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    tokens, distinct = total[0], total[1]
    found = listed.select("block", "code", "word").join(counts, "word").select(F.col("block").alias("of"), "code", "c")

    def add_up(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        code = words["code"].to_numpy()
        c = np.zeros(len(words))
        c[code] = words["c"].to_numpy()
        rows = []
        for raw in texts["codes"]:
            codes = np.frombuffer(raw, "<i4")
            base = np.log10(c[codes] + 1).sum() - len(codes) * np.log10(tokens + distinct + 1)
            rows.append((len(codes), int((c[codes] > 0).sum()), base))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score"])
        return out.assign(score=texts["score"].to_numpy(), doc_id=texts["doc_id"].to_numpy(), held_out=texts["held_out"].to_numpy(), train_tokens=tokens)

    texts = coded.where("codes is not null").select("block", "doc_id", "held_out", "codes", "score")
    return (
        texts.groupBy("block")
        .cogroup(found.groupBy("of"))
        .applyInPandas(
            add_up,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents``, trained on six sevenths of them; see :func:`score_texts`."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(folds=FOLDS, fold=FOLD).alias("held_out")))
