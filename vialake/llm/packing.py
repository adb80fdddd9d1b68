"""Pack tokenised documents into as few training sequences as possible.

Documents are encoded, ended with an end token and, where they are longer than
a sequence, cut into pieces.  Pieces of one length are interchangeable, so the
search works on the number of pieces of each length: at most as many numbers
as a sequence has tokens, however large the corpus.  It is bin completion:
take the largest piece left, enumerate the undominated fillings of the space
around it, best fit first, and backtrack while the waste still allows for a
solution with fewer sequences.  The plan then says which pieces, counted
within their length, go to which sequences, and every piece finds its place
without a shuffle of token ids.

Null texts count as empty and give a piece holding the end token alone.
Repeated rows are packed as often as they occur.  No documents, no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vialake.llm import bpe
from vialake.llm.tables import keep, small_batches
from vialake.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Fillings tried in all before the best solution found so far is taken.
SEARCH_STEPS = 30_000


@dataclass(frozen=True)
class Filling:
    """``sequences`` sequences that all hold ``lengths``."""

    lengths: tuple[int, ...]
    sequences: int


class _Stock:
    """The pieces left, by length."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._find()

    def _find(self) -> None:
        present = np.where(self.counts > 0, np.arange(len(self.counts)), 0)
        #: The longest piece of at most so many tokens; 0: none.
        self.fits = np.maximum.accumulate(present)
        self.lengths = np.flatnonzero(self.counts)[::-1]

    def take(self, filling: Filling, sign: int = 1) -> None:
        for length, n in Counter(filling.lengths).items():
            self.counts[length] -= sign * n * filling.sequences
        self._find()


def _best_pair(stock: _Stock, free: int, taken: Counter) -> tuple[int, ...]:
    """One or two pieces that leave least of ``free``; of equals, the one with the longest piece."""
    first = stock.lengths[(stock.lengths <= free) & (stock.lengths * 2 >= free)]
    first = first[[stock.counts[x] > taken[x] for x in first.tolist()]] if taken else first
    if not len(first):
        return ()
    second = stock.fits[free - first]
    spare = (second > 0) & (stock.counts[second] > (second == first) + np.array([taken[x] for x in second.tolist()] if taken else 0))
    second = np.where(spare, second, 0)
    at = int((first + second).argmax())
    return (int(first[at]), int(second[at])) if second[at] else (int(first[at]),)


def _best_fit(stock: _Stock, capacity: int) -> tuple[int, ...]:
    """A filling around the longest piece that wastes little, found by one pass over ever shorter pieces."""
    largest = int(stock.lengths[0])
    found: list[tuple[int, ...]] = []
    chosen, taken = (largest,), Counter([largest])
    while True:
        free = capacity - sum(chosen)
        longest = int(stock.fits[free])
        while longest and stock.counts[longest] <= taken[longest]:
            longest = int(stock.fits[longest - 1])
        if not longest:
            found.append(chosen)
            break
        if free <= 2 * longest or len(chosen) == 1:
            relevant = Counter({x: n for x, n in taken.items() if x <= free})
            found.append(chosen + _best_pair(stock, free, relevant))
            if sum(found[-1]) == capacity:
                break
        chosen += (longest,)
        taken[longest] += 1
    return min(found, key=lambda lengths: (capacity - sum(lengths), len(lengths)))


def _adding_up(lengths: list[int], counts: list[int], total: int) -> Callable[[int], Iterator[tuple[int, ...]]]:
    """A function that lists all choices of pieces that add up to a sum of at most ``total``, longest pieces first."""
    # Bit s of reach[i]: some of the pieces from the i-th length on add up to s.
    reach = [1]
    for length, n in zip(reversed(lengths), reversed(counts)):
        sums, step = reach[-1], 1
        n = min(n, total // length)
        while n > 0:
            sums |= sums << length * min(step, n)
            n -= step
            step *= 2
        reach.append(sums & (1 << total + 1) - 1)
    reach.reverse()

    def choices(left: int, i: int = 0) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        while left and reach[i] >> left & 1:
            for n in range(min(counts[i], left // lengths[i]), 0, -1):
                rest = left - n * lengths[i]
                if reach[i + 1] >> rest & 1:
                    for others in choices(rest, i + 1):
                        yield (lengths[i],) * n + others
            i += 1

    return choices


def _dominated(others: tuple[int, ...], waste: int, spare: int) -> bool:
    """Whether a spare piece could replace some of ``others``, or none, and leave less waste or fewer pieces.

    The pieces replaced fit where the spare one would have gone, so no packing
    gets longer by that.  Bit s of ``spare``: a piece of length s is left over.
    """
    one, more = 1, 0  # sums of at most one of the pieces, and of several
    for x in others:
        more |= (more | one & ~1) << x
        one |= 1 << x
    # One piece, or none, must make way for a longer one; several may for one as long as they.
    longer = _spread(one << 1, waste - 1) if waste else 0
    return bool((_spread(more, waste) | longer) & spare)


def _spread(bits: int, by: int) -> int:
    """``bits`` and all their shifts by up to ``by``."""
    done = 0
    while done < by:
        step = min(done + 1, by - done)
        bits |= bits << step
        done += step
    return bits


def fillings(stock: _Stock, capacity: int, room: Callable[[], float]) -> Iterator[Filling | None]:
    """Ways to fill sequences around the longest piece: a good one at once, then all undominated ones, least waste first.

    Ends where the waste exceeds ``room()``.  None stands for a filling that was
    looked at and is dominated.  Each filling is tried for as many sequences as
    there are pieces for, then for one.
    """

    def tried(lengths: tuple[int, ...]) -> Iterator[Filling]:
        most = min(int(stock.counts[x]) // n for x, n in Counter(lengths).items())
        for times in sorted({most, 1}, reverse=True):
            if times * (capacity - sum(lengths)) <= room():
                yield Filling(lengths, times)

    first = _best_fit(stock, capacity)
    yield from tried(first)
    largest = int(stock.lengths[0])
    free = capacity - largest
    left = {int(x): int(stock.counts[x]) - (x == largest) for x in stock.lengths if x <= free}
    left = {x: n for x, n in left.items() if n}
    choices = _adding_up(list(left), list(left.values()), free)
    for waste in range(free + 1):
        if waste > room():
            return
        for others in choices(free - waste):
            used = Counter(others)
            spare = sum(1 << x for x, n in left.items() if n > used[x])
            if _dominated(others, waste, spare):
                yield None
            elif sorted(others) != sorted(first[1:]):
                yield from tried((largest, *others))


def plan_sequences(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings that place ``counts[length]`` pieces of each length in few sequences.

    Branch and bound: a branch ends when its waste leaves no room for fewer
    sequences than the best solution has.  The search stops at a solution that
    no packing can beat or after ``steps`` fillings, with the best found.
    """
    stock = _Stock(np.zeros(capacity + 1, np.int64))
    for length, n in counts.items():
        stock.counts[length] += n
    stock._find()
    lengths = np.arange(capacity + 1)
    total = int((stock.counts * lengths).sum())
    if not total:
        return []
    least = max(-(-total // capacity), int(stock.counts[lengths * 2 > capacity].sum()))
    best: list[Filling] = []
    best_size = math.inf
    path: list[Filling] = []
    used = waste = 0

    def room() -> float:
        return (best_size - 1) * capacity - total - waste

    open_levels = [fillings(stock, capacity, room)]
    while open_levels and best_size > least and (steps > 0 or not best):
        steps -= 1
        try:
            filling = next(open_levels[-1])
        except StopIteration:
            open_levels.pop()
            back = bool(path)
        else:
            if filling is None:
                continue
            stock.take(filling)
            path.append(filling)
            used += filling.sequences
            waste += filling.sequences * (capacity - sum(filling.lengths))
            back = not len(stock.lengths)
            if back and used < best_size:
                best, best_size = list(path), used
            elif not back:
                open_levels.append(fillings(stock, capacity, room))
        if back:
            last = path.pop()
            stock.take(last, -1)
            used -= last.sequences
            waste -= last.sequences * (capacity - sum(last.lengths))
    return best


def _places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, which ranks among its pieces go where; sorted by length and first rank."""
    ranks: Counter = Counter()
    rows = []
    sequence = 0
    for filling in plan:
        offset = 0
        for length, n in Counter(filling.lengths).items():
            rows.append((length, ranks[length], sequence, n, offset))
            ranks[length] += n * filling.sequences
            offset += n * length
        sequence += filling.sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T))


def _numbered(items: DataFrame) -> DataFrame:
    """``items`` with the task that made a row and the row's number among those of its length there."""
    schema = T.StructType([*items.schema.fields, T.StructField("task", T.LongType()), T.StructField("nth", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            nth = []
            for length in batch.column("length").to_pylist():
                nth.append(seen[length])
                seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(nth), pa.int64()), pa.array(nth, pa.int64())],
                [*batch.schema.names, "task", "nth"],
            )

    return items.mapInArrow(number, schema)


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> DataFrame:
    """``items`` with the ``sequence_id`` and ``offset`` that each gets.

    ``items`` has a ``length`` from 1 to ``capacity`` and may have any other
    columns but ``task``, ``nth``, ``sequence_id`` and ``offset``.
    """
    spark = items.sparkSession
    numbered = keep(_numbered(items), "packing")
    by_task = numbered.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    # At most ``capacity`` rows.
    counts = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity, steps)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    ranked = numbered.join(first, ["length", "task"]).select(*items.columns, (F.col("first") + F.col("nth")).alias("rank"))
    names = items.columns
    schema = T.StructType([*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = places.value
        starts = to["length"] << 48 | to["rank"]
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(starts, length << 48 | rank, side="right") - 1
            behind = rank - to["rank"][at]
            sequence = to["sequence"][at] + behind // to["each"][at]
            offset = to["offset"][at] + behind % to["each"][at] * length
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers.
    """
    description = spark.sparkContext.broadcast(bpe.read_description(tokenizer))
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(description.value)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            ids_of = encoder.encode_all(map(pa.StringScalar.as_py, batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                raw = ids.tobytes() + end
                for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                size += len(raw)
                if size > 4_000_000:
                    yield _batch(rows, names)
                    rows, size = [], 0
            yield _batch(rows, names)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def packed_pieces(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document goes, with the CRC-32 of its ids in place of these."""
    pieces = token_pieces(spark, docs, tokenizer)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Numbering the pieces apart needs no second Python worker beside each one that encodes.
    with small_batches(spark):
        kept = keep(checked, "pieces")
    return pack(kept)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every text of ``documents``; see :func:`packed_pieces`."""
    return packed_pieces(spark, read_table(spark, folder, "documents"), bpe.tokenizer_path())
