"""Mine hard negatives: rows of other labels that score almost like an anchor's true neighbours.

Vectors are stored dimension by dimension, in blocks.  A block's candidates are
scored against an anchor one group of dimensions after another, those in which
the anchor is largest first.  After each group the smallest and largest values of
the dimensions left, and the length that a candidate has left, bound what its
score can still become; candidates that can't reach what is looked for any more
drop out.  The few that are left at the end have exact scores.

The first pass looks for each anchor's positives, its best rows of the same label.
The second looks for the rows of other labels whose scores lie in a window below
each positive's.  Vectors stay where they are: anchors are broadcast, in groups of
at most ``ANCHOR_BYTES``.

Rows with a null ``vec_id``, label or vector, or with null or non-finite components,
take no part, nor do those of an unusual number of components.  Ties go to smaller
``vec_id``s; repeated rows count as rows of their own.  Anchors without another row
of their label have no positives and give no rows; empty tables neither.  Scores of
whole numbers are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.llm import vectors as common
from vialake.llm.near_duplicates import file_row
from vialake.llm.tables import keep
from vialake.sources.tables import read_table

POSITIVES = NEGATIVES = 5
#: A negative scores at least this share of the positive's score, in percent, and at most as much as it.
LEAST_PERCENT = 80
ANCHOR_STRIDE = 100
#: Components are multiplied by this and rounded down.
SCALE = 256

#: Bytes of anchors that are broadcast at once, and vectors in a block.
ANCHOR_BYTES = 32 << 20
BLOCK = 16_000
#: Dimensions read between two looks at which candidates are left.
STEP = 8

_BLOCKS = "rows binary, ids binary, labels binary, dimensions array<binary>"
_NONE = np.iinfo(np.int64).max


def dimensions_of(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors`` (``row``, ``vec_id``, ``label``, ``embedding``): one array for each dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= BLOCK:
                yield block(waiting)
                waiting, size = [], 0
        if size:
            yield block(waiting)

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        numbers = [[table.column(c).to_numpy().astype("<i8").tobytes()] for c in ("row", "vec_id", "label")]
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column("embedding").chunks])
        columns = flat.astype("<f8").reshape(len(table), -1).T
        dims = pa.array([[c.tobytes() for c in columns]], pa.list_(pa.binary()))
        return pa.RecordBatch.from_arrays([*(pa.array(n, pa.binary()) for n in numbers), dims], ["rows", "ids", "labels", "dimensions"])

    return vectors.select("row", "vec_id", "label", "embedding").mapInArrow(pack, _BLOCKS)


class Block:
    """Vectors by dimension, with what bounds their scores."""

    def __init__(self, rows: bytes, ids: bytes, labels: bytes, dimensions: list[bytes]) -> None:
        self.rows, self.ids, self.labels = (np.frombuffer(b, "<i8") for b in (rows, ids, labels))
        self.columns = np.stack([np.frombuffer(d, "<f8") for d in dimensions])
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)
        self.squares = np.einsum("dv,dv->v", self.columns, self.columns)

    def scores(self, query: np.ndarray, places: np.ndarray, least: float, most: float, best: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``places`` whose inner product with ``query`` lies from ``least`` to ``most``, and the products.

        With ``best``, only so many of the highest are needed; more may be returned.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        sides = query * self.least, query * self.most

        def left(parts: np.ndarray) -> np.ndarray:
            """Sums of the parts that are left after each number of dimensions."""
            return np.append(np.cumsum(parts[order][::-1])[::-1], 0.0)

        lowest, highest, length = left(np.minimum(*sides)), left(np.maximum(*sides)), np.sqrt(left(query**2))
        total, squares = np.zeros(len(places)), self.squares[places]
        for at in range(0, len(order), STEP):
            dims, then = order[at : at + STEP], min(at + STEP, len(order))
            part = self.columns[dims[:, None], places]
            total += query[dims] @ part
            squares -= np.einsum("dv,dv->v", part, part)
            # A little more than the exact bound, for rounding.
            reach = length[then] * np.sqrt(np.maximum(squares, 0)) * (1 + 1e-9) + 1e-6
            if best and at == 0 and len(places) > 8 * best:
                # Exact scores of the most promising show how high the best are at least.
                some = places[np.argpartition(-total, 4 * best)[: 4 * best]]
                exact = np.sort(query @ self.columns[:, some])
                least = max(least, exact[-best])
            can = (total + np.minimum(reach, highest[then]) >= least) & (total + np.maximum(-reach, lowest[then]) <= most)
            if not can.all():
                places, total, squares = places[can], total[can], squares[can]
        inside = (total >= least) & (total <= most)
        return places[inside], total[inside]


@dataclass
class Anchors:
    """A group of anchors, and the score of each one's positives once these are known (else NaN)."""

    rows: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None


class Best:
    """The highest scores so far in each of many lists, ties to smaller ids."""

    def __init__(self, lists: int, size: int) -> None:
        self.scores = np.full((lists, size), -np.inf)
        self.ids = np.full((lists, size), _NONE)
        self.rows = np.full((lists, size), _NONE)

    def add(self, at: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores, ids, rows = (np.append(a[at], b) for a, b in ((self.scores, scores), (self.ids, ids), (self.rows, rows)))
        first = np.lexsort((rows, ids, -scores))[: self.scores.shape[1]]
        self.scores[at], self.ids[at], self.rows[at] = scores[first], ids[first], rows[first]


def find_positives(block: Block, anchors: Anchors, best: Best) -> None:
    """Add the block's rows of each anchor's own label to its best."""
    for label in np.unique(anchors.labels):
        same = np.flatnonzero(block.labels == label)
        for i in np.flatnonzero(anchors.labels == label):
            others = same[block.rows[same] != anchors.rows[i]]
            places, scores = block.scores(anchors.vectors[i], others, best.scores[i, -1], np.inf, best.scores.shape[1])
            best.add(i, scores, block.ids[places], block.rows[places])


def find_negatives(block: Block, anchors: Anchors, best: Best) -> None:
    """Add the block's rows of other labels to the best in the window below each positive."""
    many = anchors.positives.shape[1]
    for label in np.unique(anchors.labels):
        others = np.flatnonzero(block.labels != label)
        for i in np.flatnonzero(anchors.labels == label):
            highs = anchors.positives[i]
            lows = np.maximum(highs * LEAST_PERCENT / 100 - 1e-6, best.scores[i * many : (i + 1) * many, -1])
            open_windows = np.flatnonzero(lows <= highs)  # none is below a negative score
            if not len(open_windows):
                continue
            places, scores = block.scores(anchors.vectors[i], others, lows[open_windows].min(), highs[open_windows].max())
            for w in open_windows:
                inside = (100 * scores >= LEAST_PERCENT * highs[w]) & (scores <= highs[w])
                if inside.any():
                    best.add(i * many + w, scores[inside], block.ids[places[inside]], block.rows[places[inside]])


def _search(blocks: DataFrame, anchors: Anchors, lists: int, size: int, find: Callable[[Block, Anchors, Best], None]) -> DataFrame:
    """``list``, ``rank``, ``vec_id`` and ``score`` of the ``size`` best in each list that ``find`` fills from all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(lists, size)
        for batch in batches:
            for row in range(len(batch)):
                find(Block(*(column[row].as_py() for column in batch.columns)), shared.value, best)
        at, place = np.nonzero(best.ids != _NONE)
        found = [at, best.ids[at, place], best.rows[at, place], best.scores[at, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["list", "vec_id", "row", "score"])

    found = blocks.mapInArrow(search, "list long, vec_id long, row long, score double")
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("list", "rank", "vec_id", "score")


def _negatives_of(blocks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Positives and negatives of one group of anchors."""
    spark = blocks.sparkSession
    table = anchors.toArrow()
    vectors = np.array(table.column("embedding").to_pylist(), np.float64).reshape(len(table), -1 if len(table) else 0)
    group = Anchors(table.column("row").to_numpy(), table.column("label").to_numpy(), vectors)
    positives = _search(blocks, group, len(table), POSITIVES, find_positives).toArrow()
    at, rank = positives.column("list").to_numpy(), positives.column("rank").to_numpy()
    group.positives = np.full((len(table), POSITIVES), np.nan)
    group.positives[at, rank - 1] = positives.column("score").to_numpy()
    anchor_ids = table.column("vec_id").to_numpy()
    pairs = pa.table(
        {
            "list": pa.array(at * POSITIVES + rank - 1, pa.int64()),
            "anchor_id": pa.array(anchor_ids[at], pa.int64()),
            "positive_id": positives.column("vec_id"),
            "positive_score": positives.column("score"),
        }
    )
    found = _search(blocks, group, len(table) * POSITIVES, NEGATIVES, find_negatives)
    named = found.join(spark.createDataFrame(pairs), "list")
    columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return keep(named.select(*columns), "hard_negatives")


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and positive the hardest negatives: ids, ``rank`` and both scores.

    Both tables have ``vec_id``, ``label``, ``embedding`` and ``row``, a number that tells rows apart.
    """
    size = common.most_common_size(vectors.where(common.usable(vectors)))
    whole = "vec_id is not null and label is not null"
    vectors, anchors = (t.where(whole).where(common.usable(t) & (F.size("embedding") == size)) for t in (vectors, anchors))
    blocks = keep(dimensions_of(vectors), "vectors_by_dimension")
    groups = max(1, -(-anchors.count() * 8 * max(size, 1) // ANCHOR_BYTES))
    group = F.pmod(F.xxhash64("row"), F.lit(groups))
    return reduce(DataFrame.union, [_negatives_of(blocks, anchors.where(group == g)) for g in range(groups)])


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for the rows whose ``vec_id`` is divisible by ``ANCHOR_STRIDE``.

    A seventh of the labels are moved on by one first, so that labels don't follow the vectors alone.
    """
    table = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = table.where(common.usable(table))
    vectors = usable.select("vec_id", label.cast("long").alias("label"), whole.alias("embedding"), file_row().alias("row"))
    found = hard_negatives(vectors, vectors.where(F.col("vec_id") % ANCHOR_STRIDE == 0))
    scores = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *scores)
