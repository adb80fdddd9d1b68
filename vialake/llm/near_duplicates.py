"""Group documents whose texts are equal or nearly so.

A text's shingles are its distinct runs of five words, lower-cased.  Its
signature is a ProbMinHash: every shingle is a Poisson process whose rate is its
weight, each arrival goes to a random register, and a register keeps the shingle
that arrived first; a process ends as soon as it is later than all registers.
All shingles weigh the same, however often a text repeats them, so two texts
agree in a register with the probability of their Jaccard similarity.  Texts that agree in a band of
registers are compared by their whole sets of shingles, and those with a
Jaccard similarity of at least 0.8 are linked.  Linked texts form a group.

Most links of a band's bucket are found without comparing all its pairs.  First
all are compared with one of them.  Where a bucket still holds texts of several
groups, those that agree in a second band too are compared with a few members of
other groups.  The texts of buckets that are still divided are then settled
exactly: similar sets share one of their rarest shingles, so all pairs of
different groups that do, and whose sets can be similar enough, are compared.

Texts with the same shingles are one node from the start.  A text of fewer than
five words is a single shingle.  Null texts count as empty, and all texts
without words are one group.  A group is named by its smallest ``doc_id``, or
null if none of its documents has one.  No documents, no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.llm.tables import keep, small_batches
from vialake.operators.joins import join_small
from vialake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts as similar as SIMILARITY share no band with a chance of 3 in a million.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Members of a bucket of two bands that those of other groups are compared with.
DRAWN = 6
#: Texts with the same rare shingle that one task compares with the others.
SALTED = 500
#: Bytes of text hashed together.
BLOCK_BYTES = 500_000

_PRIME = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def shingle(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 32-bit hash of each distinct shingle, in order."""
    raw = b"\n".join((t or "").lower().encode("utf-8") for t in texts) + b"\n"
    b = np.frombuffer(raw, np.uint8)
    starts_of_text = np.concatenate([[0], np.cumsum([len((t or "").lower().encode("utf-8")) + 1 for t in texts])])
    inside = np.concatenate([[False], b > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes, taken from running sums and moved to the same power.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(b.astype(np.uint64) * _powers(_PRIME, len(b) - 1))])
    words = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(b))[starts])
    text = np.searchsorted(starts_of_text, starts, side="right") - 1
    first = np.searchsorted(text, np.arange(len(texts)))
    sizes = np.diff(np.append(first, len(text)))
    # A short text's one shingle starts at its first word and takes in as many as there are.
    is_start = np.arange(len(words)) - first[text] <= np.maximum(sizes[text] - SHINGLE_WORDS, 0)
    at = np.flatnonzero(is_start)
    hashes = np.zeros(len(at), np.uint64)
    padded, owner = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64)), np.append(text, np.full(SHINGLE_WORDS, -1))
    for i in range(SHINGLE_WORDS):
        same = owner[at + i] == text[at]
        hashes = hashes * np.uint64(_PRIME) + np.where(same, padded[at + i], np.uint64(0))
    keys = np.unique(text[at].astype(np.uint64) << np.uint64(32) | _mix(hashes) >> np.uint64(32))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrived first in each register of each of ``n`` texts."""
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint32)
    seeds = _mix(shingles.astype(np.uint64) + np.uint64(_PRIME))
    rate, time = weights.astype(np.float64), np.zeros(len(text))
    arrival = 0
    while len(text):
        arrival += 1
        random = _mix(seeds + np.uint64(arrival * _PRIME % (1 << 64)))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        register = text * registers + (_mix(random) >> np.uint64(32)).astype(np.int64) * registers // (1 << 32)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = shingles[won]
        going = time < earliest.reshape(n, registers).max(axis=1)[text]
        text, shingles, rate, time, seeds = text[going], shingles[going], rate[going], time[going], seeds[going]
    return winner.reshape(n, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    n = len(signature)
    parts = signature.reshape(n, -1, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(_mix(np.arange(1, parts.shape[1] + 1, dtype=np.uint64)), (n, parts.shape[1]))
    for i in range(BAND_REGISTERS):
        keys = _mix(keys ^ (parts[:, :, i] + np.uint64(_PRIME)))
    return keys.astype(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``node`` (equal for equal sets of shingles), ``shingles`` and band ``keys`` of each document."""
    names = ["doc_id", "row", "node", "shingles", "keys"]

    def block(doc_ids: list, rows: list, texts: list) -> pa.RecordBatch:
        n = len(texts)
        text, shingles = shingle(texts)
        keys = band_keys(signatures(text, shingles, np.ones(len(text)), n))
        bounds = np.searchsorted(text, np.arange(n + 1))
        scattered = _mix(shingles.astype(np.uint64) + np.uint64(1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(scattered))])
        node = _mix(sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)
        sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int32)))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(node), sets, bands], names)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows, texts, size = [], [], [], 0
            for doc_id, row, value in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                rows.append(row)
                texts.append(value.as_py())
                size += len(texts[-1] or "") + 1000
                if size >= BLOCK_BYTES:
                    yield block(doc_ids, rows, texts)
                    doc_ids, rows, texts, size = [], [], [], 0
            if texts:
                yield block(doc_ids, rows, texts)

    schema = "doc_id long, row long, node long, shingles array<int>, keys array<long>"
    return docs.select("doc_id", "row", "text").mapInArrow(sign, schema)


def _drawn_pairs(members: DataFrame, buckets: DataFrame, draws: int, *by: str) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ``members`` and nodes with another label drawn from their ``buckets``.

    Both have ``key``, ``node`` and ``label``.  The draw is by hash of the node and the columns ``by``.
    """
    least = [F.min(F.struct(F.xxhash64("node", *by, F.lit(i)), "node", "label")) for i in range(draws)]
    drawn = buckets.groupBy("key").agg(
        F.array_distinct(F.array(*[F.struct(x["node"].alias("other"), x["label"].alias("of_other")) for x in least])).alias("drawn")
    )
    others = F.filter("drawn", lambda x: x["of_other"] != F.col("label"))
    pairs = members.join(drawn, "key").select("node", F.explode(others).alias("drawn")).select("node", "drawn.other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _divided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``label`` of the members of buckets with several labels."""
    labelled = buckets.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    several = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    return labelled.join(several.select("key"), "key", "left_semi")


def _rare_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of ``members`` with different labels whose sets can be similar enough.

    With shingles in order of rarity, the first that two sets share has all other
    shared ones behind it, in both.  So it stands early, and what is left must do.
    """
    shingles = members.join(sets, "node").select("node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times"))
    by_rarity = Window.partitionBy("node").orderBy("times", "shingle")
    ranked = shingles.join(times, "shingle").withColumn("left", F.col("size") - F.row_number().over(by_rarity) + 1)
    early = keep(ranked.where((F.col("times") > 1) & (F.col("left") + 1e-6 >= similarity * F.col("size"))), "rare_shingles")
    parts = F.ceil(F.col("times") / SALTED).cast("int")
    a = early.select("shingle", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), F.struct("size", "node", "label", "left").alias("a"))
    b = early.select("shingle", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.struct("size", "node", "label", "left").alias("b"))
    # The smaller set is ``a``; so many shingles must be shared at least.
    a = a.where(F.col("a.left") + 1e-6 >= 2 * similarity / (1 + similarity) * F.col("a.size"))
    shared = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size"))
    smaller = F.struct("a.size", "a.node") < F.struct("b.size", "b.node")
    fits = (F.col("a.label") != F.col("b.label")) & smaller & (F.least("a.left", "b.left") + 1e-6 >= shared)
    a, b = a.toDF("shingle_a", "part_a", "a"), b.toDF("shingle_b", "part_b", "b")
    same = (F.col("shingle_a") == F.col("shingle_b")) & (F.col("part_a") == F.col("part_b"))
    return a.join(b, same & fits).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(a, "a").join(b, "b").withColumn("shared", shared)
    return both.where(F.col("shared") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that its ``links`` (``a``, ``b``) lead to."""
    edges = keep(links.unionAll(links.select("b", "a")).toDF("node", "next"), "links")
    labels = keep(edges.groupBy("node").agg(F.least("node", F.min("next")).alias("label")), "labels")
    while True:
        reached = edges.join(labels.toDF("next", "reached"), "next").groupBy("node").agg(F.min("reached").alias("reached"))
        nearer = labels.join(reached, "node").select("node", "label", F.least("label", "reached").alias("nearer"))
        # Follow the new label to its own.
        far = labels.toDF("nearer", "far")
        moved = keep(nearer.join(far, "nearer").select("node", "label", F.least("nearer", "far").alias("new")), "labels")
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("label != new").isEmpty():
            return labels


def group_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of every row of ``docs``: ``doc_id``, ``row``, ``class_id`` and whether it is the group's ``first``.

    ``docs`` has ``doc_id``, ``text`` and ``row``, an integer that differs
    between any two rows.  One row of each group is its first.
    """
    with small_batches(docs.sparkSession):
        signed = keep(sign_documents(docs), "signatures")
    banded = signed.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    buckets = keep(banded.join(shared.select("key"), "key", "left_semi").distinct(), "buckets")
    nodes = buckets.select("node").distinct()
    sets = join_small(signed.select("node", "shingles", "keys"), nodes, "node", "left_semi")
    sets = keep(sets.dropDuplicates(["node"]), "shingles")
    single = buckets.withColumn("label", F.col("node"))
    links = keep(_linked(_drawn_pairs(single, single, 1), sets, similarity), "links")
    divided = _divided(buckets, connected_components(links)).join(sets.select("node", "keys"), "node")
    next_band = F.get("keys", (F.array_position("keys", F.col("key")) % BANDS).cast("int"))
    closer = keep(divided.select("node", "label", F.xxhash64("key", next_band).alias("key")), "divided_buckets")
    links = links.unionAll(keep(_linked(_drawn_pairs(closer, closer, DRAWN, "key"), sets, similarity), "links"))
    members = keep(_divided(buckets, connected_components(links)).select("node", "label").distinct(), "divided_texts")
    more = _linked(_rare_pairs(members, sets.select("node", "shingles"), similarity), sets, similarity)
    labels = connected_components(links.unionAll(more))
    placed = signed.select("doc_id", "row", "node").join(labels, "node", "left")
    placed = placed.select("doc_id", "row", F.coalesce("label", "node").alias("label"))
    firsts = placed.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return placed.join(firsts, "label").select(
        "doc_id", "row", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("first")
    )


def file_row() -> Column:
    """A number for each row of a table read from files, the same whenever it is read."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def group_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``documents``; near duplicates have the same ``class_id``."""
    docs = read_table(spark, folder, "documents")
    return group_duplicates(docs.select("doc_id", "text", file_row().alias("row"))).select("doc_id", "class_id")
