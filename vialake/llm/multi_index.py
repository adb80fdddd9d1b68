"""Approximate nearest neighbours by largest inner product: multi-index hashing.

Vectors become 64-bit codes: the signs of their components after a learned
rotation.  A code is split into four substrings, each with an index of its own.
Codes within a Hamming radius of the query's agree with it in at least one
substring up to a quarter of the radius, so looking up all such substrings finds
them all.  A query that finds too few vectors looks further, substring bit by
substring bit, until it has enough or all.  The vectors found are ranked by their
inner products in double precision.

The rotation and the radius are learned from at most ``SAMPLE`` vectors; all are
indexed.  To
rank inner products by angles, each vector gets one more component that brings
it to the length of the longest.  Vectors that are null, zero or hold null or
non-finite components take no part, nor do those of an unusual number of
components.  Without vectors or queries there are no rows.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm import vectors as blocks
from vialake.llm.near_duplicates import file_row
from vialake.sources.tables import read_table

NEIGHBOURS = 20
QUERY_STRIDE = 20
SAMPLE = 10_000
BITS, SUBSTRINGS = 64, 4
#: Share of the sample's true neighbours that the Hamming radius takes in.
RECALL = 0.975
#: Vectors of the sample whose neighbours are looked up for that.
PROBED = 300

_WIDTH = BITS // SUBSTRINGS


def learn_rotation(sample: np.ndarray, longest: float, rounds: int = 30) -> np.ndarray:
    """Rotation of lengthened vectors to ``BITS`` components whose signs lose least (iterative quantisation)."""
    x = lengthened(sample, longest)
    axes = np.linalg.svd(x.T @ x)[0][:, :BITS]
    random = np.random.default_rng(0)
    if axes.shape[1] < BITS:  # short vectors: fill up with random directions
        axes = np.hstack([axes, random.normal(size=(len(axes), BITS - axes.shape[1]))])
    projected = x @ axes
    turn = np.linalg.qr(random.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ vt).T
    return axes @ turn


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a further component that gives all the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))
    return np.column_stack([x, rest])


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Substrings of the vectors' codes, a row each."""
    bits = np.packbits(x @ rotation > 0, axis=1, bitorder="little")
    return np.ascontiguousarray(bits).view("<u2").astype(np.int64)


def learn_radius(sample: np.ndarray, longest: float, rotation: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Hamming radius that takes in enough of the ``k`` nearest of the sample's own vectors."""
    if len(sample) < 2:
        return BITS
    asked = np.arange(0, len(sample), -(-len(sample) // PROBED))
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    query_codes = codes(np.column_stack([sample[asked], np.zeros(len(asked))]), rotation)
    distances = np.bitwise_count(query_codes[:, None] ^ codes(lengthened(sample, longest), rotation)[best]).sum(axis=2)
    return int(np.quantile(distances, recall, method="higher"))


@cache
def probes(bits: int) -> np.ndarray:
    """Masks that change at most ``bits`` bits of a substring."""
    return np.array([sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(_WIDTH), n)])


def search(
    rotation: np.ndarray, longest: float, k: int, radius: int,
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the vectors whose codes lie within ``radius`` of each query's, or further if these are fewer."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    stored = codes(lengthened(vectors, longest), rotation)
    asked = codes(np.column_stack([queries, np.zeros(len(queries))]), rotation)
    orders = [np.argsort(stored[:, s], kind="stable") for s in range(SUBSTRINGS)]
    starts = [np.searchsorted(stored[o, s], np.arange((1 << _WIDTH) + 1)) for s, o in enumerate(orders)]
    found_at = np.full((len(queries), k), -1)
    found_scores = np.zeros((len(queries), k))

    def within(code: np.ndarray, reach: int) -> np.ndarray:
        masks = probes(reach // SUBSTRINGS)
        hit = np.zeros(len(vectors), bool)
        for s in range(SUBSTRINGS):
            keys = code[s] ^ masks
            first, sizes = starts[s][keys], starts[s][keys + 1] - starts[s][keys]
            full = sizes > 0
            first, sizes = first[full], sizes[full]
            places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            hit[orders[s][places]] = True
        near = np.flatnonzero(hit)
        return near[np.bitwise_count(stored[near] ^ code).sum(axis=1) <= reach]

    for i, code in enumerate(asked):
        reach = radius
        near = within(code, reach)
        while (rows[near] != own[i]).sum() < k and len(near) < len(vectors):
            reach = (reach // SUBSTRINGS + 2) * SUBSTRINGS - 1  # the most that one more bit of a substring finds
            near = within(code, reach)
        near = near[rows[near] != own[i]]
        scores = vectors[near] @ queries[i]
        best = blocks.top(scores[None], ids[near][None], k)[0]
        found_at[i, : len(best)] = near[best]
        found_scores[i, : len(best)] = scores[best]
    return found_at, found_scores


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of about the ``k`` nearest ``vectors`` of each query.

    Both tables have ``vec_id``, ``embedding`` and ``row``, a number that tells rows apart.
    """
    size = blocks.most_common_size(vectors.where(blocks.usable(vectors)))
    usable = blocks.usable(vectors) & F.exists("embedding", lambda x: x != 0) & (F.size("embedding") == size)
    vectors, queries = vectors.where(usable), queries.where(usable)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = (vectors.agg(F.max(square)).first()[0] or 0.0) ** 0.5
    sample = vectors.orderBy(F.xxhash64("row")).limit(SAMPLE).select("embedding").toArrow().column("embedding").to_pylist()
    sample = np.array(sample, np.float64).reshape(len(sample), size)
    rotation = learn_rotation(sample, longest)
    radius = learn_radius(sample, longest, rotation, k)
    return blocks.nearest(vectors, queries, k, partial(search, rotation, longest, k, radius))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours in ``embeddings`` of those whose ``vec_id`` is divisible by ``QUERY_STRIDE``."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", file_row().alias("row"))
    return neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))
