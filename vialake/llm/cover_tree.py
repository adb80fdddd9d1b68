"""Exact search for the largest inner products with two cover trees.

Queries and vectors are each arranged in a tree whose nodes have a centre and a
radius that covers all below.  No inner product between two nodes exceeds that
of their centres by more than the radii allow, so a pair of nodes is skipped if
this bound lies below the worst ``k``-th score of the node's queries so far.

Vectors that are null or hold null or non-finite components take no part, nor
do those of an unusual number of components.  Without vectors or queries there
are no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm import vectors as blocks
from vialake.llm.near_duplicates import file_row
from vialake.sources.tables import read_table

BEST = 5
QUERY_STRIDE = 50
#: Components are multiplied by this and rounded down before the search.
SCALE = 256
#: Points that a node holds without children, and children of a node at most before they are gathered.
LEAF = 64


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node]


def build(x: np.ndarray, points: np.ndarray) -> Node:
    """A node over ``points``, rows of ``x``.

    Children lie apart by more than half the node's radius and cover what is
    within it; those with few points are gathered, so that leaves are worth an
    array operation.
    """
    centre = x[points].mean(axis=0)
    far = np.sqrt(((x[points] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(far.max()), points, [])
    if len(points) <= LEAF or node.radius == 0:
        return node
    left, groups, small = points[np.argsort(-far, kind="stable")], [], []
    while len(left):
        near = np.sqrt(((x[left] - x[left[0]]) ** 2).sum(axis=1))
        # In many dimensions half the radius may cover next to nothing: then take the nearest points.
        reach = max(node.radius / 2, np.partition(near, min(LEAF, len(left)) - 1)[min(LEAF, len(left)) - 1])
        inside = near <= reach
        if inside.all() and len(left) == len(points):
            inside = np.zeros(len(left), bool)
            inside[np.argsort(near, kind="stable")[: len(left) // 2]] = True
        (groups if inside.sum() >= LEAF // 2 else small).append(left[inside])
        left = left[~inside]
    if small:
        groups.append(np.concatenate(small))
    node.children = [build(x, g) for g in groups]
    return node


def search(
    k: int, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` vectors with the highest inner products for each query, exactly."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    at = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), -np.inf)
    tie = np.append(ids, np.iinfo(np.int64).max)  # the last for places that are still empty

    def bound(q: Node, v: Node) -> float:
        lengths = np.linalg.norm(q.centre) * v.radius + np.linalg.norm(v.centre) * q.radius
        # A little more than the exact bound, for rounding.
        return (float(q.centre @ v.centre) + lengths + q.radius * v.radius) * (1 + 1e-12) + 1e-6 + 1e-9 * lengths

    open_pairs = [(build(queries, np.arange(len(queries))), build(vectors, np.arange(len(vectors))))]
    while open_pairs:
        q, v = open_pairs.pop()
        if bound(q, v) < scores[q.points, -1].min():
            continue
        if q.children or v.children:
            by_query = q.children and (not v.children or q.radius > v.radius)
            pairs = [(c, v) for c in q.children] if by_query else [(q, c) for c in v.children]
            open_pairs += sorted(pairs, key=lambda p: bound(*p))  # the most promising pair is next
            continue
        new = queries[q.points] @ vectors[v.points].T
        new[own[q.points][:, None] == rows[v.points][None]] = -np.inf
        places = np.broadcast_to(np.where(True, v.points, -1), new.shape)
        places = np.hstack([at[q.points], np.where(np.isneginf(new), -1, places)])
        both = np.hstack([scores[q.points], new])
        best = blocks.top(both, tie[places], k)
        at[q.points] = np.take_along_axis(places, best, 1)
        scores[q.points] = np.take_along_axis(both, best, 1)
    return at, scores


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    Both tables have ``vec_id``, ``embedding`` and ``row``, a number that tells rows apart.
    """
    size = blocks.most_common_size(vectors.where(blocks.usable(vectors)))
    usable = blocks.usable(vectors) & (F.size("embedding") == size)
    return blocks.nearest(vectors.where(usable), queries.where(usable), k, partial(search, k))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """Highest integer products in ``embeddings`` of those whose ``vec_id`` is divisible by ``QUERY_STRIDE``."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    table = read_table(spark, folder, "embeddings")
    vectors = table.where(blocks.usable(table)).select("vec_id", whole.alias("embedding"), file_row().alias("row"))
    found = highest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))
    return found.withColumn("score", F.col("score").cast("long"))
