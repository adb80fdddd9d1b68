"""Search vectors in blocks: every block of queries against every block of vectors.

Each pair of blocks is one group of bounded size, searched as arrays in one
task; the best of all blocks are then ranked for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialake.llm.tables import keep

#: Vectors and queries in a block, about.
BLOCK_VECTORS = 8_000
BLOCK_QUERIES = 4_000


def usable(vectors: DataFrame) -> Column:
    """Whether ``embedding`` is a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))


def most_common_size(vectors: DataFrame) -> int:
    """Number of components that most vectors have; 0 without vectors."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    found = sizes.first()
    return found["size"] if found else 0


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (double) of the ``k`` best vectors for each query.

    Both tables have ``vec_id``, ``row`` and ``embedding``; a row's own vector is
    no candidate for it.  ``search(queries, own, vectors, rows, ids)`` returns for
    each query the places of at least its ``k`` best vectors of the block, or -1,
    and their scores; ``own`` and ``rows`` number the rows of either side.
    Higher scores come first, then smaller ``vec_id``s.
    """
    # Written apart: both sides of the cogroup would else be one table, from which Spark drops columns of either.
    queries = keep(queries.select("vec_id", "row", "embedding"), "vector_queries")
    vector_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def blocked(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return df.select("vec_id", "row", "embedding", F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int").alias(own), every)

    def search_block(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []})
        ids = v["vec_id"].to_numpy()
        at, scores = search(np.stack(q["embedding"]), q["row"].to_numpy(), np.stack(v["embedding"]), v["row"].to_numpy(), ids)
        line, column = np.nonzero(at >= 0)
        return pd.DataFrame(
            {
                "query_row": q["row"].to_numpy()[line],
                "query_id": q["vec_id"].to_numpy()[line],
                "vec_id": ids[at[line, column]],
                "score": scores[line, column].astype(np.float64),
            }
        )

    found = (
        blocked(queries, "query_block", query_blocks, "vector_block", vector_blocks)
        .groupBy("query_block", "vector_block")
        .cogroup(blocked(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy("query_block", "vector_block"))
        .applyInPandas(search_block, "query_row long, query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in each row, ties to smaller ids."""
    return np.lexsort((ids, -scores), axis=-1)[:, :k]
