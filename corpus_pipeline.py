"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the documents that the one
before it kept and returns those that it keeps, with the same columns; the last
returns where the pieces of each document go.  ``run`` applies them all and
writes what each returns, so that a stage never recomputes an earlier one.

Null or empty texts go at the first stage.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm import bpe, language, near_duplicates, packing, quality
from vialake.llm.tables import keep, small_batches
from vialake.operators.joins import join_small
from vialake.sources.tables import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are written in."""
    model = language.learn_languages(docs)
    return language.with_fit(spark, docs, model).where(F.col("fit") >= language.FITS).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like those labelled as poor in the table ``labels``."""
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_of(spark, model) >= quality.GOOD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; ``docs`` must come from files."""
    numbered = docs.select("*", near_duplicates.file_row().alias("file_row"))
    groups = near_duplicates.group_duplicates(numbered.select("doc_id", "text", F.col("file_row").alias("row")))
    firsts = keep(groups.where("first").select(F.col("row").alias("file_row")), "first_documents")
    return join_small(numbered, firsts, "file_row", "left_semi").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.packed_pieces(spark, docs, bpe.tokenizer_path())


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        kept = stage(spark, docs, folder)
        with small_batches(spark):
            docs = keep(kept, name)
    return docs
