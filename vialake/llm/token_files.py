"""Flat files of token ids, and the number of tokens of each document in them.

A token file holds the ids of one document after another as little-endian
unsigned 16-bit integers, each document closed by an end-of-document id that no
text yields.  It has no index: documents are found by looking for that id.
Blocks of a file are searched as whole arrays; a prefix scan over the blocks
then gives documents that cross block boundaries their whole length.

Beside each token file stands a list of the ``doc_id`` of its documents.

Null texts count as empty and have 0 tokens; a null ``doc_id`` stays null.
Repeated rows are counted as often as they occur.  No documents, no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.llm import bpe
from vialake.session import run_folder
from vialake.sources.tables import read_table

#: Tokens searched at a time.
BLOCK_TOKENS = 1 << 20
#: A token file ends with the document that brings it to so many bytes, since files are searched whole.
FILE_BYTES = 8 << 20

_LISTED = np.dtype([("known", "u1"), ("doc_id", "<i8"), ("end", "<u2")])


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Write ``docs`` to ``path`` and return the end-of-document id.

    Each task writes token files of about ``file_bytes`` under ``content=tokens``
    and the lists of their documents under ``content=documents``; the numbers in
    the files' names say which belong together.  Spark's text writer puts the
    bytes down as they are, with the end-of-document id as line separator, so
    the files are committed like those of any other table and token ids are
    never shuffled.
    """
    text = bpe.read_description(tokenizer)
    end = len(bpe.load(text).tokens)
    if end >= 1 << 16:
        raise ValueError("the vocabulary needs more than 16 bits")
    description = spark.sparkContext.broadcast(text)

    separator = end.to_bytes(2, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(description.value)
        nth = size = 0
        raw: list[bytes] = []
        listed: list[bytes] = []

        def file() -> pa.RecordBatch:
            contents = pa.array([separator.join(raw), separator.join(listed)], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(["tokens", "documents"]), pa.array([nth] * 2, pa.int64()), contents], ["content", "nth", "raw"])

        for batch in batches:
            ids_of = encoder.encode_all(map(pa.StringScalar.as_py, batch.column("text")))
            for i, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                raw.append(ids.astype("<u2").tobytes())
                listed.append((i is not None).to_bytes(1, "little") + (i or 0).to_bytes(8, "little", signed=True))
                size += len(raw[-1]) + len(separator)
                if size >= file_bytes:
                    yield file()
                    nth, size, raw, listed = nth + 1, 0, [], []
        if raw:
            yield file()

    (
        docs.select("doc_id", "text")
        .mapInArrow(encode, "content string, nth long, raw binary")
        .sortWithinPartitions("content", "nth")
        .select("content", F.col("raw").cast("string").alias("value"))
        .write.partitionBy("content")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", separator.decode("latin-1"))
        .option("maxRecordsPerFile", 1)
        .text(path)
    )
    return end


def _search_files(
    spark: SparkSession, path: str, search: Callable[[pa.Buffer], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """What ``search`` finds in each file below ``path``, with a number from the file's name as ``file``."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                found = search(content.as_buffer())
                n = len(next(iter(found.values())))
                yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int64()), *found.values()], ["file", *found])

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    # The number of the task and that of the file, which has at least three digits, among the task's.
    task, nth = (F.regexp_extract("path", r"part-(\d+)[^/]*\.c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    part = (task * 1_000_000 + nth).alias("file")
    return files.option("pathGlobFilter", "part-*").load(path).select(part, "content").mapInArrow(over, f"file long, {schema}")


def read_blocks(spark: SparkSession, path: str, end: int, block: int = BLOCK_TOKENS) -> DataFrame:
    """A row for each block of each token file below ``path``.

    ``file``, ``block``, its number of ``tokens`` and ``ends``, the places of
    the end-of-document ids counted from the block's start.
    """

    def search(content: pa.Buffer) -> dict[str, pa.Array]:
        ids = np.frombuffer(content, "<u2")
        parts = [ids[i : i + block] for i in range(0, len(ids), block)]
        return {
            "block": pa.array(range(len(parts)), pa.int64()),
            "tokens": pa.array([len(p) for p in parts], pa.int64()),
            "ends": pa.array([np.flatnonzero(p == end) for p in parts], pa.list_(pa.int64())),
        }

    return _search_files(spark, path, search, "block long, tokens long, ends array<long>")


def read_document_list(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``nth`` and ``doc_id`` of the documents listed below ``path``."""

    def search(content: pa.Buffer) -> dict[str, pa.Array]:
        listed = np.frombuffer(content, _LISTED)
        return {
            "nth": pa.array(np.arange(len(listed))),
            "doc_id": pa.array(listed["doc_id"].astype(np.int64), mask=listed["known"] == 0),
        }

    return _search_files(spark, path, search, "nth long, doc_id long")


def count_tokens(blocks: DataFrame) -> DataFrame:
    """``file``, ``nth`` (from 0 in its file) and ``n_tokens`` of each document in the blocks.

    Tokens behind a file's last end-of-document id belong to no document.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(value: Column, none: int) -> Column:
        return F.coalesce(value.over(earlier), F.lit(none))

    placed = (
        blocks.withColumn("start", before(F.sum("tokens"), 0))
        .withColumn("ends", F.transform("ends", lambda e: e + F.col("start")))
        .withColumn("documents", before(F.sum(F.size("ends")), 0))
        .withColumn("last", before(F.max(F.array_max("ends")), -1))
    )
    # The end before each document's own: the one in front of it in the block, or the last of an earlier block.
    previous = F.concat(F.array("last"), "ends")
    lengths = F.zip_with("ends", F.slice(previous, 1, F.size("ends")), lambda e, p: e - p - 1)
    return placed.select("file", "documents", F.posexplode(lengths).alias("at", "n_tokens")).select(
        "file", (F.col("documents") + F.col("at")).alias("nth"), "n_tokens"
    )


def count_document_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document, counted in token files written for it."""
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, n_tokens long")
    path = run_folder(spark, "token_files")
    end = write_token_files(spark, docs, tokenizer, path)
    counts = count_tokens(read_blocks(spark, f"{path}/content=tokens", end))
    listed = read_document_list(spark, f"{path}/content=documents")
    return listed.join(counts, ["file", "nth"]).select("doc_id", "n_tokens")


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` to token files and count each document's tokens there."""
    return count_document_tokens(spark, read_table(spark, folder, "documents"), bpe.tokenizer_path())
