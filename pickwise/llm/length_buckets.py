"""Sequences without padding: documents cut into pieces whose lengths are powers of two.

A document of n tokens gives one piece for every binary digit of n, largest first, and as many
pieces of the longest length as fit. Each piece is a sequence of its own, so no sequence crosses
documents. Pieces of equal length form a bucket, whose sequences are numbered without a gap: any run
of numbers within a bucket is a batch of even length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.bpe import encoder
from pickwise.llm.components import stored
from pickwise.llm.tables import read, tokenizer_file
from pickwise.llm.words import portions

FIGURES = {"doc_tokens": "long", "start": "long", "length": "long", "place": "long", "task": "long", "ids": "binary"}


def token_ids(text: str, file: str) -> np.ndarray:
    """Ids of a text. The split pattern gives up on millions of spaces in a row, which the tree encoder halves first."""
    tree = encoder(file)
    try:
        return tree.codec.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return tree.encode(text).astype(np.uint32)


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to n, longest first; only the longest one occurs more than once."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _sequences(batches: Iterator[pa.RecordBatch], file: str, end_id: int, longest: int) -> Iterator[pa.RecordBatch]:
    used: Counter[int] = Counter()
    task = TaskContext.get().partitionId()
    end = np.uint32(end_id).tobytes()
    for batch in portions(batches):
        row, tokens, start, length, place, ids = [], [], [], [], [], []
        for i, text in enumerate(batch.column(batch.schema.get_field_index("text"))):
            whole, at = token_ids(text.as_py() or "", file).tobytes() + end, 0
            for size in binary_lengths(len(whole) // 4, longest):
                row.append(i)
                tokens.append(len(whole) // 4)
                start.append(at)
                length.append(size)
                place.append(used[size])
                used[size] += 1
                ids.append(whole[4 * at : 4 * (at + size)])
                at += size
        columns = {name: batch.column(i).take(pa.array(row, pa.int64())) for i, name in enumerate(batch.schema.names) if name != "text" and name not in FIGURES}
        figures = {"doc_tokens": tokens, "start": start, "length": length, "place": place, "task": [task] * len(row)}
        yield pa.RecordBatch.from_pydict(columns | {k: pa.array(x, pa.int64()) for k, x in figures.items()} | {"ids": pa.array(ids, pa.binary())})


def binary_sequences(texts: DataFrame, file: str, end_id: int, longest: int = 1024) -> DataFrame:
    """The given columns but text, once per sequence, with its ids as little-endian 32-bit numbers.

    Every text ends with end_id. start is the number of the document's ids before the sequence, and
    place counts the sequences of one length within a task. A column named like one of the new ones
    gives way to it. longest must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema if f.name != "text" and f.name not in FIGURES} | FIGURES
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return texts.mapInArrow(partial(_sequences, file=file, end_id=end_id, longest=longest), schema)


def numbered(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """Add sequence_id, without a gap from 0 on, first all sequences of length 1, then 2, and so on.

    The rows are written to the session's checkpoint folder first, which fixes the order within a task.
    """
    kept = stored(spark, sequences, "sequences")
    counts = kept.groupBy("length", "task").agg(F.count("*").alias("n"))
    within = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    buckets = counts.groupBy("length").agg(F.sum("n").alias("n"))
    first = buckets.select("length", (F.sum("n").over(Window.orderBy("length")) - F.col("n")).alias("first"))
    offsets = within.join(F.broadcast(first), "length").select("length", "task", (F.col("first") + F.col("before")).alias("before"))
    return kept.join(offsets, ["length", "task"]).withColumn("sequence_id", F.col("before") + F.col("place")).drop("before", "place", "task")


def bucketed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 1, 2, 4 ... 1024 tokens, one row per sequence and none with padding.

    A null or empty text is its end token alone. Repeated rows are cut as often as they occur.
    """
    texts = read(spark, folder, "documents").select("doc_id", "text")
    cut = binary_sequences(texts, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=0)
    pieces = numbered(spark, cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
