"""Reversible line deduplication: cuckoo filters by shard in front of exact reference counts.

The index keeps one reference row per document and line key, so documents can be added and taken
out again. The filters hold the keys that enough documents share. A document's lines are first
looked up in the filter of their shard, which sorts out nearly all lines that nobody else has;
only the rest is joined with the exact counts. When documents come or go, the keys that pass the
threshold are inserted into or deleted from their filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import scratch_path
from pickwise.llm.tables import read

SPACE = b" \t\n\x0b\x0c\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SLOTS = 4
#: Rows of one shard are looked up in this many parts, so that a very common line spreads over tasks.
PARTS = 16


class CuckooFilter:
    """A set of 64-bit keys as 16-bit fingerprints in buckets of four; supports deletion.

    Keys that are in the set are always found; another key is found by mistake about once in 8,000.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(4, int(np.ceil(np.log2(max(keys, 1) / SLOTS / 0.8)))), SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.int64).view(np.uint64)
        mask = np.uint64(len(self.buckets) - 1)
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = (keys >> np.uint64(8)) & mask
        return prints.astype(np.uint16), first.astype(np.int64), (first ^ (self._jump(prints) & mask)).astype(np.int64)

    @staticmethod
    def _jump(prints: np.ndarray | np.uint64) -> np.ndarray | np.uint64:
        return (prints * np.uint64(0x5BD1E995)) ^ (prints >> np.uint64(3))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.buckets[first] == prints[:, None]) | (self.buckets[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        mask = len(self.buckets) - 1
        for print_, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            at = first if 0 in self.buckets[first] else second
            for turn in range(500):
                free = np.flatnonzero(self.buckets[at] == 0)
                if len(free):
                    self.buckets[at, free[0]] = print_
                    break
                slot = turn % SLOTS
                print_, self.buckets[at, slot] = int(self.buckets[at, slot]), print_
                at ^= int(self._jump(np.uint64(print_))) & mask
            else:
                raise ValueError("the filter is full")

    def delete(self, keys: np.ndarray) -> None:
        for print_, *places in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for at in places:
                held = np.flatnonzero(self.buckets[at] == print_)
                if len(held):
                    self.buckets[at, held[0]] = 0
                    break


def _key(line: bytes, min_chars: int) -> int | None:
    """Signed 64-bit hash of a line's key, or None if the key is too short to count."""
    key = line.strip(SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    value = xxhash.xxh64_intdigest(key)
    return value - (1 << 64) if value >> 63 else value


def _references(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            lines = (text.as_py() or "").encode().translate(LOWER).split(b"\n")
            own = {_key(line, min_chars) for line in set(lines)} - {None}
            keys += own
            ids += [doc_id] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "key"])


def references(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """Rows (doc_id, key), once per document and line key of min_chars code points or more.

    Documents with a null id have no references, so they never count and never lose a line.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_references, min_chars=min_chars), "doc_id long, key long").distinct()


def _shard(shards: int) -> Column:
    return F.pmod(F.hash("key"), F.lit(shards)).alias("shard")


def _update(keys_per_shard: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that brings a shard's filter in line with changes. A new one has room for twice the usual keys."""

    def update(key: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        if len(filters):
            held = CuckooFilter(np.frombuffer(filters["bits"][0], np.uint16).reshape(-1, SLOTS).copy())
        else:
            held = CuckooFilter.sized(2 * keys_per_shard)
        held.delete(changes["key"][~changes["added"]].to_numpy())
        held.insert(changes["key"][changes["added"]].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "bits": [held.buckets.tobytes()]})

    return update


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key is in the filter; a shard's filter comes before its rows."""
    held, shard = None, None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        is_filter = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
        edges = np.unique(np.r_[0, np.flatnonzero(np.diff(shards)) + 1, np.flatnonzero(is_filter), np.flatnonzero(is_filter) + 1, len(shards)])
        kept = np.zeros(len(shards), bool)
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            if is_filter[i]:
                held, shard = CuckooFilter(np.frombuffer(batch.column(3)[i].as_py(), np.uint16).reshape(-1, SLOTS)), shards[i]
            elif held is not None and shard == shards[i]:
                kept[i:j] = held.contains(batch.column(2)[i:j].to_numpy())
        yield batch.filter(pa.array(kept)).select([1, 2])


@dataclass
class LineIndex:
    """References of all indexed documents, exact counts of shared keys, and their filters.

    When the shared keys outgrow the shards, more shards get new filters, made from the exact counts.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int
    keys_per_shard: int

    @classmethod
    def build(cls, spark: SparkSession, documents: DataFrame, min_docs: int = 3, keys_per_shard: int = 50_000) -> LineIndex:
        empty = spark.createDataFrame([], "shard int, bits binary")
        index = cls(references(documents), spark.createDataFrame([], "key long, n_docs long, top_doc long"), empty, min_docs, 0, keys_per_shard)
        return index._counted(spark)

    def add(self, spark: SparkSession, documents: DataFrame) -> LineIndex:
        """The index with more documents; a document that it already has must be removed first."""
        return self._with(self.references.union(references(documents)).distinct())._counted(spark)

    def remove(self, spark: SparkSession, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents of these ids had never been added."""
        return self._with(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti"))._counted(spark)

    def _with(self, rows: DataFrame) -> LineIndex:
        return LineIndex(rows, self.shared, self.filters, self.min_docs, self.shards, self.keys_per_shard)

    def _counted(self, spark: SparkSession) -> LineIndex:
        """Store references and counts, and bring the filters in line with the counts."""
        path = scratch_path(spark, "line-index")
        self.references.write.parquet(f"{path}/references")
        rows = spark.read.parquet(f"{path}/references")
        counts = rows.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        counts.where(F.col("n_docs") >= self.min_docs).write.parquet(f"{path}/shared")
        shared = spark.read.parquet(f"{path}/shared")
        keys, shards, filters = max(1, shared.count()), self.shards, self.filters
        before, now = self.shared.select("key"), shared.select("key")
        if 2 * keys > 3 * shards * self.keys_per_shard:
            shards, filters, before = -(-keys // self.keys_per_shard), filters.limit(0), before.limit(0)
        changes = now.join(before, "key", "left_anti").withColumn("added", F.lit(True)).union(
            before.join(now, "key", "left_anti").withColumn("added", F.lit(False))
        )
        changes = changes.select(_shard(shards), "key", "added")
        filters = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update(self.keys_per_shard), "shard int, bits binary")
        filters.write.parquet(f"{path}/filters")
        return LineIndex(rows, shared, spark.read.parquet(f"{path}/filters"), self.min_docs, shards, self.keys_per_shard)

    def dropped(self) -> DataFrame:
        """Rows (doc_id, keys): the line keys that each document loses, as a later document keeps them."""
        parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
        part = F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part")
        no_bits = F.lit(None).cast("binary").alias("bits")
        filters = self.filters.select("shard", F.explode(parts).alias("part"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("key"), "bits")
        rows = self.references.select(_shard(self.shards), part, "doc_id", "key", no_bits)
        found = (
            filters.union(rows)
            .repartition("shard", "part")
            .sortWithinPartitions("shard", F.col("bits").isNull())
            .select("shard", "doc_id", "key", "bits")
            .mapInArrow(_look_up, "doc_id long, key long")
        )
        exact = self.shared.select("key", "top_doc", F.explode(parts).alias("part"))
        lost = found.select("*", part).join(exact, ["key", "part"]).where("doc_id < top_doc")
        return lost.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def without_lines(min_chars: int = 20):
    """Function of a text and the keys to drop: the kept text, lines before and lines dropped."""

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def kept_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for text, gone in zip(texts, keys, strict=True):
            text = text.as_py() or ""
            lines = text.split("\n")
            before.append(len(lines))
            if gone.is_valid:
                lost = set(gone.as_py())
                lines = [x for x in lines if _key(x.encode().translate(LOWER), min_chars) not in lost]
                text = "\n".join(lines)
            kept.append(text)
            dropped.append(before[-1] - len(lines))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return kept_lines


def dedup_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with text replaced by a struct column `_lines` of kept text and line counts.

    A line whose key (white space stripped at both ends, A-Z in lower case) has 20 code points or
    more and is in three documents or more stays only in the one with the largest id. A null or
    empty text is one empty line. Rows that share an id count as one document.
    """
    dropped = LineIndex.build(spark, documents).dropped().toDF("_dropped_id", "_dropped_keys")
    joined = documents.join(dropped, documents["doc_id"] == F.col("_dropped_id"), "left")
    return joined.withColumn("_lines", without_lines()("text", "_dropped_keys")).drop("_dropped_id", "_dropped_keys", "text")


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before dropping, lines dropped, and a digest of the text that stays."""
    kept = dedup_lines(spark, read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2(F.col("_lines.text").cast("binary"), 256).alias("kept_sha256"))
