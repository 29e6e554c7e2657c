"""Readers and label handling shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.config import BROADCAST_ROW_LIMIT


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold number of a document: crc32 of its id as text, modulo the folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _labels(labels: DataFrame, label: str) -> DataFrame:
    """Columns doc_id and label outside the held-out fold 0 of 5; an id labelled twice has its highest label."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold("doc_id", 5) != 0))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def _with_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(chosen, "doc_id").select("text", "label")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Columns text and label of all labelled documents outside the held-out fold 0 of 5.

    Rows with a null id, text or label are left out; an id labelled twice counts once, with its highest label.
    """
    known = _labels(labels, label)
    return _with_texts(documents, F.broadcast(known) if labels.count() <= BROADCAST_ROW_LIMIT else known)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """The rows of ``labelled_texts`` for at most max_rows documents.

    They are chosen by a hash of their id, so the sample is the same on every run.
    """
    chosen = _labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return _with_texts(documents, F.broadcast(chosen))
