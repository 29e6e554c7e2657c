"""Log probability of texts under a hashed maximum-entropy language model.

The softmax is factored by classes of words, which a word's hash gives as four digits from 0 to 15. Each
digit is predicted in turn, from the digits before it and hashed features of the words before: the last
word, the one before it with the last one skipped, and both together. The words that share all
four digits are few, and their counts tell them apart. Without any feature the model is that of word
counts. Tasks update the weights by gradient steps on their own texts; after each round the weights
are averaged. Texts are scored in numpy batches. Frequent words carry their counts along; others are
joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.components import stored
from pickwise.llm.tables import fold, read
from pickwise.llm.words import find_words, mix, portions

END = np.uint64(1)
#: Digits of a word's class and how many values each has.
DIGITS, BASE = 4, 16
CLASSES = BASE**DIGITS
#: Rows of weights: one for so many learned tokens, within these limits.
TOKENS_PER_ROW, LEAST_ROWS, MOST_ROWS = 4, 1 << 14, 1 << 17
#: A word as frequent as this share of all tokens is looked up in each task; there are at most 1 / HEAD of them.
HEAD = 2e-6
STEP = 4096
#: Mean squared slope that a feature starts with: one seen a few times hardly moves its weights.
CAUTION = 4.0
BLOCKS = 16
#: Tokens that a task learns from, at least: it returns all weights, which should be worth it.
TASK_TOKENS = 1_000_000


@dataclass
class Tokens:
    """All words of some texts with an end token after each text: hash, class, hashes of what is before, and text."""

    word: np.ndarray
    kind: np.ndarray
    before: np.ndarray
    text: np.ndarray

    def digits(self, at: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For STEP tokens from at on and each of their digits: its place in the tree of classes, itself, and its features' rows."""
        kind, before = self.kind[at : at + STEP], self.before[at : at + STEP]
        places, digits, features = [], [], []
        for k in range(DIGITS):
            place = (BASE**k - 1) // (BASE - 1) + kind // BASE ** (DIGITS - k)
            places.append(place)
            digits.append(kind // BASE ** (DIGITS - 1 - k) % BASE)
            features.append((mix(before + mix(place.astype(np.uint64))[:, None]) & np.uint64(rows - 1)).astype(np.int64))
        return np.concatenate(places), np.concatenate(digits), np.concatenate(features)


def tokens(texts: pa.Array) -> Tokens:
    words = find_words(texts)
    n = len(words.ends)
    place = np.arange(len(words.start)) + words.text
    word = np.full(len(place) + n, END)
    word[place] = words.hashes()
    text = np.repeat(np.arange(n), words.counts + 1)
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    last, skip = np.roll(word, 1), np.roll(word, 2)
    last[begin] = END
    for at in (begin, begin[begin + 1 < len(word)] + 1):
        skip[at] = END
    before = np.stack([mix(last), mix(skip + np.uint64(1)), mix(mix(last) + skip)], axis=1)
    kind = (mix(word ^ np.uint64(0x5555555555555555)) % np.uint64(CLASSES)).astype(np.int64)
    return Tokens(word, kind, before, text)


def class_biases(sizes: np.ndarray) -> np.ndarray:
    """Log share of every digit after the digits before it, from the sizes of the classes."""
    levels = [sizes.reshape(BASE**k, BASE, -1).sum(axis=2) for k in range(DIGITS)]
    return np.concatenate([np.log(x / x.sum(axis=1, keepdims=True)) for x in levels]).astype(np.float32)


def _exponents(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log of what each digit's values weigh against each other; the largest is 0."""
    x = bias
    for column in features.T:
        x += weights[column]
    x -= x.max(axis=1, keepdims=True)
    return x


def class_log_probability(weights: np.ndarray, bias: np.ndarray, found: Tokens) -> np.ndarray:
    """Natural log of the probability of every token's class."""
    out = np.empty(len(found.kind))
    for i in range(0, len(out), STEP):
        place, digit, features = found.digits(i, len(weights))
        x = _exponents(weights, bias[place], features)
        chosen = x[np.arange(len(digit)), digit]
        out[i : i + STEP] = (chosen - np.log(np.exp(x, out=x).sum(axis=1))).reshape(DIGITS, -1).sum(axis=0)
    return out


def _slopes(error: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of weights that were used, how often, and the sum of the errors of their uses."""
    flat = features.T.ravel()
    order = np.argsort(flat)
    flat, digit = flat[order], order % len(error)
    first = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    times = np.diff(np.r_[first, len(flat)])
    slope = error[digit[first]]
    again = times > 1  # most rows are used once, and need no sum
    if again.any():
        slope[again] = np.add.reduceat(error[digit[np.repeat(again, times)]], np.r_[0, np.cumsum(times[again])[:-1]], axis=0)
    return flat[first], times, slope


def _descend(weights: np.ndarray, bias: np.ndarray, rate: float, parts: int):
    """Gradient steps over a task's texts; returns the new weights times their number of uses, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, uses = weights.copy(), np.full(len(weights), CAUTION, np.float32), np.zeros(len(weights), np.float32)
        for batch in portions(batches):
            found = tokens(batch.column(0))
            for i in range(0, len(found.kind), STEP):
                place, digit, features = found.digits(i, len(weights))
                error = _exponents(own, bias[place], features)
                np.exp(error, out=error)
                error /= -error.sum(axis=1, keepdims=True)
                error[np.arange(len(digit)), digit] += 1
                touched, times, slope = _slopes(error, features)
                squares[touched] += np.einsum("ij,ij->i", slope, slope) / BASE
                slope *= (rate / np.sqrt(squares[touched]))[:, None]
                own[touched] += slope
                uses[touched] += times
        if uses.any():
            part = TaskContext.get().partitionId() % parts
            for k, (w, u) in enumerate(zip(np.split(own, BLOCKS), np.split(uses, BLOCKS), strict=True)):
                yield _block(k, part, w * u[:, None], u)

    return run


def _block(k: int, part: int, weights: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """A block of sums; part deals the blocks of many tasks to several, alike if a task is repeated."""
    return pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "part": pa.array([part], pa.int32()), "sums": [np.c_[weights, uses].astype(np.float32).tobytes()]})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, x in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            value = np.frombuffer(x.as_py(), np.float32).reshape(-1, BASE + 1)
            sums[k] = sums[k] + value if k in sums else value
    for k, x in sums.items():
        yield _block(k, 0, x[:, :-1], x[:, -1])


def train(texts: DataFrame, bias: np.ndarray, rows: int, parts: int, rounds: int = 2, rate: float = 0.15) -> np.ndarray:
    """Weights of features by digit. Each round takes its share of the texts, so every text is used once.

    The blocks of all tasks are added up in so many parts first, then across parts.
    """
    weights = np.zeros((rows, BASE), np.float32)
    schema = "block int, part int, sums binary"
    for k in range(rounds):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k) if rounds > 1 else texts
        blocks = own.mapInArrow(_descend(weights, bias, rate, parts), schema)
        blocks = blocks.repartition("block", "part").mapInArrow(_add_blocks, schema).repartition("block").mapInArrow(_add_blocks, schema)
        for row in blocks.collect():
            sums = np.frombuffer(row["sums"], np.float32).reshape(-1, BASE + 1)
            at = slice(row["block"] * len(sums), (row["block"] + 1) * len(sums))
            weights[at] = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), weights[at])
    return weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, size=16 << 20):
        found = tokens(batch.column(0))
        word, first, n = np.unique(found.word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(found.kind[first].astype(np.int32)), pa.array(n)], ["word", "kind", "n"])


def _lists(text: np.ndarray, key: np.ndarray, n: int) -> list[pa.Array]:
    """For each of n texts, its different keys and how often it has each."""
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (key[1:] != key[:-1])][: len(text)])
    ends = pa.array(np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32))
    times = np.diff(np.r_[first, len(text)]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (key[first].view(np.int64), times)]


def _score(weights: np.ndarray, bias: np.ndarray, class_size: np.ndarray, head: np.ndarray, head_counts: np.ndarray):
    """Each text's sums over its tokens, and its words that are not in the head, with how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = tokens(batch.column(batch.schema.get_field_index("text")))
            n = batch.num_rows
            model = class_log_probability(weights, bias, found) / np.log(10) - np.log10(class_size[found.kind])
            at = np.minimum(np.searchsorted(head, found.word), max(len(head) - 1, 0))
            known = head[at] == found.word if len(head) else np.zeros(len(at), bool)
            log_count = np.zeros(len(at))
            log_count[known] = np.log10(head_counts[at[known]] + 1)
            lists = _lists(found.text[~known], found.word[~known], n)
            sums = [pa.array(x) for x in (np.bincount(found.text, minlength=n), np.bincount(found.text[known], minlength=n), np.bincount(found.text, log_count, n), np.bincount(found.text, model, n))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums, *lists], ["doc_id", "n_tokens", "n_known", "counts", "model", "words", "times"])

    return run


def score_texts(spark: SparkSession, documents: DataFrame, held_out) -> DataFrame:
    """Columns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, one row per row of documents.

    The model learns from the texts where held_out is false; null texts are empty. base_score is the
    log10 probability from word counts alone, score that of the model. Rows with a null id are scored
    and not learned from.
    """
    learned = documents.where(~held_out).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(spark, learned.mapInArrow(_count, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n")), "word-counts")
    sizes = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total, different = sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)
    class_size = np.ones(CLASSES)  # a word that was never learned counts as one more of its class
    for r in sizes:
        class_size[r["kind"]] += r["n"] + r["words"]
    bias = class_biases(class_size)
    frequent = counts.where(F.col("n") >= max(1.0, HEAD * total)).select("word", "n").toPandas()
    head, place = np.unique(frequent["word"].to_numpy(np.int64).view(np.uint64), return_index=True)
    head_counts = frequent["n"].to_numpy()[place]
    size = 1 << int(np.log2(max(1, total / TOKENS_PER_ROW)))
    tasks = -(-max(1, total) // TASK_TOKENS)
    weights = train(learned.coalesce(tasks), bias, min(MOST_ROWS, max(LEAST_ROWS, size)), parts=math.isqrt(tasks))

    rows = documents.select("doc_id", held_out.alias("held_out"), "text").withColumn("id", F.struct("doc_id", "held_out")).select("id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        _score(weights, bias, class_size, head, head_counts),
        f"id {kind}, n_tokens long, n_known long, counts double, model double, words array<bigint>, times array<int>",
    )
    sums = stored(spark, scored.withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = sums.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", "x.words", "x.times")
    of_rare = rare.join(counts.select("word", "n"), F.col("words") == F.col("word")).groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counts")
    )
    log_counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return sums.drop("words", "times").join(of_rare, "row", "left").select(
        "id.doc_id",
        "id.held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        (log_counts + F.col("model")).alias("score"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model that learned from six sevenths of them."""
    return score_texts(spark, read(spark, folder, "documents"), F.coalesce(fold("doc_id", 7) == 2, F.lit(True)))
