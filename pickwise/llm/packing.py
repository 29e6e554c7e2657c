"""Packing of tokenised documents into sequences of fixed length by patterns of a few pieces.

Only the histogram of piece lengths, which has no more entries than a sequence has tokens, reaches
the driver. Patterns of up to three length classes that fill a sequence get repeat counts by
non-negative least squares against the histogram. The counts are rounded down to what the
histogram holds, and the pieces left over go best-fit into the fullest sequence with room. The
resulting slots are joined back to the pieces by length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.config import scratch_path
from pickwise.llm.tables import read, tokenizer_file
from pickwise.llm.words import distinct, find_words, portions

PIECE = "piece int, start long, length long, ids_crc32 long"
#: Rows of one length are ranked in this many parts, so that a very common length spreads over tasks.
PARTS = 16


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def word_ids(strings: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Ids of each string, as little-endian 32-bit numbers.

    Words of Latin letters go straight to the vocabulary's merges, since nothing splits them and only
    their case changes; the rest takes the whole way.
    """
    merges, out, rest = tokenizer.model, [b""] * len(strings), []
    for i, word in enumerate(strings):
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            letters = word.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
            out[i] = pack("<%dI" % len(found := merges.tokenize(letters)), *[t.id for t in found])
        else:
            rest.append(i)
    for i, found in zip(rest, tokenizer.encode_batch_fast([strings[i] for i in rest], add_special_tokens=False), strict=True):
        out[i] = pack("<%dI" % len(found.ids), *found.ids)
    return out


def _pieces(batches: Iterator[pa.RecordBatch], file: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        words = find_words(batch.column(batch.schema.get_field_index("text")), cut_signs=True)
        strings, place = distinct(words, words.hashes(fold_case=False))
        ids = word_ids(strings, _tokenizer(file))
        end, row, piece, start, length, crc = np.uint32(end_id).tobytes(), [], [], [], [], []
        begin = 0
        for i, stop in enumerate(words.ends.tolist()):
            whole = b"".join([ids[k] for k in place[begin:stop].tolist()]) + end
            begin = stop
            for k, at in enumerate(range(0, len(whole), 4 * size)):
                part = whole[at : at + 4 * size]
                row.append(i)
                piece.append(k)
                start.append(at // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        columns = {name: batch.column(i).take(pa.array(row, pa.int64())) for i, name in enumerate(batch.schema.names) if name != "text"}
        figures = {"piece": pa.array(piece, pa.int32())} | {
            name: pa.array(x, pa.int64()) for name, x in (("start", start), ("length", length), ("ids_crc32", crc))
        }
        yield pa.RecordBatch.from_pydict(columns | figures)


def token_pieces(texts: DataFrame, file: str, end_id: int, size: int) -> DataFrame:
    """The given columns but text, once per piece of at most size tokens; every text ends with end_id.

    The tokenizer must split at white space and between letters and signs, and drop white space.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(partial(_pieces, file=file, end_id=end_id, size=size), f"{kept}, {PIECE}")


def patterns(classes: int) -> list[tuple[int, ...]]:
    """All ways to fill a sequence of so many units with one, two or three pieces, longest first."""
    two = [(a, classes - a) for a in range(classes - 1, (classes - 1) // 2, -1)]
    three = [
        (a, b, classes - a - b)
        for a in range(classes - 2, 0, -1)
        for b in range(min(a, classes - a - 1), 0, -1)
        if b >= classes - a - b
    ]
    return [(classes,), *[p for p in two if p[0] >= p[1]], *three]


def fit_repeats(chosen: list[tuple[int, ...]], demand: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Non-negative least squares by coordinate descent: repeats of each pattern that best meet the demand by class."""
    repeats, left = np.zeros(len(chosen)), demand.astype(float)
    used = [list(Counter(p).items()) for p in chosen]
    norm = [sum(n * n for _, n in u) for u in used]
    for _ in range(sweeps):
        moved = 0.0
        for i, u in enumerate(used):
            step = max(-repeats[i], sum(n * left[k] for k, n in u) / norm[i])
            if step:
                repeats[i] += step
                moved = max(moved, abs(step))
                for k, n in u:
                    left[k] -= n * step
        if moved < 0.25:
            break
    return repeats


def plan(histogram: dict[int, int], size: int, classes: int = 128) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as lengths of the pieces in each, with how often each occurs; every piece is used once.

    A class holds lengths up to a multiple of size / classes, so its pieces always fit.
    """
    unit = -(-size // classes)
    left = {length: n for length, n in histogram.items() if n}
    by_class: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        by_class[-(-length // unit)].append(length)
    demand = np.zeros(classes + 1)
    for k, lengths in by_class.items():
        demand[k] = sum(left[x] for x in lengths)
    chosen = patterns(classes)
    repeats = np.floor(fit_repeats(chosen, demand)).astype(int)
    packed: Counter[tuple[int, ...]] = Counter()
    for pattern, n in sorted(zip(chosen, repeats.tolist(), strict=True), key=lambda x: len(x[0])):
        while n > 0:
            need, lengths = Counter(pattern), []
            for k, m in need.items():
                for x in reversed(by_class.get(k, [])):
                    take = min(m, left[x])
                    lengths += [x] * take
                    m -= take
            if len(lengths) < len(pattern):
                break
            times = min([n, *(left[x] // m for x, m in Counter(lengths).items())])
            packed[tuple(lengths)] += times
            n -= times
            for x, m in Counter(lengths).items():
                left[x] -= m * times
                if not left[x]:
                    by_class[-(-x // unit)].remove(x)
    return _best_fit(packed, left, size)


def _best_fit(packed: Counter, left: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Put what is left, longest first, into the sequences with the least room that takes it."""
    room: dict[int, Counter] = defaultdict(Counter)
    for lengths, n in packed.items():
        room[size - sum(lengths)][lengths] += n
    rooms = sorted(room)
    for length in sorted((x for x, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                lengths, there = room[free].popitem()
                times = min(there, n)
                if there > times:
                    room[free][lengths] = there - times
                if not room[free]:
                    del room[free], rooms[at]
                lengths, free = (*lengths, length), free - length
            else:
                each = min(n, size // length)
                times, lengths, free = n // each, (length,) * each, size - length * each
                n -= times * (each - 1)
            n -= times
            if free not in room:
                rooms.insert(bisect_left(rooms, free), free)
            room[free][lengths] += times
    return [x for r in rooms for x in room[r].items()]


def slots(sequences: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, offset): ranks of a length go to successive sequences."""
    used: Counter[int] = Counter()
    first, rows = 0, []
    for lengths, n in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + n, first, offset))
            used[length] += n
            offset += length
        first += n
    return rows


def pack_pieces(spark: SparkSession, pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a length, a doc_id and a piece number.

    The pieces are written to the session's checkpoint folder first, as they are read three times.
    """
    path = scratch_path(spark, "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    pieces.withColumn("part", part).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("length", "part").count().orderBy("length", "part").collect()
    histogram: Counter[int] = Counter()
    before = []
    for length, number, n in counts:
        before.append((length, number, histogram[length]))
        histogram[length] += n
    ranked = (
        stored.join(F.broadcast(spark.createDataFrame(before, "length long, part int, before long")), ["length", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")) - 1)
        .drop("before", "part")
    )
    table = spark.createDataFrame(
        slots(plan(histogram, size)), "slot_length long, low long, high long, first_sequence long, offset long"
    )
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return (
        ranked.join(F.broadcast(table), fits)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("low"))
        .drop("rank", "slot_length", "low", "high", "first_sequence")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, one row per piece.

    A null or empty text is its end token alone. Repeated rows are packed as often as they occur.
    """
    return pack_texts(spark, read(spark, folder, "documents"))


def pack_texts(spark: SparkSession, documents: DataFrame, size: int = 4096) -> DataFrame:
    texts = documents.select("doc_id", "text")
    pieces = token_pieces(texts, tokenizer_file("word_bpe_49k.json"), end_id=1, size=size)
    return pack_pieces(spark, pieces, size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
