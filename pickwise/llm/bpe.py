"""Byte-pair encoding by tree concatenation, and decoding.

A long text is halved until its pieces are short. The pieces are encoded on their own, which can
run in parallel, and joined pairwise: the text around each join is encoded again in a window that
grows until its outer tokens equal those that the two sides already had. A byte-pair encoding is
fixed by its neighbouring tokens, so from there on both sides are right as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read, tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Tokens on each side of a join that are encoded again at first; no special token is longer.
WINDOW = 16
#: Outer tokens of a window that must be as they were.
AGREE = 3


class TreeEncoder:
    """Encodes and decodes with a vocabulary of byte ranks; the end-of-text marker takes the next id."""

    def __init__(self, ranks_file: str, leaf_chars: int = 2048, threads: int = 1):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.codec = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1}
        )
        self.leaf_chars = leaf_chars
        self.threads = threads

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Length of every token in bytes."""
        return np.array([len(self.codec.decode_single_token_bytes(i)) for i in range(self.codec.n_vocab)])

    def encode(self, text: str) -> np.ndarray:
        leaves = self._leaves(text)
        if self.threads > 1 and len(leaves) > 1:
            parts = self.codec.encode_batch(leaves, num_threads=self.threads, allowed_special="all")
        else:
            parts = [self._encode(leaf) for leaf in leaves]
        level = [(leaf.encode(), np.array(ids, np.int32)) for leaf, ids in zip(leaves, parts, strict=True)]
        while len(level) > 1:
            pairs = [self._join(*level[i], *level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = pairs + level[2 * len(pairs) :]
        return level[0][1]

    def decode(self, ids: list[int]) -> str:
        return self.codec.decode(ids, errors="replace")

    def _encode(self, text: str) -> list[int]:
        return self.codec.encode(text, allowed_special="all")

    def _leaves(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return [text]
        half = len(text) // 2
        return self._leaves(text[:half]) + self._leaves(text[half:])

    def _join(self, left: bytes, a: np.ndarray, right: bytes, b: np.ndarray) -> tuple[bytes, np.ndarray]:
        text, cut, window = left + right, len(left), WINDOW
        while True:
            i, start = self._edge(a[::-1], window, left, from_end=True)
            j, end = self._edge(b, window, right, from_end=False)
            i, end = len(a) - i, cut + end
            again = np.array(self._encode(text[start:end].decode()), np.int32)
            same_left = i == 0 or np.array_equal(again[:AGREE], a[i : i + AGREE])
            same_right = j == len(b) or np.array_equal(again[-AGREE:], b[j - AGREE : j])
            if same_left and same_right:
                return text, np.concatenate([a[:i], again, b[j:]])
            window *= 2

    def _edge(self, ids: np.ndarray, window: int, side: bytes, from_end: bool) -> tuple[int, int]:
        """Tokens of a side within the window, and the byte where they end; never inside a character."""
        while window < len(ids):
            width = int(self.token_bytes[ids[:window]].sum())
            at = len(side) - width if from_end else width
            if side[at] & 0xC0 != 0x80:
                return window, at
            window += 1
        return len(ids), 0 if from_end else len(side)


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> TreeEncoder:
    return TreeEncoder(ranks_file)


def encode_column(ranks_file: str) -> Callable[[Column], Column]:
    """Token ids of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tree = encoder(ranks_file)
        ids = [tree.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode


def decode_column(ranks_file: str) -> Callable[[Column], Column]:
    """Text of a column of token ids; null where the ids are null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tree = encoder(ranks_file)
        return pa.array((tree.decode(x.as_py()) if x.is_valid else None for x in ids), pa.string())

    return decode


def _digests(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    tree = encoder(ranks_file)
    for batch in batches:
        tokens, encoded, decoded = [], [], []
        for text in batch.column(1):
            ids = tree.encode(text.as_py() or "").tolist()
            tokens.append(len(ids))
            encoded.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
            decoded.append(sha256(tree.decode(ids).encode()).hexdigest())
        columns = [batch.column(0), pa.array(tokens, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of ids and text.

    One row per row of documents. A null or empty text has no tokens and decodes to an empty text.
    Ids and decoded texts are digested one document at a time, so that no task holds more of them.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    digests = partial(_digests, ranks_file=tokenizer_file("byte_bpe_50k.tiktoken"))
    return documents.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
