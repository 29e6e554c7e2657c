"""Quality rules from tokenizer fertility: how well a public vocabulary fits a text.

Natural text in a language that the vocabulary knows has long tokens, few bytes spelled out, and
varied tokens. Upper-case shouting, symbol noise and encoded data have short tokens, foreign bytes
are spelled out, and repeated text has little token entropy. Each script has a band of its own.
Languages with long words need more tokens a word, so there the length of the tokens decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read, tokenizer_file
from pickwise.llm.words import IS_SPACE, Words, distinct, find_words, mix, portions, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SCRIPTS = ["latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "east_asian", "other"]
#: First bytes of the UTF-8 form of each script's letters, as ranges; ASCII letters are Latin.
FIRST_BYTES = {
    "latin": [(0xC3, 0xCA)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "indic": [(0xE0, 0xE0)],
    "east_asian": [(0xE3, 0xED)],
    "other": [(0xE1, 0xE1), (0xF0, 0xF4)],
}
#: Latin texts with at least this share of letters from U+1E80 to U+1EFF are Vietnamese: short words, most of them with tone marks.
TONE_SHARE = 0.05


@dataclass(frozen=True)
class Band:
    """What a script's texts are kept within."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_tokens_per_word: float
    max_byte_share: float
    #: Bits per token that a long text needs. Short texts can't reach them: with n tokens, 12 / sqrt(n) less is enough.
    min_entropy: float
    #: More tokens a word are right for long words: tokens with this many characters on average, and few symbols.
    long_word_chars_per_token: float = float("inf")


#: The vocabulary spells out most scripts other than Latin, so their bands allow it.
BANDS = {
    "latin": Band(1.5, 8.0, 3.55, 0.1, 6.5, 1.75),
    "vietnamese": Band(1.0, 8.0, 3.55, 0.1, 5.5),
    "greek": Band(0.5, 8.0, 15.0, 0.6, 4.5),
    "cyrillic": Band(1.0, 8.0, 8.0, 0.3, 6.0),
    "hebrew": Band(0.3, 8.0, 20.0, 0.9, 4.0),
    "arabic": Band(0.3, 8.0, 20.0, 0.9, 4.0),
    "indic": Band(0.2, 8.0, 40.0, 1.0, 3.5),
    "east_asian": Band(0.2, 8.0, float("inf"), 1.0, 4.5),
    "other": Band(0.2, 8.0, float("inf"), 1.0, 3.5),
}
FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double, script string"


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of values by text, where ends has the number of values up to each text's end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def _tokens(words: Words, hashes: np.ndarray, model_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: tokens, tokens that spell out a byte, and entropy in bits per token."""
    model, is_byte = _vocabulary(model_file)
    strings, place = distinct(words, hashes)
    pieces = model.encode(strings, num_threads=1)
    size = np.array([len(x) for x in pieces], np.int64)
    flat = np.array([i for x in pieces for i in x], np.int64)
    begin = np.cumsum(size) - size
    spelled = _per_text(is_byte[flat].astype(np.int64), np.cumsum(size)) if len(size) else size
    n_tokens, n_bytes = _per_text(size[place], words.ends), _per_text(spelled[place], words.ends)
    step = 1 << 19
    text = words.text
    sums = np.zeros(len(words.ends))
    at = 0
    while at < len(place):  # whole texts, about step words at a time
        to = words.ends[min(np.searchsorted(words.ends, at + step), len(words.ends) - 1)]
        own = size[place[at:to]]
        inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        key = np.sort(np.repeat(text[at:to], own) * len(is_byte) + flat[np.repeat(begin[place[at:to]], own) + inner])
        edge = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        count = np.diff(edge)
        sums += np.bincount(key[edge[:-1]] // len(is_byte), count * np.log2(count), len(sums))
        at = to
    some = np.maximum(n_tokens, 1)
    entropy = np.log2(some) - sums / some
    return n_tokens, n_bytes, entropy


def _repeat_words(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Words of each text that lie in a run of size words found twice or more in that text."""
    keys, first = windows(words, hashes, size)
    keys = mix(keys ^ mix(words.text[first].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + size + 1, np.int64)
    cover[first[repeated]] += 1
    cover[first[repeated] + size] -= 1
    return _per_text((np.cumsum(cover)[: len(hashes)] > 0).astype(np.int64), words.ends)


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    data, offsets = words.data, words.offsets
    out = np.zeros(len(words.ends), np.int64)
    breaks = np.flatnonzero(data == 10)
    many = np.flatnonzero(np.diff(np.searchsorted(breaks, offsets)))
    for i in many.tolist():
        lines = [x for x in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x.strip(b" \t\n\x0b\x0c\r")]
        out[i] = len(lines) - len(set(lines))
    return out


def _script(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    kind = np.full(256, -1)
    kind[[*range(65, 91), *range(97, 123)]] = 0
    for i, name in enumerate(SCRIPTS):
        for low, high in FIRST_BYTES[name]:
            kind[low : high + 1] = i
    counts = np.stack([_byte_count(kind == i, data, offsets) for i in range(len(SCRIPTS))])
    marked = np.zeros(len(data), bool)
    marked[:-1] = (data[:-1] == 0xE1) & ((data[1:] == 0xBA) | (data[1:] == 0xBB))
    toned = np.diff(np.searchsorted(np.flatnonzero(marked), offsets)) > TONE_SHARE * counts[0]
    return ["vietnamese" if i == 0 and tone else SCRIPTS[i] for i, tone in zip(counts.argmax(axis=0), toned, strict=True)]


def _byte_count(chosen: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(chosen[data]), offsets))


def _measure(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        words = find_words(batch.column(batch.schema.get_field_index("text")))
        hashes = words.hashes(fold_case=False)
        n_tokens, n_bytes, entropy = _tokens(words, hashes, model_file)
        follows = (np.arange(256) & 0xC0) == 0x80
        chars = _byte_count(~follows & ~IS_SPACE, words.data, words.offsets)
        figures = {
            "n_words": words.counts,
            "word_chars": chars,
            "n_symbols": _byte_count(SYMBOLS, words.data, words.offsets),
            "n_dup_lines": _duplicate_lines(words),
            "n_repeat_words": _repeat_words(words, hashes, 8),
            "n_tokens": n_tokens,
            "chars_per_token": chars / np.maximum(n_tokens, 1),
            "byte_share": n_bytes / np.maximum(n_tokens, 1),
            "entropy": entropy,
            "script": _script(words.data, words.offsets),
        }
        others = [(name, batch.column(i)) for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_pydict(dict(others) | {k: pa.array(v) for k, v in figures.items()})


def text_figures(texts: DataFrame, model_file: str) -> DataFrame:
    """The given columns but text, then the figures of each row's text; a null text counts as empty."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(partial(_measure, model_file=model_file), f"{kept}, {FIGURES}")


def with_verdict(figures: DataFrame, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Add base_failed (too short or repetitive) and kept (not so, and within the script's band)."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    inside = F.lit(False)
    for script, band in bands.items():
        long_words = (F.col("chars_per_token") >= band.long_word_chars_per_token) & (10 * F.col("n_symbols") <= F.col("word_chars"))
        inside |= (
            (F.col("script") == script)
            & F.col("chars_per_token").between(band.min_chars_per_token, band.max_chars_per_token)
            & (F.col("byte_share") <= band.max_byte_share)
            & ((F.col("n_tokens") <= band.max_tokens_per_word * F.col("n_words")) | long_words)
            & (F.col("entropy") >= band.min_entropy - 12 / F.sqrt(F.greatest("n_tokens", F.lit(1))))
        )
    return figures.withColumn("base_failed", failed).withColumn("kept", ~failed & inside)


def fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token figures of every document, and whether the rules keep it.

    One row per row of documents; null and empty texts have no words and are not kept.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return with_verdict(text_figures(documents, tokenizer_file("piece_bpe_32k.model")))
