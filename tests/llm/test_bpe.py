from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickwise.llm.bpe import TreeEncoder, decode_column, encode_column, encoding_digests
from pickwise.llm.tables import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
ALPHABET = ["a", "b", "the", " ", "  ", "\n", "'", "s", "re", "!", "1", "ß", "é", "漢", "😀", " ", "<|endoftext|>", "<|", "####"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def small_leaves():
    return TreeEncoder(RANKS, leaf_chars=5)


@settings(max_examples=600, deadline=None)
@given(parts=st.lists(st.sampled_from(ALPHABET), max_size=120))
def test_joined_pieces_equal_the_library(library, small_leaves, parts):
    text = "".join(parts)
    ids = small_leaves.encode(text).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert small_leaves.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ["", "a" * 20_001, "ab1" * 9_000, " " * 9_999 + "x", "漢字" * 5_000, "word " * 30_000])
def test_long_unsplit_texts(library, text):
    tree = TreeEncoder(RANKS, leaf_chars=64, threads=2)
    assert tree.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_columns(spark):
    rows = spark.createDataFrame([(1, "Hello there"), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    out = rows.select("doc_id", encode_column(RANKS)("text").alias("ids")).select("*", decode_column(RANKS)("ids").alias("text"))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, "Hello there"), (2, ""), (3, ""), (3, "")]
    assert rows.limit(0).select(encode_column(RANKS)("text")).collect() == []


def test_digests_of_a_stored_table(spark, library, tmp_path):
    texts = ["Hello there", None, "", "", "naïve 漢字 <|endoftext|>\n\n  x", "ab1" * 3_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    digest = lambda text: sha256(text.encode()).hexdigest()
    expected = [(i, len(x), digest(",".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)]
    assert sorted(map(tuple, encoding_digests(spark, str(tmp_path)).collect())) == expected
