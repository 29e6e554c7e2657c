import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pickwise.llm import length_buckets
from pickwise.llm.tables import tokenizer_file

# Made-up texts, odd ones among them.
TEXTS = [None, "", " ", "one", "it's 3 o'clock,  or\n\n not?\t", "a<|endoftext|> b", "日本 語'll é́　 x", "word " * 3000, "q" * 5000, " " * 700 + "x", "one", "one"]


def test_each_id_once_in_sequences_of_even_length(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, "one", "x"), (None, "no id", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    cut = length_buckets.binary_sequences(documents, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=0)
    got = length_buckets.numbered(spark, cut).collect()
    library, pieces = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length and r.length in {1 << k for k in range(11)}
        pieces[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        found = pieces[i][::2] if i == 3 else pieces[i]  # the repeated row is cut twice
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == ids
        assert {r.doc_tokens for r in found} == {len(ids)}
        assert [r.length for r in found if r.length < 1024] == [1 << k for k in range(9, -1, -1) if len(ids) >> k & 1]
    assert sorted(r.sequence_id for r in got) == list(range(len(got)))
    by_number = [r.length for r in sorted(got, key=lambda r: r.sequence_id)]
    assert by_number == sorted(by_number)


def test_long_run_of_spaces(spark):
    ids = length_buckets.token_ids(" " * 1_500_000, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert ids.dtype == np.uint32 and set(ids.tolist()) == {220}


def test_query_on_stored_and_empty_tables(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    schema = "doc_id long, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = length_buckets.bucketed_documents(spark, f"{tmp_path}/some").where("doc_id = 3").orderBy("start").collect()
    ids = np.array([*Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode("one").ids, 0], "<u4").tobytes()
    assert [(r.start, r.length, r.offset) for r in got] == [(0, 2, 0)] and got[0].ids_crc32 == zlib.crc32(ids)
    assert length_buckets.bucketed_documents(spark, f"{tmp_path}/none").collect() == []


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        length_buckets.binary_sequences(spark.createDataFrame([("x",)], "text string"), "none", 0, longest=1000)
