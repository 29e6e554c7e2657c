import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from pickwise.llm.packing import pack_texts, patterns, plan, slots
from pickwise.llm.tables import tokenizer_file


def test_plan_uses_every_piece_once():
    pick = random.Random(2)
    for size, n in ((4096, 20_000), (128, 500), (10, 3)):
        lengths = Counter(min(size, int(pick.lognormvariate(np.log(size) - 1.5, 1)) + 1) for _ in range(n))
        packed, used = plan(lengths, size, classes=min(size, 128)), Counter()
        for sequence, times in packed:
            assert sum(sequence) <= size and times > 0
            used.update({k: m * times for k, m in Counter(sequence).items()})
        assert used == lengths
        assert sum(t for _, t in packed) <= 1.02 * sum(k * m for k, m in lengths.items()) / size + 2
        assert {k: sum(high - low for x, low, high, _, _ in slots(packed) if x == k) for k in lengths} == lengths
    assert plan({}, 4096) == [] and all(sum(p) == 12 for p in patterns(12))


def test_pieces_equal_the_library(spark):
    texts = ["Don't SHOUT!! <|endoftext|> a1b2 | x|y", None, "", "é É ñ ß ÀÖ µ Σας İ 漢字 é", "word " * 9_000, "#$%&&& it's'S", "copy", "copy"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, "same id"), (None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as length", "'x' as part")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for i, t in rows:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i, k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
    found = pack_texts(spark, frame).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    ends: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert pack_texts(spark, frame.limit(0)).count() == 0
