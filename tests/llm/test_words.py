import re

import pyarrow as pa

from pickwise.llm.words import BLOCK, find_words, windows

TEXTS = ["One two\tTWO", None, "", "  ", "x", "é ß漢 a b", "a\nb\x0bc", "one", "w" * (BLOCK + 5) + " Two"]


def test_words_and_hashes():
    found = find_words(pa.array(TEXTS))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert found.counts.tolist() == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    assert [bytes(found.data[i:j]).decode() for i, j in zip(found.start, found.stop)] == flat
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in flat]
    hashes = found.hashes().tolist()
    assert len(set(zip(low, hashes))) == len(set(low)) == len(set(hashes))
    assert len(set(found.hashes(fold_case=False).tolist())) == len(set(flat))


def test_windows_stay_in_their_text():
    found = find_words(pa.array(["a b c", "a b", "b c d", ""]).slice(0))
    hashes, first = windows(found, found.hashes(), 2)
    assert first.tolist() == [0, 1, 3, 5, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
    assert find_words(pa.array([], pa.string())).counts.tolist() == []
    sliced = find_words(pa.array(["zz", "a b", "c"]).slice(1))
    assert sliced.counts.tolist() == [2, 1]
