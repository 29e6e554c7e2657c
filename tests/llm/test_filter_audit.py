import re
from itertools import permutations

import numpy as np

from pickwise.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(250))
# Made-up texts that fail some of the conditions, each at its limit or beyond.
TEXTS = [None, "", "a few words", LONG, LONG, LONG + " #", "Word " * 200, "same " * 101 + " ".join(f"x{i}" for i in range(99)), "A" + "é" * 49, "A" + "é" * 48, "a b A B", LONG.upper(), "  \x0b|"]
SCHEMA = "doc_id long, text string, source string, list string, part string"


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }


def expected(rows, labels):
    """Rows of the audit, by applying the filters one after the other."""
    texts = {i: text or "" for i, text, _ in rows}
    parts = {i: source or "" for i, _, source in rows}
    failed = {i: fails(text, {texts[j] for j in texts if j < i}) for i, text in texts.items()}
    out, totals = {}, {}
    for part in set(parts.values()):
        for order in permutations("ABCDE"):
            left = [i for i in texts if parts[i] == part]
            for step, k in enumerate(order, 1):
                gone = [i for i in left if failed[i][k]]
                left = [i for i in left if not failed[i][k]]
                mine = [i for i in texts if parts[i] == part and failed[i][k]]
                only = sum(sum(failed[i].values()) == 1 for i in mine)
                marks = [sum(labels.get(i, (0, 0))[m] == 1 for i in gone) for m in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), len(mine) - len(gone), only, *marks]
                totals[part, k] = totals.get((part, k), 0) + len(gone)
    return {key: (*x, totals[key[0], key[1][key[2] - 1]]) for key, x in out.items()}


def audited(spark, path, rows, labels):
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    got = filter_audit.source_audit(spark, str(path)).collect()
    return {(r[0], r[1], r[2]): tuple(r)[3:] for r in got}, len(got)


def test_equals_filters_applied_in_turn(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(int(i) * 1000 - 9000, TEXTS[rng.integers(len(TEXTS))], [None, "hot", "hot", "b"][rng.integers(4)]) for i in range(120)]
    labels = {r[0]: [(1, 0), (0, 1), (1, None), (None, 1), (0, 0)][rng.integers(5)] for r in rows[::2]} | {77: (1, 1)}
    got, n = audited(spark, tmp_path / "some", rows + rows[:9], labels)
    assert got == expected(rows, labels) and n == 3 * 600


def test_empty_tables(spark, tmp_path):
    assert audited(spark, tmp_path / "none", [], {}) == ({}, 0)


def test_ranges_of_ids_add_up(spark):
    rng = np.random.default_rng(6)
    rows = [("p" if i % 3 else "q", i, k) for i in range(9000) for k in ["documents", *(c for c in "AB" if rng.random() < 0.4)]]
    sizes = filter_audit.sizes_by_part(spark.createDataFrame(rows, "part string, id long, list string"), "AB").collect()
    for part in "pq":
        fails_a, fails_b = ({i for p, i, k in rows if p == part and k == c} for c in "AB")
        want = [0, len(fails_a), len(fails_b), len(fails_a | fails_b)]
        assert [r.rejected for r in sorted(sizes) if r.part == part] == want


def test_merging_sorted_lists():
    rng = np.random.default_rng(7)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 50))) for _ in range(2))
        assert filter_audit.merged(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
        assert filter_audit.absent(a, b).tolist() == sorted({*a.tolist()} - {*b.tolist()})
