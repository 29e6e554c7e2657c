import random
import re

import pytest

from corpus_pipeline import one_of_each_group
from pickwise.llm import jaccard_join
from pickwise.llm.components import components, stored
from pickwise.llm.jaccard_join import similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if rows[i][0] is not None and rows[j][0] is not None and x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(least.get(g, i), i) if i is not None else None
    return sorted(((i, len(x), least[g]) for (i, _), x, g in zip(rows, sets, group)), key=str)


def texts():
    """Chains of edits around the threshold, passages that many share, copies and odd rows."""
    pick = random.Random(3)
    word = lambda: "w%d" % pick.randrange(4000)
    passage = [word() for _ in range(60)]
    rows = []
    for base in range(6):
        now = [word() for _ in range(pick.choice([12, 60, 150]))]
        for _ in range(20):
            now = list(now)
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                now[pick.randrange(len(now))] = word()
            rows.append(" ".join(now))
    rows += [" ".join([*passage, *(word() for _ in range(pick.choice([5, 10, 20, 60])))]) for _ in range(40)]
    rows += [None, "", "  ", "one", "ONE", "one two", "two one", "a b c d e", "A b\tc\nd e", "x " * 50_000]
    pick.shuffle(rows)
    return [(i, t) for i, t in enumerate(rows)] + [(None, rows[0]), (5, rows[5]), (5, rows[7])]


def test_equals_brute_force(spark):
    rows = texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as component")
    found = sorted(map(tuple, similar_groups(spark, frame).collect()), key=str)
    assert found == brute(rows)
    assert similar_groups(spark, frame.limit(0)).count() == 0


def test_near_misses_of_a_large_group(spark):
    """Made-up texts: copies of one text with a few edits, cuts among them, and texts just below the threshold to it."""
    pick = random.Random(9)
    source = [f"s{i}" for i in range(120)]
    rows = []
    for i in range(230):
        text, edits = list(source), pick.choice([1, 1, 2]) if i < 170 else pick.choice([4, 5, 6])
        for _ in range(edits):
            text[pick.randrange(len(text))] = f"e{pick.randrange(60)}"
        if i % 7 == 0:
            del text[: pick.choice([6, 12, 18])]
        rows.append((i, " ".join(text)))
    pick.shuffle(rows)
    found = sorted(map(tuple, similar_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == brute(rows) and 20 < len({r[2] for r in found}) < 100


@pytest.mark.parametrize("repeated", [False, True])
def test_only_repeated_ids_have_their_sets_compared(spark, monkeypatch, repeated):
    plans = {}

    def noted(session, frame, name):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return stored(session, frame, name)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    # made-up texts for the test
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(1, a), (2, a + " end"), (3, a), (4, b), (None, b), (None, b), (5, None)] + [(1, a), (1, a), (4, a)] * repeated
    found = sorted(map(tuple, similar_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == brute(rows)
    assert plans["fragments"].startswith("Aggregate") == repeated


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id as b", "id - 1 as a").union(spark.createDataFrame([(1001, 1000)], "b long, a long"))
    found = {r.node: r.component for r in components(spark, edges).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_repeated_rows_stay_once(spark):
    # made-up texts for the test
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, b), (None, b), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.text) for r in one_of_each_group(spark, docs, "").collect()), key=str)
    assert found == sorted([(1, a), (3, b), (3, c), (None, b), (None, b), (4, None)], key=str)
