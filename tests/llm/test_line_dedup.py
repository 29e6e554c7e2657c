import random

import numpy as np

from pyspark.sql import functions as F

from pickwise.llm.line_dedup import CuckooFilter, LineIndex, dedup_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute(rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(key(x), ())) < 3 or i is None or i == max(h)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def rows():
    pick = random.Random(5)
    lines = ["A long line that is shared by many", " a LONG line that is shared by many\t", "short", "", "é" * 20, "é" * 19, "Ünique line with enough chars", "ünique line with enough chars"]
    made = [(i, "\n".join(pick.choices(lines + [f"line number {i} of its own document"], k=pick.randint(1, 6)))) for i in range(60)]
    return made + [(None, lines[0]), (100, None), (101, ""), (7, lines[4]), (7, lines[4]), (102, "x" * 300_000 + "\n" + lines[0])]


def result(frame):
    return sorted(((r.doc_id, r["_lines"].text, r["_lines"].n_lines, r["_lines"].n_dropped) for r in frame.collect()), key=str)


def test_equals_brute_force(spark):
    made = rows()
    frame = spark.createDataFrame(made, "doc_id long, text string")
    assert result(dedup_lines(spark, frame.selectExpr("*", "'x' as keys", "1 as part", "2 as lines"))) == brute(made)
    assert dedup_lines(spark, frame.limit(0)).count() == 0


def test_index_is_reversible(spark):
    made = [r for r in rows() if r[0] is not None]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    whole = LineIndex.build(spark, frame)
    later = whole.remove(spark, frame.where("doc_id % 3 = 0"))
    expected = LineIndex.build(spark, frame.where("doc_id % 3 != 0"))
    shown = lambda index: {(r.doc_id, *sorted(r["keys"])) for r in index.dropped().collect()}
    assert shown(later) == shown(expected) != shown(whole)
    assert shown(later.add(spark, frame.where("doc_id % 3 = 0"))) == shown(whole)


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    held = CuckooFilter.sized(10_000)
    held.insert(keys[:10_000])
    assert held.contains(keys[:10_000]).all() and held.contains(keys[10_000:]).mean() < 0.002
    held.delete(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.002


def test_index_grows_tenfold(spark):
    # made-up lines, each in three documents
    part = lambda a, b: spark.range(a, b).selectExpr("explode(sequence(0, 2)) as copy", "id").groupBy(F.expr("copy * 10000 + id div 50").alias("doc_id")).agg(
        F.concat_ws("\n", F.collect_list(F.concat(F.lit("a line that documents share "), "id"))).alias("text"))
    index = LineIndex.build(spark, part(0, 500), keys_per_shard=400)
    for at in range(500, 5000, 1500):
        index = index.add(spark, part(at, at + 1500))
        lost = index.dropped().select(F.sum(F.size("keys"))).first()[0]
        assert lost == 2 * (at + 1500) and index.shards * 600 >= at + 1500
