"""Groups of documents by Jaccard similarity of word shingles, with vertical partitioning.

The hash order of all shingles is cut into fragments. Overlaps are counted fragment by fragment
and summed per pair. The start of the order alone shows for most documents that too many shingles
belong to nobody else; only the others take part with the rest of their fragments.

Copies count as one set. Sets that agree in a band of minimum hashes are compared with one leader
per band value, which joins large groups without making all their pairs. The leader is the set with
the fewest shingles of its own: among edited copies of a text, that is the text they come from, which
is closer to each of them than they are to each other. An exact pass then finds
every link that is left between different groups: it looks only at shingles that two groups share,
the rarest first, and only at sets with enough of them. One central set of each group stands for its
other members: what a member has in common with an outsider lies in the central set too, but for the
few shingles that this one lacks. So outsiders meet members only through such shingles, or where
members are small enough for a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.components import components, stored
from pickwise.llm.tables import read
from pickwise.llm.words import find_words, mix, portions, windows

#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
FRAGMENTS = 8
#: Share of the order counted for every document; the rest is only for those that may have a partner.
FIRST = 0.3125
BANDS, BAND_ROWS = 12, 3
#: Rows of one band value are matched with their leader in this many parts.
PARTS = 16


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; with fewer words than size, all words make one."""
    words = find_words(texts)
    hashes = words.hashes()
    keys, first = windows(words, hashes, size)
    stops = np.searchsorted(first, words.ends)
    out, begin, at = [], 0, 0
    for end, stop in zip(words.ends.tolist(), stops.tolist(), strict=True):
        if end - begin >= size:
            out.append(np.unique(keys[at:stop]))
        elif end > begin:
            short = np.uint64(end - begin)
            for h in hashes[begin:end]:
                short = mix(np.array([short]) ^ h)[0]
            out.append(np.array([short]))
        else:
            out.append(np.empty(0, np.uint64))
        begin, at = end, stop
    return out


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.empty(0, kind)])))


def _first_fragments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, node (equal for equal sets) and the shingles at the start of the order, as 32 bits.

    Shortened hashes can only make a shingle look shared that is not, which costs time but no link.
    """
    limit = np.uint64(int(FIRST * 2**64))
    for batch in portions(batches, 1):
        sets = shingle_sets(batch.column(1), size)
        heads = [(x[: np.searchsorted(x, limit)] >> np.uint64(20)).astype(np.uint32).view(np.int32) for x in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([_set_key(x) for x in sets], pa.int64()), _lists(heads, np.int32)],
            ["doc_id", "n_shingles", "node", "head"],
        )


def _fragments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """node, n, own, fragment and its shingles; fragment -1 holds the band values instead."""
    factors = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in portions(batches, 1):
        sets = shingle_sets(batch.column(1), size)
        rows = []
        for node, own, x in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), sets, strict=True):
            if not len(x) or _set_key(x) != node:  # another text under the same id
                continue
            least = np.array([(x * f).min() for f in factors]).reshape(BANDS, BAND_ROWS)
            bands = mix(mix(mix(least[:, 0]) ^ least[:, 1]) ^ least[:, 2])
            rows.append((node, len(x), own, -1, bands))
            cuts = np.searchsorted(x, np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], np.uint64))
            rows += [(node, len(x), own, k, part) for k, part in enumerate(np.split(x, cuts)) if len(part)]
        nodes, n, own, fragment, parts = zip(*rows, strict=True) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (nodes, n, own)), pa.array(fragment, pa.int32()), _lists([p.view(np.int64) for p in parts], np.int64)],
            ["node", "n", "own", "fragment", "shingles"],
        )


def _enough(overlap: Column, n: Column, m: Column) -> Column:
    return 100 * overlap >= PERCENT * (n + m - overlap)


def _partial_overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """What the pairs (a, b) have in common in these fragments, and how many shingles each has there at least."""
    a = fragments.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("left"))
    b = fragments.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("right"))
    parts = pairs.join(a, "a").join(b, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("left", "right")).alias("part"), F.size("left").alias("seen_a"), F.size("right").alias("seen_b"))
    return parts.groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("part", "seen_a", "seen_b")))


def _overlaps(spark: SparkSession, pairs: DataFrame, fragments: DataFrame, slack: Column | None = None) -> DataFrame:
    """The pairs (a, b, n_a, n_b, least_a, least_b) with their overlap, less those that can't reach a link.

    Half of the fragments show for most pairs that too little is left in the others. slack is added to
    the overlap of sets that stand for others, of sizes from least_a and least_b on.
    """
    slack = F.lit(0) if slack is None else slack
    zero = lambda c: F.coalesce(c, F.lit(0))
    half = FRAGMENTS // 2
    first = pairs.join(_partial_overlaps(pairs.select("a", "b"), fragments.where(F.col("fragment") < half)), ["a", "b"], "left")
    rest = F.least(F.col("n_a") - zero("seen_a"), F.col("n_b") - zero("seen_b"))
    first = stored(spark, first.where(_enough(zero("part") + rest + slack, F.col("least_a"), F.col("least_b"))).withColumnRenamed("part", "first").drop("seen_a", "seen_b"), "half-overlaps")
    second = first.join(_partial_overlaps(first.select("a", "b"), fragments.where(F.col("fragment") >= half)), ["a", "b"], "left")
    return second.withColumn("overlap", zero("first") + zero("part")).drop("first", "part", "seen_a", "seen_b")


def _links(spark: SparkSession, pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (a, n_a, b, n_b) that are similar enough, as (a, b)."""
    sized = pairs.withColumns({"least_a": F.col("n_a"), "least_b": F.col("n_b")})
    return stored(spark, _overlaps(spark, sized, fragments).where(_enough(F.col("overlap"), F.col("n_a"), F.col("n_b"))).select("a", "b"), "links")


def _ordered(node: str, n: str, other: str, m: str) -> list[Column]:
    """Columns a, n_a, b, n_b with the smaller of two sets' numbers first."""
    x, y = F.struct(F.col(node).alias("node"), F.col(n).alias("n")), F.struct(F.col(other).alias("node"), F.col(m).alias("n"))
    one, two = F.least(x, y), F.greatest(x, y)
    return [one["node"].alias("a"), one["n"].alias("n_a"), two["node"].alias("b"), two["n"].alias("n_b")]


def _may_link(first: DataFrame) -> DataFrame:
    """Sets with few enough shingles of their own at the start of the order, how many, and a document of each."""
    tokens = first.select("node", F.explode("head").alias("shingle"))
    alone = tokens.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    own = alone.groupBy("node").agg(F.count("*").alias("own"))
    sets = first.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    counted = sets.join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    return counted.where(100 * F.col("own") <= (100 - PERCENT) * F.col("n")).select("node", "doc_id", "own")


def _leader_pairs(bands: DataFrame) -> DataFrame:
    """Pairs of each set with the best of its band values' leaders; the exact pass finds what this leaves apart."""
    values = bands.select("node", "n", "own", F.posexplode("shingles").alias("band", "value")).withColumn("part", F.pmod("node", F.lit(PARTS)).cast("int"))
    least = F.min(F.struct("own", "node", "n"))
    leaders = values.groupBy("band", "value").agg(least["node"].alias("leader"), least["n"].alias("m"), least["own"].alias("leader_own"), F.count("*").alias("size")).where("size > 1").drop("size")
    leaders = leaders.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    met = values.join(leaders, ["band", "value", "part"]).where("leader != node")
    best = met.groupBy("node", "n").agg(F.min(F.struct("leader_own", "leader", "m")).alias("x")).select("node", "n", "x.*")
    return best.select(_ordered("leader", "m", "node", "n")).distinct()


def _named_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the component of their set; a set without links is its own."""
    return sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _shared(spark: SparkSession, fragments: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets that other groups hold enough shingles of for a link, with those shingles, the rarest first.

    most is their number, and weight how common the set's shingles are on average.
    """
    tokens = _named_groups(fragments, groups).select("node", "n", "component", F.explode("shingles").alias("shingle"))
    shared = tokens.groupBy("shingle").agg(F.count("*").alias("df"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    ranked = tokens.join(shared.select("shingle", "df"), "shingle").groupBy("node", "n", "component").agg(
        F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("common"), (F.sum("df") / F.col("n")).alias("weight")
    )
    enough = ranked.where(F.size("common") >= _needed(F.col("n")))
    return stored(spark, enough.select("node", "n", "component", F.size("common").alias("most"), "weight", F.col("common.shingle").alias("common")), "shared")


def _needed(n: Column) -> Column:
    """Shingles that a set of n must have in common with a similar one."""
    return F.ceil(n * PERCENT / 100)


def _rarest(sets: DataFrame, least: str) -> DataFrame:
    """A row for each of the rarest shared shingles of a set, as many as a similar set of size least or more can't all lack."""
    prefix = F.slice("common", 1, (F.col("most") - _needed(F.col(least)) + 1).cast("int"))
    return sets.withColumn("shingle", F.explode(prefix)).drop("common")


def _candidates(rows: DataFrame, others: DataFrame, keys: list[str], least: str = "n") -> DataFrame:
    """Pairs of sets in different groups that meet in the keys and can still be similar enough.

    Two such sets have at most those shingles in common that each shares with any other group. This
    rules out sets that lie just too far from a large group, without a look at its members.
    """
    other = others.select(*keys, *(F.col(c).alias(f"{c}_b") for c in dict.fromkeys(("node", "n", "component", "most", least))))
    near = _enough(F.least("n", "n_b", "most", "most_b"), F.col(least), F.col(f"{least}_b")) & (F.col("component") != F.col("component_b"))
    return rows.join(other, keys).where(near)


def _central_pairs(rare: DataFrame) -> DataFrame:
    """Pairs of each set with the set of the commonest shingles among those that share a rare one."""
    centre = rare.groupBy("shingle").agg(F.max(F.struct("weight", "node", "n", "component", "most")).alias("x"))
    spread = centre.select("shingle", "x.*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    met = _candidates(rare.withColumn("part", F.pmod("node", F.lit(PARTS)).cast("int")), spread, ["shingle", "part"])
    return met.select(_ordered("node", "n", "node_b", "n_b")).distinct()


def _stand_ins(spark: SparkSession, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who stands for each set, with the number of shared shingles that this one lacks; and those shingles.

    It is the set of the group that shares most with other groups. Sets that differ more from it stand
    for themselves.
    """
    centres = sets.groupBy("component").agg(F.max(F.struct("most", "node")).alias("x"), F.count("*").alias("size")).where("size > 1").select("component", F.col("x.node").alias("centre"))
    members = stored(spark, sets.join(centres, "component").select("component", "centre", "node", "n", "most", F.explode("common").alias("shingle")), "members")
    held = members.where("node = centre").select("component", "shingle")
    lacking = stored(spark, members.join(held, ["component", "shingle"], "left_anti"), "lacking")
    extra = lacking.groupBy("node").agg(F.count("*").alias("extra"))
    told = sets.drop("common", "weight").join(centres, "component", "left").join(extra, "node", "left").withColumn("extra", F.coalesce("extra", F.lit(0)))
    close = F.col("centre").isNotNull() & (10 * F.col("extra") <= F.col("n"))
    told = told.withColumn("stand_in", F.when(close, F.col("centre")).otherwise(F.col("node"))).withColumn("extra", F.when(close, F.col("extra")).otherwise(0))
    few = lacking.join(told.where("extra > 0").select("node"), "node").select("node", "n", "component", "most", "shingle")
    return stored(spark, told.select("node", "n", "component", "most", "extra", "stand_in"), "stand-ins"), few


def _links_between_groups(spark: SparkSession, sets: DataFrame, fragments: DataFrame) -> DataFrame:
    """Links between all groups that have any.

    least is the size of the smallest set that a set stands for, and slack the most shared shingles of
    one of them that it lacks.
    """
    members, lacking = _stand_ins(spark, sets)
    stands = members.groupBy(F.col("stand_in").alias("node")).agg(F.min("n").alias("least"), F.max("extra").alias("slack"))
    leading = stored(spark, sets.drop("weight").join(stands, "node"), "leading")
    rare = stored(spark, _rarest(leading, "least"), "rarest")
    central = _candidates(rare, rare, ["shingle"], "least").where("node < node_b").select("node", "node_b").distinct()
    # members meet others through the shingles that their stand-in lacks
    lacking = lacking.withColumn("least", F.col("n")).withColumn("slack", F.lit(0).cast("long"))
    all_shingles = leading.withColumn("shingle", F.explode("common")).select(lacking.columns).union(lacking)
    other = all_shingles.select("shingle", F.col("node").alias("node_b"), F.col("component").alias("component_b"), F.col("least").alias("least_b"))
    met = lacking.join(other, "shingle").where((F.col("component") != F.col("component_b")) & _enough(F.col("most"), F.col("n"), F.col("least_b")))
    pairs = central.withColumn("apart", F.lit(0)).union(met.select("node", "node_b").distinct().withColumn("apart", F.lit(1))).toDF("a", "b", "apart")

    own = lacking.select("node", "n", "least", "slack").distinct().union(leading.select("node", "n", "least", "slack"))
    for x in "ab":
        pairs = pairs.join(own.toDF(x, f"n_{x}", f"least_{x}", f"slack_{x}"), x)
    pairs = stored(spark, pairs.groupBy("a", "b", *(f"{c}_{x}" for c in ("n", "least", "slack") for x in "ab")).agg(F.max("apart").alias("apart")), "pairs")
    slack = F.col("apart") * (F.col("slack_a") + F.col("slack_b"))
    near = _overlaps(spark, pairs, fragments, slack).where(_enough(F.col("overlap") + slack, F.col("least_a"), F.col("least_b")))
    near = stored(spark, near, "near-pairs").withColumn("linked", _enough(F.col("overlap"), F.col("n_a"), F.col("n_b")))

    # a pair that isn't linked itself may stand for sets that are
    itself = lacking.select(F.col("node").alias("stand_in"), "node", "n", "most", F.lit(0).cast("long").alias("extra")).distinct()
    behind = members.select("stand_in", "node", "n", "most", "extra").union(itself)
    left, right = (behind.toDF(x, f"node_{x}", f"size_{x}", f"most_{x}", f"extra_{x}") for x in "ab")
    both = lambda *extra: F.col("overlap") + F.col("apart") * sum(map(F.col, extra))
    one = near.where("not linked").join(left, "a").where(_enough(F.least(both("extra_a", "slack_b"), "most_a"), F.col("size_a"), F.col("least_b")))
    found = one.join(right, "b").where(_enough(F.least(both("extra_a", "extra_b"), "most_a", "most_b"), F.col("size_a"), F.col("size_b")))
    behind_pairs = found.where("a != node_a or b != node_b").select(F.col("node_a").alias("a"), F.col("size_a").alias("n_a"), F.col("node_b").alias("b"), F.col("size_b").alias("n_b")).distinct()
    return near.where("linked").select("a", "b").union(_links(spark, behind_pairs, fragments))


def similar_groups(spark: SparkSession, documents: DataFrame, size: int = 5) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per row of documents.

    Two documents link if their sets of distinct shingles (size words, A-Z in lower case) have a
    Jaccard similarity of 0.8 or more. component_id is the smallest id reachable by links. Null and
    empty texts have no shingles and link with nothing; rows with a null id keep it and do not link.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    first = stored(spark, texts.mapInArrow(partial(_first_fragments, size=size), "doc_id long, n_shingles long, node long, head array<int>"), "first-fragments")
    chosen = texts.join(_may_link(first), "doc_id").select("node", "text", "own")
    table = chosen.mapInArrow(partial(_fragments, size=size), "node long, n long, own long, fragment int, shingles array<bigint>")
    if not first.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        table = table.dropDuplicates(["node", "fragment"])  # an id that is repeated brings its text as often
    table = stored(spark, table, "fragments")
    fragments = table.where("fragment >= 0")
    links = _links(spark, _leader_pairs(table.where("fragment < 0")), fragments)
    groups = components(spark, links)
    shared = _shared(spark, fragments, groups)
    central = _links(spark, _central_pairs(_rarest(shared, "n")), fragments)
    if not central.isEmpty():  # most of what is left joins the large groups here
        links = links.union(central)
        groups = components(spark, links)
        shared = _named_groups(shared.drop("component"), groups)
    more = _links_between_groups(spark, shared, fragments)
    if not more.isEmpty():
        groups = components(spark, links.union(more))
    # the smallest id of each set, then of each group of sets
    least = first.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = _named_groups(least, groups)
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(smallest, "component").select("node", "component_id")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return first.join(ids, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return similar_groups(spark, read(spark, folder, "documents"))
