"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
source tables. STAGES lists them in order; run() writes and rereads the documents between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import fertility, jaccard_join, line_dedup, packing, toxicity
from pickwise.llm.components import stored
from pickwise.llm.tables import read, tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words, repeats and tokens are those of natural text. Null and empty texts go."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), "text")
    judged = fertility.with_verdict(fertility.text_figures(rows, tokenizer_file("piece_bpe_32k.model")))
    return judged.where("kept").select("document.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, by a model learned from the labelled source documents."""
    model = toxicity.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score_column(model)("text") < 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a later document keeps; n_chars follows the text."""
    kept = line_dedup.dedup_lines(spark, docs)
    columns = {"text": F.col("_lines.text"), "n_chars": F.char_length("_lines.text").cast("long")}
    return kept.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated.

    Rows without an id stay, and so do rows that share an id but not the text.
    """
    groups = jaccard_join.similar_groups(spark, docs)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of at most 4096."""
    return packing.pack_texts(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", not_toxic),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
