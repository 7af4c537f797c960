"""From raw documents to token ids for training: five stages, each written before the next one starts.

Every stage is a function of (spark, docs, sf_dir): docs is what the stage before
kept, sf_dir the folder of tables. All stages but the last return the columns of
`documents`; the mix adds the two that hold its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.bpe import encode_texts
from tickerlake.llm.jobs import held_out, read_table, word_vocabulary
from tickerlake.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tickerlake.llm.mixing import mix_sources
from tickerlake.llm.quality import learn_quality, score_quality
from tickerlake.llm.shingle_join import near_duplicates
from tickerlake.llm.storage import saved

CLEAN_SHARE = 0.999


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach.

    Texts without letters go, and those that the network is less sure of than of
    nearly all clean documents (CLEAN_SHARE) that it has not learned from.
    """
    apart = F.coalesce(held_out("doc_id", 10, 3), F.lit(False))
    network = learn_languages(docs.where(~apart), "text", "lang", "doc_id")
    clean = read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    unseen = docs.where(apart & F.col("lang").isNotNull()).join(clean, "doc_id", "left_semi")
    # Nulls do not count. With a filter on lang_pred instead, Spark would name every text twice.
    sure = F.when(F.col("lang_pred") == F.col("lang"), F.col("score"))
    checked = identify_languages(unseen, "text", network)
    least = checked.agg(F.percentile_approx(sure, 1 - CLEAN_SHARE, 10_000)).first()[0] or 0.0
    named = identify_languages(docs, "text", network)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of good quality is at least one half."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").dropna()
    model = learn_quality(docs.join(labels, "doc_id"), "text", "quality", "doc_id")
    return score_quality(docs, "text", model).where("predicted = 1").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    linked = near_duplicates(docs.select("doc_id", "text"), "doc_id", "text", percent=80, width=5)
    repeats = linked.where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a mix in which every source has its equal share, in bytes, at any point.

    `slot` and then `place` order the mix. They stay with the documents, since files are not read in the order in
    which they were written.
    """
    sized = docs.withColumn("size", F.octet_length("text"))
    placed = mix_sources(sized, source="source", key="doc_id", size="size", block_size=1 << 16)
    return placed.select(*docs.columns, "slot", "place")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; `slot` and then `place` order the training data."""
    placed = docs.select("doc_id", "source", "slot", "place", "text")
    return encode_texts(placed, "text", word_vocabulary()).drop("text")


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs.orderBy("slot", "place")
