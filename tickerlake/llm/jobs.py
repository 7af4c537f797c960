"""The operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.bpe import decode_tokens, encode_texts
from tickerlake.llm.embedding_dedup import near_embeddings
from tickerlake.llm.fingerprints import compare_edits
from tickerlake.llm.language_id import identify_languages, learn_languages
from tickerlake.llm.language_model import score_texts
from tickerlake.llm.mixing import mix_sources
from tickerlake.llm.quality import learn_quality, score_quality
from tickerlake.llm.secret_scan import scan_secrets
from tickerlake.llm.sharding import assign_shards
from tickerlake.llm.shingle_join import near_duplicates
from tickerlake.llm.storage import saved
from tickerlake.llm.whitening import grid_vector, learn_whitening, whiten, whitening_facts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Target shares of the mix: 1, 2 or 3 parts for each source. Sources that are not named follow at the end.
SOURCE_WEIGHTS = {f"src{number}": 1 + number % 3 for number in range(20)}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix of the sources by SOURCE_WEIGHTS, measured in bytes of text."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    )
    return mix_sources(documents, "source", "doc_id", "size", SOURCE_WEIGHTS, block_size=1 << 16)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards by their id, and where each goes when a ninth is added."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shards = assign_shards(documents, key="doc_id", shards=8)
    return shards.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token counts, and digests of the ids and the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = saved(encode_texts(documents, "text", word_vocabulary()).drop("text"))
    decoded = decode_tokens(encoded, "token_ids", word_vocabulary())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    linked = near_duplicates(documents, "doc_id", "text", percent=85, width=4)
    return linked.select("doc_id", "n_shingles", "component_id")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its key as text leaves this remainder."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network trained on the labelled ones outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    network = learn_languages(documents.where("NOT held_out"), "text", "lang", "doc_id")
    named = identify_languages(documents.select("doc_id", "held_out", "text"), "text", network)
    return named.select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited version, and how alike they are."""
    return compare_edits(read_table(spark, folder, "documents"), "doc_id", "text")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label linked by a cosine of at least 0.98, and the one kept of each component."""
    linked = near_embeddings(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return linked.select("vec_id", "n_links", "component_id", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier trained on the labelled ones outside the held-out third."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    labelled = documents.where("NOT held_out").join(labels.dropna(), "doc_id")
    scored = score_quality(documents, "text", learn_quality(labelled, "text", "quality", "doc_id"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a language model of all but the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out("doc_id", 5, 1)).alias("learn"))
    scores = score_texts(documents, "doc_id", "text", "learn")
    return scores.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), *scores.columns[1:])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one a row, and what the whitening rests on."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", grid_vector("embedding").alias("x"))
    embeddings = saved(embeddings.where("x IS NOT NULL"))
    learned = learn_whitening(embeddings, "x", components=32)
    facts = F.broadcast(whitening_facts(spark, learned))
    distances = F.zip_with("x", "sums", lambda x, total: F.col("n") * x - total)
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return (
        whiten(embeddings, "x", learned)
        .join(facts, F.size("x") == F.col("length"))
        .withColumn("deviation", deviation)
        # The outer form keeps Spark from computing the components a second time to filter empty ones.
        .select("*", F.posexplode_outer("whitened").alias("place", "value"))
        .where("place IS NOT NULL")
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            "n",
            "deviation",
            F.col("value").alias("whitened"),
            F.col("explained")[F.col("place")].alias("explained"),
            "identity_error",
        )
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of their places, and the places of all."""
    scanned = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), "text")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    patterns = ("assign", "access", "hex")
    return scanned.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in patterns],
        F.sha2(places(of_kinds(*patterns)).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
