"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns its result.

The folder holds documents, labels, pages, embeddings and conversations as
<name>.parquet. Jobs that fit a model on part of the rows hold out a fifth of
the documents by the CRC-32 of their id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (centroids, chat, divergence, exact_dedup, language, mixing, packing, page_text, pitman_yor,
                          quality, sharding, simhash, vectors)

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold() -> Column:
    """A document's fold, 0 to 4."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every page, from its text, markup and address."""
    languages = language.train_languages(table(spark, source_dir, "documents"))
    return language.identify_languages(table(spark, source_dir, "pages"), languages)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the packed sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packed(table(spark, source_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, over all labels."""
    return vectors.near_vectors(table(spark, source_dir, "embeddings"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four folds of five."""
    docs = table(spark, source_dir, "documents")
    model = pitman_yor.fit(docs.where(fold() != 1))
    return pitman_yor.score_texts(docs, model).withColumn("held_out", fold() == 1)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in shuffled order."""
    return mixing.mix_sources(table(spark, source_dir, "documents"))


def quality_model(spark: SparkSession, source_dir: str) -> quality.QualityModel:
    """The quality model, learnt from the labelled documents of four folds of five."""
    labels = table(spark, source_dir, "labels").where(fold() != 0).select("doc_id", "quality")
    return quality.train(table(spark, source_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document."""
    scores = quality.score_quality(table(spark, source_dir, "documents"), quality_model(spark, source_dir))
    return scores.withColumn("held_out", fold() == 0)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, source_dir, "pages")
    return page_text.extract_text(pages, page_text.train_extractor(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and read them back as digests."""
    return chat.conversation_digests(chat.chat_examples(turns))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, with equal row counts and the same mixture of sources in each."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.interleave(table(spark, source_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with its cluster's inertia and a digest of its centroid."""
    members, clusters = centroids.cluster_vectors(table(spark, source_dir, "embeddings"))
    inertia = clusters.agg(F.sum("inertia")).first()[0]
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return members.join(F.broadcast(clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(inertia).cast("long").alias("inertia"),
        digest.alias("centroid_sha256"))), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
