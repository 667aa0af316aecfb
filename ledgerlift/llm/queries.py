"""Corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlift.llm import (
    clustering,
    decontamination,
    language,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    resampling,
    secrets,
    token_files,
    toxicity,
    warc,
)
from ledgerlift.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in documents: which item, and how much of it."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def carried_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents carry, as a text, a header or a one-line notice."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label.

    ``held_out`` marks the other fifth, on which accuracy can be measured.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(documents.filter(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with sources weighted 5, 2, 1 in turn takes of each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, then list what the shards hold."""
    return token_files.read_tokens(token_files.write_tokens(read_table(spark, folder, "documents"), tokenizer_file()))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the twenty others with the largest inner product."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list them from the merged index of what was read back.

    The pages have no time of capture; they count as captured a second apart in
    order of id.
    """
    pages = read_table(spark, folder, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id")))
    index = warc.capture_index(warc.write_archives(pages))
    return index.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    basic = F.array(F.lit("assign"), F.lit("access"), F.lit("hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: F.array_contains(basic, s["kind"]))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, how tight the clusters are, and a digest of each centroid."""
    found, centroids = clustering.cluster(read_table(spark, folder, "embeddings"), clusters=40, rounds=5)
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # A row for each centroid.
    clusters = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = clusters.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    clusters = clusters.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like the benchmark, and the tenth drawn by that."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones.

    ``held_out`` marks the other third, on which accuracy can be measured.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(documents, labels.filter(~held_out))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
