"""From raw documents to packed training tokens.

Each stage takes the documents that the stage before it kept, and its result
is stored before the next one reads it.  All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlift.llm import decontamination, language, mixing, near_duplicates, token_files
from ledgerlift.llm.queries import tokenizer_file
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read
from ledgerlift.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language, as learned from the labelled documents."""
    return language.recognised(docs, language.fit(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles keep the one with the least id.

    Texts under one id are told apart; of rows that repeat both id and text one is kept.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates.near_duplicates(docs.select(row.alias("row"), "text"), width=5, percent=80, id_column="row")
    # Stored, as the plan of the groups would stand in that of the documents twice.
    copied = write_and_read(groups.filter(~F.col("kept")).select("row"), f"{run_folder(spark, 'copies')}/rows")
    kept = docs.join(copied, row == F.col("row"), "left_anti")
    # Only the texts of repeated rows are compared, so the others need not be shuffled.
    repeated = docs.groupBy(row.alias("row")).count().filter("count > 1").select("row")
    copies = kept.join(repeated, row == F.col("row"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, row == F.col("row"), "left_anti").unionByName(copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Serve documents in proportion to their sources' weights, scarce sources up to three times."""
    return mixing.mixed(docs, mixing.mix(docs))


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as packed token ids, in the order of each stored file, and list what the shards hold."""
    return token_files.read_tokens(token_files.write_tokens(docs, tokenizer_file(), by_id=False))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return what the token shards hold."""
    docs, stored = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{stored}/{i}")
    return docs
