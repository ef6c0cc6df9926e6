"""Ready-made jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import byte_pairs, byte_repeats, collocations, licenses, lines, mixing, near_duplicates, neighbours, quality, ranking, repeats, secrets, token_counts
from pregao.sources.tables import read_input


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line but for one word at most."""
    return lines.repeated_lines(read_input(spark, folder, "documents")).drop("row")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with their places."""
    return secrets.summarize_secrets(secrets.scan_for_secrets(read_input(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources in target proportions takes."""
    return mixing.words_taken(read_input(spark, folder, "documents")).drop("row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of each document."""
    return quality.judge_quality(read_input(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one holds, as counts and a digest."""
    return repeats.remove_repeats(read_input(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    return byte_pairs.round_trip(read_input(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and which document of it is kept."""
    return near_duplicates.group_near_duplicates(read_input(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document, with coverage and place."""
    return licenses.find_licenses(read_input(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    return token_counts.count_tokens(read_input(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, by the item's words."""
    return ranking.rank_documents(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words cling together most."""
    return collocations.collocations(read_input(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the byte strings that occur earlier, as counts and a digest."""
    return byte_repeats.remove_repeated_bytes(read_input(spark, folder, "documents"))
