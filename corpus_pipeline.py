"""The corpus pipeline: from raw documents to token sequences for training.

``run(spark, folder)`` applies ``STAGES`` in order to the ``documents`` table of a folder. Each
stage is a function of ``(spark, docs, folder)``; its result is written as Parquet to the shared
checkpoint folder and read back as the next stage's input, so a stage never repeats the work of an
earlier one. All stages but the last return documents with the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.llm import byte_pairs, lines, mixing, near_duplicates, quality
from pregao.llm.jobs import tokenizer_file
from pregao.llm.scratch import Scratch
from pregao.sources.tables import read_input


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return lines.drop_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target proportions of their sources, repeated where the mix repeats them."""
    return mixing.mixed_documents(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of each document."""
    return byte_pairs.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("tokens", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, scratch = read_input(spark, folder, "documents"), Scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
