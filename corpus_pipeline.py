"""From raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import (domain_mix, near_duplicates, packing, quality_rules, toxicity)
from farelens.llm.jobs import tokenizer_file
from farelens.llm.labelled import labelled_sample
from farelens.session import run_folder
from farelens.sources.tables import read_table, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted to the labelled ones finds toxic."""
    sample = labelled_sample(read_table(spark, sf_dir, "documents"),
                             read_table(spark, sf_dir, "labels"), "toxic", toxicity.PER_CLASS)
    return toxicity.drop_toxic(docs, toxicity.train(sample))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule or are far from usual for their source."""
    return quality_rules.drop_rejected(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the rarer languages, so that the shares of tokens are more even."""
    return domain_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return packing.packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
