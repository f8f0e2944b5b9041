"""Jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import balanced_shards as BS
from farelens.llm import (chat_format, domain_mix, near_duplicates, near_vectors, nearest_neighbours,
                          packing, quality_classifier, quality_rules, token_alignment, toxicity,
                          wavelet_store)
from farelens.llm.labelled import fold, labelled_sample
from farelens.session import run_folder
from farelens.sources.tables import read_table, write_table

SHARDS = 40
PREDICT_FROM = 0.3  # the score from which label 1 is predicted
ROW_BYTES = 16  # a row's length and id beside its text


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _row_size() -> Column:
    return (F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES).cast("bigint")


def write_shards(docs: DataFrame) -> DataFrame:
    """Write whole documents in 40 shards of nearly equal bytes, equal texts together.

    Returns the stored documents with their ``shard`` and ``slot``; every shard is a folder.
    """
    key = BS.text_order_key(F.col("text"), F.col("doc_id"))
    placed = BS.balanced_shards(docs, key, _row_size(), SHARDS)
    return write_table(placed, f"{run_folder(docs.sparkSession, 'document_shards')}/shards", ["shard"])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards; returns the place, size and CRC of every text found there."""
    stored = write_shards(read_table(spark, data_dir, "documents"))
    return stored.select("doc_id", _row_size().alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")


def _scored(docs: DataFrame, held_out, score) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one fold in four."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train(labelled_sample(docs, labels, "toxic", toxicity.PER_CLASS))
    return _scored(docs, held_out, toxicity.toxicity_score(model, F.col("text")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of one fold in five."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality_classifier.train(
        labelled_sample(docs, labels, "quality", quality_classifier.PER_CLASS))
    return _scored(docs, held_out, quality_classifier.quality_score(model, F.col("text")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of at most 1024 tokens."""
    return packing.packed_pieces(read_table(spark, data_dir, "documents"),
                                 tokenizer_file("byte_bpe_50k.json"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document in succinct files, and read the documents back."""
    path = f"{run_folder(spark, 'token_ids')}/files"
    wavelet_store.write_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), path)
    return wavelet_store.read_documents(spark, path)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations of text turns, and digest what is read back from the result.

    ``turns_sha256`` covers the role and text of every turn, each closed by a line feed;
    ``loss_chars`` and ``loss_sha256`` cover the text that a model learns from.
    """
    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string")
    def digest(formatted: pd.Series, learned: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, learned):
            turns = chat_format.parse(text)
            loss = chat_format.learned_text(text, spans)
            rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                         len(loss), _sha256(loss)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    turns = conversations.select("conv_id", "turn", "role",
                                 chat_format.text_part(F.col("text")).alias("parts"))
    return (chat_format.format_conversations(turns)
            .select("conv_id", digest("formatted", "learned").alias("digest"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"))
            .select("conv_id", "digest.*", "formatted_chars"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every 50th vector, among all vectors."""
    return nearest_neighbours.nearest_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "id % 50 = 0", 5)


def fit_document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that languages get evened-out shares of the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return domain_mix.document_rates(docs).select("row.doc_id", "tokens", "domains", "rate",
                                                  "copies")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal vectors with the same label that every vector belongs to."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"), "vec_id",
                                           "embedding", "label")


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"))
