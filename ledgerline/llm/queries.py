"""Jobs of this subpackage over a folder of tables: ``documents``, ``labels``, ``embeddings``, ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, chat, language, minhash, mixing, packing, private, scoring, toxicity, vectors
from ledgerline.sources.tables import load_table


def fold(parts: int, key: str = "doc_id") -> Column:
    """A repeatable fold number of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = load_table(spark, tables_dir, "documents")
    trees = language.fit_languages(documents.where(fold(5) != 0))
    found = language.predict_language(documents.select("doc_id", "text"), trees)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    documents = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(fold(3) != 1)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity.fit_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which document stands for it."""
    return minhash.near_duplicates(load_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return private.personal_data(load_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mixture of the sources takes."""
    return mixing.words_taken(mixing.mix_sources(load_table(spark, tables_dir, "documents")))


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return packing.pack(packing.token_pieces(load_table(spark, tables_dir, "documents"), vocabulary_ranks()))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vectors.similar_vectors(load_table(spark, tables_dir, "embeddings"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole conversation as one training text, without its earlier snapshots."""
    return chat.render_conversations(load_table(spark, tables_dir, "conversations"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document under a language model of four fifths of them."""
    documents = load_table(spark, tables_dir, "documents")
    scored = scoring.score_documents(documents, fold(5) != 1)
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), *names)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode_texts(load_table(spark, tables_dir, "documents"), bpe.read_vocabulary(), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
