"""From raw documents to packed training sequences, one stage after another.

Each stage reads the documents that the stage before it kept. Between
stages the documents are written as Parquet and read again, so a stage that
is lost is repeated from its input and not from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import minhash, mixing, packing, private, toxicity
from ledgerline.llm.queries import vocabulary_ranks
from ledgerline.llm.text import stored
from ledgerline.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones takes for toxic."""
    model = toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return toxicity.remove_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return minhash.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of addresses, numbers and credentials."""
    return private.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of one length, each piece with its token ids."""
    # A group holds its token ids while it is packed: 4,096 pieces are at most 32 MB.
    return packing.pack(packing.token_pieces(docs, vocabulary_ranks(), keep_ids=True), group_size=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
