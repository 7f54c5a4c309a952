"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the folder of stored
tables. Its result is written to the session's shared folder and read back before the next
stage, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm import mixing, packing, quality, secrets, simhash
from slotframe.llm.shared import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of four-word shingles differ in four bits or fewer."""
    return simhash.keep_first(docs, words=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets replaced in its text and its length kept right."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    changed = F.col("text").contains(secrets.REPLACEMENT)
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as the mix of sources asks for."""
    return mixing.take_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all document pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.read_definition(packing.TOKENIZER))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
