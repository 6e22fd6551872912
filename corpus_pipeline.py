"""From raw documents to training ids: filter, de-duplicate, mask, mix, encode.

Each stage takes the documents that its predecessor left and returns a
DataFrame; all but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.common import stage, table
from tickweave.llm.ngram_join import drop_near_duplicates
from tickweave.llm.personal_data import mask_personal_data
from tickweave.llm.quality_rules import keep_quality
from tickweave.llm.queries import target_mix
from tickweave.llm.sentence_pieces import encode_pieces, read_model

def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that domains, languages and sources meet their weights."""
    mixed = target_mix(docs).withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), read_model()).drop("text")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_copies),
    ("personal data", mask_private),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for _, work in STAGES:
        docs = stage(work(spark, docs, data_dir))
    return docs
