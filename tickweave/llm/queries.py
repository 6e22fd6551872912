"""The text operators applied to the shared tables, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs, ids_digest, read_vocabulary
from tickweave.llm.common import fold, table
from tickweave.llm.compression_quality import fit_quality, good_probability
from tickweave.llm.filter_audit import audit_filters, stream_table
from tickweave.llm.language_id import fit_languages, language_of
from tickweave.llm.nearest_vectors import nearest_vectors
from tickweave.llm.ngram_join import near_duplicates
from tickweave.llm.passage_dedup import remove_repeats
from tickweave.llm.personal_data import BASE_KINDS, find_personal_data, span_text
from tickweave.llm.quality_rules import quality_rules
from tickweave.llm.sentence_pieces import decode_pieces, encode_pieces, read_model
from tickweave.llm.source_mixing import mix_sources
from tickweave.llm.toxicity import fit_toxicity, toxic_probability


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, fertility measures and verdict of every document."""
    return quality_rules(table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxic_probability(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(fit_languages(docs.filter(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.near")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_quality(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), good_probability(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, places, and a digest of the base kinds."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


#: The hot crawl stands beside the curated sources; languages get fixed shares in both.
CRAWLED = ["src0"]
MIX_WEIGHTS = {("crawl",): 0.4, ("curated",): 0.6} | {(d, lang): w for d in ("crawl", "curated") for lang, w in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}.items()}
#: Weight of a language that is not listed; sources all have this weight, so they share evenly.
OTHER_WEIGHT = 0.05


def target_mix(docs: DataFrame) -> DataFrame:
    """As many tokens as `docs` has, spread by the weights; scarce sources repeat up to four times."""
    domain = F.when(F.col("source").isin(CRAWLED), "crawl").otherwise("curated")
    return mix_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIX_WEIGHTS, other_weight=OTHER_WEIGHT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture, with how often each is taken."""
    return target_mix(table(spark, data_dir, "documents")).select("doc_id", "domain", "lang", "source", "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth id."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with whether decoding restores its text."""
    model = read_model()
    encoded = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    restored = decode_pieces("ids", model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", restored.alias("restored"))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text that they decode to."""
    model = read_vocabulary()
    encoded = encode_byte_pairs(table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    decoded = F.sha2(decode_byte_pairs("ids", model).cast("binary"), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"), decoded.alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated passages, and a digest of what stays."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.array_size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, by language; the documents come in as four micro-batches."""
    docs = stream_table(spark, f"{data_dir}/documents.parquet", batches=4)
    return audit_filters(docs, table(spark, data_dir, "labels"))
