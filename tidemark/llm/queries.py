"""Each corpus operator applied to the tables of a lake folder.

A lake folder has one ``<table>.parquet`` per table.  Every function takes
``(spark, folder)`` and reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, embeddings, licenses, packing, passages, personal, simhash, substrings, toxicity, webpages
from tidemark.sources.lake import read_table


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vocabulary() -> str:
    """The tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learn from the labelled documents outside the held-out fold."""
    documents = read_table(spark, folder, "documents").where(fold(F.col("doc_id"), 5) != 0)
    marks = read_table(spark, folder, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit_toxicity(documents.select("doc_id", "text"), marks.join(documents.select("doc_id").distinct(), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; the held-out fold taught the model nothing."""
    scored = toxicity.score_documents(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary())


def near_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return substrings.repeat_report(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the vector of smallest id in a group is kept."""
    found = embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, and its length in characters."""
    return webpages.extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs with a long passage that other documents have too, exactly or nearly, and where it occurs first."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their licence family."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the patterns find, and where all of it stands."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))
    counts = [personal.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.listed(F.col("base")), 256).alias("base_sha256"), personal.listed(F.col("spans")).alias("spans"))
