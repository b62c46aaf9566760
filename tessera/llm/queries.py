"""Corpus jobs over the tables of a source folder: ``(spark, source_folder) -> DataFrame``.

Each job applies one operator to its whole table with production settings and derives compact
result columns (hashes, counts, flags) from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, embedding, exact, html_text, language, licenses, manifest, packing, passages, quality, search, simhash,
                         toxicity)
from tessera.llm.common import fold, labelled_sample, table

# Labelled texts per class that a classifier learns from.
TRAINING_TEXTS = 3000


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in three is held out from training."""
    documents = table(spark, folder, "documents")
    sample = labelled_sample(documents, table(spark, folder, "labels"), "toxic", fold("doc_id", 3) != 1, TRAINING_TEXTS)
    scored = toxicity.tag_toxicity(documents, toxicity.fit_toxicity(sample))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in five is held out from training."""
    documents = table(spark, folder, "documents")
    sample = labelled_sample(documents, table(spark, folder, "labels"), "quality", fold("doc_id", 5) != 0, TRAINING_TEXTS)
    scored = quality.score_quality(documents, quality.fit_quality(sample))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in three is held out from training."""
    documents = table(spark, folder, "documents")
    model = language.fit_languages(documents, fold("doc_id", 3) != 1)
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    path = tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode(table(spark, folder, "documents"), path)
    return bpe.decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of at most 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), with_ids=False)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact.find_copies(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has."""
    found = passages.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and its group."""
    return embedding.near_duplicates(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the Merkle manifest, checked against a copy that lost some line breaks."""
    documents = table(spark, folder, "documents")
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    edited = fields | {"text": F.replace(F.col("text"), F.lit("\n"), F.lit(""))}
    touched = (fold("doc_id", 2) == 0) & F.col("text").contains("\n")
    leaves = documents.select("doc_id", "source", manifest.row_digest(list(fields.values())).alias("leaf"),
                              F.when(touched, manifest.row_digest(list(edited.values()))).alias("edited"))
    proven = manifest.merkle_manifest(leaves, carry=["edited"])
    root = manifest.folded(F.coalesce("edited", "leaf"), F.col("proof"))
    return (proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                          root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document; the labels of phrases stay apart as ``base_labels``."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    labels = {"base_labels": F.col("phrases.label"), "labels": F.concat("phrases.label", "notices.label")}
    listed = {name: F.concat_ws(",", F.array_sort(F.array_distinct(column))).alias(name) for name, column in labels.items()}
    best = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
                        listed["base_labels"], listed["labels"], best.alias("score"), "notices")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
