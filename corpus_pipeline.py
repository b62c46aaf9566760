"""Prepare a document corpus for training: filter, deduplicate and pack it, stage by stage.

Each stage takes ``(spark, documents, source_folder)``. Its result is written as Parquet and read
again as the next stage's documents, so a lost executor never costs more than one stage. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact, language, packing, passages, simhash
from tessera.llm.common import fold, table
from tessera.llm.queries import tokenizer
from tessera.session import scratch_path


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Fill in missing languages, and drop documents without a recognisable one.

    The latter are null texts and texts without a letter. Given languages stay. Where no language can be
    learned from the documents, all of them stay as they are.
    """
    model = language.fit_languages(documents, fold("doc_id", 3) != 1)
    if not model.names:
        return documents
    found = language.identify_language(documents, model, lang_name="__lang", score_name="__score")
    return (found.filter(F.col("__lang") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "__lang"))
            .select(documents.columns))


def without_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every text, the one with the largest id; repeated rows become one."""
    dropped = exact.find_copies(documents).filter(~F.col("kept")).select(F.col("doc_id").alias("__id"), "text_sha256").distinct()
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    left = documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("__id")) & (digest == F.col("text_sha256")), "left_anti")
    return left.dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies.

    Rows without an id stay, and so do rows that share an id with a document that stays.
    """
    found = simhash.near_duplicates(documents).filter("doc_id IS NOT NULL")
    dropped = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; other texts stay as they are."""
    found = passages.remove_repeats(documents, carry=documents.columns)
    cut = F.col("n_removed") > 0
    new = {c: F.col("carried")[c] if c != "text" else F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
           for c in documents.columns}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        new["n_chars"] = F.when(cut, F.length("kept_text").cast(kind)).otherwise(new["n_chars"])
    return found.select([column.alias(name) for name, column in new.items()])


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; one row per piece, with its token ids."""
    return packing.pack(documents, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source folder."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return STAGES[-1][1](spark, documents, folder)
