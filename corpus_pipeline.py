"""From raw documents to token ids: the corpus operators in a row.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage
before it kept.  All but the last return the columns of ``docs``.  ``run`` writes
the result of each stage as Parquet and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm import byte_pairs, line_templates, quality_model, similar_sets, source_mixture
from salesdock.session import new_work_dir

KEEP_SCORE = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_model.score(model, F.col("text")) >= KEEP_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that recur in other documents; every document stays."""
    cleaned = line_templates.drop_recurring_lines(docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, once
    if its row repeats.  Rows without an id all stay."""
    classes = similar_sets.classes(docs, size=5, threshold=80)
    copies = classes.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti")
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("unnamed", unnamed).dropDuplicates(["doc_id", "text", "unnamed"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to twice; every document stays at least once."""
    return source_mixture.mix(docs, max_epochs=2.0).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    codec = byte_pairs.prepare(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("ids", codec.encode(F.col("text")))
    return coded.select(
        "doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (codec.decode(F.col("ids")) == F.col("text")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
