"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm import (
    backoff_model,
    byte_pairs,
    exact_topk,
    line_templates,
    page_text,
    quality_model,
    quality_rules,
    similar_sets,
    source_mixture,
    token_alignment,
    token_archive,
    toxicity,
)
from salesdock.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token archive, each closed by id 2, and report
    from its files where each one starts, its length and a checksum."""
    archive = token_archive.write(
        _table(spark, folder, "documents"), new_work_dir(spark, "tokens"), _tokenizer_file("word_bpe_49k.json"), end_id=2)
    return archive.read(spark).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, the base rules on length and repetition, and
    whether the document passes these and the threshold table."""
    measured = quality_rules.with_measures(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.judge()).alias("kept"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that learns from four fifths of the
    labelled ones; ``held_out`` marks the last fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = quality_model.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_model.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that learns from three quarters of the
    labelled ones; ``held_out`` marks the last quarter."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), exact_topk.quantise(F.col("embedding"), 256).alias("vector"))
    return exact_topk.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def coded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids and decode them again, with digests of
    the ids and of the decoded texts."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    codec = byte_pairs.prepare(spark, documents, _tokenizer_file("byte_bpe_50k.json"))
    coded = documents.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that a byte-level and a piece tokenizer make of every document,
    and rate its links by how many documents link the same two ids."""
    found = token_alignment.align(
        _table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    work = new_work_dir(spark, "alignment")
    found.withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{work}/texts")
    aligned = spark.read.parquet(f"{work}/texts")
    token_alignment.correspondence(aligned).write.parquet(f"{work}/pairs")
    rated = token_alignment.support(aligned, spark.read.parquet(f"{work}/pairs"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a word model of nine tenths of them,
    beside that of its single words; ``held_out`` marks the last tenth."""
    held_out = _fold("doc_id", 10) == 0
    scored = backoff_model.score(_table(spark, folder, "documents"), learned=~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to: four-word
    shingles, a similarity of at least 0.85."""
    return similar_sets.classes(_table(spark, folder, "documents"), size=4, threshold=85)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that recur in other documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture of the sources holds, and in which order, if no
    source is repeated more than twice."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mixture.mix(documents, max_epochs=2.0).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    model = page_text.fit(pages)
    found = pages.select("page_id", "url", page_text.main_text(model, F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
