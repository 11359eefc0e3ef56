"""The corpus operators over a folder of tables: documents, labels and conversations as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railspark.llm import byte_index, exact, ledger, lines, main_text, mixing, near, packing, phrases, search, toxicity, word_trees


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, as learnt from the labelled ones."""
    return toxicity.toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path())


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the newest quality policy for every document."""
    return ledger.apply_policy(ledger.ledger(table(spark, data_dir, "documents")))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 100 that begin earlier in the corpus."""
    return byte_index.remaining_digests(table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    return word_trees.remaining_digests(table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of lines that an earlier one has."""
    return lines.remaining_digests(table(spark, data_dir, "documents"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.main_text(table(spark, data_dir, "pages"))
