"""Named queries of the text operators: ``(spark, folder) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import benchmark_leaks
from tickflow.llm.language_model import text_log_probabilities
from tickflow.llm.line_runs import remove_repeated_passages
from tickflow.llm.main_text import extract_main_text
from tickflow.llm.mixing import mixing_plan, word_count
from tickflow.llm.near_duplicates import near_duplicates
from tickflow.llm.tables import read_table, stored
from tickflow.llm.text_rules import quality_rules
from tickflow.llm.token_counts import token_counts
from tickflow.llm.toxicity import toxicity_scores
from tickflow.llm.warc import capture_digests, read_captures, write_archives
from tickflow.llm.weak_labels import quality_scores
from tickflow.session import work_dir


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose four-word shingle sets are at least 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents with a model trained on heuristic labellers."""
    return quality_scores(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labelled ones that are not held out."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents."""
    return token_counts(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and keep those that neither repeat themselves nor compress oddly."""
    return quality_rules(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words or more out of all documents but the first that has them."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read the archives back and report every capture's payload."""
    path = work_dir(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_digests(stored(read_captures(spark, path, with_payload=False), "captures"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how many words each of all documents gives to a mix with weighted sources."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return mixing_plan(sized).select("doc_id", "size", "source_size", "target", "taken", "shards")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that any document contains, exactly or nearly."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a language model of six sevenths of them."""
    return text_log_probabilities(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
