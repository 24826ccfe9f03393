"""One job per operator: (spark, folder of the landed tables) to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    chat_template,
    decontamination,
    jaccard_join,
    line_dedup,
    main_text,
    packing,
    phrases,
    quality_model,
    repeat_removal,
    text_outliers,
    token_alignment,
    url_trust,
    warc,
)
from stratus.llm.tables import text_table
from stratus.session import new_run_dir


def chat_format_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Format every conversation and report what can be read back from the output."""
    conversations = text_table(spark, table_dir, "conversations")
    return chat_template.formatted_digests(chat_template.with_marker_probe(conversations))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(text_table(spark, table_dir, "documents"))


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds, and describe what each document keeps."""
    kept = line_dedup.dedup_lines(text_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document for quality with a model learned from two thirds of the labels."""
    documents = text_table(spark, table_dir, "documents")
    return quality_model.score_quality(documents, text_table(spark, table_dir, "labels"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the benchmark items that stand in documents."""
    documents = text_table(spark, table_dir, "documents")
    return decontamination.contaminated_documents(documents, text_table(spark, table_dir, "benchmark"))


def judged_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Judge the url of every page by the rules and by its host's trust."""
    return url_trust.judge_urls(text_table(spark, table_dir, "pages"))


def judged_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reject documents that fail the base rules or are outliers for their language and source."""
    return text_outliers.judge_texts(text_table(spark, table_dir, "documents"))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group documents that are near copies of each other."""
    return jaccard_join.similar_documents(text_table(spark, table_dir, "documents"))


def main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_main_text(text_table(spark, table_dir, "pages"))


def removed_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove long strings that repeat anywhere, and describe what each document keeps."""
    kept = repeat_removal.remove_repeats(text_table(spark, table_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and report what the archives hold."""
    path = new_run_dir(spark, "page-archive")
    warc.write_warc(warc.page_records(text_table(spark, table_dir, "pages")), path)
    return warc.archived_pages(spark, path)


def mined_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the strongest collocations of each language."""
    return phrases.mine_phrases(text_table(spark, table_dir, "documents"))


def aligned_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document."""
    return token_alignment.align_tokenizers(text_table(spark, table_dir, "documents"))
