"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the landed tables) and works on
all documents that the stage before it kept. Rows are told apart by doc_id: rows
that share one are kept or dropped together, and a row without one is never
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, jaccard_join, line_dedup, packing, quality_model
from stratus.llm.tables import settle, text_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_model.score_quality(docs, text_table(spark, sf_dir, "labels"))
    rejected = scores.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds, and documents that have nothing else."""
    kept = line_dedup.dedup_lines(docs)
    return kept.where(F.col("n_dropped").eqNullSafe(0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_join.similar_documents(docs)
    rest = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, text_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read by the next."""
    docs = text_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
