"""Prepare a training corpus from a table of documents, in stages that are each stored as Parquet.

``STAGES`` lists the stages in order.  A stage is a function of the session, the documents that the
stage before has kept, and the folder with the other tables.  All but the last return the columns of
``documents``; the last adds how often the mix takes each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.decontamination import find_benchmark_text
from salesflow.llm.mixing import mix_sources
from salesflow.llm.quality_rules import measure_repetition
from salesflow.llm.simhash_dedup import near_duplicate_groups
from salesflow.llm.substring_dedup import remove_repeated_passages
from salesflow.storage import stage


#: Columns that the stages read; all others travel through a stage in one bundle, so no name can clash.
READ = ("doc_id", "text", "source")


def _keeping_columns(docs: DataFrame, stage_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage_of`` keeps of ``docs``, with all columns of ``docs`` as they were, whatever their names."""
    own = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in READ}
    bundle = F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(name) for c, name in own.items()))
    kept = stage_of(docs.select(*READ, bundle.alias("bundle")))
    return kept.select(*(F.col("bundle")[own[c]].alias(c) if c in own else c for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return _keeping_columns(docs, lambda rows: measure_repetition(rows).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are copies, of which one stays.  Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs.select(*READ), shingle_words=3, max_bits=2)
    stays = groups.where("doc_id = component_id").select(F.col("doc_id").alias("stays")).distinct()
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(0)
    return _keeping_columns(docs, lambda rows: (
        rows.withColumn("alone", alone).join(stays, F.col("doc_id") == F.col("stays"), "left")
        .where("stays IS NOT NULL OR doc_id IS NULL").dropDuplicates(["doc_id", "alone"])))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document of nothing else goes."""
    def cut_rows(rows: DataFrame) -> DataFrame:
        found = remove_repeated_passages(rows).where("n_removed = 0 OR n_removed < n_words")
        if "n_chars" not in docs.columns:
            return found
        place = f"column_{docs.columns.index('n_chars')}"
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        now = F.when(F.col("n_removed") > 0, length).otherwise(F.col("bundle")[place])
        return found.withColumn("bundle", F.col("bundle").withField(place, now))
    return _keeping_columns(docs, cut_rows)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every document that holds text of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _keeping_columns(docs, lambda rows: find_benchmark_text(rows, benchmark).where(F.size("hits") == 0))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Decide how often each document is taken, so that sources reach their targets; drop the others."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_documents),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; what each one keeps is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
