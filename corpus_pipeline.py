"""Corpus pipeline from raw documents to packed training sequences: filter twice, deduplicate, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import quoted
from rarelab.llm.discriminant import document_statistics, with_quality_scores
from rarelab.llm.jobs import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    train_quality_classifier,
    plan_sequences,
)
from rarelab.llm.mixing import cyclic_weights, document_sizes, apply_mix_plan, plan_mix
from rarelab.llm.near_duplicates import drop_near_duplicates
from rarelab.llm.repetition import evaluate_repetition
from rarelab.llm.tokens import TextEncoder
from rarelab.sources.folders import materialize
from rarelab.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive."""
    evaluated_df = evaluate_repetition(_pack_columns(docs))
    return _unpack_columns(evaluated_df.filter(F.col("kept")), docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the input documents listed in ``labels`` and drop low-scoring ones. Keep all if none is labelled."""
    # Computing and aggregating the statistics in one task would need two Python workers per core.
    model = train_quality_classifier(
        materialize(document_statistics(docs)), read_table(spark, sf_dir, "labels")
    )
    scored_df = with_quality_scores(_pack_columns(docs), model)
    return _unpack_columns(scored_df.filter(F.col("score") >= QUALITY_THRESHOLD), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to its target weight. Repeated rows keep their id."""
    sizes_df = document_sizes(docs)
    return apply_mix_plan(
        docs, plan_mix(sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Return one row per document chunk."""
    return plan_sequences(docs, TextEncoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*map(quoted, docs.columns))
