"""Corpus processing jobs over a data directory containing the ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.llm.discriminant import (
    QualityModel,
    document_statistics,
    fit_quality_model,
    quality_score,
)
from rarelab.llm.fingerprints import Fingerprinter
from rarelab.llm.language_model import score_documents, train_language_model
from rarelab.llm.licenses import scan_licenses
from rarelab.llm.mixing import cyclic_weights, document_sizes, plan_mix, with_copies
from rarelab.llm.near_duplicates import cluster_near_duplicates
from rarelab.llm.packing import (
    SEQUENCE_TOKENS,
    group_count,
    pack_chunks,
    tokenize_into_chunks,
)
from rarelab.llm.repetition import evaluate_repetition
from rarelab.llm.sketches import SimilarityConfig
from rarelab.llm.token_shards import read_token_segments, write_token_shards
from rarelab.llm.tokens import TextEncoder
from rarelab.llm.vocabulary import count_words, encode_documents
from rarelab.llm.warc import read_archives, write_archives
from rarelab.sources.folders import resolve_output_path, materialize
from rarelab.sources.tables import read_table

FOLDS = 5
QUALITY_HOLDOUT_FOLD = 0
LANGUAGE_MODEL_HOLDOUT_FOLD = 1
# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def held_out(fold: int) -> Column:
    """Flag documents in the given fold. Any tool can reproduce the split as CRC32 of the ID modulo ``FOLDS``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold, F.lit(False)
    ).alias("held_out")


def train_quality_classifier(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on labelled documents, excluding the holdout fold."""
    train_labels = (
        labels.select("doc_id", "quality")
        .filter(~held_out(QUALITY_HOLDOUT_FOLD))
        .distinct()
    )
    return fit_quality_model(statistics.join(train_labels, "doc_id"))


def license_report(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.75
) -> DataFrame:
    """Return the license notices detected in each document, with their coverage and spans."""
    return scan_licenses(_read_texts(spark, data_dir), min_coverage=min_coverage).drop(
        "text"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluate_repetition(_read_texts(spark, data_dir)).select(
        *base_cols, "covered_fraction", "longest_repeat", "repeat_spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_HOLDOUT_FOLD)
    vocabulary = count_words(docs.filter(~is_held_out))
    encoded = encode_documents(docs, vocabulary)
    scores = score_documents(
        encoded, train_language_model(encoded.filter(~is_held_out), vocabulary)
    )
    train_tokens = F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    path = resolve_output_path(spark, output, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "file",
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token IDs."""
    return plan_sequences(
        _read_texts(spark, data_dir), TextEncoder(tokenizer), capacity
    )


def plan_sequences(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build a packing plan for ``docs``, replacing each chunk's token IDs with a checksum."""
    chunks = tokenize_into_chunks(docs, encoder, capacity)
    metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(metadata, group_count(docs), capacity).select(
        *metadata.columns, "sequence_id", "offset", "copy"
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of 80% of the documents."""
    statistics = materialize(document_statistics(_read_texts(spark, data_dir)))
    model = train_quality_classifier(statistics, read_table(spark, data_dir, "labels"))
    score = quality_score(model, F.col("statistics"))
    scored = statistics.select(
        "doc_id", held_out(QUALITY_HOLDOUT_FOLD), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def export_token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed token shards, then read them back and return the segment metadata."""
    path = resolve_output_path(spark, output, "token-shards")
    write_token_shards(
        _read_texts(spark, data_dir), path, TextEncoder(tokenizer), capacity=capacity
    )
    return (
        read_token_segments(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words sampled per document, cycling ``weights`` over the sources sorted by name."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    counted = with_copies(
        sizes,
        plan_mix(
            sizes, cyclic_weights(sizes, weights), max_epochs=max_epochs, seed=seed
        ),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return counted.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, bins: int = 256, bits: int = 4
) -> DataFrame:
    """Compute a compact fingerprint per document for estimating how much it changes between versions."""
    fingerprint = Fingerprinter(bins, bits).fingerprint(F.col("text"))
    return _read_texts(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
