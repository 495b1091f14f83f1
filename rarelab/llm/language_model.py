"""Document scoring with a gated recurrent language model trained in a single pass over the corpus.

Training runs in stages. Each stage partitions a random subset of the documents into bounded-size shards,
trains a model replica on each shard, and averages the replicas in Spark. Every document contributes to
training, and training time stays constant as long as the cluster scales with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.llm.batches import from_binary_array
from rarelab.llm.gated_network import GatedNetwork
from rarelab.llm.vocabulary import SMOOTHING, Vocabulary, rare_word_totals

# Parameter deltas are summed as integer multiples of this value, because floating-point sums depend on order.
_RESOLUTION = 2.0**-48


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. ``window`` is the truncated backpropagation length, in steps."""

    hidden: int = 16
    n_classes: int = 40
    window: int = 32
    stages: int = 4
    shard_tokens: int = 1 << 20
    steps_per_shard: int = 128
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A model's vocabulary, network architecture and parameters."""

    vocabulary: Vocabulary
    network: GatedNetwork
    parameters: np.ndarray


def train_language_model(
    encoded: DataFrame, vocabulary: Vocabulary, config: Training = Training()
) -> LanguageModel:
    """Train a language model on all rows produced by :func:`~rarelab.llm.vocabulary.encode_documents`.

    The seed and document IDs determine the stages, shards and row order, so the model is independent
    of partitioning and failed tasks are safe to retry. Duplicate rows each contribute to training.
    Empty input returns the initial model, which predicts from the vocabulary counts alone.
    """
    counts = vocabulary.lexicon.symbol_counts
    network = GatedNetwork.for_counts(counts, config.hidden, config.n_classes)
    parameters = network.initial(counts, config.seed)
    stage_hash, shard_hash = (
        F.xxhash64(F.lit(salt), F.lit(config.seed), "doc_id")
        for salt in ("stage", "shard")
    )
    assigned = encoded.withColumns(
        {"stage": F.pmod(stage_hash, F.lit(config.stages)), "draw": shard_hash}
    )
    lr_schedule = np.linspace(
        config.learning_rate, 0, config.stages * config.steps_per_shard, endpoint=False
    )
    for stage, n_tokens in sorted(assigned.groupBy("stage").sum("n_tokens").collect()):
        stage_lrs = np.split(lr_schedule, config.stages)[stage]
        stage_docs = assigned.filter(F.col("stage") == stage)
        parameters = parameters + _average_parameter_delta(
            stage_docs, n_tokens, network, parameters, config, stage_lrs
        )
    return LanguageModel(vocabulary, network, parameters)


def score_documents(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

    ``score`` is the model's log10 probability of the full text, including the end token. ``base_score``
    is the smoothed unigram baseline. Null or empty text is scored as the end token alone. Duplicate rows
    are preserved, and empty input returns no rows.
    """
    network = model.network
    parameters = model.parameters
    vocabulary = model.vocabulary

    def log10_probability(symbols: pa.Array) -> pa.Array:
        return pa.array(
            network.log_likelihoods(parameters, *from_binary_array(symbols, "<u2"))
            / math.log(10)
        )

    predicted = encoded.withColumn(
        "log_symbols", F.arrow_udf(log10_probability, "double")("symbols")
    )
    joined = predicted.drop("symbols", "rare").join(
        rare_word_totals(encoded, vocabulary), "row", "left"
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_total = math.log10(
        vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_symbols") + log_counts - F.col("log_symbol_counts")).alias("score"),
    )


def _average_parameter_delta(
    docs: DataFrame,
    n_tokens: int,
    network: GatedNetwork,
    params: np.ndarray,
    config: Training,
    lr_schedule: np.ndarray,
) -> np.ndarray:
    """Train on each shard and return the mean parameter delta, weighted by shard token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("draw", "ascending"), ("symbols", "ascending")])
        symbols, _ = from_binary_array(ordered["symbols"], "<u2")
        delta = (
            network.train(params, symbols, config.window, lr_schedule) - params
        ).astype(np.float64)
        quantized_delta = np.rint(
            delta * (len(symbols) / n_tokens / _RESOLUTION)
        ).astype(np.int64)
        return pa.table(
            {
                "place": np.arange(len(quantized_delta), dtype=np.int32),
                "units": quantized_delta,
            }
        )

    shard_id = F.pmod("draw", F.lit(math.ceil(n_tokens / config.shard_tokens))).alias(
        "shard"
    )
    shards = docs.select(shard_id, "draw", "symbols").groupBy("shard")
    deltas = shards.applyInArrow(train_shard, "place int, units bigint")
    total_delta = (
        deltas.groupBy("place")
        .agg(F.sum("units").alias("units"))
        .toArrow()
        .sort_by("place")
    )
    return (total_delta["units"].to_numpy() * _RESOLUTION).astype(params.dtype)
