"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

:func:`plan_mix` builds a plan with one row per source, and :func:`with_copies` applies it to each
document. Document text is never grouped or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelab.functions.columns import quoted
from rarelab.functions.draws import deterministic_uniform
from rarelab.llm.words import word_count
from rarelab.operators.joins import JoinKeyPair, hot_keys_by_count, left_join
from rarelab.operators.ordering import with_position
from rarelab.runtime import shuffle_partitions
from rarelab.sources.folders import materialize


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count, or 0 for null text)."""
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    ranked = with_position(
        sizes.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each source's ``n_documents``, ``source_size``, ``weight``, ``target`` and sampling parameters.

    The budget, ``budget_share`` of the total word count, is allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. If every source is
    capped, the remaining budget is unused. Each source is repeated ``whole_epochs`` times, plus a partial
    epoch up to ``cutoff`` in a seeded random document order. The result is within half a document of the target.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source with no
    positive weight or no words gets no allocation. Rows sharing a ``doc_id`` are sampled together.
    Empty input returns an empty plan.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    # Band the random draws to spread a skewed source across all tasks. The band count does not affect the result.
    banded_docs = sizes.select(
        _source_key(), "source", "size", _draw(F.lit(seed)).alias("draw")
    ).withColumn(
        "band", F.floor(F.col("draw") * 16 * shuffle_partitions(sizes.sparkSession))
    )
    aggregations = F.count("*").alias("n_documents"), F.sum("size").alias("band_size")
    bands = materialize(
        banded_docs.groupBy("_source", "source", "band").agg(*aggregations)
    )
    source_weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = materialize(
        bands.groupBy("_source", "source")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("band_size").alias("source_size"),
        )
        .join(source_weights, "_source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    level = _solve_water_filling(sources, budget_share, max_epochs)
    targets = (
        sources.withColumn(
            "target",
            F.least(F.col("weight") * level, F.col("source_size") * float(max_epochs)),
        )
        .withColumn(
            "whole_epochs",
            F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
        )
        .withColumn(
            "rest", F.col("target") - F.col("whole_epochs") * F.col("source_size")
        )
    )
    plan = targets.join(
        _compute_sampling_cutoffs(
            banded_docs, bands, targets.filter(F.col("rest") > 0)
        ),
        "_source",
        "left",
    )
    return materialize(plan.drop("_source", "rest").withColumn("seed", F.lit(seed)))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add or overwrite ``source_size``, ``target`` and ``copies``, the number of times a row appears in the mix."""
    rule = F.struct("source_size", "target", "whole_epochs", "cutoff", "seed").alias(
        "rule"
    )
    rows = docs.drop("source_size", "target", "copies").select(
        F.struct("*").alias("row"), "doc_id", _source_key()
    )
    rules = plan.select(_source_key(), rule)
    join_keys = [JoinKeyPair("_source", "_source")]
    hot_sources = hot_keys_by_count(
        plan.select(_source_key(), "n_documents"), ["_source"], "n_documents"
    )
    joined = left_join(
        rows, rules, join_keys, fact_id="doc_id", unique=True, hot_in_facts=hot_sources
    )
    extra_copy = F.when(_draw(F.col("rule.seed")) <= F.col("rule.cutoff"), 1).otherwise(
        0
    )
    copies = F.coalesce(F.col("rule.whole_epochs") + extra_copy, F.lit(0))
    return joined.select(
        "row.*", "rule.source_size", "rule.target", copies.alias("copies")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by emitting each row, unchanged, as many times as the plan specifies."""
    counted = with_copies(
        docs.select(
            "doc_id", "source", F.struct(*map(quoted, docs.columns)).alias("whole")
        ),
        plan,
    )
    return counted.select(
        "whole", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("whole.*")


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("_source")


def _draw(seed: Column) -> Column:
    return deterministic_uniform("mix", seed, ["doc_id"])


def _solve_water_filling(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Return the water level: the number of words allocated per unit of weight to uncapped sources.

    Each iteration caps the sources that are saturated at the current level and splits the remaining budget
    among the others. The level never decreases, so the loop converges once no additional source is capped.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(
            level, (budget_share * total - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    banded_docs: DataFrame, bands: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return, per source, the draw cutoff at which the cumulative word count is closest to ``rest``.

    Band totals identify the band containing the cutoff, so only that band's documents need sorting.
    """
    running_total = F.sum("band_size").over(
        Window.partitionBy("_source").orderBy("band")
    )
    cutoff_bands = (
        bands.join(targets.select("_source", "rest"), "_source")
        .withColumn("wanted", F.col("rest") - (running_total - F.col("band_size")))
        .filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("band_size")))
        .select("_source", "band", "wanted")
    )
    cutoff_band_docs = banded_docs.join(cutoff_bands, ["_source", "band"])
    sizes_by_draw = cutoff_band_docs.groupBy("_source", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("_source").orderBy("draw"))
        - F.col("size") / 2
    )
    # Draws are multiples of 2 ** -53, so this cutoff excludes the current draw but includes all smaller ones.
    exclusive_cutoff = F.col("draw") - 2.0**-53
    flagged = sizes_by_draw.withColumn("is_taken", midpoint <= F.col("wanted"))
    cutoff = F.coalesce(
        F.max(F.when(F.col("is_taken"), F.col("draw"))), F.min(exclusive_cutoff)
    )
    return flagged.groupBy("_source").agg(cutoff.alias("cutoff"))
