"""A Gini decision tree classifier, represented as rules over the source columns."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import MISSING_CATEGORY, column, quoted
from rarelab.operators.bins import with_bins
from rarelab.operators.dictionary import CategoryDictionary
from rarelab.operators.thresholds import split_thresholds
from rarelab.operators.training import TrainingSet
from rarelab.runtime import cached, run_in_parallel
from rarelab.sources.tables import create_local_df

# The estimator stores four doubles per bin for each node being processed.
BYTES_PER_BIN = 32
# Gains below this are floating-point noise.
MIN_GAIN = 1e-14


class Node(NamedTuple):
    """A tree node. The root has ID 1, and node ``k`` has children ``2k`` and ``2k + 1``. A leaf has no feature.

    A row goes left if its value is at most ``threshold`` or is one of ``left_values``.
    """

    node_id: int
    feature: str | None
    threshold: float | None
    left_values: list[str] | None
    n_rows: int
    n_positive: int

    def log_odds(self) -> float:
        if 0 < self.n_positive < self.n_rows:
            return math.log(self.n_positive / (self.n_rows - self.n_positive))
        return math.inf if self.n_positive else -math.inf


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree, with nodes keyed by ID."""

    nodes: Mapping[int, Node]

    def margin(self, node_id: int = 1) -> Column:
        """Return the log-odds of each row's leaf, infinite if the leaf is pure. Unseen categories go right."""
        node = self.nodes[node_id]
        if node.feature is None:
            return F.lit(node.log_odds())
        if node.left_values is None:
            goes_left = column(node.feature) <= node.threshold
        else:
            goes_left = _is_in_categories(node.feature, node.left_values)
        return F.when(goes_left, self.margin(2 * node_id)).otherwise(
            self.margin(2 * node_id + 1)
        )

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with ``prediction`` set to 1 if more than half of its rows are positive."""
        schema = (
            "node_id int, feature string, threshold double, left_values array<string>, "
            "n_rows bigint, n_positive bigint"
        )
        nodes_df = create_local_df(
            spark, [self.nodes[node_id] for node_id in sorted(self.nodes)], schema
        )
        return nodes_df.withColumn(
            "prediction", (2 * F.col("n_positive") > F.col("n_rows")).cast("int")
        )


def fit_decision_tree(
    training_set: TrainingSet, max_depth: int = 5, n_bins: int = 32
) -> DecisionTree:
    """Fit a tree whose rules use the original category values, or their codes if the training set is encoded.

    Numeric features are pre-binned into ``n_bins`` bins, so categorical features can have any cardinality.
    The tree is fitted as a regression on the 0/1 label, whose variance is half the Gini impurity. Spark's
    classification tree would order a column's categories by positive count; the regression
    tree orders them by positive rate, which finds the optimal split.
    """
    counts = training_set.counts
    roles = training_set.roles
    if not counts.has_both:
        return DecisionTree(
            {1: Node(1, None, None, None, counts.n_labelled, counts.n_positive)}
        )

    # The estimator rejects a column whose cardinality exceeds the row count, as can happen in an encoded subset.
    can_reuse_encoding = (
        training_set.dictionary
        and max(training_set.dictionary.sizes.values(), default=0) <= counts.n_labelled
    )
    encode = (lambda: training_set) if can_reuse_encoding else training_set.encode
    find_thresholds = partial(
        split_thresholds, training_set.rows, roles.numeric, n_bins
    )
    encoded_set, thresholds = run_in_parallel(
        training_set.rows.sparkSession, operator.call, [encode, find_thresholds]
    )
    bin_cols = {name: f"_bin{index}" for index, name in enumerate(roles.numeric)}
    binned_df = with_bins(encoded_set.rows, thresholds, list(bin_cols.values()))
    binned_df = binned_df.withColumns(
        {name: F.col(bin_col).cast("int") for name, bin_col in bin_cols.items()}
    )
    # This metadata tells the estimator which features are unordered categoricals.
    cardinalities = [encoded_set.dictionary.sizes[name] for name in roles.categorical]
    nominal_attrs = [
        {"idx": index, "num_vals": cardinality}
        for index, cardinality in enumerate(cardinalities)
    ]
    metadata = {
        "ml_attr": {
            "num_attrs": len(roles.names),
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
    }

    estimator = DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=max([n_bins, *cardinalities]),
        minInfoGain=MIN_GAIN,
        seed=0,
    )
    node_memory_mb = math.ceil(
        (sum(cardinalities) + n_bins * len(bin_cols)) * BYTES_PER_BIN / 2**20
    )
    estimator.setMaxMemoryInMB(max(estimator.getMaxMemoryInMB(), node_memory_mb))
    # The estimator scans its input three times, and small integers are cheap to cache.
    with cached(binned_df.select(*map(quoted, roles.names), "label")) as cached_df:
        model = estimator.fit(
            replace(encoded_set, rows=cached_df)
            .for_estimator()
            .withMetadata("features", metadata)
        )
    nodes = list(_read_nodes(model._call_java("rootNode"), 1, roles.names, thresholds))
    return DecisionTree(
        {
            node.node_id: node
            for node in (
                nodes
                if can_reuse_encoding
                else _decode_categories(nodes, encoded_set.dictionary)
            )
        }
    )


def _read_nodes(
    java_node: JavaObject,
    node_id: int,
    features: Sequence[str],
    thresholds: Mapping[str, Sequence[float]],
) -> Iterator[Node]:
    """Yield the nodes of a fitted subtree, mapping feature and bin indices back to column names and thresholds."""
    n_rows = java_node.impurityStats().rawCount()
    node = Node(
        node_id, None, None, None, n_rows, round(java_node.prediction() * n_rows)
    )
    if java_node.numDescendants() == 0:
        yield node
        return
    split = java_node.split()
    name = features[split.featureIndex()]
    if name in thresholds:
        yield node._replace(
            feature=name, threshold=thresholds[name][math.floor(split.threshold())]
        )
    else:
        codes = JavaWrapper(split)._call_java("leftCategories")
        yield node._replace(
            feature=name, left_values=[str(int(code)) for code in codes]
        )
    yield from _read_nodes(java_node.leftChild(), 2 * node_id, features, thresholds)
    yield from _read_nodes(
        java_node.rightChild(), 2 * node_id + 1, features, thresholds
    )


def _decode_categories(
    nodes: Sequence[Node], dictionary: CategoryDictionary
) -> Iterator[Node]:
    """Replace category codes with their original values, collecting only the entries that the rules reference."""
    used_codes = {
        (node.feature, int(code)) for node in nodes for code in node.left_values or ()
    }
    used_codes_df = create_local_df(
        dictionary.entries.sparkSession, used_codes, "feature string, code int"
    )
    entries = dictionary.entries.join(
        used_codes_df, used_codes_df.columns, "semi"
    ).collect()
    category_lookup = {
        (entry.feature, str(entry.code)): entry.category for entry in entries
    }
    for node in nodes:
        codes = node.left_values
        yield node._replace(
            left_values=codes
            and sorted(category_lookup[node.feature, code] for code in codes)
        )


def _is_in_categories(name: str, categories: Sequence[str]) -> Column:
    """Build an ``IN`` predicate in one JVM call, regardless of list size. Values are hex-encoded to avoid escaping."""
    hex_literals = ", ".join(
        f"'{category.encode().hex().upper()}'" for category in categories
    )
    return F.expr(
        f"hex(coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')) IN ({hex_literals})"
    )
