"""Fit MLlib-equivalent decision trees, with a fast path for binary classification using Gini."""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowsieve.errors import UntrainableDataError
from flowsieve.functions.sampling import DEFAULT_SEED
from flowsieve.trees.growing import MAX_BINS, MIN_GAIN, grow_tree
from flowsieve.trees.model import Tree
from flowsieve.workspace import cached

# Rows per partition, as a multiple of sqrt(row count): 10^12 rows give about 25,000 partitions.
PARTITION_FACTOR = 40

# Minimum per-task memory budget for the histograms of the nodes MLlib splits in one pass.
MIN_HISTOGRAM_MB = 256

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. The first `n_features` features are used, all treated as continuous."""

    max_depth: int = 10
    max_bins: int = 32
    n_features: int = 40
    impurity: str = "gini"


DEFAULT_TREE = TreeSettings()


def fit_tree(
    points: DataFrame,
    key_col: str,
    label: str = "label",
    n_classes: int = 2,
    settings: TreeSettings = DEFAULT_TREE,
    seed: int = DEFAULT_SEED,
) -> Tree:
    """Fit a tree to predict the `label` column, whose values range from 0 to `n_classes` - 1.

    `key_col` uniquely identifies each point. The same points produce the same tree on any cluster.
    """
    selected_features = F.slice("features", 1, settings.n_features).alias("features")
    with cache_deterministic_partitions(
        points.select(key_col, label, selected_features), key_col
    ) as train_df:
        return fit_arranged(train_df, label, n_classes, settings, seed)


def cache_deterministic_partitions(
    points: DataFrame, key_col: str
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the points, partitioned and sorted by `key_col`.

    MLlib samples each partition to choose bin boundaries, so partitioning and row order affect the
    fitted tree. This layout is independent of the input file layout and core count.
    """
    n_partitions = math.isqrt(points.count()) // PARTITION_FACTOR + 1
    return cached(
        points.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
    )


def fit_arranged(
    points: DataFrame, label: str, n_classes: int, settings: TreeSettings, seed: int
) -> Tree:
    """Fit a tree on the output of `cache_deterministic_partitions`, or a subset of it."""
    selected_features = F.slice("features", 1, settings.n_features).cast(
        "array<double>"
    )
    train_df = points.select(
        col(label).cast("double").alias("label"), selected_features.alias("features")
    )
    n_points = train_df.count()
    if not n_points:
        raise UntrainableDataError("there are no records to fit a tree on")
    is_byte_encodable = n_classes <= 2 <= settings.max_bins <= MAX_BINS
    if (
        is_byte_encodable
        and settings.impurity == "gini"
        and 0 <= settings.max_depth <= MAX_DEPTH
    ):
        return grow_tree(
            train_df, n_points, settings.max_depth, settings.max_bins, seed
        )
    return _fit_with_mllib(train_df, n_classes, settings, seed)


def _fit_with_mllib(
    train_df: DataFrame, n_classes: int, settings: TreeSettings, seed: int
) -> Tree:
    node_histogram_mb = math.ceil(
        8 * settings.n_features * settings.max_bins * n_classes / 2**20
    )
    classifier = DecisionTreeClassifier(
        impurity=settings.impurity,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInfoGain=MIN_GAIN,
        maxMemoryInMB=max(node_histogram_mb, MIN_HISTOGRAM_MB),
        seed=seed,
    )
    # Column metadata lets MLlib skip the scans that infer the class and feature counts.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    features_metadata = {"ml_attr": {"num_attrs": settings.n_features}}
    vectors_df = train_df.select(
        col("label").alias("label", metadata=label_metadata),
        array_to_vector("features").alias("features", metadata=features_metadata),
    )
    return Tree.from_rules(classifier.fit(vectors_df).toDebugString)
