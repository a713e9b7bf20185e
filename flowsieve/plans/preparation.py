"""Preprocessing plans: feature profiling, class indexing, train/test splits and scaling."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions import sampling
from flowsieve.functions.labels import anomaly_label
from flowsieve.functions.numbers import is_finite
from flowsieve.functions.sampling import DEFAULT_SEED, REPEAT_SEEDS
from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.operators import balance, indexing, profiling
from flowsieve.operators.points import filter_labelled
from flowsieve.sources.tables import CONNECTION_FEED, CONNECTIONS
from flowsieve.trees.fitting import DEFAULT_TREE


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's null, non-finite and distinct counts, range, mean and stddev."""
    return profiling.profile_features(CONNECTIONS.read(spark, folder))


def feature_distinct_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cardinality to find features with too many values to treat as categorical."""
    return profiling.estimate_distinct_values(CONNECTIONS.read(spark, folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index classes by frequency and add their binary label, to help spot misspelt classes."""
    index_df = indexing.build_class_index(CONNECTIONS.read(spark, folder))
    return index_df.withColumn("label", anomaly_label())


def indexed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Select the decision tree's features for records in the two most frequent classes."""
    records_df = CONNECTIONS.read(spark, folder)
    columns = FEATURE_COLUMNS[: DEFAULT_TREE.n_features]
    indexed_df = indexing.filter_and_index_classes(
        records_df, indexing.get_top_classes(records_df, 2)
    )
    return indexed_df.filter(is_finite(*columns)).select(
        "record_id", "connection_type", *columns
    )


def label_index_on_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the class index built from historical data to the feed and flag unseen classes."""
    index_df = indexing.build_class_index(CONNECTIONS.read(spark, folder))
    indexed_feed_df = indexing.apply_class_index(
        CONNECTION_FEED.read(spark, folder), index_df
    )
    return indexed_feed_df.select("message_id", "status", "connection_type").distinct()


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of normal and anomalous records."""
    return balance.label_balance(filter_labelled(CONNECTIONS.read(spark, folder)))


def train_test_split(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each record to train (probability 0.7) or test, deterministically for a seed."""
    split_col = sampling.side("record_id", seed).alias("side")
    return CONNECTIONS.read(spark, folder).select("record_id", split_col)


def fold_assignment(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out the test set and deterministically assign training records to three folds."""
    fold_col = sampling.assign_train_fold("record_id", seed)
    return train_test_split(spark, folder, seed).withColumn("fold", fold_col)


def split_seed_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report train/test split sizes and class balance for each of ten seeds."""
    records_df = filter_labelled(CONNECTIONS.read(spark, folder))
    return balance.split_balance(records_df, "record_id", REPEAT_SEEDS)


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale features to unit standard deviation, as the regression does for regularization.

    Only records whose features are all finite are included.
    """
    records_df = CONNECTIONS.read(spark, folder).select("record_id", *FEATURE_COLUMNS)
    return profiling.standardize(records_df.filter(is_finite(*FEATURE_COLUMNS)))
