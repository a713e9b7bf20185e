"""Plans that run streaming jobs until all available input has been processed.

Rerunning with the same `output` folder resumes the job and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans.inputs import load_history, load_stored_models, load_stored_trees
from flowsieve.sources.tables import CONNECTION_FEED, CONNECTION_LINES, SCORE_LOG
from flowsieve.streaming.alerts import LogisticAlerts
from flowsieve.streaming.ingest import LineIngest
from flowsieve.streaming.learning import OnlineRegression
from flowsieve.streaming.monitors import (
    ChiSquaredMonitor,
    HourlyBalanceMonitor,
    RunningAucMonitor,
    TreeConfusionMonitor,
)
from flowsieve.streaming.serving import LiveScoring
from flowsieve.workspace import resolve_output_folder


def stream_line_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming lines to a table of labelled points or a quarantine table."""
    job = LineIngest(resolve_output_folder(spark, output, "line-ingest"))
    return job.catch_up(CONNECTION_LINES.stream(spark, folder))


def stream_logistic_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each stored regression model and each message it flags."""
    job = LogisticAlerts(
        resolve_output_folder(spark, output, "alerts"),
        load_stored_models(spark, folder),
    )
    return job.catch_up(CONNECTION_FEED.stream(spark, folder))


def stream_tree_confusion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each stored tree's confusion matrix and error rate as labelled traffic arrives."""
    job = TreeConfusionMonitor(
        resolve_output_folder(spark, output, "tree-confusion"),
        load_stored_trees(spark, folder),
    )
    return job.catch_up(CONNECTION_FEED.stream(spark, folder))


def stream_hourly_class_balance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the hourly anomaly rate in live traffic."""
    job = HourlyBalanceMonitor(resolve_output_folder(spark, output, "hourly-balance"))
    return job.catch_up(CONNECTION_FEED.stream(spark, folder))


def stream_chi2_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update chi-squared statistics to detect a stale feature selection."""
    job = ChiSquaredMonitor(resolve_output_folder(spark, output, "feature-dependence"))
    return job.catch_up(CONNECTION_FEED.stream(spark, folder))


def stream_running_auc(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each run's AUC as scored rows arrive, using 1,000 score bins."""
    job = RunningAucMonitor(resolve_output_folder(spark, output, "running-auc"))
    return job.catch_up(SCORE_LOG.stream(spark, folder))


def stream_online_logistic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a logistic model online from labelled traffic, without refitting on historical data."""
    job = OnlineRegression(resolve_output_folder(spark, output, "online-regression"))
    return job.catch_up(CONNECTION_FEED.stream(spark, folder))


def stream_refit_and_swap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score live traffic while retuning on historical data, then hot-swap the model.

    Each score includes its model version. Traffic that arrives after the refit, in this run
    or the next, is scored by the new model.
    """
    points_df = load_history(spark, folder)
    job = LiveScoring(resolve_output_folder(spark, output, "live-scoring"))
    job.ensure_model(points_df)
    with job.running(CONNECTION_FEED.stream(spark, folder)):
        job.refit(points_df, "record_id")
    return job.result()
