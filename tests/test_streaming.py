"""Tests that streaming results are consistent across micro-batch sizes, restarts and replays."""

import time
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators import chi_squared
from flowsieve.plans import inputs, streams, streams_sql
from flowsieve.regression.model import LogisticModel
from flowsieve.regression.online import LearnerState, update_learner
from flowsieve.sources.storage import StoragePath
from flowsieve.sources.tables import CONNECTION_FEED
from flowsieve.sources.versions import VersionedTable
from flowsieve.streaming import serving
from flowsieve.streaming.monitors import ChiSquaredMonitor, HourlyBalanceMonitor
from flowsieve.streaming.serving import LiveScoring
from flowsieve.workspace import materialize
from tests import brute_force, samples
from tests.brute_force import assert_same_rows, collect_sorted_by_key, run_sql

STREAM_CASES = {
    streams.stream_line_ingest: ("connection_lines", streams_sql.STREAM_LINE_INGEST),
    streams.stream_logistic_alerts: (
        "connection_feed",
        streams_sql.STREAM_LOGISTIC_ALERTS,
    ),
    streams.stream_tree_confusion: (
        "connection_feed",
        streams_sql.STREAM_TREE_CONFUSION,
    ),
    streams.stream_chi2_statistics: (
        "connection_feed",
        streams_sql.STREAM_CHI2_STATISTICS,
    ),
    streams.stream_running_auc: ("score_log", streams_sql.STREAM_RUNNING_AUC),
    streams.stream_hourly_class_balance: (
        "connection_feed",
        streams_sql.STREAM_HOURLY_CLASS_BALANCE,
    ),
}


class IncrementalFileSource:
    """An input directory with the model tables and one source table appended to file by file."""

    def __init__(self, root: Path, table_name: str):
        self.folder = str(root)
        self._table = table_name
        self._files = 0
        for name, rows in samples.make_model_tables().items():
            samples.write_rows(root / f"{name}.parquet", name, rows)

    def add(self, rows: list[dict]) -> None:
        """Add a file atomically so that a running stream never reads a partial write."""
        self._files += 1
        staging_path = Path(self.folder, f"{self._table}.parquet", f"_{self._files}")
        samples.write_rows(staging_path, self._table, rows)
        staging_path.rename(staging_path.with_name(f"{self._files}.parquet"))


def fail_before_commit(run_stream: Callable[[], object]) -> None:
    """Run a stream and fail its batch after the write but before the commit, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_and_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()


@pytest.mark.parametrize("plan", STREAM_CASES)
def test_stream_output_is_exactly_once_across_restarts(spark, awkward, tmp_path, plan):
    table_name, sql = STREAM_CASES[plan]
    source = IncrementalFileSource(tmp_path / "in", table_name)
    rows = samples.make_edge_case_tables()[table_name][::-1]

    def run_stream():
        return plan(spark, source.folder, str(tmp_path / "out"))

    source.add(rows[0::3])
    run_stream()
    source.add(rows[1::3])
    if (
        plan is not streams.stream_logistic_alerts
    ):  # Spark's built-in file sink is idempotent
        fail_before_commit(run_stream)
    source.add(rows[2::3])
    run_stream()
    assert_same_rows(run_stream(), run_sql(awkward, sql))


def test_one_file_per_micro_batch_matches_reference(spark, awkward, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    rows = samples.make_messages()
    for batch_rows in (rows[400:], [], rows[:400]):
        source.add(batch_rows)
    stream = CONNECTION_FEED.stream(spark, source.folder, batch_bytes=1)
    original_conf = spark.conf.getAll
    result_df = HourlyBalanceMonitor(
        StoragePath(spark, str(tmp_path / "out"))
    ).catch_up(stream)
    assert_same_rows(
        result_df, run_sql(awkward, streams_sql.STREAM_HOURLY_CLASS_BALANCE)
    )
    assert spark.conf.getAll == original_conf
    assert (tmp_path / "out" / "checkpoint" / "commits" / "2").exists()


def test_reads_last_committed_version_during_batch_and_after_failure(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    rows = samples.make_messages()
    job = HourlyBalanceMonitor(StoragePath(spark, str(tmp_path / "out")))
    mid_batch_rows = []

    def read_and_fail(_staging_path, _target_path):
        mid_batch_rows.extend(sorted(job.result().collect()))
        raise RuntimeError("stopped by the test")

    source.add(rows[:200])
    committed_rows = sorted(
        job.catch_up(CONNECTION_FEED.stream(spark, source.folder)).collect()
    )
    source.add(rows[200:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoragePath, "take_place_of", read_and_fail)
        job.catch_up(CONNECTION_FEED.stream(spark, source.folder))
    assert committed_rows and mid_batch_rows == committed_rows == sorted(
        job.result().collect()
    )
    resumed_df = job.catch_up(CONNECTION_FEED.stream(spark, source.folder))
    assert_same_rows(
        resumed_df, run_sql(source.folder, streams_sql.STREAM_HOURLY_CLASS_BALANCE)
    )


def test_retention_only_deletes_old_versions_from_current_run(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(StoragePath(spark, str(tmp_path)), "id bigint", n_kept=2)

    open_table().publish(spark.range(1), 0)
    reopened_table = open_table()
    for version in range(5):
        reopened_table.publish(spark.range(version + 1), version)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={n}" for n in (0, 3, 4)
    ]
    assert (open_table().read().count(), open_table().read(before=4).count()) == (5, 4)


def test_small_batch_emits_only_changed_feature_values(spark, tmp_path, monkeypatch):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    emitted_counts = []
    original_corrected_tiers = chi_squared.corrected_tiers

    def spy_corrected_tiers(tiers, changed_df):
        changed_df = materialize(changed_df, "changed")
        emitted_counts.append(changed_df.count())
        return original_corrected_tiers(tiers, changed_df)

    monkeypatch.setattr(chi_squared, "corrected_tiers", spy_corrected_tiers)
    job = ChiSquaredMonitor(StoragePath(spark, str(tmp_path / "out")))
    for batch_rows in (
        samples.make_messages(),
        [{"message_id": -9, "features": [1] * 41, "class_name": "x"}],
    ):
        source.add(batch_rows)
        result_df = job.catch_up(CONNECTION_FEED.stream(spark, source.folder))
    assert emitted_counts[0] > 300 and emitted_counts[1:] == [41]
    assert_same_rows(
        result_df, run_sql(source.folder, streams_sql.STREAM_CHI2_STATISTICS)
    )


def test_online_model_trains_on_each_message_exactly_once(spark, small, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    rows = pq.read_table(f"{small}/connection_feed.parquet").to_pylist()

    def run_stream():
        return streams.stream_online_logistic(
            spark, source.folder, str(tmp_path / "out")
        )

    for batch_rows in (
        [row for row in rows[:20] if row["class_name"] == "normal"],
        [],
        rows[:2000],
    ):
        source.add(batch_rows)
        run_stream()
    source.add(rows[2000:4000])
    fail_before_commit(run_stream)
    source.add(rows[3900:])
    actual = collect_sorted_by_key(run_stream(), "feature")

    features, labels = brute_force.to_features_and_labels(
        brute_force.load_valid_messages(small).dropna()
    )
    margins = brute_force.log_odds(features, actual.weight[-1], actual.weight.loc[0:])
    assert len(actual) == 42 and (actual.n_messages == len(labels)).all()
    assert brute_force.auc(margins, labels) > 0.85
    offline_margins = brute_force.log_odds(
        features, *brute_force.fit_logistic_regression(features, labels, 0.01, 0)
    )
    assert brute_force.log_loss(margins, labels) < 1.02 * brute_force.log_loss(
        offline_margins, labels
    )


def test_learner_state_json_round_trip(spark, awkward):
    initial_state = LearnerState.untaught()
    for state in (
        initial_state,
        update_learner(initial_state, inputs.load_history(spark, awkward)),
    ):
        restored = LearnerState.from_json(state.to_json())
        assert (restored.model, restored.n_points) == (state.model, state.n_points)
        np.testing.assert_array_equal(restored.loss.hessian, state.loss.hessian)


def test_running_stream_switches_to_newly_published_model(spark, awkward, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    rows = samples.make_messages()
    job = LiveScoring(StoragePath(spark, str(tmp_path / "out")))
    job.registry.publish(LogisticModel(-1.0))
    Path(source.folder, "connection_feed.parquet").mkdir()
    with job.running(CONNECTION_FEED.stream(spark, source.folder)):
        for batch_id, (batch_rows, intercept) in enumerate(
            [(rows[:200], 2.0), (rows[200:], 3.0)]
        ):
            source.add(batch_rows)
            wait_for_file(
                tmp_path / "out" / "scores" / f"batch={batch_id}" / "_SUCCESS"
            )
            job.registry.publish(LogisticModel(intercept))
    actual = collect_sorted_by_key(job.result(), "message_id")
    assert actual.index.equals(brute_force.load_valid_messages(awkward).index)
    assert list(actual.model_version) == [
        1 if message_id < 200 else 2 for message_id in actual.index
    ]
    intercepts = actual.model_version.map({1: -1.0, 2: 2.0})
    np.testing.assert_allclose(actual.score, brute_force.sigmoid(intercepts))


def wait_for_file(path: Path, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} did not appear"
        time.sleep(0.05)


def test_refit_and_swap_scores_all_messages_and_improves_auc(spark, small, tmp_path):
    actual = collect_sorted_by_key(
        streams.stream_refit_and_swap(spark, small, str(tmp_path)), "message_id"
    )
    messages = brute_force.load_valid_messages(small)
    assert actual.index.equals(messages.index)
    registry = LiveScoring(StoragePath(spark, str(tmp_path))).registry
    assert registry.latest_version() == 2

    def compute_auc(model):
        features, labels = brute_force.to_features_and_labels(messages.dropna())
        margins = brute_force.log_odds(
            features[:, list(model.features)], 0, model.weights
        )
        return brute_force.auc(margins, labels)

    assert compute_auc(registry.load(2)) > max(compute_auc(registry.load(1)), 0.85)


def test_file_arriving_during_refit_is_scored(spark, awkward, tmp_path, monkeypatch):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    rows = samples.make_messages()
    job = LiveScoring(StoragePath(spark, str(tmp_path)))
    original_write_run = serving.write_run

    def add_file_then_write_run(*args, **kwargs):
        source.add(rows[:200])
        wait_for_file(tmp_path / "scores" / "batch=0" / "_SUCCESS")
        return original_write_run(*args, **kwargs)

    monkeypatch.setattr(serving, "write_run", add_file_then_write_run)
    job.registry.publish(LogisticModel(-1.0))
    Path(source.folder, "connection_feed.parquet").mkdir()
    with job.running(CONNECTION_FEED.stream(spark, source.folder)):
        assert job.refit(inputs.load_history(spark, awkward), "record_id") == 2
        source.add(rows[200:])
    actual = collect_sorted_by_key(job.result(), "message_id")
    assert list(actual.model_version) == [
        1 if message_id < 200 else 2 for message_id in actual.index
    ]
    for output in (
        "roc",
        "predictions/side=train",
        "predictions/side=test",
        "results.csv",
    ):
        assert (tmp_path / "runs" / "version=2" / output).exists()


def test_replayed_batch_uses_original_model_version(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "in", "connection_feed")
    source.add(samples.make_messages())
    job = LiveScoring(StoragePath(spark, str(tmp_path / "out")))
    stream = CONNECTION_FEED.stream(spark, source.folder)
    job.registry.publish(LogisticModel(-1.0))
    fail_before_commit(lambda: job.catch_up(stream))
    job.registry.publish(LogisticModel(1.0))
    assert {row.model_version for row in job.catch_up(stream).collect()} == {1}


def test_scoring_requires_published_model(spark, awkward, tmp_path):
    job = LiveScoring(StoragePath(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="publish a first model"):
        job.catch_up(CONNECTION_FEED.stream(spark, awkward))
