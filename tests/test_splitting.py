"""Tests for seeded train/test splits and cross-validation folds."""

import math

import pandas as pd
import pytest

from flowsieve.functions.sampling import REPEAT_SEEDS, side
from flowsieve.plans import preparation
from tests import samples
from tests.brute_force import collect_sorted_by_key, run_sql


def assert_sample_fraction(mask: pd.Series, fraction: float) -> None:
    """Assert that the sample size is within four standard deviations of the binomial mean."""
    stddev = math.sqrt(len(mask) * fraction * (1 - fraction))
    assert abs(mask.sum() - fraction * len(mask)) <= 4 * stddev


@pytest.fixture(scope="module")
def records(small) -> pd.DataFrame:
    sql = "SELECT record_id, class_name, sensor_id, captured_at::DATE AS day FROM connections"
    return run_sql(small, sql).to_pandas().set_index("record_id").sort_index()


def test_split_ratio_holds_for_each_class_sensor_and_day(spark, small, records):
    splits = collect_sorted_by_key(
        preparation.train_test_split(spark, small), "record_id"
    ).side
    assert splits.index.equals(records.index)
    assert set(splits) == {"train", "test"}
    assert_sample_fraction(splits == "train", 0.7)
    for column in records:
        for _, group in splits.groupby(records[column]):
            assert_sample_fraction(group == "train", 0.7)


def test_fold_assignment_is_independent_of_row_order_and_file_layout(
    spark, awkward, tmp_path
):
    reversed_records = samples.make_records()[::-1]
    for part in range(3):
        path = tmp_path / "connections.parquet" / f"{part}.parquet"
        samples.write_rows(path, "connections", reversed_records[part::3])
    original, reordered = (
        collect_sorted_by_key(preparation.fold_assignment(spark, folder), "record_id")
        for folder in (awkward, str(tmp_path))
    )
    pd.testing.assert_frame_equal(original, reordered)


@pytest.mark.parametrize("other", [334, 333 + 2**32, 2**63 - 1, -(2**63)])
def test_different_64_bit_seeds_produce_independent_splits(spark, small, other):
    train_mask, other_train_mask = (
        collect_sorted_by_key(
            preparation.train_test_split(spark, small, seed), "record_id"
        ).side
        == "train"
        for seed in (333, other)
    )
    assert_sample_fraction(train_mask & other_train_mask, 0.49)


def test_rejects_seed_outside_int64_range(spark):
    with pytest.raises(ValueError, match="64-bit"):
        side("record_id", 2**63)


def test_folds_divide_training_set_evenly(spark, small, records):
    assignments = collect_sorted_by_key(
        preparation.fold_assignment(spark, small), "record_id"
    )
    assert assignments.fold.isna().equals(assignments.side == "test")
    assert set(assignments.fold.dropna()) == {0, 1, 2}
    for fold in range(3):
        for class_name in ("normal", "anomaly", "probe"):
            assert_sample_fraction(
                assignments.fold[records.class_name == class_name] == fold, 0.7 / 3
            )


def test_seed_sweep_counts_match_individual_splits(spark, small, records):
    sweep = collect_sorted_by_key(
        preparation.split_seed_sweep(spark, small), "seed", "side"
    )
    class_names = records.class_name.dropna()
    assert len(sweep) == 2 * len(REPEAT_SEEDS)
    assert (sweep.total_records == len(class_names)).all()
    assert (sweep.n_records.groupby("seed").sum() == len(class_names)).all()
    for seed in (1, 10):
        splits = collect_sorted_by_key(
            preparation.train_test_split(spark, small, seed), "record_id"
        ).side
        for split, split_classes in class_names.groupby(splits):
            row = sweep.loc[seed, split]
            assert row.normal_records == (split_classes == "normal").sum()
            assert row.anomaly_records == (split_classes != "normal").sum()
            assert row.anomaly_pct == pytest.approx(
                100 * (split_classes != "normal").mean()
            )


def test_seed_sweep_reports_empty_splits_for_empty_input(spark, no_traffic):
    sweep = collect_sorted_by_key(
        preparation.split_seed_sweep(spark, no_traffic), "seed", "side"
    )
    assert len(sweep) == 20
    assert (sweep.n_records == 0).all() and sweep.normal_pct.isna().all()
