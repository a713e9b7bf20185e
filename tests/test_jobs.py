"""End-to-end job tests, from synthetic input text files to output directories."""

import csv
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowsieve.errors import OutputConflictError, UntrainableDataError
from flowsieve.jobs import regression_job, tree_job
from flowsieve.plans import inputs, inputs_sql, intake, regression, trees
from flowsieve.regression.model import TUNED_SETTINGS, UNTUNED_SETTINGS
from flowsieve.sources.delivery import open_delivery, infer_feature_count
from flowsieve.trees.fitting import TreeSettings
from flowsieve.workspace import SHARED_FOLDER_SETTING
from tests import brute_force, samples
from tests.brute_force import collect_sorted_by_key
from tests.settings import spark_settings

SHALLOW_TREE_SETTINGS = TreeSettings(max_depth=2)
SMALL_PARAM_GRID = (UNTUNED_SETTINGS, TUNED_SETTINGS)
LINES = samples.make_valid_lines(400) + samples.make_edge_case_lines()


def write_lines(file: Path, lines: list[str]) -> str:
    file.write_text("".join(f"{line}\n" for line in lines))
    return str(file)


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def read_results(file: Path) -> dict[str, str]:
    header, *rows = csv.reader(file.read_text().splitlines())
    assert header == ["Result Description", "Result Value"] and len(rows) == 20
    return dict(rows)


@pytest.fixture
def delivery(tmp_path) -> str:
    return write_lines(tmp_path / "delivery.csv", LINES)


def test_tree_rules_reproduce_reported_error_rates(spark, small, tmp_path):
    [run] = trees.decision_tree_job(spark, small, str(tmp_path / "out")).collect()
    sql = f"WITH {inputs_sql.CHECKED_LINES_CTE} SELECT numbers, class_name, reason FROM checked_lines"
    lines = brute_force.run_sql(small, sql).to_pandas()
    valid = lines[lines.reason.isna()]
    classes = list(valid.class_name.value_counts().index[:2])
    accepted = valid[valid.class_name.isin(classes)]
    assert [run.class_0, run.class_1] == classes
    assert run.kept_lines == run.train_rows + run.test_rows == len(accepted)
    assert run.rejected_lines == len(lines) - len(accepted)
    predicted = [
        classes[brute_force.apply_rules(run.rules, values)]
        for values in accepted.numbers
    ]
    n_misclassified = run.train_error * run.train_rows + run.test_error * run.test_rows
    assert n_misclassified == pytest.approx((accepted.class_name != predicted).sum())
    assert run.test_accuracy == 1 - run.test_error > 0.94

    report = (tmp_path / "out" / "report.txt").read_text()
    assert (
        report.startswith(f"Train Accuracy: {run.train_accuracy}\n")
        and run.rules in report
    )
    reason_counts = (
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
        .groupBy("reason")
        .count()
    )
    extra_class_counts = {tree_job.EXTRA_CLASS: len(valid) - len(accepted)}
    assert (
        dict(reason_counts.collect())
        == lines.reason.value_counts().to_dict() | extra_class_counts
    )


def test_tree_job_rejects_existing_output_dir(spark, delivery, tmp_path):
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="already exists"):
        tree_job.run_tree_job(spark, delivery, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_tree_job_fails_on_single_class_without_writing_output(
    spark, one_label, tmp_path
):
    with pytest.raises(UntrainableDataError, match="two classes"):
        trees.decision_tree_job(spark, one_label, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_duplicate_lines_are_split_across_train_and_test(spark, tmp_path):
    duplicates_path = write_lines(
        tmp_path / "copies.csv", samples.make_valid_lines(3)[1:] * 1000
    )
    [run] = tree_job.run_tree_job(
        spark, duplicates_path, str(tmp_path / "out"), settings=SHALLOW_TREE_SETTINGS
    ).collect()
    assert run.train_rows == pytest.approx(1400, abs=80)


def test_tree_runs_are_accurate_and_vary_by_seed(spark, small, tmp_path):
    runs = collect_sorted_by_key(
        trees.decision_tree_repeated_runs(spark, small, str(tmp_path)), "seed"
    )
    assert list(runs.index) == list(range(1, 11))
    assert (runs.train_rows + runs.test_rows == runs.kept_lines).all()
    assert (
        abs(runs.train_rows - 0.7 * runs.kept_lines) < 3 * np.sqrt(runs.kept_lines)
    ).all()
    assert runs.train_rows.nunique() > 5 and (runs.test_accuracy > 0.94).all()
    np.testing.assert_allclose(runs.mean_test_accuracy, runs.test_accuracy.mean())
    np.testing.assert_allclose(runs.sd_test_accuracy, runs.test_accuracy.std())

    mtimes_before = snapshot_mtimes(tmp_path)
    reruns = collect_sorted_by_key(
        trees.decision_tree_repeated_runs(spark, small, str(tmp_path)), "seed"
    )
    assert reruns.equals(runs) and snapshot_mtimes(tmp_path) == mtimes_before


def test_interrupted_tree_job_resumes_only_incomplete_seeds(
    spark, delivery, tmp_path, monkeypatch
):
    def run_job():
        return tree_job.run_multi_seed_tree_job(
            spark, delivery, str(tmp_path / "out"), [1, 2], SHALLOW_TREE_SETTINGS
        )

    original_fit = tree_job.fit_arranged
    fitted_seeds = []
    failing_seeds = {2}

    def fit_spy(*args, seed, **kwargs):
        if seed in failing_seeds:
            raise KeyboardInterrupt
        fitted_seeds.append(seed)
        return original_fit(*args, seed=seed, **kwargs)

    monkeypatch.setattr(tree_job, "fit_arranged", fit_spy)
    with pytest.raises(KeyboardInterrupt):
        run_job()
    mtimes_before = snapshot_mtimes(tmp_path / "out" / "seed=1")
    failing_seeds.clear()
    assert [run.seed for run in run_job().collect()] == fitted_seeds == [1, 2]
    assert snapshot_mtimes(tmp_path / "out" / "seed=1") == mtimes_before
    assert (tmp_path / "out" / "seed=2" / "report.txt").exists()


def test_regression_job_outputs_are_consistent_with_fitted_model(
    spark, small, tmp_path
):
    [run] = regression.logistic_regression_job(spark, small, str(tmp_path)).collect()
    parsed = collect_sorted_by_key(intake.parse_lines(spark, small), "line_id")
    assert run.valid_lines == run.train_rows + run.test_rows == len(parsed)
    assert run.rejected_lines == intake.quarantine_lines(spark, small).count()
    assert run.normal_rows + run.anomaly_rows == run.train_rows
    assert run.anomaly_pct == pytest.approx(100 * run.anomaly_rows / run.train_rows)
    assert run.test_auc > 0.87 and run.cv_test_auc > 0.91

    weights = dict(pair.split(":") for pair in run.coefficients.split(","))
    margins = sum(float(w) * parsed[f"c{feature}"] for feature, w in weights.items())
    assert len(weights) == 30
    weighted_auc = 0.7 * run.train_auc + 0.3 * run.test_auc
    assert brute_force.auc(margins, parsed.label) == pytest.approx(
        weighted_auc, abs=0.002
    )

    fpr, tpr = np.array(
        brute_force.read_csv_folder(tmp_path / "roc", ["FPR", "TPR"]), float
    ).T
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1)
    assert np.trapezoid(tpr, fpr) == pytest.approx(run.train_auc, rel=1e-9)

    train, test = (
        brute_force.read_csv_folder(
            tmp_path / "predictions" / partition, ["label", "prediction"]
        )
        for partition in ("side=train", "side=test")
    )
    assert (len(train), len(test)) == (run.train_rows, run.test_rows)
    labels, predictions = np.array(train, int).T
    tp = tpr * run.anomaly_rows
    fp = fpr * run.normal_rows
    best_f1 = (2 * tp / (tp + fp + run.anomaly_rows)).max()
    assert brute_force.f1_score(predictions, labels, 1) == pytest.approx(best_f1)
    assert (
        read_results(tmp_path / "results.csv")["Model coefficients"] == run.coefficients
    )


def test_regression_job_rerun_overwrites_all_job_output(spark, delivery, tmp_path):
    output, seed = tmp_path / "out", 2**63 - 1
    regression_job.run_regression_job(
        spark, delivery, str(output), grid=SMALL_PARAM_GRID
    )
    (output / "notes.txt").write_text("not the job's")
    shorter_path = write_lines(tmp_path / "shorter.csv", samples.make_valid_lines(100))
    regression_job.run_regression_job(
        spark, shorter_path, str(output), seed, SMALL_PARAM_GRID
    )
    assert spark.read.csv(str(output / "predictions"), header=True).count() == 100
    assert spark.read.csv(str(output / "roc"), header=True).count() <= 101
    assert spark.read.parquet(str(output / "quarantine")).count() == 0
    assert read_results(output / "results.csv")["Random Seed"] == str(seed)
    assert (output / "notes.txt").exists()

    mtimes_before = snapshot_mtimes(output)
    untrainable_path = write_lines(
        tmp_path / "untrainable.csv", samples.make_edge_case_lines()[:5]
    )
    with pytest.raises(UntrainableDataError):
        regression_job.run_regression_job(
            spark, untrainable_path, str(output), grid=SMALL_PARAM_GRID
        )
    assert snapshot_mtimes(output) == mtimes_before


def test_jobs_clean_up_shared_folder(spark, delivery, tmp_path):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    entries_before = set(shared_folder.iterdir())
    tree_job.run_tree_job(
        spark, delivery, str(tmp_path / "tree"), settings=SHALLOW_TREE_SETTINGS
    )
    regression_job.run_regression_job(
        spark, delivery, str(tmp_path / "other"), grid=SMALL_PARAM_GRID
    )
    assert set(shared_folder.iterdir()) == entries_before


def test_regression_runs_are_accurate_and_vary_by_seed(spark, small):
    runs = collect_sorted_by_key(
        regression.logistic_regression_seed_runs(spark, small), "seed"
    )
    assert list(runs.index) == list(range(1, 11))
    assert (runs.train_rows + runs.test_rows == runs.valid_lines).all()
    assert (runs.test_auc > 0.87).all() and (runs.cv_test_auc > 0.91).all()
    assert runs.threshold.nunique() == runs.cv_test_auc.nunique() == 10


def test_multi_seed_regression_job_resumes_and_matches_single_run(
    spark, delivery, tmp_path
):
    output = tmp_path / "out"
    regression_job.run_multi_seed_regression_job(
        spark, delivery, str(output), [2], SMALL_PARAM_GRID
    )
    mtimes_before = snapshot_mtimes(output / "seed=2")
    (output / "seed=3").mkdir()
    (output / "seed=3" / "results.csv").write_text("left by a run that was stop")
    runs = regression_job.run_multi_seed_regression_job(
        spark, delivery, str(output), [1, 2, 3], SMALL_PARAM_GRID
    )
    assert snapshot_mtimes(output / "seed=2") == mtimes_before
    assert read_results(output / "seed=3" / "results.csv")["Random Seed"] == "3"
    single_run = regression_job.run_regression_job(
        spark, delivery, str(tmp_path / "one"), 3, SMALL_PARAM_GRID
    )
    assert (
        runs.drop("duration_ms").collect()[2] == single_run.drop("duration_ms").first()
    )

    for filename in ("other.csv", "delivery.csv"):
        changed_path = write_lines(tmp_path / filename, LINES[:100])
        with pytest.raises(OutputConflictError, match="other input"):
            regression_job.run_multi_seed_regression_job(
                spark, changed_path, str(output), [1], SMALL_PARAM_GRID
            )


def test_results_are_independent_of_row_order_and_partitioning(spark, tiny, tmp_path):
    rows = pq.read_table(f"{tiny}/connection_lines.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    for part in range(3):
        file = tmp_path / "shuffled" / "connection_lines.parquet" / f"{part}.parquet"
        samples.write_rows(file, "connection_lines", rows[part::3])

    def collect_job_metrics(folder: str, split_bytes: str) -> list:
        output_prefix = str(tmp_path / split_bytes)
        with (
            spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}),
            inputs.temporary_delivery(spark, folder) as input_path,
        ):
            runs = [
                tree_job.run_tree_job(
                    spark,
                    input_path,
                    f"{output_prefix}-a",
                    settings=SHALLOW_TREE_SETTINGS,
                ),
                tree_job.run_multi_seed_tree_job(
                    spark, input_path, f"{output_prefix}-b", [1], SHALLOW_TREE_SETTINGS
                ),
                regression_job.run_regression_job(
                    spark, input_path, f"{output_prefix}-c", grid=SMALL_PARAM_GRID
                ),
                regression_job.run_multi_seed_regression_job(
                    spark, input_path, f"{output_prefix}-d", [1], SMALL_PARAM_GRID
                ),
            ]
        return [
            value
            for run in runs
            for value in run.drop("duration_ms", "coefficients").first()
        ]

    assert collect_job_metrics(str(tmp_path / "shuffled"), "20k") == pytest.approx(
        collect_job_metrics(tiny, "128m")
    )


def test_raw_text_is_retained_only_for_quarantine_candidates(spark, delivery):
    with open_delivery(spark, delivery, keep_text=False) as lines:
        assert lines.where("(line IS NULL) != (reason IS NULL)").isEmpty()


def test_leading_extra_class_lines_are_quarantined_with_raw_text(spark, tmp_path):
    extra_class_lines = [samples.line([n, *["1e0"] * 40], "probe") for n in range(1500)]
    path = write_lines(
        tmp_path / "in.csv", extra_class_lines + samples.make_valid_lines(5000)
    )
    tree_job.run_tree_job(
        spark, path, str(tmp_path / "out"), settings=SHALLOW_TREE_SETTINGS
    )
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).orderBy(
        "line_id"
    )
    assert [row.line for row in quarantine.collect()] == extra_class_lines


def test_regression_job_infers_feature_count_from_input(spark, tmp_path):
    split_lines = [line.split(",") for line in samples.make_valid_lines(300)]
    narrow_lines = [",".join(fields[:12] + fields[-1:]) for fields in split_lines]
    malformed_lines = [",".join(split_lines[0]), "", "0,0,0,x" + ",0" * 8 + ",normal"]
    path = write_lines(tmp_path / "in.csv", narrow_lines + malformed_lines)
    [run] = regression_job.run_inferred_width_job(
        spark, path, str(tmp_path / "out")
    ).collect()
    assert (run.n_features, run.valid_lines, run.coefficients.count(":")) == (
        12,
        300,
        12,
    )
    assert run.cv_test_auc > 0.9 and read_results(tmp_path / "out" / "results.csv")
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).orderBy(
        "line_id"
    )
    reasons = [(row.reason, row.bad_feature) for row in quarantine.collect()]
    assert reasons == [("too_many_fields", None), ("blank", None), ("bad_number", 3)]


def test_feature_count_inference_prefers_larger_on_tie_and_fails_on_empty_input(
    spark, tmp_path
):
    assert (
        infer_feature_count(spark, write_lines(tmp_path / "a", ["1,a", "1,2,3,a"])) == 3
    )
    with pytest.raises(UntrainableDataError, match="no feature"):
        regression_job.run_inferred_width_job(
            spark, write_lines(tmp_path / "b", []), f"{tmp_path}/out"
        )
