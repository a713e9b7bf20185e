"""Decision tree job: read input files, index classes, split, fit and report.

Training uses the two most frequent classes. All other lines go to `quarantine` with a reason.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from flowsieve.errors import OutputConflictError
from flowsieve.functions.sampling import (
    DEFAULT_SEED,
    REPEAT_SEEDS,
    validate_seed,
    is_train,
)
from flowsieve.jobs.ledger import SeedCheckpointStore
from flowsieve.jobs.timing import Stopwatch
from flowsieve.operators.indexing import filter_and_index_classes, get_top_two_classes
from flowsieve.operators.parsing import rejected_lines, valid_lines
from flowsieve.sources.delivery import estimate_top_classes, open_delivery
from flowsieve.sources.sinks import write_table
from flowsieve.sources.storage import StoragePath
from flowsieve.trees.fitting import (
    DEFAULT_TREE,
    TreeSettings,
    cache_deterministic_partitions,
    fit_arranged,
)
from flowsieve.trees.routing import classify
from flowsieve.workspace import (
    get_core_count,
    get_partition_count,
    create_local_dataframe,
)

# Rejection reason for a valid line whose class is not one of the two most frequent.
EXTRA_CLASS = "further_class"

_MAX_CONCURRENT_RUNS = 4

# Schema of the per-run metrics.
COLUMNS = (
    "seed bigint, kept_lines bigint, rejected_lines bigint, class_0 string, class_1 string,"
    " train_rows bigint, test_rows bigint, train_accuracy double, train_error double,"
    " test_accuracy double, test_error double, rules string, duration_ms bigint"
)

# The layout of the text report.
_REPORT_TEMPLATE = """\
Train Accuracy: {train_accuracy}
Train Error:    {train_error}
Test Accuracy:  {test_accuracy}
Test Error:     {test_error}
Duration:       {duration_ms}ms
Classes:        0 = {class_0!r}, 1 = {class_1!r}
Learned classification tree model:
{rules}
"""


def run_tree_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    settings: TreeSettings = DEFAULT_TREE,
) -> DataFrame:
    """Run the decision tree job once and return its metrics as a single row.

    Writes `report.txt` and `quarantine`. If the output folder exists, the job fails without
    modifying it. A failed run leaves no partial output, so it is safe to retry.
    """
    validate_seed(seed)
    clock = Stopwatch()
    output = StoragePath(spark, output_folder)
    if output.exists():
        raise OutputConflictError(f"the output folder {output} already exists")
    with _load_lines_and_classes(spark, input_path) as (
        lines,
        classes,
    ), output.replacing() as staging_folder:
        valid_df, ingest_metrics = _ingest_points(lines, classes, staging_folder)
        with cache_deterministic_partitions(valid_df, "line_id") as points:
            metrics = _write_report(
                ingest_metrics | _fit_and_evaluate(points, seed, settings),
                clock,
                staging_folder,
            )
    return create_local_dataframe(spark, [metrics], COLUMNS)


def run_multi_seed_tree_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seeds: Sequence[int] = REPEAT_SEEDS,
    settings: TreeSettings = DEFAULT_TREE,
) -> DataFrame:
    """Run the decision tree job for each seed and return one metrics row per seed.

    The input is parsed once, and each run writes `seed=<seed>/report.txt`. Rerunning with the
    same folder skips completed seeds.
    """
    output = StoragePath(spark, output_folder)
    checkpoints = SeedCheckpointStore(output, input_path, settings)
    if pending_seeds := checkpoints.unfinished(seeds):
        with _load_lines_and_classes(spark, input_path) as (lines, classes):
            valid_df, ingest_metrics = _ingest_points(lines, classes, output)
            with cache_deterministic_partitions(valid_df, "line_id") as points:

                def run_seed(seed: int) -> None:
                    clock = Stopwatch()
                    metrics = ingest_metrics | _fit_and_evaluate(points, seed, settings)
                    checkpoints.finish(
                        seed, _write_report(metrics, clock, checkpoints.folder(seed))
                    )

                _run_seeds(run_seed, pending_seeds, points)
    return create_local_dataframe(spark, map(checkpoints.figures, seeds), COLUMNS)


def _run_seeds(
    run: Callable[[int], None], seeds: Sequence[int], points: DataFrame
) -> None:
    """Call `run` for each seed, raising any failure only after all runs have finished.

    On small datasets, a fit consists of many short Spark jobs, so concurrent fits improve cluster
    utilization. If one fit already saturates the cluster, concurrency only increases cache usage.
    """
    spark = points.sparkSession
    is_large = get_partition_count(points) > 2 * get_core_count(spark)
    with ThreadPoolExecutor(1 if is_large else _MAX_CONCURRENT_RUNS) as pool:
        # Wrap `run` per seed to copy the caller's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), seed) for seed in seeds
        ]
    for future in futures:
        future.result()


def _write_report(figures: dict, clock: Stopwatch, folder: StoragePath) -> dict:
    """Write the text report and return the metrics with the run duration added."""
    metrics = figures | {"duration_ms": clock.elapsed_ms()}
    (folder / "report.txt").write_text(_REPORT_TEMPLATE.format(**metrics))
    return metrics


@contextmanager
def _load_lines_and_classes(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the parsed, validated lines and the two most frequent classes.

    Lines in those classes do not need their raw text, but the classes are only known after parsing.
    They are estimated up front, and the input is parsed again if the estimate was wrong.
    """
    estimated_classes = estimate_top_classes(spark, path)
    while True:
        with open_delivery(
            spark, path, keep_text=~col("class_name").isin(estimated_classes)
        ) as lines:
            classes = get_top_two_classes(valid_lines(lines))
            if set(estimated_classes) <= set(classes):
                yield lines, classes
                return
        estimated_classes = classes


def _ingest_points(
    lines: DataFrame, classes: list[str], output: StoragePath
) -> tuple[DataFrame, dict]:
    """Return the valid points in `classes` and ingestion metrics, quarantining all other lines."""
    reason = coalesce("reason", when(~col("class_name").isin(classes), EXTRA_CLASS))
    rejected_df = rejected_lines(lines.withColumn("reason", reason))
    ingest_metrics = {
        "rejected_lines": write_table(rejected_df, output / "quarantine").count(),
        "class_0": classes[0],
        "class_1": classes[1],
    }
    return (
        filter_and_index_classes(valid_lines(lines), classes).drop("class_name"),
        ingest_metrics,
    )


def _fit_and_evaluate(points: DataFrame, seed: int, settings: TreeSettings) -> dict:
    split_df = points.withColumn("in_train", is_train("line_id", seed))
    tree = fit_arranged(
        split_df.filter("in_train"), "connection_type", 2, settings, seed=seed
    )
    [metrics_row] = (
        classify(split_df, tree, ["in_train", "connection_type"])
        .selectExpr("in_train", "int(prediction <> connection_type) AS wrong")
        .selectExpr(
            "count(*) AS kept_lines",
            "count_if(in_train) AS train_rows",
            "count_if(NOT in_train) AS test_rows",
            "avg(wrong) FILTER (WHERE in_train) AS train_error",
            "avg(wrong) FILTER (WHERE NOT in_train) AS test_error",
        )
        .selectExpr(
            "*", "1 - train_error AS train_accuracy", "1 - test_error AS test_accuracy"
        )
        .collect()
    )
    return {"seed": seed, "rules": tree.rules(), **metrics_row.asDict()}
