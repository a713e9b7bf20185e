"""Sinks for results and rejected records. Each output has its own directory to be read separately.

Output is written to a sibling staging path and moved into place once complete. Replaced output is
archived under `_superseded`, so writing to the wrong path does not lose data.
"""

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from flowsieve.sources.storage import StoragePath

# CSV headers for the three output types.
ROC_HEADER = ("FPR", "TPR")
PREDICTION_HEADER = ("label", "prediction")
RESULT_HEADER = ("Result Description", "Result Value")


def write_table(df: DataFrame, folder: StoragePath) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the written files."""
    with folder.replacing() as staging_path:
        df.write.parquet(str(staging_path))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def write_roc(
    roc_df: DataFrame, folder: StoragePath, partition_cols: Sequence[str] = ()
) -> None:
    """Write ROC points partitioned by `partition_cols`, overwriting all existing curves.

    A large curve is written by multiple tasks. Reading its part files in name order preserves
    the order of the points.
    """
    sorted_df = roc_df.orderBy(*partition_cols, "flagged").select(
        *partition_cols, "fpr", "tpr"
    )
    with folder.replacing() as staging_path:
        _write_csv(
            sorted_df.toDF(*partition_cols, *ROC_HEADER), staging_path, partition_cols
        )


def write_predictions(
    predictions_df: DataFrame,
    folder: StoragePath,
    partition_cols: Sequence[str],
    replace_all: bool = False,
) -> None:
    """Write labels and predictions partitioned by `partition_cols`, without a shuffle.

    Unless `replace_all` is set, only partitions that receive rows are overwritten, so writing one
    side of the train/test split preserves the other.
    """
    with folder.parent.scratch("_draft") as staging_path:
        _write_csv(
            predictions_df.select(*partition_cols, *PREDICTION_HEADER),
            staging_path,
            partition_cols,
        )
        _move_partition_dirs(
            staging_path, folder, [] if replace_all else partition_cols
        )


def write_result_tables(
    results_df: DataFrame, folder: StoragePath, partition_col: str
) -> None:
    """Write one CSV of descriptions and values per `partition_col` value, ordered by `row_no`."""
    sorted_df = results_df.repartition(partition_col).sortWithinPartitions(
        partition_col, "row_no"
    )
    output_df = sorted_df.select(partition_col, "description", "result_value").toDF(
        partition_col, *RESULT_HEADER
    )
    with folder.replacing() as staging_path:
        _write_csv(output_df, staging_path, [partition_col])


def write_result_file(results: Iterable[tuple[str, object]], path: StoragePath) -> None:
    """Write one run's small set of (description, value) pairs to a single CSV file."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(RESULT_HEADER)
    for description, value in results:
        writer.writerow(
            [description, str(value).lower() if isinstance(value, bool) else value]
        )
    path.write_text(buffer.getvalue())


def _write_csv(
    df: DataFrame, folder: StoragePath, partition_cols: Sequence[str]
) -> None:
    df.write.partitionBy(*partition_cols).csv(str(folder), header=True)


def _move_partition_dirs(
    source: StoragePath, target: StoragePath, partition_cols: Sequence[str]
) -> None:
    """Move the leaf partition directories in `source` to the corresponding paths in `target`."""
    if not partition_cols or not target.exists():
        source.take_place_of(target)
        return
    for name in source.names():
        if name.startswith(f"{partition_cols[0]}="):
            _move_partition_dirs(source / name, target / name, partition_cols[1:])
