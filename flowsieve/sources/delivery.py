"""Read and write deliveries: headerless CSV files of connection records."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from flowsieve.layout import N_FIELDS
from flowsieve.operators.ordering import close_id_gaps
from flowsieve.operators.parsing import validate_lines, parse_records
from flowsieve.workspace import materialize, get_shared_folder


def read_typed_csv(
    spark: SparkSession, path: str, n_fields: int = N_FIELDS
) -> DataFrame:
    """Read headerless CSV files with the positional schema. Unparseable values become null.

    The files are read as text because Spark's CSV reader would parse 'NaN' and '1f' as numbers.
    """
    return parse_records(spark.read.text(path).selectExpr("value AS line"), n_fields)


@contextmanager
def open_delivery(
    spark: SparkSession,
    path: str,
    n_fields: int = N_FIELDS,
    keep_text: Column | bool = True,
) -> Iterator[DataFrame]:
    """Yield all lines at `path`, parsed once by `validate_lines` into a temporary table.

    `line_id` is the line's position across the files, sorted by name. It distinguishes duplicate
    lines and is independent of input partitioning, so a seeded train/test split is reproducible
    on a cluster of any size. Valid rows retain their raw `line` only if they satisfy `keep_text`.
    """
    lines_df = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS chunk",
        "value AS line",
    )
    raw_line = when(col("reason").isNotNull() | lit(keep_text), col("line"))
    validated_df = validate_lines(lines_df, n_fields).withColumn("line", raw_line)
    with get_shared_folder(spark).scratch("intake") as temp_dir:
        materialized_df = materialize(validated_df, "checked-lines", temp_dir)
        indexed_df = close_id_gaps(
            materialized_df, "line_id", ["file_name", "split_start"], temp_dir
        )
        yield indexed_df.drop("split_start")


def infer_feature_count(spark: SparkSession, path: str) -> int:
    """Return the most frequent comma count per line (the largest on ties), or 0 for empty input."""
    comma_count_expr = (
        "octet_length(value) - octet_length(replace(value, ',')) AS commas"
    )
    counts_df = (
        spark.read.text(path).selectExpr(comma_count_expr).groupBy("commas").count()
    )
    [(n_features,)] = counts_df.selectExpr(
        "zeroifnull(max(struct(count, commas)).commas)"
    ).collect()
    return n_features


def estimate_top_classes(
    spark: SparkSession, path: str, sample_size: int = 2000
) -> list[str]:
    """Return the two most frequent class names (last field) in the first `sample_size` lines.

    This is only an estimate, so callers must verify it.
    """
    classes_df = spark.read.text(path).selectExpr(
        "left(substring_index(value, ',', -1), 1000)"
    )
    counts = Counter(class_name for (class_name,) in classes_df.take(sample_size))
    return [class_name for class_name, _ in counts.most_common(2)]


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at `path` without reading them.

    A resumed job uses the fingerprint to detect that its input has changed.
    """
    files_df = spark.read.format("binaryFile").load(path)
    digest_expr = "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return files_df.selectExpr(digest_expr).first()[0]


def write_delivery(lines_df: DataFrame, folder: str) -> None:
    """Write the `line` column as text files to a new directory, ordered by `line_id`.

    Sorting makes each line's position, and thus its train/test assignment, independent of the
    storage layout.
    """
    lines_df.orderBy("line_id").select("line").write.text(folder)
