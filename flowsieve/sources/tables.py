"""Parquet source tables, each stored as `<folder>/<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from flowsieve.layout import FEATURE_COLUMNS

# Model tables are embedded in query plans, so they must be small. They do not grow with traffic.
MAX_MODEL_ROWS = 100_000

# Approximate micro-batch size for processing a backlog. Limits the work lost on interruption.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. An explicit schema avoids a Spark job for schema inference."""

    name: str
    columns: str

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory."""
        return f"{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.columns).parquet(f"{folder}/{self.file_name}")

    def stream(
        self, spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        reader = spark.readStream.schema(self.columns).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark skips files more than a week older than the newest file seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{folder}/{{{self.file_name}}}")


CONNECTIONS = Table(
    "connections",
    "record_id bigint, sensor_id bigint, captured_at timestamp, "
    + "".join(f"{column} double, " for column in FEATURE_COLUMNS)
    + "class_name string",
)
CONNECTION_LINES = Table(
    "connection_lines", "line_id bigint, file_name string, line string"
)
CONNECTION_FEED = Table(
    "connection_feed",
    "message_id bigint, sensor_id bigint, captured_at timestamp, received_at timestamp, "
    "features array<double>, class_name string",
)
SCORE_LOG = Table(
    "score_log",
    "run_id bigint, side string, record_id bigint, label double, score double",
)
LOGISTIC_MODELS = Table(
    "logistic_models", "model_id bigint, intercept double, threshold double"
)
LOGISTIC_WEIGHTS = Table(
    "logistic_weights", "model_id bigint, feature int, weight double"
)
TREE_NODES = Table(
    "tree_nodes",
    "tree_id bigint, node_no bigint, feature int, threshold double, prediction int",
)


def collect_model_rows(df: DataFrame, max_rows: int = MAX_MODEL_ROWS) -> list[Row]:
    """Collect a model table to the driver, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"a model table may hold {max_rows} rows; apply the models in portions"
        )
    return rows
