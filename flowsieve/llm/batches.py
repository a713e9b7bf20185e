"""Process rows in Python using Arrow batches whose size is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use about 50 times as much memory as the input text.
TEXT_BYTES_PER_BATCH = 2 * 2**20


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `TEXT_BYTES_PER_BATCH` bytes of `text`, plus up to one row."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = np.cumsum(byte_lengths, dtype=np.int64) // TEXT_BYTES_PER_BATCH
        for start, length in zip(*find_equal_runs(slice_ids), strict=True):
            yield batch.slice(start, length)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of about `n_rows` rows, or one larger group. Input must be sorted by `key`."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            table = pa.Table.from_batches(
                [*pending_batches, batch.slice(start, n_rows)]
            )
            last_group_start = pc.index(table[key], table[key][-1]).as_py()
            if last_group_start:
                yield table.slice(0, last_group_start)
            pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def map_texts(
    df: DataFrame, func: Callable[[list], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the columns in `schema_ddl`.

    `func` takes a list of texts and returns one tuple matching that schema per text.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(result_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            results = pa.array(list(func(batch["text"].to_pylist())), result_type)
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                passthrough.columns + results.flatten(),
                passthrough.column_names + result_schema.names,
            )

    return df.mapInArrow(
        map_batches, StructType(df.drop("text").schema.fields + result_schema.fields)
    )


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.append(starts[1:], len(values)) - starts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
