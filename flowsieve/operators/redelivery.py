"""Deduplicate the at-least-once feed so that jobs process each message exactly once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.operators.points import filter_labelled, messages_to_points


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming input by `message_id`. Rows sharing an id must be identical.

    Duplicates can arrive arbitrarily late, so no watermark is set and stream state never expires.
    """
    if messages_df.isStreaming:
        # Spark deduplicates within each task before the shuffle for batch input, but not for
        # streams, where a repeatedly redelivered message would overload a single task.
        messages_df = messages_df.mapInArrow(drop_recent_duplicates, messages_df.schema)
    return messages_df.dropDuplicates(["message_id"])


def get_labelled_messages(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated messages that have a class and 41 finite features, as labelled points."""
    points_df = filter_labelled(messages_to_points(feed_df))
    return deduplicate_messages(points_df.select("message_id", "features", "label"))


def drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose id already appeared in the current or previous Arrow batch."""
    previous_ids = np.empty(0, np.int64)
    for batch in batches:
        ids, first_indices = np.unique(
            batch["message_id"].to_numpy(), return_index=True
        )
        yield batch.take(first_indices[~np.isin(ids, previous_ids, assume_unique=True)])
        previous_ids = ids
