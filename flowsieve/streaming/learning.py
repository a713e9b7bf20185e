"""Online training of a regression model on labelled live traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators.redelivery import get_labelled_messages
from flowsieve.regression.online import LearnerState, update_learner
from flowsieve.sources.storage import StoragePath
from flowsieve.streaming.job import StreamJob


class OnlineRegression(StreamJob):
    """Updates a model on each micro-batch and saves its state in `learner`, keyed by batch ID.

    Each update starts from the previous batch's saved state, so replaying a batch after a restart
    does not train on its messages twice.
    """

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return get_labelled_messages(stream_df).writeStream.foreachBatch(
            self._learn_batch
        )

    def _learn_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be fully consumed to commit their deduplication state.
        state = update_learner(self._learner_after(batch_id - 1), batch_df)
        if not self._file(batch_id).exists():
            self._file(batch_id).publish_text(state.to_json())

    def _file(self, batch_id: int) -> StoragePath:
        return self.folder / "learner" / f"batch-{batch_id}.json"

    def _learner_after(self, batch_id: int) -> LearnerState:
        if batch_id < 0:
            return LearnerState.untaught()
        return LearnerState.from_json(self._file(batch_id).read_text())

    def learner(self) -> LearnerState:
        """Load the latest saved learner state."""
        batch_ids = (self.folder / "learner").numbers(r"batch-(\d+)\.json")
        return self._learner_after(max(batch_ids, default=-1))

    def result(self) -> DataFrame:
        """Return the current weights and the number of messages they were trained on."""
        state = self.learner()
        n_messages = lit(state.n_points).cast("bigint")
        return state.model.weight_table(self.spark).withColumn("n_messages", n_messages)
