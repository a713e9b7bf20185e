"""Score live traffic without downtime while new models are trained concurrently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.sampling import DEFAULT_SEED, is_train
from flowsieve.jobs.regression_job import write_run
from flowsieve.jobs.timing import Stopwatch
from flowsieve.operators.points import messages_to_points
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.regression.fitting import fit_model
from flowsieve.regression.model import UNTUNED_SETTINGS
from flowsieve.regression.registry import ModelRegistry
from flowsieve.regression.scoring import classify
from flowsieve.regression.training import train_runs, with_best_threshold
from flowsieve.sources.storage import StoragePath
from flowsieve.streaming.job import StreamJob


class LiveScoring(StreamJob):
    """Writes one score per message to `scores`, using the latest registered model for each batch.

    The registry is the only dependency on training, which can run in a separate application.
    """

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        self.registry = ModelRegistry(folder / "models")

    def ensure_model(self, points: DataFrame) -> None:
        """Publish a quick, untuned model if the registry is empty, so that scoring can start."""
        if not self.registry.latest_version():
            self.registry.publish(fit_model(points, UNTUNED_SETTINGS).model)

    def refit(self, points: DataFrame, key: str, seed: int = DEFAULT_SEED) -> int:
        """Run the full regression pipeline on labelled points and return the new model version.

        Writes the ROC curve, predictions and results to `runs/version=<n>`, then publishes the
        tuned model with its own optimal decision threshold. Can be called repeatedly inside a
        `running` block; subsequent micro-batches use the new model.
        """
        stopwatch = Stopwatch()
        [run] = train_runs(points, key, [seed])
        report_dir = (
            self.folder / "runs" / f"version={self.registry.latest_version() + 1}"
        )
        with report_dir.replacing() as staging_path:
            write_run(points, key, run, staging_path, stopwatch, n_rejected=0)
        train_df = points.filter(is_train(key, seed))
        return self.registry.publish(with_best_threshold(train_df, run.tuned.model))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self.registry.latest_version():
            raise ValueError("publish a first model before scoring starts")
        points = messages_to_points(stream_df).select("message_id", "features")
        return deduplicate_messages(points).writeStream.foreachBatch(self._score_batch)

    def _score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pin the model version first, so a replay reproduces the scores readers have already seen.
        version_file = self.folder / "batch-models" / str(batch_id)
        if not version_file.exists():
            version_file.publish_text(str(self.registry.latest_version()))
        version = int(version_file.read_text())
        scores_df = classify(batch_df, self.registry.load(version), ["message_id"])
        self._append_batch(
            scores_df.withColumn("model_version", lit(version)), "scores", batch_id
        )

    def result(self) -> DataFrame:
        """Return all scored messages with the model version used for each."""
        return self._read(
            "scores",
            "message_id bigint, model_version int, score double, prediction int",
        )
