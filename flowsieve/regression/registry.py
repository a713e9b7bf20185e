"""Store logistic models in a folder as numbered versions, each published atomically."""

import json
import logging
from dataclasses import asdict

from flowsieve.regression.model import LogisticModel
from flowsieve.sources.storage import StoragePath

_log = logging.getLogger(__name__)


class ModelRegistry:
    """A single-writer, multi-reader model store. Readers never see a partially written model."""

    def __init__(self, folder: StoragePath):
        self._folder = folder

    def latest_version(self) -> int:
        """Return the latest published version, or 0 if there is none. Versions start at 1."""
        return max(self._folder.numbers(r"model-(\d+)\.json"), default=0)

    def publish(self, model: LogisticModel) -> int:
        """Save the model as the next version, and return that version."""
        version = self.latest_version() + 1
        self._file(version).publish_text(json.dumps(asdict(model)))
        _log.info("published version %d in %s", version, self._folder)
        return version

    def load(self, version: int) -> LogisticModel:
        """Load a model version exactly as it was published."""
        file = self._file(version)
        if not file.exists():
            raise FileNotFoundError(
                f"{self._folder} holds no model of version {version}"
            )
        payload = json.loads(file.read_text())
        features = tuple(payload["features"])
        weights = tuple(payload["weights"])
        return LogisticModel(
            payload["intercept"], features, weights, payload["threshold"]
        )

    def _file(self, version: int) -> StoragePath:
        return self._folder / f"model-{version:06}.json"
