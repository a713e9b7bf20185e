"""Track completed seeds so an interrupted multi-seed job can resume."""

import json
import logging
from collections.abc import Iterable, Mapping

from flowsieve.errors import OutputConflictError
from flowsieve.functions.sampling import validate_seed
from flowsieve.sources.delivery import fingerprint_files
from flowsieve.sources.storage import StoragePath

_log = logging.getLogger(__name__)


class SeedCheckpointStore:
    """Per-seed checkpoints. A run commits its metrics last, which marks its seed as complete.

    Each checkpoint records the input fingerprint and settings, so runs on different data are
    never combined in one result.
    """

    def __init__(self, folder: StoragePath, input_path: str, settings: object):
        self._folder = folder
        self._origin = {
            "input": fingerprint_files(folder.spark, input_path),
            "settings": repr(settings),
        }

    def folder(self, seed: int) -> StoragePath:
        """Return the output folder for this seed."""
        return self._folder / f"seed={seed}"

    def unfinished(self, seeds: Iterable[int]) -> list[int]:
        """Return the distinct seeds that have not completed."""
        pending_seeds = [
            seed
            for seed in dict.fromkeys(seeds)
            if self.figures(validate_seed(seed)) is None
        ]
        _log.info("seeds still to run in %s: %s", self._folder, pending_seeds)
        return pending_seeds

    def finish(self, seed: int, metrics: Mapping[str, object]) -> None:
        """Mark a run as complete by committing its metrics."""
        self._entry(seed).publish_text(
            json.dumps({"origin": self._origin, "figures": metrics})
        )
        _log.info("seed %d is finished", seed)

    def figures(self, seed: int) -> dict | None:
        """Return the saved metrics for this seed, or None if its run has not completed."""
        if not self._entry(seed).exists():
            return None
        checkpoint = json.loads(self._entry(seed).read_text())
        if checkpoint["origin"] != self._origin:
            raise OutputConflictError(
                f"{self._folder} holds runs on other input or settings"
            )
        return checkpoint["figures"]

    def _entry(self, seed: int) -> StoragePath:
        return self.folder(seed) / "_finished.json"
