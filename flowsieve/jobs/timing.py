"""Wall-clock timing for job reports."""

import time


class Stopwatch:
    """Timer that measures elapsed time since it was created."""

    def __init__(self) -> None:
        self._started = time.monotonic()

    def elapsed_ms(self) -> int:
        return int(1000 * (time.monotonic() - self._started))
