"""A versioned table that gives readers a complete snapshot while it is repeatedly replaced."""

from collections import deque

from pyspark.sql import DataFrame

from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import create_local_dataframe

# A reader must finish with its version before this many newer versions have been published.
N_RETAINED_VERSIONS = 10


class VersionedTable:
    """Stores each version in a `version=<n>` directory, published atomically once complete."""

    def __init__(
        self, folder: StoragePath, columns: str, n_kept: int = N_RETAINED_VERSIONS
    ):
        self._folder = folder
        self._columns = columns
        self._n_kept = n_kept
        self._own_versions: deque[StoragePath] = deque()

    def read(self, before: float = float("inf")) -> DataFrame:
        """Return the latest version below `before`, or an empty DataFrame if there is none."""
        versions = [n for n in self._folder.numbers(r"version=(\d+)") if n < before]
        if not versions:
            return create_local_dataframe(self._folder.spark, [], self._columns)
        return self._folder.spark.read.schema(self._columns).parquet(
            str(self._path(max(versions)))
        )

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a version, deleting this instance's oldest if the retention limit is exceeded.

        An existing version is never overwritten. `df` is still evaluated in that case, because a
        streaming query commits its state only when the micro-batch is fully consumed.
        """
        version_path = self._path(version)
        if version_path.exists():
            df.write.format("noop").mode("append").save()
            return
        with version_path.replacing() as staging_path:
            df.write.parquet(str(staging_path))
        self._own_versions.append(version_path)
        if len(self._own_versions) > self._n_kept:
            self._own_versions.popleft().remove()

    def _path(self, version: int) -> StoragePath:
        return self._folder / f"version={version}"
