"""Track the completed steps of a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from storefront.sources.folders import Folder


class Journal:
    """A directory with one empty marker file per completed step."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def steps(self) -> list[str]:
        return self._folder.names()

    def record(self, step: str) -> None:
        self._folder.mark(step)

    def once(self, step: str, action: Callable[..., object], *args: object) -> None:
        """Run the action unless the step is already complete. The action must be safe to retry."""
        if not self._folder.has(step):
            action(*args)
            self.record(step)
