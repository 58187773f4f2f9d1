"""File-based registry of versioned models and their training metadata."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from orderlake import files

_TRAINING_METADATA_FILE = "training.json"


class ModelRegistry:
    """Stores each model and its training metadata under ``<root>/<name>/<version>/``.

    The metadata file is written last and marks the version as committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def register(
        self,
        name: str,
        save_model: Callable[[str], None],
        parameters: Mapping,
        metrics: Mapping,
    ) -> int:
        """Save a new version with ``save_model``, write its metadata and return its number."""
        version = max(self._numbers(name, "[0-9]*"), default=0) + 1
        save_model(self.path(name, version))
        metadata = {
            "name": name,
            "version": version,
            "parameters": parameters,
            "metrics": metrics,
        }
        files.write_metadata(
            self.spark,
            f"{self.root}/{name}/{version}/{_TRAINING_METADATA_FILE}",
            metadata,
        )
        return version

    def versions(self, name: str) -> list[int]:
        """List the committed versions of a model in ascending order."""
        return self._numbers(name, f"[0-9]*/{_TRAINING_METADATA_FILE}")

    def path(self, name: str, version: int | None = None) -> str:
        """Return the artifact path of a model version, defaulting to the latest."""
        return f"{self._folder(name, version)}/model"

    def record(self, name: str, version: int | None = None) -> dict:
        """Return the parameters and metrics of a model version, defaulting to the latest."""
        return files.read_metadata(
            self.spark, f"{self._folder(name, version)}/{_TRAINING_METADATA_FILE}"
        )

    def _folder(self, name: str, version: int | None) -> str:
        version = version or max(self.versions(name), default=None)
        if version is None:
            raise LookupError(f"No model is registered as {name}")
        return f"{self.root}/{name}/{version}"

    def _numbers(self, name: str, pattern: str) -> list[int]:
        paths = files.glob(self.spark, f"{self.root}/{name}/{pattern}")
        return sorted(
            int(path.removesuffix(f"/{_TRAINING_METADATA_FILE}").rsplit("/", 1)[1])
            for path in paths
        )
