"""Versioned model storage. The latest version is used for serving."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader

from lendlens.session import run_concurrently
from lendlens.sources import files
from lendlens.sources.versions import Version, VersionedFolder


class ModelFolder(VersionedFolder):
    """A versioned folder of models, saved with their feature preprocessing stages.

    The latest model is determined by version number rather than modification time, so the folder
    is safe to copy. Hidden entries and incomplete saves are ignored.
    """

    def save(self, model: PipelineModel, **metadata: Any) -> Version:
        """Save a new model version. Stages are saved concurrently, as each runs a few tiny jobs."""
        with self.new_version(n_stages=len(model.stages), **metadata) as version:
            save_tasks = [
                partial(stage.save, path)
                for stage, path in zip(model.stages, _get_stage_paths(version))
            ]
            run_concurrently(self.spark, save_tasks)
        return version

    def load(self, version_number: int | None = None) -> PipelineModel:
        """Load a model version (latest by default); raise ``FileNotFoundError`` if none exists."""
        if self.latest() is None:
            raise FileNotFoundError(f"No model is saved in {self.path}")
        load_tasks = [
            partial(DefaultParamsReader.loadParamsInstance, path, self.spark)
            for path in _get_stage_paths(self.version(version_number))
        ]
        return PipelineModel(run_concurrently(self.spark, load_tasks))


def _get_stage_paths(version: Version) -> list[str]:
    return [
        files.join(version.path, f"stage_{i}")
        for i in range(version.manifest["n_stages"])
    ]
