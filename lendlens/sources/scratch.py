"""Shared storage for intermediate results, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, gets a temporary folder when the
    setting is absent.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(CHECKPOINT_DIR, None)
            or checkpoint_dir
            or _create_local_temp_folder(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir
        or files.join(get_shared_folder(spark), f"lendlens-{uuid.uuid4().hex}")
    )


def _create_local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="lendlens-")
