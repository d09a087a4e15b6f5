"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand`` and ``randomSplit``, they do not depend on partitioning or row order, so a task
retried after executor loss produces the same values. The hash is salted with ``purpose``, which
keeps different uses, such as holdout and fold assignment, independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_uniform(key: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    key_hash = F.xxhash64(F.lit(f"{purpose}/{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def draw_index(key: str, seed: int, purpose: str, n_choices: int) -> Column:
    """Return a uniformly distributed integer from 0 to ``n_choices - 1``."""
    return F.floor(draw_uniform(key, seed, purpose) * n_choices).cast("int")
