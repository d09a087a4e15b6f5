"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Tokens are summed per cell, where a cell is one combination of values such as source, language and
topic. Every cell starts with the same sampling probability. The probabilities are then rescaled to
match each column's marginal targets in turn, until they converge.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.draws import draw_uniform
from lendlens.functions.names import column
from lendlens.llm.rows import ROW, pack_rows, unpack_rows
from lendlens.operators.joins import join_lookup, estimate_row_bytes
from lendlens.session import get_broadcast_threshold
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df

log = logging.getLogger(__name__)

MAX_SWEEPS = 200


class TemperatureWeights(NamedTuple):
    """Weight each value by ``tokens ** exponent``: 1 preserves the proportions, 0 is uniform."""

    exponent: float


Target = TemperatureWeights | Mapping[str | None, float]


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
    seed: int = 42,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to every row.

    ``targets`` maps column names to weights for their values, cast to strings. In expectation, the
    sample contains ``token_share`` of all tokens, distributed by those weights in every column.
    Values missing from a mapping get zero weight, and values with no tokens are excluded. Sampling
    is without replacement: if a target exceeds the available tokens, all of them are selected.

    Null is treated as a regular value. Null and negative token counts are treated as 0, and those
    rows are sampled with their cell's probability. Sampling uses a hash of the id and token count,
    so it is deterministic after executor loss and duplicate rows get the same result. Documents
    are only shuffled if the cell table is too large to broadcast. Existing output columns are
    overwritten, and empty input returns no rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one target, and a token_share above 0 and at most 1"
        )
    margins = {
        f"margin_{i}": column(name).cast("string") for i, name in enumerate(targets)
    }
    tokens = F.greatest(column(tokens_col).cast("long"), F.lit(0))
    rows = pack_rows(
        docs, **margins, tokens=tokens, key=F.xxhash64(column(id_col), tokens)
    )
    cells = checkpoint(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, dict(zip(margins, targets.values())), token_share, tolerance)
    joined = join_lookup(rows, raked.drop("tokens"), list(margins))
    is_sampled = draw_uniform("key", seed, "mixing") < F.col("probability")
    row = (
        F.col(ROW)
        .withField("probability", F.col("probability"))
        .withField("sampled", is_sampled)
    )
    return unpack_rows(joined.withColumn(ROW, row))


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add a fitted sampling ``probability`` to each cell.

    ``cells`` has one row per combination of the target columns (strings), with its ``tokens``.
    Iteration stops when a sweep changes no probability by more than ``tolerance``. Raking runs in
    memory if the cells' estimated size is within the broadcast threshold; otherwise the same
    algorithm runs with joins.
    """
    n_tokens, n_bytes = cells.agg(
        F.sum("tokens"), F.sum(estimate_row_bytes(cells))
    ).first()
    budget = token_share * (n_tokens or 0)
    target_dfs = {
        name: _target_token_counts(cells, name, target, budget)
        for name, target in targets.items()
    }
    initial_cells = cells.withColumn("probability", F.lit(float(token_share)))
    if (n_bytes or 0) <= get_broadcast_threshold(cells.sparkSession):
        return _rake_in_memory(initial_cells, target_dfs, tolerance)
    return _rake_by_joins(initial_cells, target_dfs, tolerance)


def mixture_report(
    mixed: DataFrame, by: Sequence[str], tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return total, expected and sampled token counts for each value of each column in ``by``."""
    tokens = F.greatest(column(tokens_col).cast("long"), F.lit(0))
    values = F.create_map(
        *[x for name in by for x in (F.lit(name), column(name).cast("string"))]
    )
    exploded = F.explode(values).alias("column_name", "value")
    unpivoted = mixed.select(exploded, tokens.alias("tokens"), "probability", "sampled")
    return unpivoted.groupBy("column_name", "value").agg(
        F.sum("tokens").alias("tokens"),
        F.sum(F.col("tokens") * F.col("probability")).alias("expected_tokens"),
        F.sum(F.when(F.col("sampled"), F.col("tokens")).otherwise(0)).alias(
            "sampled_tokens"
        ),
    )


def _target_token_counts(
    cells: DataFrame, name: str, target: Target, budget: float
) -> DataFrame:
    """Return the target token count for each value of a column."""
    marginals = cells.groupBy(column(name)).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, TemperatureWeights):
        weight = F.pow("tokens", F.lit(target.exponent))
    else:
        if not all(0 <= weight < float("inf") for weight in target.values()):
            raise ValueError("Target weights must be finite and not negative")
        weights_df = create_literal_df(
            cells.sparkSession, target.items(), "value string, weight double"
        )
        marginals = join_lookup(
            marginals, weights_df.withColumnRenamed("value", name), [name]
        )
        weight = F.coalesce("weight", F.lit(0.0))
    weighted = marginals.withColumn(
        "weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0)
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return weighted.select(
        column(name), (F.col("weight") * (budget / total_weight)).alias("goal")
    )


def _rake_in_memory(
    cells: DataFrame, target_dfs: dict[str, DataFrame], tolerance: float
) -> DataFrame:
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    probability = table["probability"].to_numpy()
    margins = []
    for name, target_df in target_dfs.items():
        target_table = target_df.toArrow()
        value_indices = pc.index_in(table[name], target_table[name]).to_numpy()
        margins.append((value_indices, target_table["goal"].to_numpy()))
    for _ in _raking_sweeps():
        previous = probability
        for value_indices, target_df in margins:
            expected = np.bincount(value_indices, tokens * probability, len(target_df))
            factor = np.divide(
                target_df, expected, out=np.zeros(len(target_df)), where=expected > 0
            )
            probability = np.minimum(probability * factor[value_indices], 1.0)
        if np.abs(probability - previous).max(initial=0) <= tolerance:
            break
    raked = table.drop_columns("probability").append_column(
        "probability", [probability]
    )
    return cells.sparkSession.createDataFrame(raked, cells.schema)


def _rake_by_joins(
    cells: DataFrame, target_dfs: dict[str, DataFrame], tolerance: float
) -> DataFrame:
    probability = F.col("probability")
    expected = F.sum(F.col("tokens") * probability).alias("reached")
    factor = F.coalesce(F.try_divide("goal", "reached"), F.lit(0.0))
    target_dfs = {name: checkpoint(target_df) for name, target_df in target_dfs.items()}
    for _ in _raking_sweeps():
        cells = cells.withColumn("before", probability)
        for name, target_df in target_dfs.items():
            combined = cells.unionByName(target_df, allowMissingColumns=True)
            sums = checkpoint(
                combined.groupBy(column(name)).agg(
                    expected, F.max("goal").alias("goal")
                )
            )
            scaled = F.least(probability * factor, F.lit(1.0))
            cells = join_lookup(cells, sums, [name]).withColumn("probability", scaled)
            cells = checkpoint(cells.drop("goal", "reached"))
        if cells.where(F.abs(probability - F.col("before")) > tolerance).isEmpty():
            break
    return cells.drop("before")


def _raking_sweeps() -> Iterator[int]:
    yield from range(MAX_SWEEPS)
    log.warning(
        "Raking did not settle in %d sweeps; the targets may conflict", MAX_SWEEPS
    )
