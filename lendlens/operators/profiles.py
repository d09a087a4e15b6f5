"""Column profiles, and the metric records that expose profiles and drift to other tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.operators.categories import compute_frequencies, get_top_values
from lendlens.operators.distributions import (
    Distributions,
    has_value,
    pad_missing_columns,
)
from lendlens.operators.drift import (
    DRIFT_DISTANCE_THRESHOLD,
    DRIFT_SHARE_THRESHOLD,
    drift_verdict,
)
from lendlens.operators.quality import compute_quality_counts
from lendlens.operators.quantiles import QUARTILES, describe
from lendlens.session import run_concurrently
from lendlens.sources.scratch import checkpoint

NUMERIC_STATS = ("min_value", "max_value", "mean", "std", "p25", "p50", "p75")
CATEGORICAL_STATS = ("distinct_count", "top_value", "top_count")

# Maximum categories per column in one document; the rest overflow into additional documents.
CATEGORIES_PER_PART = 1000


def profile_columns(distributions: Distributions) -> DataFrame:
    """Return one row per group and column with its role, missing count and role-specific stats."""
    numeric_stats = describe(distributions)
    categorical = distributions.categorical()
    counts = (
        categorical.rows
        if categorical.by
        else pad_missing_columns(categorical.rows, categorical.roles)
    )
    categorical_stats = get_top_values(counts, categorical.by)
    role = F.when(distributions.roles.is_numeric(), "numeric").otherwise("categorical")
    return numeric_stats.unionByName(
        categorical_stats, allowMissingColumns=True
    ).select(
        *distributions.keys,
        role.alias("column_role"),
        "n_rows",
        "missing_count",
        F.try_divide("missing_count", "n_rows").alias("missing_share"),
        *NUMERIC_STATS,
        *CATEGORICAL_STATS,
    )


class Profile(NamedTuple):
    """A full profile: the ``profile_columns`` output, plus table, column and category records."""

    columns: DataFrame
    records: DataFrame


def build_full_profile(df: DataFrame, distributions: Distributions) -> Profile:
    """Eagerly profile ``df`` given its value counts, computing the three parts concurrently."""
    profiles, table_records, category_records = run_concurrently(
        df.sparkSession,
        [
            lambda: checkpoint(profile_columns(distributions)),
            lambda: checkpoint(build_table_records(df, distributions)),
            lambda: checkpoint(build_category_records(distributions)),
        ],
    )
    column_records = build_column_records(profiles, distributions.by)
    return Profile(
        profiles,
        table_records.unionByName(column_records).unionByName(category_records),
    )


def build_table_records(df: DataFrame, distributions: Distributions) -> DataFrame:
    """Build shape and quality records per group. ``distributions`` must be computed from ``df``."""
    roles, by = distributions.roles, distributions.by
    counts = compute_quality_counts(df, roles, by, counts=distributions.rows)
    scalar_metrics = [
        c for c in counts.columns if c not in (*by, "missing_cells", "missing_share")
    ]
    records = [
        *[_build_record(name, F.col(name)) for name in scalar_metrics],
        _build_record(
            "n_columns", F.lit(len(roles.numeric)), params={"role": "numeric"}
        ),
        _build_record(
            "n_columns", F.lit(len(roles.categorical)), params={"role": "categorical"}
        ),
        _build_record(
            "missing_cells",
            F.col("missing_cells"),
            detail=_share_detail("missing_share"),
        ),
    ]
    return _explode_records(counts, by, records)


def build_column_records(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build records for the non-null statistics from ``profile_columns``."""
    column_name = F.col("column_name")
    stat_names = ("min_value", "max_value", "mean", "std", "distinct_count")
    records = [
        _build_record(
            "missing_count",
            F.col("missing_count"),
            column_name,
            detail=_share_detail("missing_share"),
        ),
        *[_build_record(stat, F.col(stat), column_name) for stat in stat_names],
        *[
            _build_record(
                "quantile", F.col(f"p{p}"), column_name, {"quantile": p / 100}
            )
            for p in QUARTILES
        ],
    ]
    return _explode_records(profiles, by, records).where(F.isnotnull("value"))


def build_category_records(distributions: Distributions) -> DataFrame:
    """Build records of category counts and shares of non-missing values per categorical column."""
    part = ((F.col("place") - 1) / CATEGORIES_PER_PART).cast("int")

    def collect_category_map(value: Column) -> Column:
        entries = F.collect_list(F.struct("category", value.cast("double")))
        return F.map_from_entries(F.sort_array(entries))

    parts_df = (
        compute_frequencies(distributions.where(has_value()))
        .rows.groupBy(*distributions.keys, part.alias("part"))
        .agg(
            collect_category_map(F.col("n")).alias("counts"),
            collect_category_map(F.col("n") / F.col("n_rows")).alias("shares"),
        )
    )
    records = [
        _build_record(
            f"category_{name}", F.lit(None), F.col("column_name"), detail=F.col(name)
        )
        for name in ("counts", "shares")
    ]
    return parts_df.select(*distributions.by, "part", F.inline(F.array(*records)))


def build_drift_records(distances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build records for each column's drift distance and the number of drifted columns."""
    params = {"measure": F.col("measure"), "threshold": DRIFT_DISTANCE_THRESHOLD}
    drift_detail = F.create_map(F.lit("drifted"), F.col("drifted").cast("double"))
    distance_record = _build_record(
        "drift", F.col("distance"), F.col("column_name"), params, drift_detail
    )
    summary_record = _build_record(
        "drifted_columns",
        F.col("n_drifted"),
        params={"drift_share": DRIFT_SHARE_THRESHOLD},
        detail=F.expr("map('share', drifted_share, 'drifted', double(dataset_drift))"),
    )
    summary_df = distances.groupBy(*by).agg(*drift_verdict())
    return _explode_records(distances, by, [distance_record]).unionByName(
        _explode_records(summary_df, by, [summary_record])
    )


def nest_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nest each group's records into one document, ``part`` 0, in a deterministic order.

    Additional parts exist only for high-cardinality columns, so a document's size depends on the
    number of columns and never on the number of rows.
    """
    record = F.struct("metric", "column_name", "params", "value", "detail")
    sort_key = F.to_json(F.array("column_name", "metric", F.to_json("params")))
    entries = F.collect_list(F.struct(sort_key.alias("key"), record.alias("record")))
    sorted_entries = F.array_sort(
        entries,
        lambda a, b: F.when(a.key < b.key, -1).when(a.key > b.key, 1).otherwise(0),
    )
    return records.groupBy(*by, "part").agg(sorted_entries["record"].alias("metrics"))


def _share_detail(name: str) -> Column:
    return F.create_map(F.lit("share"), name)


def _build_record(
    metric: str,
    value: Column,
    column_name: Column | None = None,
    params: Mapping[str, object] | None = None,
    detail: Column | None = None,
) -> Column:
    param_literals = [
        F.lit(item).cast("string") for entry in (params or {}).items() for item in entry
    ]
    return F.struct(
        F.lit(metric),
        F.lit(column_name),
        F.create_map(*param_literals),
        value,
        F.lit(detail),
    ).cast(
        "struct<metric: string, column_name: string, params: map<string, string>,"
        " value: double, detail: map<string, double>>"
    )


def _explode_records(
    df: DataFrame, by: Sequence[str], records: Sequence[Column]
) -> DataFrame:
    return df.select(*by, F.lit(0).alias("part"), F.inline(F.array(*records)))
