"""Encode numeric and categorical columns into the feature vector shared by all estimators.

Numeric features are standardised and their tails compressed with a monotonic transform.
Categorical features are encoded as smoothed weight of evidence (WoE). Every category has a WoE
value, however rare, so the values live in a lookup table that is joined to the data and saved
with the model.

The WoE for a training row is always computed out of fold. Otherwise rare categories would leak
the row's label, and models would overfit to that leakage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.names import quote_identifier
from lendlens.learning.stages import PersistableTransformer
from lendlens.operators.code_tables import CodeLookup
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import (
    unpivot_columns,
    has_value,
    resolve_column_names,
)
from lendlens.session import configure_codegen_method_limit
from lendlens.sources import files
from lendlens.sources.scratch import checkpoint

INPUTS = "inputs"
FOLD = "fold"

_WOE = "_evidence"

# Pseudo-count, in rows, that shrinks a category's WoE estimate towards the overall rate.
_WOE_SMOOTHING = 50

# Numeric scaling is roughly linear up to this many standard deviations and logarithmic beyond.
_LINEAR_DEVIATIONS = 2.0


class FeatureEncoder(PersistableTransformer):
    """Pipeline stage that adds ``INPUTS``. Missing numbers and unseen categories become 0."""

    scales = Param(Params._dummy(), "scales", "each measure's name, centre and scale")
    codes = Param(Params._dummy(), "codes", "the names of the coded columns")

    def __init__(self, woe_df: DataFrame | None = None, **settings: object):
        super().__init__(**settings)
        self.evidence = woe_df

    def save(self, path: str) -> None:
        super().save(path)
        self.evidence.write.parquet(files.join(path, "evidence"))

    @classmethod
    def load(cls, path: str) -> FeatureEncoder:
        encoder = super().load(path)
        encoder.evidence = SparkSession.active().read.parquet(
            files.join(path, "evidence")
        )
        return encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        configure_codegen_method_limit(dataset.sparkSession)
        woe_cols = _woe_column_names(self.getOrDefault(self.codes))
        joined_df = CodeLookup.measure(self.evidence).attach(dataset, woe_cols)
        features = _build_feature_array(
            self.getOrDefault(self.scales), list(woe_cols.values())
        )
        return joined_df.withColumn(INPUTS, array_to_vector(features)).drop(
            *woe_cols.values()
        )


@dataclass(frozen=True)
class FoldStatistics:
    """Per-fold statistics, computed once and combined to encode features for any set of folds.

    ``sizes`` holds row counts by fold and label. ``counts`` has one row per category.
    """

    roles: ColumnRoles
    n_folds: int
    sizes: Mapping[tuple[int, int], int]
    moments: Mapping[str, Sequence[Row]]
    counts: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        label: str,
        n_folds: int,
        row_counts: Mapping[tuple[int, int], int],
    ) -> FoldStatistics:
        """Aggregate ``df`` by its ``FOLD`` column in one pass, collecting only numeric moments."""
        by_fold_df = (
            unpivot_columns(df, roles, [FOLD, label])
            .where(has_value())
            .groupBy("position", "category", FOLD)
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col(label) == 1).alias("n_positive"),
                F.avg("number").alias("mean"),
                F.var_pop("number").alias("variance"),
            )
        )
        folds = F.sort_array(F.collect_list(F.struct(*by_fold_df.columns[2:]))).alias(
            "folds"
        )
        stats_df = checkpoint(
            resolve_column_names(
                by_fold_df.groupBy("position", "category").agg(folds), roles
            )
        )
        moments = (
            stats_df.where(roles.is_numeric()).select("column_name", "folds").collect()
        )
        category_counts_df = stats_df.where(~roles.is_numeric())
        return cls(
            roles, n_folds, row_counts, defaultdict(list, moments), category_counts_df
        )

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with one WoE value per possible holdout fold.

        Each value excludes both the row's own fold and the holdout fold. All columns share a
        single array, which takes half the storage of one array per column.
        """
        folds = range(self.n_folds)
        woe_sql = ", ".join(
            self._evidence({row_fold, holdout})
            for row_fold, holdout in product(folds, folds)
        )
        lookup = CodeLookup.measure(checkpoint(self._by_category(f"array({woe_sql})")))
        woe_cols = _woe_column_names(self.roles.categorical)
        start = F.col(FOLD) * self.n_folds + 1
        default_woe = F.array_repeat(F.expr("0F"), self.n_folds)
        woe_slices = [
            F.coalesce(F.slice(name, start, self.n_folds), default_woe)
            for name in woe_cols.values()
        ]
        joined_df = lookup.attach(df, woe_cols).withColumn(_WOE, F.concat(*woe_slices))
        return joined_df.drop(*woe_cols, *woe_cols.values())

    def inputs(self, holdout_fold: int | None) -> Column:
        """Build ``INPUTS`` for ``with_evidence`` rows, excluding any holdout fold's statistics."""
        return array_to_vector(self.input_values(holdout_fold))

    def input_values(self, holdout_fold: int | None) -> Column:
        """Return the same features as ``inputs``, as an array instead of a vector."""
        fold_index = FOLD if holdout_fold is None else holdout_fold
        offsets = range(0, len(self.roles.categorical) * self.n_folds, self.n_folds)
        return _build_feature_array(
            self._scales(holdout_fold), [f"{_WOE}[{i} + {fold_index}]" for i in offsets]
        )

    def encoder(self) -> FeatureEncoder:
        """Build the encoder for new data, using statistics from all folds."""
        woe_df = self._by_category(self._evidence(set()))
        return FeatureEncoder(
            woe_df, scales=self._scales(None), codes=list(self.roles.categorical)
        )

    def _by_category(self, value_sql: str) -> DataFrame:
        def build_fold_counts_sql(count_sql: str) -> str:
            sum_sql = f"aggregate(folds, 0L, (total, it) -> total + if(it.{FOLD} = f, {count_sql}, 0))"
            return f"transform(sequence(0, {self.n_folds - 1}), f -> {sum_sql})"

        return self.counts.selectExpr(
            "*",
            f"{build_fold_counts_sql('it.n_positive')} AS counts_1",
            f"{build_fold_counts_sql('it.n - it.n_positive')} AS counts_0",
        ).selectExpr("column_name", "category", f"{value_sql} AS value")

    def _evidence(self, excluded_folds: set[int]) -> str:
        """Build SQL for a category's smoothed WoE: ln(share of positives / share of negatives)."""
        folds = [fold for fold in range(self.n_folds) if fold not in excluded_folds]
        class_totals = [
            sum(self.sizes.get((fold, label), 0) for fold in folds) for label in (0, 1)
        ]
        if not all(class_totals):
            return "0F"
        smoothing = _WOE_SMOOTHING / sum(class_totals)
        negative_share, positive_share = (
            f"({' + '.join(f'counts_{label}[{fold}]' for fold in folds)}) / {total} + {smoothing!r}D"
            for label, total in enumerate(class_totals)
        )
        return f"float(ln({positive_share}) - ln({negative_share}))"

    def _scales(self, holdout_fold: int | None) -> list[tuple[str, float, float]]:
        return [
            (
                name,
                *_pooled_mean_and_std(
                    [m for m in self.moments[name] if m[FOLD] != holdout_fold]
                ),
            )
            for name in self.roles.numeric
        ]


def _pooled_mean_and_std(fold_moments: Sequence[Row]) -> tuple[float, float]:
    """Return the pooled mean and standard deviation, or zeros for a degenerate feature.

    Both are rounded because their last digits depend on floating-point summation order.
    """
    n_values = sum(fold.n for fold in fold_moments) or 1
    mean = sum(fold.n / n_values * fold.mean for fold in fold_moments)
    mean_sq_devs = [
        fold.variance + (fold.mean - mean) * (fold.mean - mean) for fold in fold_moments
    ]
    std = math.sqrt(
        sum(
            fold.n / n_values * sq_dev
            for fold, sq_dev in zip(fold_moments, mean_sq_devs)
        )
    )
    if not 1e-12 * abs(mean) < std < math.inf:
        return 0.0, 0.0
    digits = 3 - math.floor(math.log10(std))
    return round(mean, digits), round(std, digits)


def _woe_column_names(categorical_cols: Sequence[str]) -> dict[str, str]:
    return {
        name: f"_evidence_{position}" for position, name in enumerate(categorical_cols)
    }


def _build_feature_array(
    scales: Sequence[tuple[str, float, float]], woe_exprs: Sequence[str]
) -> Column:
    feature_exprs = [*(_asinh_scale_sql(*scale) for scale in scales), *woe_exprs]
    return F.expr(f"array({', '.join(f'nvl({expr}, 0D)' for expr in feature_exprs)})")


def _asinh_scale_sql(name: str, center: float, scale: float) -> str:
    """Build overflow-safe SQL for the asinh transform of a column's standardised deviation."""
    if not scale:
        return "0D"
    deviation = f"({quote_identifier(name)} / 4 - {center / 4!r}D)"
    unit = _LINEAR_DEVIATIONS * scale / 4
    magnitude = (
        f"ln(abs({deviation}) + hypot({deviation}, {unit!r}D)) - {math.log(unit)!r}D"
    )
    scaled = f"{_LINEAR_DEVIATIONS}D * sign({deviation}) * ({magnitude})"
    return f"if(abs({quote_identifier(name)}) < double('inf'), {scaled}, null)"
