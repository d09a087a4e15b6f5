"""Scoring with models that were exported as a table of additive log-odds terms."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lendlens.functions.names import column
from lendlens.functions.numeric import finite
from lendlens.functions.scores import sigmoid
from lendlens.operators.columns import get_columns_of_type, get_string_columns
from lendlens.operators.joins import join_lookup, estimate_row_bytes
from lendlens.operators.outside_models import (
    ExternalModel,
    Predictor,
    validate_model_size,
)

# Spark scans a map literal linearly, so it is faster than a join only for small maps.
_MAX_INLINED_TERMS = 64
_FEATURE = attrgetter("feature")


def filter_model_files(listing_df: DataFrame) -> DataFrame:
    """Return the non-hidden files in a model directory listing, newest first."""
    visible_df = listing_df.where(
        F.col("is_file") & ~F.col("file_name").startswith(".")
    )
    return visible_df.orderBy(F.desc("modified_at"), F.desc("model_id"))


@dataclass(frozen=True)
class AdditiveModels:
    """One or more exported models, prepared for a specific input schema.

    A numeric term adds ``weight * (x - center)``; a categorical term adds ``weight`` if the row
    has that category. Missing values, unseen categories and missing columns contribute zero.
    Features with few terms are inlined as expressions. High-cardinality features, such as county,
    use a lookup join.
    """

    intercepts: Mapping[int, float]
    inlined: Sequence[Row]
    joined_bytes: Mapping[str, int]
    terms: DataFrame

    @classmethod
    def prepare(
        cls, intercepts: Mapping[int, float], terms_df: DataFrame, input_df: DataFrame
    ) -> AdditiveModels:
        """Select the terms that the models in ``intercepts`` need to score ``input_df``."""
        feature = F.col("feature")
        matches_schema = F.when(
            F.isnull("category"),
            feature.isin(get_columns_of_type(input_df, DoubleType)),
        )
        terms_df = terms_df.where(
            F.col("model_id").isin(list(intercepts))
            & matches_schema.otherwise(feature.isin(get_string_columns(input_df)))
            & finite(F.col("weight")).isNotNull()
        )
        # Safe to collect: at most one row per column of ``input_df``.
        sizes = (
            terms_df.groupBy(feature)
            .agg(F.count("*"), F.sum(estimate_row_bytes(terms_df)))
            .collect()
        )
        limit = _MAX_INLINED_TERMS * len(intercepts)
        joined_bytes = {
            name: size for name, n_terms, size in sorted(sizes) if n_terms > limit
        }
        inlined = terms_df.where(~feature.isin(list(joined_bytes))).collect()
        return cls(intercepts, inlined, joined_bytes, terms_df)

    def score(self, df: DataFrame, output_cols: Mapping[int, str]) -> DataFrame:
        """Add a probability column per model. ``output_cols`` maps model IDs to column names."""
        joined_df = df
        addends = {model: list(self._inlined_addends(model)) for model in output_cols}
        for position, (name, n_bytes) in enumerate(self.joined_bytes.items()):
            weight_cols = {
                model: f"_weight_{position}_{i}" for i, model in enumerate(output_cols)
            }
            joined_df = join_lookup(
                joined_df, self._weights(name, weight_cols), [name], table_bytes=n_bytes
            )
            for model, weight_col in weight_cols.items():
                addends[model].append(F.col(weight_col))
        probabilities = [
            sigmoid(reduce(add, map(F.zeroifnull, addends[model]))).alias(name)
            for model, name in output_cols.items()
        ]
        passthrough_cols = [
            column(name) for name in df.columns if name not in output_cols.values()
        ]
        return joined_df.select(*passthrough_cols, *probabilities)

    def _inlined_addends(self, model: int) -> Iterator[Column]:
        yield finite(F.lit(self.intercepts[model]).cast("double"))
        model_terms = sorted(
            (term for term in self.inlined if term.model_id == model), key=_FEATURE
        )
        for feature, group in groupby(model_terms, _FEATURE):
            terms = list(group)
            if terms[0].category is None:
                yield finite((column(feature) - terms[0].center) * terms[0].weight)
            else:
                weights_json = json.dumps(
                    {term.category: term.weight for term in terms}
                )
                yield F.from_json(F.lit(weights_json), "map<string, double>")[
                    column(feature)
                ]

    def _weights(self, feature: str, aliases: Mapping[int, str]) -> DataFrame:
        terms_df = self.terms.where(F.col("feature") == feature)
        join_key = F.col("category").alias(feature)
        weight = F.col("weight")
        if len(self.intercepts) == 1:
            return terms_df.select(
                join_key, *[weight.alias(name) for name in aliases.values()]
            )
        return terms_df.groupBy(join_key).agg(
            *[
                F.max(F.when(F.col("model_id") == m, weight)).alias(n)
                for m, n in aliases.items()
            ]
        )


def export_model(intercept: float, terms_df: DataFrame) -> ExternalModel:
    """Serialize a model to JSON, along with a loader for a pandas-based predictor."""
    terms_df = terms_df.select("feature", "category", "center", "weight")
    validate_model_size(
        terms_df.agg(F.sum(estimate_row_bytes(terms_df))).first()[0] or 0
    )
    payload = {
        "intercept": intercept,
        "terms": terms_df.orderBy("feature", "category").collect(),
    }

    def load_predictor(serialized: bytes) -> Predictor:
        model = json.loads(serialized)
        slopes = {}
        weights = defaultdict(dict)
        for feature, category, center, weight in model["terms"]:
            if category is None:
                slopes[feature] = (center, weight)
            else:
                weights[feature][category] = weight

        def predict(batch: pd.DataFrame) -> np.ndarray:
            addends = [np.full(len(batch), model["intercept"], dtype=float)]
            for name, values in batch.items():
                if name in slopes and values.dtype == float:
                    addends.append((values - slopes[name][0]) * slopes[name][1])
                elif name in weights:
                    addends.append(values.map(weights[name]))
            log_odds = np.nan_to_num(
                np.array(addends, dtype=float), posinf=0, neginf=0
            ).sum(axis=0)
            return np.exp(-np.logaddexp(0, -log_odds))

        return predict

    return ExternalModel(json.dumps(payload).encode(), load_predictor)
