"""Batch inference with a model trained outside Spark, given its serialized bytes and a loader."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.functions.numeric import finite

MAX_MODEL_BYTES = 512 * 2**20

# Returns one probability per row in a batch of features.
Predictor = Callable[[pd.DataFrame], Sequence[float | None]]


class ExternalModel(NamedTuple):
    """A serialized model and the function that deserializes it into a predictor."""

    stored: bytes
    load: Callable[[bytes], Predictor]


def validate_model_size(n_bytes: int) -> None:
    """Raise ``ValueError`` if the model is too large to load on every Python worker."""
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_bytes} bytes exceeds the limit of {MAX_MODEL_BYTES}"
        )


def score_with_model(
    df: DataFrame, model: ExternalModel, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add the model's prediction for each row, or null if it is not a finite number.

    Each Python worker loads the model once and reuses it across tasks. Only ``features`` are sent
    to the worker, so the label cannot leak into the model and the columns of ``df`` are not altered
    by type conversion. The job fails unless the predictor returns exactly one prediction per row.
    """
    validate_model_size(len(model.stored))
    # Workers keep broadcast values between tasks, so the predictor is cached in the broadcast dict.
    load_model = model.load
    model_broadcast = df.sparkSession.sparkContext.broadcast({"stored": model.stored})

    @F.pandas_udf("double")
    def predict(batch: pd.DataFrame) -> pd.Series:
        cache = model_broadcast.value
        if "predictor" not in cache:
            cache["predictor"] = load_model(cache["stored"])
        predictions = np.asarray(cache["predictor"](batch))
        if predictions.shape != (len(batch),):
            raise ValueError(
                f"The predictor must answer once for each of {len(batch)} rows,"
                f" but its answers have the shape {predictions.shape}"
            )
        return pd.to_numeric(pd.Series(predictions), errors="coerce").astype("float64")

    return df.withColumn(output_col, finite(predict(F.struct(*map(column, features)))))
