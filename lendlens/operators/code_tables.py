"""Code-to-value lookups for multiple columns, backed by a single lookup table of any size."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.operators.joins import join_lookup, estimate_row_bytes

# Spark scans a map literal linearly, so it is faster than a join only for small maps.
_MAX_INLINED_CODES = 64
_MAX_INLINED_BYTES = 2**16


@dataclass(frozen=True)
class CodeLookup:
    """A lookup from ``column_name`` and ``category`` to a finite ``value``, which may be an array.

    Small mappings are inlined as map expressions. Larger ones use a lookup join.
    """

    rows: DataFrame
    inlined: Mapping[str, Mapping[str, object]]
    joined_bytes: Mapping[str, int]

    @classmethod
    def measure(cls, df: DataFrame) -> CodeLookup:
        """Build a lookup, choosing by size whether to inline or join each column's mapping.

        ``df`` is scanned more than once, so it should be cheap to recompute.
        """
        sizes = (
            df.groupBy("column_name")
            .agg(F.count("*"), F.sum(estimate_row_bytes(df)))
            .collect()
        )
        joined_bytes = {
            name: n_bytes
            for name, n_codes, n_bytes in sorted(sizes)
            if n_codes > _MAX_INLINED_CODES or n_bytes > _MAX_INLINED_BYTES
        }
        inline_df = df.where(~F.col("column_name").isin(list(joined_bytes)))
        inlined = defaultdict(dict)
        for name, code, value in inline_df.select(
            "column_name", "category", "value"
        ).collect():
            inlined[name][code] = value
        return cls(df, dict(inlined), joined_bytes)

    def attach(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add each column's lookup value under its name in ``output_cols``; null if unmatched."""
        map_type = f"map<string, {dict(self.rows.dtypes)['value']}>"
        codes = {name: column(name).cast("string") for name in output_cols}
        maps = {
            name: F.from_json(F.lit(json.dumps(self.inlined.get(name, {}))), map_type)
            for name in output_cols
            if name not in self.joined_bytes
        }
        df = df.withColumns(
            {output_cols[name]: maps[name][codes[name]] for name in maps}
        )
        for name in [name for name in output_cols if name in self.joined_bytes]:
            lookup_df = self.rows.where(F.col("column_name") == name).select(
                F.col("category").alias("_code"),
                F.col("value").alias(output_cols[name]),
            )
            keyed_df = df.withColumn("_code", codes[name])
            df = join_lookup(
                keyed_df, lookup_df, ["_code"], table_bytes=self.joined_bytes[name]
            ).drop("_code")
        return df
