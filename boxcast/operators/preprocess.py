"""Preprocessing fitted on training rows and applied unchanged to any table.

Steps, each optional: drop features with no training value, fill missing
values with the training median, drop features constant after filling, and
scale by the training mean and population standard deviation (a zero
deviation divides by 1). Only a few numbers per feature return to the driver
(see :mod:`boxcast.operators.statistics`). The fitted state
(feature order and statistics) is plain JSON so it can be saved beside a
model and reloaded to score later tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxcast.operators.statistics import medians, moments, packed


def _clean(c: str) -> Column:
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def missing_values(features: list[str]) -> Column:
    """How many of the row's features are null or NaN, as one expression over an array, however many there are."""
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in features])
    return F.size(F.filter(values, lambda x: x.isNull() | F.isnan(x))).cast("long")


def empty_features(train: DataFrame, features: list[str]) -> list[str]:
    """Features with no finite value in ``train``."""
    return [c for c, m in moments(packed(train, features), features).items() if not m.count]


def train_medians(train: DataFrame, features: list[str]) -> dict[str, float]:
    """Exact median of each feature's non-missing training values; the mean of the two middle ones for an even count."""
    values = packed(train, features)
    return medians(values, moments(values, features))


@dataclass
class Preprocessor:
    """Fitted preprocessing: the kept features in order and their statistics."""

    features: list[str] = field(default_factory=list)
    dropped_empty: list[str] = field(default_factory=list)
    dropped_constant: list[str] = field(default_factory=list)
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: list[str],
        drop_empty: bool = True,
        impute: bool = True,
        drop_constant: bool = False,
        scale: bool = True,
    ) -> "Preprocessor":
        values = packed(train, features).persist()
        known = moments(values, features)
        middle = medians(values, known) if impute else {}
        rows = values.count()
        values.unpersist()
        empty = [c for c, m in known.items() if not m.count] if drop_empty else []
        known = {c: m for c, m in known.items() if c not in empty}
        if impute:
            known = {c: m.filled(middle[c], rows - m.count) if m.count else m for c, m in known.items()}
        constant = [c for c, m in known.items() if m.low == m.high] if drop_constant else []
        feats = [c for c in known if c not in constant]
        means = {c: known[c].mean for c in feats} if scale else {}
        scales = {c: known[c].deviation or 1.0 for c in feats} if scale else {}
        return cls(feats, empty, constant, {c: middle[c] for c in feats if c in middle}, means, scales)

    def expressions(self) -> dict[str, Column]:
        """Transformed value of each kept feature, by name."""
        out = {}
        for c in self.features:
            x = _clean(c)
            if c in self.medians and self.medians[c] is not None:
                x = F.coalesce(x, F.lit(float(self.medians[c])))
            if c in self.means:
                x = (x - F.lit(float(self.means[c]))) / F.lit(float(self.scales[c]))
            out[c] = x
        return out

    def values(self) -> Column:
        """All transformed features as one array, NaN where a value is missing.

        One expression over the array instead of one per feature keeps plans short.
        """
        numbers = lambda of, default: F.array(*[F.lit(float(default if of.get(c) is None else of[c])) for c in self.features])
        fill, mean, scale = numbers(self.medians, "nan"), numbers(self.means, 0), numbers(self.scales, 1)
        finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
        raw = F.array(*[F.col(f"`{c}`").cast("double") for c in self.features])
        return F.transform(raw, lambda x, i: (F.coalesce(finite(x), F.get(fill, i)) - F.get(mean, i)) / F.get(scale, i))

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns followed by the transformed features; missing features raise."""
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            raise ValueError(f"missing feature columns: {missing[:5]}")
        exprs = self.expressions()
        return df.select(*[F.col(f"`{k}`") for k in (keep or [])], *[exprs[c].alias(c) for c in self.features])

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        return cls(**json.loads(text))


def long_values(df: DataFrame, keys: list[str], features: list[str], value_col: str = "value") -> DataFrame:
    """Unpivot features to one row per (key, feature)."""
    if not features:
        raise ValueError("no features to unpivot")
    return df.unpivot(keys, features, "feature", value_col)


def balanced_weights(df: DataFrame, label: str = "home_win", out: str = "weight") -> DataFrame:
    """Weight each row n / (k * c): n labelled rows, k labels, c rows with this row's label.

    The per-label counts are a tiny table, joined back by broadcast.
    """
    lab = df.filter(F.col(label).isNotNull())
    counts = lab.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    everything = Window.partitionBy()
    counts = counts.withColumn(
        out, F.sum("__c").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("__c"))
    )
    return lab.join(F.broadcast(counts.select(label, out)), label, "inner")
