"""The time series data model and label matchers.

A sample is a row with a metric name, labels, ``ts`` and ``value``. A series is the set of samples
with the same name and labels (null-safe). Samples that also share a ``ts`` are duplicates.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.numbers import is_finite

TARGET_LABELS = ("job", "instance")
OPTIONAL_LABELS = ("method", "endpoint", "status_code", "le", "mode", "cpu", "device")
LABELS = (*TARGET_LABELS, *OPTIONAL_LABELS)
SERIES = ("metric", *LABELS)
SERIES_ID = ("series_high", "series_low")
# Labels without a dedicated column, stored as sorted ``key=value`` strings.
EXTRA_LABELS = "extra_labels"


def with_extra_labels(samples: DataFrame) -> DataFrame:
    """Add ``EXTRA_LABELS`` as an empty array if the column is missing."""
    if EXTRA_LABELS in samples.columns:
        return samples
    return samples.withColumn(EXTRA_LABELS, F.array().cast("array<string>"))


def apply_aliases(samples: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Replace metric and job name aliases with their canonical names."""
    return (
        samples.replace(dict(aliases), subset=["metric", "job"]) if aliases else samples
    )


def get_label_value(pairs: Column | str, name: Column | str) -> Column:
    """Return the value of label ``name`` from an array of ``key=value`` strings, or null if absent."""
    prefix = F.concat(F.lit(name), F.lit("="))
    return F.substr(
        F.get(F.filter(pairs, lambda pair: pair.startswith(prefix)), 0),
        F.length(prefix) + 1,
    )


def label_equals(label: Column | str, value: str) -> Column:
    """Build the matcher ``label="value"``. All matchers treat a null label as an empty string."""
    label = F.col(label) if isinstance(label, str) else label
    return label.eqNullSafe(value) if value else label.isNull() | (label == "")


def label_not_equals(label: Column | str, value: str) -> Column:
    """Build the matcher ``label!="value"``."""
    return ~label_equals(label, value)


def label_matches(label: Column | str, pattern: str) -> Column:
    """Build the matcher ``label=~"pattern"``. The regex is fully anchored, so ``5..`` rejects 1503."""
    return F.coalesce(label, F.lit("")).rlike(rf"(?s)\A(?:{pattern})\z")


def selector(metric: str, **labels: str) -> Column:
    """Build a predicate for samples of ``metric`` with the given label values."""
    return reduce(
        and_,
        (label_equals(*pair) for pair in labels.items()),
        F.col("metric") == metric,
    )


def has_no_optional_labels() -> Column:
    """Build a predicate for target-level samples, whose optional labels are all null."""
    return F.expr(" AND ".join(f"{label} IS NULL" for label in OPTIONAL_LABELS))


def with_series_id(samples: DataFrame, *keep: str) -> DataFrame:
    """Return the finite samples with ``SERIES_ID``, the labels in ``keep``, ``ts`` and ``value``.

    The id is a 128-bit fingerprint of all columns except ``ts`` and ``value``. It replaces the
    labels in sorts and shuffles, at a tenth of their size.
    """
    labels = [f"`{name}`" for name in samples.columns if name not in ("ts", "value")]
    # xxhash64 skips nulls, so also hash a bitmask of which labels are null.
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(labels)
    )
    hash_exprs = [
        f"xxhash64({seed}, {null_mask}, {', '.join(labels)}) AS {id_column}"
        for seed, id_column in enumerate(SERIES_ID)
    ]
    return samples.filter(is_finite(F.col("value"))).selectExpr(
        *hash_exprs, *keep, "ts", "value"
    )
