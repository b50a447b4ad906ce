"""Render alert templates with label and value placeholders."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellpulse.functions.numbers import humanize, humanize_percentage

PLACEHOLDER = (
    r"\{\{ *(\$labels\.[A-Za-z0-9_]+|\$value *\| *humanize(?:Percentage)?) *\}\}"
)


def render(template: Column, label_cols: Iterable[str], value: Column) -> Column:
    """Substitute ``{{ $labels.NAME }}``, ``{{ $value | humanize }}`` and ``humanizePercentage``.

    ``label_cols`` lists the columns available to the template. Other label names and null labels
    render as empty strings. Substitution is not recursive, and unknown placeholders are unchanged.
    """

    def resolve_placeholder(placeholder: Column) -> Column:
        name = F.translate(placeholder, " ", "")
        text = F.when(name == "$value|humanize", humanize(value))
        text = text.when(
            name == "$value|humanizePercentage", humanize_percentage(value)
        )
        for label in label_cols:
            text = text.when(name == f"$labels.{label}", F.col(label))
        return text

    segments = F.zip_with(
        F.split(template, PLACEHOLDER),
        F.regexp_extract_all(template, F.lit(PLACEHOLDER)),
        lambda text, placeholder: F.concat_ws(
            "", text, resolve_placeholder(placeholder)
        ),
    )
    return F.array_join(segments, "")
