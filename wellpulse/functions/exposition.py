"""Parse and format metrics text exposition lines: ``name{key="value",key="value"} 12.0``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exposition format grammar. Quantifiers are possessive because Java's regex engine otherwise
# recurses once per character and overflows the stack on long label values.
METRIC_NAME = r"[A-Za-z_:][A-Za-z0-9_:]*+"
LABEL_VALUE = r'(?:[^"\\]++|\\[\\"n])*+'
LABEL_PAIR = rf'[A-Za-z_][A-Za-z0-9_]*+="{LABEL_VALUE}"'
LABEL_SET = rf"\{{(?:{LABEL_PAIR}(?:,{LABEL_PAIR})*+)?+\}}"
NUMBER = r"[+-]?[0-9]++\.?[0-9]*+(?:[eE][+-]?[0-9]++)?"
SAMPLE_LINE = rf"\A{METRIC_NAME}(?:{LABEL_SET})?+ (?:NaN|[+-]Inf|{NUMBER})\z"


def is_sample_line(line: Column) -> Column:
    """Check whether the entire line is a well-formed sample."""
    return line.rlike(SAMPLE_LINE)


def ends_in_number(line: Column) -> Column:
    """Check whether the text after the last space is a numeric literal, not NaN or infinity."""
    return F.substring_index(line, " ", -1).rlike(rf"\A{NUMBER}\z")


def parse_sample_metric(line: Column) -> Column:
    """Extract the metric name from a sample line."""
    return F.substring_index(F.substring_index(line, " ", 1), "{", 1)


def parse_sample_value(line: Column) -> Column:
    """Extract the value from a sample line as a double."""
    return F.substring_index(line, " ", -1).try_cast("double")


def parse_sample_labels(line: Column) -> Column:
    """Extract a sample line's labels as sorted ``key=value`` strings, unquoted and unescaped."""
    # The format's escape sequences are valid JSON, so moving each opening quote before its key
    # lets the labels be parsed as a JSON array.
    pairs = F.regexp_extract(line, r"(?s)\{(.*)\}", 1)
    quoted = F.regexp_replace(pairs, rf'([^=,]++)="({LABEL_VALUE})"', '"$1=$2"')
    json_array = F.concat(F.lit("["), quoted, F.lit("]"))
    return F.sort_array(
        F.from_json(json_array, "array<string>", {"allowUnquotedControlChars": "true"})
    )


def format_sample_line(
    metric: Column, labels: Mapping[str, Column], value: Column
) -> Column:
    """Format a sample line with its non-null labels in alphabetical order."""
    pairs = [
        F.concat(F.lit(f'{key}="'), _escape_label_value(labels[key]), F.lit('"'))
        for key in sorted(labels)
    ]
    return F.concat(metric, F.lit("{"), F.concat_ws(",", *pairs), F.lit("} "), value)


def _escape_label_value(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(text, r'[\\"]', r"\\$0"), F.lit("\n"), F.lit("\\n")
    )
