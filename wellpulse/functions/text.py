"""Strict parsers for dates, URLs and JSON received from clients and tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's date cast also accepts surrounding whitespace, short fields, a time component and year 0.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for any other input."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def extract_url_path(url: Column | str) -> Column:
    """Return the part of ``url`` before the query string."""
    return F.substring_index(url, "?", 1)


def extract_query_parameter(url: Column | str, name: str) -> Column:
    """Return the last value of query parameter ``name`` without URL decoding; null if absent."""
    query_string = F.concat(
        F.lit("&"), F.substr(url, F.length(extract_url_path(url)) + 2)
    )
    value = F.substring_index(F.substring_index(query_string, f"&{name}=", -1), "&", 1)
    return F.when(query_string.contains(f"&{name}="), value)


def from_strict_json(text: Column, schema: str) -> Column:
    """Parse JSON like ``from_json``, without Spark's non-standard extensions or size limits."""
    return F.from_json(text, schema, STRICT_JSON)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    an array with its own digest as a sentinel, and check that the digest is the second element.
    """
    digest = F.md5(text)
    json_array = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    is_single_value = F.get(from_strict_json(json_array, "array<string>"), 1) == digest
    return (text.rlike(r"\A[ \t\r\n]*+\{") & is_single_value).eqNullSafe(True)
