"""Small synthetic test corpora, including edge cases that operators must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "né", "ru", "ß", "ta", "vo", "ze", "山", "Ab", "pi"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x00b c\x00",
    "😀 " * 60,
    "x" * 5_000,
    "ab " * 3_000,
]
# Column names that operators also use internally.
CONFLICTING_COLUMNS = [
    "start",
    "bucket",
    "key",
    "score",
    "size",
    "count",
    "rate",
    "cell",
    "kept",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def generate_overlapping_texts(seed: int, count: int = 60) -> list[str | None]:
    """Generate texts with shared passages, exact duplicates, internal repeats and edge cases."""
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(3, 70)) for _ in range(12)]
    texts = [
        rng.choice([" ", "\n", "  \t"]).join(
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else generate_text(rng, rng.randint(1, 40))
            )
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(count)
    ]
    texts += [*texts[:4], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[-2:]]
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` span of each maximal run of true flags."""
    pairs = enumerate(zip([False, *flags], [*flags, False], strict=True))
    boundaries = [
        position for position, (previous, current) in pairs if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
