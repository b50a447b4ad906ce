"""Mix sources to target weights by upsampling and downsampling their documents.

The mixing plan is a lookup table with one row per source. Documents are joined to it rather than
partitioned by source, so skewed source sizes are not a problem.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.llm.frames import materialize_lookup, materialise, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Build a ``plan_mix`` weight expression that looks up weights by source name."""
    map_args = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    return F.coalesce(
        F.try_element_at(F.create_map(*map_args), "source"), F.lit(default)
    )


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign ``plan_mix`` weights round-robin to sources sorted by code point, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[rank % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` size and sampling ``rate`` per ``source``.

    Allocates ``budget`` times the total corpus size in proportion to ``weight``, an expression over
    the plan's rows. Each target is capped at ``max_repeats`` times its source's size, and the excess
    is iteratively redistributed. ``size`` is a document's token count and defaults to word count.

    A null source forms its own group, and a null size counts as 0. A source with no size or weight
    gets a target and rate of 0. Duplicate rows are all counted. Empty input gives an empty plan.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0))
    sources = materialise(
        documents.groupBy("source")
        .agg(F.sum(size).alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    source_size = F.col("source_size")
    max_size = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(source_size),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = F.least(F.col("weight") * scale, max_size)
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def sample_copy_counts(
    documents: DataFrame, plan: DataFrame, output_col: str, seed: int = 0
) -> DataFrame:
    """Add a struct ``output_col`` with the source's plan row and the document's ``copies`` count.

    The count is the rate rounded down, plus one with probability equal to its fractional part.
    Sampling hashes ``seed`` and ``doc_id``, so it is deterministic across runs and across rows with
    equal or null ids. Documents whose source is missing from the plan get no copies.
    """
    plan_lookup = materialize_lookup(
        plan.select(F.struct(*plan.columns).alias(output_col))
    )
    plan_row = F.col(output_col)
    joined = documents.drop(output_col).join(
        plan_lookup, F.col("source").eqNullSafe(plan_row.source), "left"
    )
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
    )
    copies = F.floor(plan_row.rate) + (uniform_sample < plan_row.rate % 1).cast("long")
    return joined.withColumn(output_col, plan_row.withField("copies", copies))


def mix_sources(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its ``sample_copy_counts`` count, preserving all input columns."""
    mix_col = unique_column_name(documents, "mix")
    repeats = F.array_repeat(F.lit(True), F.col(mix_col).copies.cast("int"))
    return (
        sample_copy_counts(documents, plan, mix_col, seed)
        .withColumn(mix_col, F.explode(repeats))
        .drop(mix_col)
    )
