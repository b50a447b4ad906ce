"""Evaluate time series at regular steps over lookback windows.

Every operator takes samples or chunks and returns a *vector*: the labels in ``keep``, ``eval_ts``
and ``value``, with one row per series and step that has a value. The window for step ``t`` is
``[t - window_s, t]``, inclusive at both ends. Samples are deduplicated and non-finite values are
ignored.

A chunk contains every sample needed to evaluate the steps in its block, so no operator shuffles a
sample once per window or uses a range join. Steps are indexed from the epoch and only converted
to timestamps in the final projection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import MICROS_PER_SECOND, floor_period_index_sql
from wellpulse.operators.chunks import BLOCK_S, pack_chunks, unpack_chunks
from wellpulse.operators.series import SERIES_ID
from wellpulse.operators.spans import UNBOUNDED_SPAN, Span

STEP_S = 30
WINDOW_S = 300


def latest_value(
    samples: DataFrame,
    keep: Sequence[str],
    window_s: int = WINDOW_S,
    step_s: int = STEP_S,
) -> DataFrame:
    """Return each series' latest sample in the window, with its timestamp as ``sample_ts``."""
    return _latest_per_step(samples, keep, window_s, step_s).selectExpr(
        *keep, _eval_ts(step_s), "timestamp_micros(t) AS sample_ts", "value"
    )


def rate(
    samples: DataFrame,
    keep: Sequence[str],
    window_s: int = WINDOW_S,
    step_s: int = STEP_S,
) -> DataFrame:
    """Compute each counter's per-second rate of increase in windows with at least two ``samples``.

    A decrease is a counter reset, so the value before it is added back. The increase between the
    first and last sample is extrapolated to the window boundaries. A gap to a boundary of at least
    1.1 average sample intervals counts as half an interval, since the series probably started or
    ended there. The start is never extrapolated beyond the point where the counter was 0.
    """

    def extrapolation_sql(gap: str) -> str:
        return f"if(10 * ({gap}) * (samples - 1) >= 11 * span, span / (samples - 1) / 2, {gap})"

    window_end = f"step * {step_s * MICROS_PER_SECOND}L"
    duration_to_start = extrapolation_sql(
        f"opened - ({window_end} - {window_s * MICROS_PER_SECOND}L)"
    )
    duration_to_end = extrapolation_sql(f"{window_end} - opened - span")
    duration_to_zero = (
        "if(increase > 0 AND opening >= 0, span * try_divide(opening, increase), NULL)"
    )
    return _window_boundary_samples(samples, keep, window_s, step_s).selectExpr(
        *keep,
        _eval_ts(step_s),
        "samples",
        f"increase * (span + least({duration_to_start}, {duration_to_zero}) + {duration_to_end}) / span / {window_s} AS value",
    )


def mean_over_time(
    samples: DataFrame,
    keep: Sequence[str],
    window_s: int,
    span: Span = UNBOUNDED_SPAN,
    step_s: int = STEP_S,
) -> DataFrame:
    """Compute the unweighted mean of each series' samples in the window, at each step in ``span``.

    Steps are split into segments no longer than the window, so a sample contributes to either a
    prefix or a suffix of a segment. Each mean then combines a forward and a backward running sum,
    so a one-day window costs no more than a one-minute window, and there is no subtraction to
    introduce floating-point error.
    """
    segment_size = max(window_s // step_s, 1)
    first_step, last_step = span.steps(step_s)
    entry_step = f"greatest(first_step, stretch * {segment_size})"
    exit_step = f"least(last_step + 1, (stretch + 1) * {segment_size})"
    reaches_segment_end = (
        f"last_step >= least((stretch + 1) * {segment_size} - 1, {last_step}L)"
    )
    changes = (
        unpack_chunks(pack_chunks(samples), keep)
        .selectExpr(
            "*",
            f"greatest({_first_step('t', step_s)}, {first_step}L) AS first_step",
            f"least({_last_step('t', window_s, step_s)}, {last_step}L) AS last_step",
        )
        .filter(
            f"first_step <= last_step AND {floor_period_index_sql('t', BLOCK_S)} = block"
        )
        .groupBy(*SERIES_ID, "block", *keep, "first_step", "last_step")
        .agg(F.expr("struct(sum(value) AS total, count(*) AS n) AS seen"))
        .selectExpr(
            "*",
            f"explode(sequence(floor(first_step / {segment_size}), floor(last_step / {segment_size}))) stretch",
        )
        .selectExpr(
            *SERIES_ID,
            "stretch",
            *keep,
            f"""stack(2, {entry_step}, if({reaches_segment_end}, seen, NULL), NULL,
                         {exit_step}, NULL, if({reaches_segment_end}, NULL, seen)) AS (since, entering, leaving)""",
        )
    )
    segment_window = Window.partitionBy(*SERIES_ID, "stretch")
    forward_window = segment_window.orderBy("since")
    backward_window = segment_window.orderBy(F.desc("since")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_in_window(field: str) -> Column:
        forward_sum = F.sum(f"entering.{field}").over(forward_window)
        return F.zeroifnull(forward_sum) + F.zeroifnull(
            F.sum(f"leaving.{field}").over(backward_window)
        )

    return (
        changes.select(
            *keep,
            "since",
            F.lead("since").over(forward_window).alias("until"),
            F.try_divide(sum_in_window("total"), sum_in_window("n")).alias("value"),
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", _explode_steps("since", "until - 1"))
        .selectExpr(*keep, _eval_ts(step_s), "value")
    )


def _window_boundary_samples(
    samples: DataFrame, keep: Sequence[str], window_s: int, step_s: int
) -> DataFrame:
    """Summarize each window from its first sample, last sample and counter resets.

    For every step in its block, a chunk precomputes the position of the window's first sample and
    the counter reset correction. The last sample looks these up, which avoids a further
    aggregation or shuffle.
    """
    first_step, last_step = _block_step_range(step_s)
    last_visible_step = f"least(greatest({_last_step('t', window_s, step_s)}, opening_step - 1), closing_step)"
    is_reset_in_window = f"""times[fall] <= step * {step_s * MICROS_PER_SECOND}L
        AND step * {step_s * MICROS_PER_SECOND}L <= times[fall - 1] + {window_s * MICROS_PER_SECOND}L"""
    chunks = (
        pack_chunks(samples, window_s)
        .selectExpr(
            "*",
            f"{first_step} AS opening_step",
            f"{last_step} AS closing_step",
            """if(values = sort_array(values), NULL, array_compact(transform(
                zip_with(values, slice(values, 2, size(values)), (value, next) -> next < value),
                (is_fall, i) -> if(is_fall, i + 1, NULL)
            ))) AS falls""",
        )
        .selectExpr("*", f"transform(times, t -> {last_visible_step}) AS until")
        .selectExpr(
            "*",
            """flatten(transform(until, (step, i) ->
                array_repeat(i, int(step - coalesce(get(until, i - 1), opening_step - 1)))
            )) AS openers""",
            f"""if(falls IS NULL, NULL, transform(sequence(opening_step, closing_step), step ->
                aggregate(falls, 0D, (sum, fall) -> if({is_reset_in_window}, sum + values[fall - 1], sum))
            )) AS taken""",
        )
    )
    # Keep ``opener`` non-nullable, or Spark would compute ``openers`` again to filter out nulls.
    lookup_columns = ["times", "values", "opening_step", "openers", "taken"]
    return (
        _latest_per_step(chunks, [*keep, *lookup_columns], window_s, step_s)
        .selectExpr(
            "*", "coalesce(get(openers, int(step - opening_step)), position) AS opener"
        )
        .filter("opener < position")
        .selectExpr(
            *keep,
            "step",
            "position - opener + 1 AS samples",
            "get(times, opener) AS opened",
            "t - get(times, opener) AS span",
            "get(values, opener) AS opening",
            """value - get(values, opener)
                + coalesce(get(taken, int(step - opening_step)), 0) AS increase""",
        )
    )


def _latest_per_step(
    samples: DataFrame, keep: Sequence[str], window_s: int, step_s: int
) -> DataFrame:
    """Return the latest sample in the window for every ``step`` in each chunk's block."""
    first_step, last_step = _block_step_range(step_s)
    last_visible_step = _last_step("t", window_s, step_s)
    next_sample_step = _first_step("next_t", step_s)
    return (
        unpack_chunks(pack_chunks(samples, window_s), keep)
        .selectExpr(
            "*",
            f"greatest({_first_step('t', step_s)}, {first_step}) AS first_step",
            f"least({last_visible_step}, {next_sample_step} - 1, {last_step}) AS last_step",
        )
        .selectExpr("*", _explode_steps("first_step", "last_step"))
    )


def _block_step_range(step_s: int) -> tuple[str, str]:
    start = f"block * {BLOCK_S * MICROS_PER_SECOND}L"
    end = f"(block + 1) * {BLOCK_S * MICROS_PER_SECOND}L - 1"
    return _first_step(start, step_s), floor_period_index_sql(end, step_s)


def _first_step(micros_sql: str, step_s: int) -> str:
    return floor_period_index_sql(
        f"{micros_sql} + {step_s * MICROS_PER_SECOND - 1}L", step_s
    )


def _last_step(micros_sql: str, window_s: int, step_s: int) -> str:
    return floor_period_index_sql(
        f"{micros_sql} + {window_s * MICROS_PER_SECOND}L", step_s
    )


def _explode_steps(first: str, last: str) -> str:
    return (
        f"explode(if({first} <= {last}, sequence({first}, {last}, 1L), NULL)) AS step"
    )


def _eval_ts(step_s: int) -> str:
    return f"timestamp_seconds(step * {step_s}) AS eval_ts"
