"""Format chosen and rejected conversations for preference training using only SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening + role + after_role + text + closing + separator``; ChatML by default."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            opening = F.lit(self.opening)
            after_role = F.lit(self.after_role)
            suffix = F.lit(self.closing + self.separator)
            return F.concat(opening, turn.role, after_role, turn.text, suffix)

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Build a run-length encoded loss mask of (``chars``, ``train``) over the rendered turns.

        Loss applies only to the trained role's text and its closing token, so the model learns to stop.
        """

        def mask_turn(turn: Column) -> Column:
            runs = [
                (
                    F.length(turn.role) + len(self.opening + self.after_role),
                    F.lit(False),
                ),
                (
                    F.length(turn.text) + len(self.closing),
                    turn.role == self.trained_role,
                ),
                (F.lit(len(self.separator)), F.lit(False)),
            ]
            return F.array(
                *(F.struct(n.alias("chars"), train.alias("train")) for n, train in runs)
            )

        return F.filter(
            F.flatten(F.transform(turns, mask_turn)), lambda run: run.chars > 0
        )


CHATML = ChatTemplate()


def gather_turns(turns: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ordered ``turns`` array per ``conv_id``.

    Rows are deduplicated and sorted by turn number, nulls last, with ties broken by role and text.
    Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    sorted_turns = F.transform(
        F.sort_array(F.collect_set(turn_struct)),
        lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text")),
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull())
    return valid_turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Split each row's ``chosen`` and ``rejected`` turn arrays into a prompt and completions.

    ``prompt`` is the rendered common prefix, which is ``shared_turns`` turns long. The remaining
    turns become ``chosen_completion`` and ``rejected_completion``, with loss masks ``chosen_mask``
    and ``rejected_mask``. A pair is ``usable`` if both completions start with a turn from the
    trained role. No rows are shuffled, truncated or dropped.

    Null arrays and texts are treated as empty, and null roles become the template's ``unknown_role``.
    Identical conversations have empty completions and are not usable. Rows are not deduplicated.
    Other columns are preserved unless their names collide with an output column.
    """

    def normalise_turns(side: str) -> Column:
        def fill_nulls(turn: Column) -> Column:
            role = F.coalesce(turn.role, F.lit(template.unknown_role))
            return F.struct(
                role.alias("role"), F.coalesce(turn.text, F.lit("")).alias("text")
            )

        return F.coalesce(F.transform(side, fill_nulls), F.array().cast(TURNS_SCHEMA))

    def get_completion_turns(side: str) -> Column:
        return F.slice(side, prefix_length + 1, F.size(side) - prefix_length)

    def continues_with_trained_role(side: str) -> Column:
        return F.get(side, prefix_length).role.eqNullSafe(template.trained_role)

    sides = ("chosen", "rejected")
    prefix_length = F.col("shared_turns")
    turn_matches = F.array_append(
        F.zip_with(*sides, lambda a, b: a.eqNullSafe(b)), False
    )
    output_columns = {"prompt": template.render(F.slice("chosen", 1, prefix_length))}
    for side in sides:
        output_columns[f"{side}_completion"] = template.render(
            get_completion_turns(side)
        )
        output_columns[f"{side}_mask"] = template.mask(get_completion_turns(side))
    return (
        pairs.withColumns({side: normalise_turns(side) for side in sides})
        .withColumn(
            "shared_turns", (F.array_position(turn_matches, False) - 1).cast("int")
        )
        .withColumns(
            output_columns
            | {
                "usable": continues_with_trained_role("chosen")
                & continues_with_trained_role("rejected")
            }
        )
        .drop(*sides)
    )
