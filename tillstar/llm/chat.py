"""Render conversations as training text that can be parsed back into the original turns without loss.

The grammar, with the default markers:

    conversation = turn*
    turn         = "### " role ": " body "</turn>" line-feed

Roles are percent-encoded, and a body never contains either marker. When parsing a body, a backslash is dropped if it
precedes another backslash or the second character of a marker; any other backslash is literal.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import columns
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

# Escape levels, from least to most aggressive.
VERBATIM, MARKERS, MARKERS_AND_BACKSLASHES = range(3)

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the role whose text the model is trained to produce."""

    opening: str = "###"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[^\s\\]{2,}", marker) for marker in self.markers):
            raise InvalidRequestError(
                "a marker needs two characters or more, and no white space or backslash"
            )

    @property
    def markers(self) -> tuple[str, str]:
        return self.opening, self.closing

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(f"{self.opening} "), F.url_encode(role), F.lit(": "))

    def render(self, role: Column, body: Column) -> Column:
        return F.concat(self.header(role), body, F.lit(f"{self.closing}\n"))

    def escape(self, text: Column, level: int) -> Column:
        """Escape `text` at the given `level`.

        The backslash goes after a marker's first character, so tokenizers cannot match the marker either.
        """
        if level == VERBATIM:
            return text
        if level == MARKERS_AND_BACKSLASHES:
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        marker_start = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, marker_start, r"$0\\")

    def unescape(self, body: Column) -> Column:
        escaped_chars = "|".join(re.escape(marker[1]) for marker in self.markers)
        return F.regexp_replace(body, rf"\\(\\|{escaped_chars})", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse `formatted` left to right into (`role`, `text`) structs, stopping at the first malformed turn."""
        opening, closing = map(re.escape, self.markers)
        turn_pattern = F.lit(
            rf"(?s)\G{opening} ([^\s:]*+): ((?:(?!{opening}|{closing}).)*+){closing}\n"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, body: _turn_struct(
                F.try_url_decode(role), self.unescape(body)
            ),
        )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part).alias("part")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text for each conversation.

    Each turn uses the lowest escape level that survives a render/parse round trip, so text that needs no escaping is
    left unchanged. The assembled text is then validated with another round trip.

    Returns `conv_id`, `part`, `formatted`, `loss_spans` (the zero-based `start` and `length`, in code points, of each
    body of the trained role), `n_escaped` (the number of escaped turns) and `round_trip_ok`. A new part starts every
    `turns_per_part` turn numbers, which distributes very long conversations across rows and tasks.

    A null role or text is treated as an empty string. Turns with duplicate numbers are all kept, ordered by role and
    text. Turns with a null number form a final part whose `part` is null. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")

    def try_escape(level: int) -> Column:
        body = template.escape(text, level)
        return F.when(
            template.parse(template.render(role, body))
            == F.array(_turn_struct(role, text)),
            body,
        )

    body = F.coalesce(
        *map(try_escape, (VERBATIM, MARKERS)),
        template.escape(text, MARKERS_AND_BACKSLASHES),
    )
    source_columns = [
        columns.null_to_empty(name).alias(name) for name in ("role", "text")
    ]
    parts = (
        turns.select("conv_id", _part_index(turns_per_part), "turn", *source_columns)
        # To keep the shuffle small, only include the escaped text for the few turns where it differs from the source.
        .withColumn(
            "escaped",
            columns.bind_once(body, lambda escaped: F.when(escaped != text, escaped)),
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn", "role", "text", "escaped"))
            ).alias("turns")
        )
    )
    formatted = F.concat_ws(
        "",
        F.transform("turns", lambda turn: template.render(turn.role, _turn_body(turn))),
    )
    expected = F.transform("turns", lambda turn: _turn_struct(turn.role, turn.text))
    return parts.withColumn("formatted", formatted).select(
        "conv_id",
        "part",
        "formatted",
        _loss_spans(F.col("turns"), template).alias("loss_spans"),
        F.size(F.array_compact("turns.escaped")).cast("long").alias("n_escaped"),
        (template.parse(F.col("formatted")) == expected).alias("round_trip_ok"),
    )


def _turn_body(turn: Column) -> Column:
    return F.coalesce(turn.escaped, turn.text)


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(template.header(turn.role))
        span = F.struct(
            start.alias("start"), F.length(_turn_body(turn)).alias("length")
        )
        spans = F.when(
            turn.role == template.trained_role, F.array_append(acc.spans, span)
        ).otherwise(acc.spans)
        offset = acc.offset + F.length(template.render(turn.role, _turn_body(turn)))
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def audit_round_trip(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns`, parse the output, and return counts and digests of the result for each conversation.

    `turns_sha256` covers each parsed turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. Partial digests cannot be merged, so multi-part conversations are
    concatenated into one row before hashing. Single-part conversations skip that aggregation.
    """
    keyed_turns = turns.withColumn("conv_key", columns.null_safe_key("conv_id"))
    overflow_turns = keyed_turns.filter(~_part_index(turns_per_part).eqNullSafe(0))
    multipart_keys = materialize(
        overflow_turns.select("conv_key").distinct(), "divided_conversations"
    )

    def build_parts(how: str) -> DataFrame:
        selected_turns = lookup_join(
            keyed_turns, multipart_keys, ["conv_key"], how, unique_column="turn"
        )
        return _parse_formatted_parts(
            format_conversations(selected_turns, template, turns_per_part), template
        )

    return (
        build_parts("left_anti")
        .drop("part")
        .unionByName(_concat_parts(build_parts("left_semi")))
        .select(
            "conv_id",
            "n_turns",
            F.sha2("turns_text", 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_escaped",
            "round_trip_ok",
        )
    )


def _parse_formatted_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = F.col("formatted")
    bodies = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            formatted.substr(span.start + 1, span["length"])
        ),
    )
    lines = F.transform(
        "parsed", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parts.withColumn("parsed", template.parse(formatted)).select(
        "conv_id",
        "part",
        F.size("parsed").cast("long").alias("n_turns"),
        F.concat_ws("", lines).alias("turns_text"),
        F.concat_ws("", bodies).alias("loss_text"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
        "round_trip_ok",
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    def concat_in_order(name: str) -> Column:
        return F.concat_ws(
            "",
            F.sort_array(F.collect_list(F.struct(F.isnull("part"), "part", name)))[
                name
            ],
        )

    return parts.groupBy("conv_id").agg(
        *(concat_in_order(name).alias(name) for name in ("turns_text", "loss_text")),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_escaped")
        ),
        F.every("round_trip_ok").alias("round_trip_ok"),
    )
