r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is delimited by opening and closing markers. A marker inside the text is escaped by inserting a backslash
after its first character, so ``</s>`` becomes ``<\/s>``; a marker that already has backslashes there gets one more.
This prevents text from injecting a turn, is exactly reversible, and leaves all other text unchanged.
"""

import re
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn markers, three fallback markers around any other role's name and text, and the role to train on."""

    markers: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self.controls()
        first_chars = {token[:1] for token in tokens}
        if any(
            len(token) < 2 or "\\" in token or first_chars.intersection(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "a marker needs two characters, no backslash, and no marker's first character inside it"
            )
        if any(token.startswith(prefix) for token, prefix in permutations(tokens, 2)):
            raise ValueError("no marker may begin with another")
        if len(
            {self.other_role[0], *(opening for _, opening, _ in self.markers)}
        ) <= len(self.markers):
            raise ValueError("each role needs its own opening marker")

    def controls(self) -> list[str]:
        """Return all distinct markers (control tokens), sorted."""
        return sorted(
            {
                *self.other_role,
                *chain.from_iterable(markers for _, *markers in self.markers),
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape every marker in the text."""
        return F.regexp_replace(
            text, f"[{self._first_characters()}]{self._inside_marker()}", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(
            text, rf"([{self._first_characters()}]){self._inside_marker()}\\", "$1"
        )

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that wrap a turn's text for the given role."""
        opening = _map_literal({name: marker for name, marker, _ in self.markers})[role]
        closing = _map_literal({name: marker for name, _, marker in self.markers})[role]
        prefix, separator, suffix = map(F.lit, self.other_role)
        return F.coalesce(
            opening, F.concat(prefix, self.escape(role), separator)
        ), F.coalesce(closing, suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""
        prefix, separator, suffix = map(re.escape, self.other_role)
        openings = "|".join(re.escape(opening) for _, opening, _ in self.markers)
        closings = "|".join(
            [suffix, *(re.escape(closing) for _, _, closing in self.markers)]
        )
        text_pattern = f"(?:[^{self._first_characters()}]++|(?!{closings}).)*+"
        pattern = F.lit(
            f"(?s)(?:({openings})|{prefix}(.*?){separator})({text_pattern})(?:{closings})"
        )
        group_names = enumerate(("opening", "role", "text"), 1)
        groups = (
            F.regexp_extract_all(formatted, pattern, group).alias(name)
            for group, name in group_names
        )
        role_by_marker = _map_literal(
            {opening: name for name, opening, _ in self.markers}
        )

        def build_turn(match: Column) -> Column:
            role = F.coalesce(
                role_by_marker[match["opening"]], self.unescape(match["role"])
            )
            return F.struct(
                role.alias("role"), self.unescape(match["text"]).alias("text")
            )

        return F.transform(F.arrays_zip(*groups), build_turn)

    def _first_characters(self) -> str:
        """Return the markers' first characters, escaped for use in a regex character class.

        Starting a pattern with this class lets it skip ordinary text quickly.
        """
        return "".join(sorted({re.escape(token[0]) for token in self.controls()}))

    def _inside_marker(self) -> str:
        """Build a regex for the position after a marker's first character, allowing backslashes before the rest."""
        lookarounds = (
            rf"(?<={re.escape(token[0])})(?=\\*+{re.escape(token[1:])})"
            for token in self.controls()
        )
        return f"(?:{'|'.join(lookarounds)})"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 500
) -> DataFrame:
    """Render the output of ``extract_canonical_turns`` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A loss span is the code point range of one turn's text for the trained role, excluding markers. Each conversation
    produces one row unless it exceeds ``part_turns``, in which case it is split across tasks and concatenating its
    rows in ``part`` order gives the full text. Turns are ordered by ``turn``, nulls last, with ties broken by role
    and text. Duplicate rows produce duplicate turns, a null role or text is treated as empty, and rows with a null id
    form one conversation. Other columns are ignored, long texts are not truncated, and empty input returns no rows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_bucket = F.coalesce(
        F.expr(f"turn div {part_turns}"), F.lit(2**63 - 1)
    ).alias("stretch")
    row_num = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    )
    numbered = turns.select("conv_id", turn_bucket, "turn", role, text).withColumn(
        "place", row_num - 1
    )

    opening, closing = template.frame(F.col("role"))
    turn_struct = F.struct(
        "place",
        opening.alias("opening"),
        template.escape(F.col("text")).alias("text"),
        closing.alias("closing"),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    grouped = numbered.groupBy(
        "conv_id", "stretch", F.expr(f"place div {part_turns}").alias("run")
    )
    parts = grouped.agg(F.sort_array(F.collect_list(turn_struct)).alias("pieces"))
    rendered = F.transform(
        "pieces", lambda turn: F.concat(turn["opening"], turn["text"], turn["closing"])
    )
    return parts.select(
        "conv_id",
        F.struct("stretch", "run").alias("part"),
        F.array_join(rendered, "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Concatenate the unescaped text of all loss spans in a ``format_conversations`` row, without a separator."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform("loss_spans", extract_span_text), "")


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["opening"])
        end = start + F.length(turn["text"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (end + F.length(turn["closing"])).alias("length"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(turns, initial, accumulate_spans)["spans"]


def _map_literal(entries: dict[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
