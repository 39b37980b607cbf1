"""Normalize chat records from different JSON layouts into canonical turns.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It ignores values and
key order, so records with the same structure share a fingerprint. The layout is resolved for the first such record and
then cached by fingerprint. Layouts are declarative: supporting another dataset only requires a new ``Layout``.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts

# Aliases that other datasets use for the user and assistant roles.
ROLE_ALIASES = (
    ("human", "user"),
    ("prompter", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
)

_CONVERTED_SCHEMA = "fingerprint string, layout string, turns array<struct<turn: long, role: string, text: string>>"
_SCHEMA_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class TurnMapping:
    """Field paths for extracting turns from a record. Paths use dot notation, and ``[]`` after a key expands a list.

    Each value at ``each`` (by default the record itself) produces one turn, and the other paths are relative to it.
    The values at ``text`` are joined with blank lines. If ``role`` is set, it is used as the role and turns without
    text are skipped; otherwise the role is read from ``role_at``. Turn numbers are read from ``number_at`` if it is
    set, and assigned sequentially otherwise.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str = "role"
    each: str = ""
    number_at: str | None = None


@dataclass(frozen=True)
class Layout:
    """Turn mappings and role aliases for records that contain all the ``required`` paths."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    role_aliases: tuple[tuple[str, str], ...] = ROLE_ALIASES


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(prompt_paths, "user"),
            TurnMapping((response_path,), "assistant"),
        ),
    )


_SYSTEM_TURN_MAPPING = TurnMapping(("system", "system_prompt"), "system")

COMMON_LAYOUTS = (
    Layout(
        "numbered_turn",
        ("turn", "role", "text"),
        (TurnMapping(("text",), number_at="turn"),),
        role_aliases=(),
    ),
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(("content", "content[].text"), each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(("value",), role_at="from", each="conversations[]"),
        ),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def table_as_records(df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and each row serialized as a JSON ``record``, so the table's schema determines the layout."""
    return df.select(
        "conv_id",
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def convert_records(
    records: DataFrame, layouts: Sequence[Layout] = COMMON_LAYOUTS
) -> DataFrame:
    """Convert rows of ``conv_id`` and JSON ``record`` to ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    The first matching layout is used, and extra fields or columns are ignored. Unmatched records have a null layout
    and no turns; group them by fingerprint to find which layouts are missing. Null or malformed records also have a
    null fingerprint. A null role or text becomes an empty string, text is never truncated, and a turn number that is
    not a 64-bit integer becomes null. Null and duplicate ids are passed through.
    """
    layout_cache: dict[str, Layout | None] = {}

    def convert_record(line: str) -> tuple:
        try:
            record = json.loads(line)
            paths = set(_iter_paths(record))
        except (ValueError, RecursionError):
            return None, None, []
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == _SCHEMA_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if paths.issuperset(layout.required)),
                None,
            )
        layout = layout_cache[fingerprint]
        return (
            (fingerprint, layout.name, _extract_turns(record, layout))
            if layout
            else (fingerprint, None, [])
        )

    def convert_batch(lines: Texts) -> list[tuple]:
        return [convert_record(line) for line in lines.column().to_pylist()]

    converted = map_text_batches(
        convert_batch,
        F.coalesce(F.make_valid_utf8("record"), F.lit("")),
        _CONVERTED_SCHEMA,
    )
    return records.select("conv_id", converted.alias("converted")).select(
        "conv_id", "converted.*"
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = COMMON_LAYOUTS
) -> DataFrame:
    """Explode ``convert_records`` output into one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``."""
    # With plain inline, Spark would add a filter for empty arrays that converts every record a second time.
    return (
        convert_records(records, layouts)
        .select("conv_id", F.inline_outer("turns"))
        .dropna(subset=["role"])
    )


def _iter_paths(value: Any, path: str = "") -> Iterator[str]:
    yield path
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_paths(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_paths(child, f"{path}[]")


def _get_path_values(root: Any, path: str) -> list:
    values = [root]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
    return values


def _extract_text(root: Any, paths: Sequence[str]) -> str:
    """Join the scalar values at ``paths`` into one string. Lone surrogates, valid in JSON but not UTF-8, become ``?``."""
    scalars = (
        value
        for path in paths
        for value in _get_path_values(root, path)
        if isinstance(value, (str, int, float))
    )
    parts = (
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()


def _extract_turns(record: Any, layout: Layout) -> list[tuple[int | None, str, str]]:
    turns, aliases = [], dict(layout.role_aliases)
    for mapping in layout.turns:
        for item in _get_path_values(record, mapping.each):
            text = _extract_text(item, mapping.text)
            role = mapping.role or _extract_text(item, [mapping.role_at])
            candidates = (
                _get_path_values(item, mapping.number_at)
                if mapping.number_at
                else [len(turns)]
            )
            turn_number = next(
                (
                    value
                    for value in candidates
                    if type(value) is int and -(2**63) <= value < 2**63
                ),
                None,
            )
            if text or not mapping.role:
                turns.append((turn_number, aliases.get(role, role), text))
    return turns
