"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

from cardiolake.llm.texts import Texts
from cardiolake.operators.reshape import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "label",
    "counts",
    "score",
    "found",
    "cuts",
    "rank",
    "kept",
    "root",
    "findings",
    "seat",
)


def generate_text(
    seed, num_sentences=8, syllables="ba do fi gu ke la mo ni pe ra so tu ve wi".split()
):
    """Generate sentences of 9 to 14 words. Texts from different seeds share no long word n-grams."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))

    return " ".join(
        " ".join(generate_word() for _ in range(rng.randint(9, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


LONG_TEXT = generate_text("long", 6_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?! …"),
    (5, LONG_TEXT),
    (6, generate_text("repeated row")),
    (6, generate_text("repeated row")),
    (7, generate_text("one id")),
    (7, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
    (-8, "Ünï cödé 漢字 \U0001f642 \x00 İ"),
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, with extra columns whose names conflict with internal ones."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_local_dataframe(
        spark, schema, ((*row, *CONFLICTING_COLUMN_NAMES[:-1], None) for row in rows)
    ).coalesce(3)


def labels(spark, rows, label_type="int"):
    return create_local_dataframe(
        spark, f"doc_id long, label {label_type}", rows
    ).coalesce(2)


def batch(texts):
    return Texts.of(pa.array(texts, pa.string()))


def sorted_tuples(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def sorted_ids(rows):
    return sorted((row[0] for row in rows), key=repr)
