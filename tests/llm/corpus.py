"""Helpers for building small synthetic test corpora."""

import random
import re

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vá wé xi yo zü".split()

# Null and blank texts, null IDs, a duplicate row and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (None, None),
    (None, "a row without any id"),
    (9004, "the same row twice\nin the table"),
    (9004, "the same row twice\nin the table"),
    (9005, "one id with a first text"),
    (9005, "and quite another second one"),
    (-7, "ÉCOLE école 漢字 🙂\x00nul no-break line"),
]


def words(rng: random.Random, count: int, num_syllables: int = 3) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=num_syllables)) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = words(rng, num_inserted, 4)
    return edited


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' intermediate columns or require quoting."""
    names = [
        "row",
        "doc",
        "variant",
        "place",
        "size",
        "words",
        "lines",
        "label",
        "found",
        "count",
        "a.b",
        "x y",
    ]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names)), {
        name: name for name in names
    }


def passes_columns_through(operator, df, *output_columns: str) -> bool:
    """Return whether the operator overwrites existing output columns and leaves the other columns unchanged."""
    conflicting_df, expected = with_conflicting_columns(df)
    result = operator(
        conflicting_df.selectExpr(
            "*", *(f"'stale' AS {name.upper()}" for name in output_columns)
        )
    )
    actual = [row.asDict() for row in result.collect()]
    assert len(actual) == df.count() and len(
        {name.lower() for name in result.columns}
    ) == len(result.columns)
    return all(
        row[name] == name for row in actual for name in expected
    ) and "stale" not in str(actual)
