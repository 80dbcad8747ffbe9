"""Helpers for building small synthetic corpora with realistic edge cases."""

import random
import re

from pyspark.sql import functions as F

from tillworks.sources.local import create_local_dataframe

SYLLABLES = "ka lo mi ren tu sha ve dor in el ñu ö".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (
        None,
        "a row that has no id at all but still holds more than thirteen words of plain text",
    ),
    (None, None),
    (
        9004,
        "a row that has no id at all but still holds more than thirteen words of plain text",
    ),
    (
        9005,
        "this row was delivered twice over and so it stands two times in the table word for word",
    ),
    (
        9005,
        "this row was delivered twice over and so it stands two times in the table word for word",
    ),
    (9006, "one id"),
    (9006, "with two texts"),
    (9007, "Größe ÉTÉ 日本語 🙂 no break nul\x00byte"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "THE  smallest\nid"),
]

# Base secret detection rules: (kind, pattern, capture group, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random synthetic words."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(docs):
    """Add columns to ``docs`` whose names collide with the operators' output and intermediate columns."""
    names = "block row_key note node label score n_words spans items licenses secrets key epoch count gram a.b".split()
    return docs.withColumns(
        dict.fromkeys(names, F.lit("mine"))
        | {"map": F.create_map(F.lit("text"), "text")}
    )


def find_reference_rule_matches(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each ``REFERENCE_RULES`` match that meets the rule's minimum length."""
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def covered_positions(spans) -> list[int]:
    """Return every position covered by the half-open ``spans``."""
    return [pos for span in spans for pos in range(*span)]


def assert_equal_unordered(actual, expected) -> None:
    """Assert that two collections of rows are equal, ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
