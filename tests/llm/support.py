"""Small test corpora for the text operators. All text in these tests is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "ne", "po", "ru", "vé", "xo", "zü"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "variant",
    "key",
    "row",
    "score",
    "kept",
    "digest",
    "words",
    "rank",
    "label",
    "fact",
    "verdict",
    "copies",
]
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c"),
    (9_004, "one"),
    (9_005, "ÄÖ \U0001f600 wide space \x00"),
    (9_006, "x" * 5_000),
    (9_007, "a row that comes twice"),
    (9_007, "a row that comes twice"),
    (None, "a row without any id"),
]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random synthetic words with few repeats."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(words(rng, n_words))


def replace_random_words(rng: random.Random, tokens: list[str], n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen tokens and return the joined text."""
    edited_tokens = list(tokens)
    for index in rng.sample(range(len(edited_tokens)), n_edits):
        edited_tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(edited_tokens)


def documents(spark, rows, partitions=3):
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return frame(spark, "doc_id bigint, text string", rows, partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x"))
    )
