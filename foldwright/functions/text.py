"""Text tokenization and stop words."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover

from foldwright.functions.sql import literal

_TOKEN_PATTERN = literal(r"[\p{L}\p{N}_]{2,}")


def terms(text: str) -> str:
    """Return SQL that extracts lowercase tokens of two or more letters, digits or underscores.

    NULL input yields an empty array.
    """
    return (
        f"regexp_extract_all(lower(coalesce(string({text}), '')), {_TOKEN_PATTERN}, 0)"
    )


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")
