"""Text rules shared by every feed, as Spark SQL expressions.

A delivery file gives text as it was typed.  Storage rules are those of a
``VARCHAR(n)`` column: an empty string is a missing value, and a value that is
too long only because of trailing spaces is cut to the limit instead of being
refused.  Lengths count Unicode code points.

Each function takes and returns SQL expression text, so a whole feed is typed
by one ``selectExpr`` and the expressions are parsed inside the JVM.
"""

from __future__ import annotations


def missing_to_null(e: str) -> str:
    """The empty string counts as missing; white space alone does not."""
    return f"NULLIF({e}, '')"


def cut_trailing_spaces(e: str, limit: int) -> str:
    """Cut a value to ``limit`` characters when only trailing spaces exceed it."""
    return (
        f"CASE WHEN char_length({e}) > {limit} AND char_length(rtrim({e})) <= {limit} "
        f"THEN substring({e}, 1, {limit}) ELSE {e} END"
    )


def within_limit(e: str, limit: int) -> str:
    """True when ``e`` fits in ``limit`` characters; null when ``e`` is null."""
    return f"(char_length({e}) <= {limit})"


def stored_text(raw: str, limit: int) -> tuple[str, str]:
    """The stored value of a limited text column and its ``_ok`` flag.

    The flag is null when the text is missing, false when it is still over the
    limit after the trailing-space cut (the value is then returned as given),
    and true otherwise.
    """
    value = cut_trailing_spaces(missing_to_null(raw), limit)
    return value, within_limit(value, limit)


def missing(raw: str) -> str:
    """True when a raw feed value is null or the empty string."""
    return f"({raw} IS NULL OR CAST({raw} AS STRING) = '')"
