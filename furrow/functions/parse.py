"""Strict parsing of date and amount text, as Spark SQL expressions.

Spark's own casts are lenient (they accept ``2025``, ``1e5``, ``+ 12`` and
surrounding white space), so every value is first matched against the exact
accepted layout and only then converted.  Everything stays inside Catalyst
expressions and whole-stage code generation.
"""

from __future__ import annotations

# ISO calendar date text, and plain decimal text: optional sign, digits,
# optionally a point followed by digits.  \z anchors at the very end, so a
# trailing line break does not slip through.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_date(text: str) -> str:
    """``yyyy-MM-dd`` (surrounding spaces removed) naming a real day, else null."""
    t = f"trim({text})"
    return f"CASE WHEN {t} RLIKE r'{DATE_PATTERN}' THEN try_cast({t} AS DATE) END"


def strict_decimal(text: str, precision: int, scale: int = 2) -> str:
    """Decimal text rounded to ``scale`` places, halves away from zero.

    Null when the layout is wrong or when the rounded value does not fit in
    ``decimal(precision, scale)``.  The string is converted straight to the
    target scale, so a value is rounded exactly once.
    """
    t = f"trim({text})"
    return f"CASE WHEN {t} RLIKE r'{AMOUNT_PATTERN}' THEN try_cast({t} AS DECIMAL({precision},{scale})) END"


def strict_integer(text: str) -> str:
    """Whole-number text as a bigint, else null."""
    t = f"trim({text})"
    return f"CASE WHEN {t} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({t} AS BIGINT) END"


def parse_flag(text: str, value: str) -> str:
    """Null when the text is missing, false when it did not convert, else true."""
    return f"CASE WHEN {text} IS NOT NULL THEN {value} IS NOT NULL END"
