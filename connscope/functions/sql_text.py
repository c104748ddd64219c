"""The cleaning rules as Spark SQL expression text.

A projection over dozens of columns built from Column objects costs one round trip to
the JVM per node; the same rules written as expression text cost one per column and
give the same plan. The operators use these for their wide projections.
"""

from __future__ import annotations

from connscope.functions.text import WHITE_SPACE
from connscope.schema import MISSING_TOKENS

# Plain numbers, as nearly all cells hold them: a direct cast reads them exactly.
PLAIN_INTEGER = "^-?[0-9]{1,18}$"
PLAIN_DECIMAL = "^-?[0-9]{1,15}([.][0-9]{1,15})?$"

# Accepted numeric text after trimming, without backslashes so it can sit in a SQL literal.
NUMBER_REGEX = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
MAX_DOUBLE = "1.7976931348623157E308D"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal; every character outside plain ASCII letters and digits is
    written as a unicode escape."""
    out = []
    for ch in text:
        if ch.isascii() and (ch.isalnum() or ch in " #<>/.-_"):
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


WHITE_SPACE_LITERAL = string_literal(WHITE_SPACE)
MISSING_LIST = ", ".join(string_literal(t) for t in MISSING_TOKENS)


def trimmed(c: str) -> str:
    return f"btrim({c}, {WHITE_SPACE_LITERAL})"


def missing_to_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING_LIST}) THEN CAST(NULL AS STRING) ELSE {c} END"


def normalized(c: str) -> str:
    return f"lower({trimmed(c)})"


def is_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({MISSING_LIST}))"


def parsed_double(c: str) -> str:
    """Finite double value of numeric text, else null. Plain decimals cast
    directly; anything else is trimmed and checked against the pattern."""
    t = trimmed(c)
    slow = (
        f"CASE WHEN {t} RLIKE '{NUMBER_REGEX}' AND abs(try_cast({t} AS DOUBLE)) <= {MAX_DOUBLE} "
        f"THEN try_cast({t} AS DOUBLE) END"
    )
    return f"coalesce(CASE WHEN {c} = '0.00' THEN 0.0D WHEN {c} RLIKE '{PLAIN_DECIMAL}' THEN try_cast({c} AS DOUBLE) END, {slow})"


def parsed_integer(c: str) -> str:
    """Value truncated toward zero as bigint, else null (also beyond 64 bits). Plain
    integers cast directly; decimals are truncated on their text; numbers with an
    exponent go through a wide decimal."""
    t = trimmed(c)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    slow = (
        f"CASE WHEN {t} RLIKE '{NUMBER_REGEX}' THEN "
        f"CASE WHEN {t} RLIKE '[eE]' THEN try_cast(try_cast({t} AS DECIMAL(38,18)) AS BIGINT) "
        f"WHEN {whole} IN ('', '+', '-') THEN 0L ELSE try_cast({whole} AS BIGINT) END END"
    )
    return f"coalesce(CASE WHEN {c} = '0' THEN 0L WHEN {c} RLIKE '{PLAIN_INTEGER}' THEN try_cast({c} AS BIGINT) END, {slow})"


def double_literal(x: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST({string_literal(repr(float(x)))} AS DOUBLE)"


def capped(c: str, lo: float, hi: float) -> str:
    v = f"CAST({c} AS DOUBLE)"
    low, high = double_literal(lo), double_literal(hi)
    return f"CASE WHEN {v} < {low} THEN {low} WHEN {v} > {high} THEN {high} ELSE {v} END"
