"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscope.schema import MISSING_TOKENS

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair
# space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_category(c: Column) -> Column:
    """Trim outer Unicode white space, then lowercase; idempotent."""
    return F.lower(strip_white_space(c))


def missing_to_null(c: Column) -> Column:
    """Null when the whole cell text is a missing-value token, else the text unchanged."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
