"""Column expressions over play-by-play score text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_int(c: str | Column) -> Column:
    """Score text as an integer after trimming; junk such as '', '--' or 'n/a' is null."""
    return F.trim(_col(c)).try_cast("int")


def score_text_bad(c: str | Column) -> Column:
    """True when the text is present but does not read as an integer."""
    c = _col(c)
    return c.isNotNull() & score_int(c).isNull()


def margin_value(c: str | Column, home_abbr: Column | None = None) -> Column:
    """Margin text ('PHC 5', 'TIE') to a number.

    Null, empty, 'TIE', a single token, or a last token that is not an integer
    give 0; otherwise the last token. Without ``home_abbr`` the value is never
    negated (the label fallback path has no home team); with it, the value is
    negated when the first token names another team.
    """
    c = _col(c)
    tokens = F.split(F.trim(c), r"\s+")
    value = F.try_element_at(tokens, F.lit(-1)).try_cast("int")
    usable = c.isNotNull() & (F.size(tokens) >= 2) & value.isNotNull()
    out = F.when(usable, value).otherwise(F.lit(0))
    if home_abbr is not None:
        first = F.try_element_at(tokens, F.lit(1))
        out = F.when(usable & (first != home_abbr), -value).otherwise(out)
    return out
