"""Box-score efficiency formulas as column expressions.

``div0`` guards every division: a zero (or null) denominator gives 0, never an
error under ANSI mode. Inputs are expected null-filled where the caller wants
missing stats to read as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0 or null."""
    return F.when(F.coalesce(den != 0, F.lit(False)), num / den).otherwise(F.lit(0.0))


def zero(c: str | Column) -> Column:
    """A stat with null read as 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def possessions(fga, oreb, tov, fta) -> Column:
    return _col(fga) - _col(oreb) + _col(tov) + F.lit(0.44) * _col(fta)


def pace(poss: Column, minutes: Column) -> Column:
    """Possessions per 48 minutes, where team minutes are five players' minutes."""
    return div0(poss, minutes / 5) * 48


def rating(points: Column, poss: Column) -> Column:
    """Points per 100 possessions."""
    return div0(100 * points, poss)


def efg_pct(fgm, fga, fg3m) -> Column:
    return div0(_col(fgm) + 0.5 * _col(fg3m), _col(fga))


def tov_pct(tov, fga, fta) -> Column:
    return div0(_col(tov), _col(fga) + 0.44 * _col(fta) + _col(tov))


def orb_pct(oreb, dreb_opp) -> Column:
    return div0(_col(oreb), _col(oreb) + _col(dreb_opp))


def ftr(ftm, fga) -> Column:
    return div0(_col(ftm), _col(fga))


def guarded_ratio(num: Column, den: Column) -> Column:
    """Per-game ratio for rolling factors: 0 when the denominator is null or
    not positive, null when it is positive but the numerator is missing."""
    return F.when(F.coalesce(den > 0, F.lit(False)), num / den).otherwise(F.lit(0.0))
