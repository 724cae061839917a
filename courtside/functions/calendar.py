"""Season calendar as column expressions.

A season starts on 1 October and is labelled 'YYYY-YY' after its start year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' (optionally followed by a time) to a date; bad text is null."""
    return F.try_to_timestamp(F.substring(_col(c), 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def season_start_year(d: str | Column) -> Column:
    """Start year of the season holding date ``d`` (October or later: same year)."""
    return F.year(F.add_months(_col(d), -9))


def season_label(d: str | Column) -> Column:
    y = season_start_year(d)
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def season_label_of_year(y: str | Column) -> Column:
    y = _col(y)
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def in_season(d: str | Column) -> Column:
    """October to April is in season; May to September is not."""
    return ~F.month(_col(d)).between(5, 9)


def api_date(d: str | Column) -> Column:
    return F.date_format(_col(d), "MM/dd/yyyy")


def file_date(d: str | Column) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def regular_season_id(d: str | Column, type_digit: str = "2") -> Column:
    """SEASON_ID text ('22023') of the given season type for the season holding ``d``."""
    return F.concat(F.lit(type_digit), season_start_year(d).cast("string"))


def parse_season_label(label: str | Column, rollover: bool = False) -> Column:
    """'2023-24' or '2023-2024' to struct(start_year, end_year, is_valid).

    A two-digit end takes the start's century, so '1999-00' ends in 1900 and
    is invalid unless ``rollover`` lets it roll into the next century.
    """
    label = _col(label)
    parts = F.split(label, "-", -1)
    two = F.size(parts) == 2
    start_txt = F.try_element_at(parts, F.lit(1))
    end_txt = F.try_element_at(parts, F.lit(2))
    start_ok = two & start_txt.rlike(r"^[0-9]{4}$")
    end2 = two & end_txt.rlike(r"^[0-9]{2}$")
    end4 = two & end_txt.rlike(r"^[0-9]{4}$")
    start = F.when(start_ok & (end2 | end4), start_txt.cast("int"))
    century = F.floor(start / 100).cast("int") * 100
    end_two = century + end_txt.try_cast("int")
    if rollover:
        end_two = F.when(end_two < start, end_two + 100).otherwise(end_two)
    end = F.when(start.isNull(), F.lit(None).cast("int")).when(
        end2, end_two
    ).otherwise(end_txt.try_cast("int"))
    valid = F.coalesce(start.isNotNull() & (end == start + 1), F.lit(False))
    return F.struct(start.alias("start_year"), end.alias("end_year"), valid.alias("is_valid"))
