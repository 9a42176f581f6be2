"""Posting dates written in seven layouts, turned into real dates.

Layouts are tried in order and must match the whole text, ignoring case. ``Mon``
is an English three-letter month abbreviation or ``Sept``; ``d``, ``m`` and ``h``
have one or two digits; ``SUF`` is an ordinal suffix (st, nd, rd, th) that is not
checked against the day. The time of day is matched but not kept. A text that
matches a layout but names a day that does not exist (``02-30-2019``) has that
layout and a NULL date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scour.functions.text import col_of

# English month abbreviations and the numbers they stand for; 'sept' is accepted
# beside 'sep'.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}

_MON = "(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + ")"
_SUF = "(?:st|nd|rd|th)"

# (layout number, pattern); tried in this order.
LAYOUTS = [
    (0, r"(\d{4})-(\d{1,2})-(\d{1,2})"),                                    # 2019-03-28
    (1, _MON + r" (\d{1,2}) (\d{4}) \d{1,2}:\d{2} (?:am|pm)"),               # Mar 28 2019 11:45 PM
    (2, r"(\d{1,2})-(\d{1,2})-(\d{4})"),                                    # 03-28-2019
    (3, r"(\d{1,2}) " + _MON + r" (\d{4}) \d{1,2}:\d{2}:\d{2}"),             # 28 Mar 2019 16:25:46
    (4, r"(\d{1,2})" + _SUF + "," + _MON + r",(\d{4}),\d{1,2}:\d{2}:\d{2}:\d{6}"),  # 28th,Mar,2019,10:52:53:000000
    (5, _MON + r",(\d{1,2})" + _SUF + r",(\d{4}),\d{1,2}:\d{2} (?:am|pm)"),  # Mar,28th,2019,10:46 AM
    (6, r"(\d{1,2})" + _SUF + "," + _MON + r",(\d{4}) \d{1,2}:\d{2}:\d{2}"), # 28th,Mar,2019 10:52:53
]

ISO_LAYOUT = 0


def _anchored(pattern: str) -> str:
    return "(?i)^" + pattern + r"\z"


def date_layout(c: Column | str) -> Column:
    """Number of the first layout matching the whole text, else NULL."""
    c = col_of(c)
    expr = None
    for number, pattern in LAYOUTS:
        cond = c.rlike(_anchored(pattern))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


# Positions of year, month and day among a layout's tokens (runs of digits or of
# letters), and whether the month is a name. '18th,Apr,2019' gives 18, th, apr, 2019.
_TOKEN_POSITIONS = {
    0: (0, 1, 2, False),
    1: (2, 0, 1, True),
    2: (2, 0, 1, False),
    3: (2, 1, 0, True),
    4: (3, 2, 0, True),
    5: (3, 0, 1, True),
    6: (3, 2, 0, True),
}


def _ymd(c: Column, layout: Column) -> tuple[Column, Column, Column]:
    """Year, month and day of a text whose layout is known, from one tokenizing pass."""
    month_map = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    tokens = F.regexp_extract_all(F.lower(c), F.lit(r"[0-9]+|[a-z]+"), 0)

    def pick(slot: int) -> Column:
        expr = None
        for number, positions in _TOKEN_POSITIONS.items():
            pos = F.lit(positions[slot])
            expr = F.when(layout == number, pos) if expr is None else expr.when(layout == number, pos)
        return F.get(tokens, expr)

    named = layout.isin(*[n for n, p in _TOKEN_POSITIONS.items() if p[3]])
    year = pick(0).try_cast("int")
    month = F.when(named, F.try_element_at(month_map, pick(1))).otherwise(pick(1).try_cast("int"))
    day = pick(2).try_cast("int")
    return year, month, day


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when no such day exists."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_layout_date(c: Column | str, layout: Column | None = None) -> Column:
    """The date written in one of the layouts, or NULL."""
    c = col_of(c)
    layout = date_layout(c) if layout is None else layout
    year, month, day = _ymd(c, layout)
    return F.when(layout.isNotNull(), valid_date(year, month, day))


def parse_slash_date(c: Column | str) -> Column:
    """A 'yyyy/M/d' date (one- or two-digit month and day), NULL if none or no such day."""
    c = col_of(c)
    p = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
    ok = c.rlike(p)
    return F.when(ok, valid_date(*(F.regexp_extract(c, p, g).try_cast("int") for g in (1, 2, 3))))
