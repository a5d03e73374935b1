"""Date parsing and calendar columns.

Week numbering follows the two conventions the marts use: the period table
counts Monday-first weeks (``%W``), the weekly mart Sunday-first weeks
(``%U``) of the week's Monday.  Neither is the ISO week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every date text form the jobs understand, by its Spark datetime pattern:
# a full-match regular expression and how a match is rewritten as
# year-month-day text, which Spark's own string-to-date cast then reads.
# Selecting the form by expression and casting once is several times faster
# than trying pattern parsers one after another.
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _month_first(text: Column) -> Column:
    parts = F.split(text, "/")
    return F.concat_ws("-", parts[2], parts[0], parts[1])


DATE_FORMS = {
    "yyyy-MM-dd": (r"^\d{4}-\d{2}-\d{2}$", lambda t: t),
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{2}-\d{2} " + _TIME_OF_DAY + "$", lambda t: F.substring(t, 1, 10)),
    "yyyy-MM-dd 00:00:00": (r"^\d{4}-\d{2}-\d{2} 00:00:00$", lambda t: F.substring(t, 1, 10)),
    "MM/dd/yyyy": (r"^\d{2}/\d{2}/\d{4}$", _month_first),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", _month_first),
    "yyyy/MM/dd": (r"^\d{4}/\d{2}/\d{2}$", lambda t: F.translate(t, "/", "-")),
}

# Date text forms accepted in the order export: ISO date, ISO date with time
# of day, month-first with slashes, year-first with slashes.
ORDER_DATE_FORMS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "yyyy/MM/dd")

# Date text forms accepted in the promotion sheet: ISO date, month-first with
# slashes, ISO date at midnight.
PROMOTION_DATE_FORMS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd 00:00:00")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_forms(col: Column | str, forms: Sequence[str]) -> Column:
    """The trimmed text as a date when it matches one of ``forms`` (keys of
    :data:`DATE_FORMS`); NULL otherwise.

    A time of day is validated and dropped.  Parsing is strict: ``2023-02-30``
    or trailing text match no form.
    """
    text = F.trim(_col(col))
    iso = None
    for form in forms:
        pattern, rewrite = DATE_FORMS[form]
        value = rewrite(text)
        iso = F.when(text.rlike(pattern), value) if iso is None else iso.when(text.rlike(pattern), value)
    return iso.try_cast("date")


def require_date(col: Column | str, forms: Sequence[str], what: str) -> Column:
    """Like :func:`parse_date_forms`, but the job fails on unparseable text.

    NULL text stays NULL; any other text that matches no form raises an
    error naming the value, so bad input stops the run instead of vanishing.
    """
    raw = _col(col)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), raw, F.lit("'"))).cast("date")
    return F.coalesce(parse_date_forms(raw, forms), F.when(raw.isNotNull(), failure))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def monday_week_number(d: Column | str) -> Column:
    """Monday-first week of the year as text '00'-'53'; days before the
    year's first Monday are week '00'."""
    d = _col(d)
    n = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.lpad(n.cast("string"), 2, "0")


def sunday_week_number(d: Column | str) -> Column:
    """Sunday-first week of the year as an int 0-53; days before the year's
    first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """Day of week numbered 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(_col(d)) + 1).cast("int")
