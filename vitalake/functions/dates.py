"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial dates count days from this day; the largest serial is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

_WHOLE_NUMBER = r"^[0-9]+$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def claim_date(col: Column | str) -> Column:
    """Repair a claim date delivered as text.

    Blanks are trimmed. A whole number n with 1 <= n <= 2958465 is a spreadsheet serial
    (1899-12-30 plus n days). Any other text must be a valid day/month/four-digit-year
    date with one- or two-digit day and month. Everything else (ISO dates, ``yyyyMMdd``,
    two-digit years, impossible days, decimals, empty text) gives null.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    serial = text.try_cast("bigint")
    from_serial = F.when(
        serial.between(1, MAX_SERIAL), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int"))
    )
    from_text = F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))
    return F.when(text.rlike(_WHOLE_NUMBER), from_serial).otherwise(from_text)


def iso_date(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` date: null stays null and any other text fails the job
    (whatever the session's ANSI setting)."""
    text = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    bad = text.isNotNull() & (parsed.isNull() | ~text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    return F.when(bad, F.raise_error(F.concat(F.lit("not an ISO yyyy-MM-dd date: "), text))).otherwise(parsed)


def calendar_age(birth: Column, as_of: Column) -> Column:
    """Difference of calendar years (the warehouse's stated age; one high before the birthday)."""
    return (F.year(as_of) - F.year(birth)).cast("bigint")


def completed_age(birth: Column, on: Column) -> Column:
    """Whole years completed on a date; a 29 February birthday counts on 1 March in other years."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("bigint")


def day_of_week_sunday0(d: Column) -> Column:
    """Day of week with Sunday 0 .. Saturday 6."""
    return (F.dayofweek(d) - 1).cast("bigint")


def yyyymm_index(text: Column) -> Column:
    """Months since year 0 of a six-digit ``yyyyMM`` text; null when not six digits."""
    return F.when(
        text.rlike(r"^[0-9]{6}$"),
        F.substring(text, 1, 4).cast("bigint") * 12 + F.substring(text, 5, 2).cast("bigint"),
    )


def month_index(d: Column) -> Column:
    """Months since year 0 of a date."""
    return F.year(d).cast("bigint") * 12 + F.month(d).cast("bigint")
