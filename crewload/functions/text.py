"""Strict parsers for user-entered text. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewload.schema import HOURS_TYPE

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# One RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'

# Epochs of the spreadsheet date systems, and the serial of the nonexistent 29 February 1900.
_EPOCH_1900 = "1899-12-31"
_EPOCH_1904 = "1904-01-01"
_PHANTOM_LEAP_DAY = 60
_LAST_DATE = "9999-12-31"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def integer_text(text: Column) -> Column:
    """Return the trimmed text if it is an optionally signed integer of any length, else null."""
    return F.nullif(F.regexp_extract(text, r"\A\s*+([+-]?\d++)\s*+\z", 1), F.lit(""))


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. With ``allow_time``, ignore a trailing `` HH:mm:ss``."""
    pattern = rf"{_DATE}( {_TIME})?" if allow_time else _DATE
    return _null_unless_matches(text, pattern).try_cast("date")


def parse_hours(text: Column, max_digits: int | None = None) -> Column:
    """Parse a plain decimal like ``-2.5``, rounding half up; ``max_digits`` caps integer digits."""
    return _null_unless_matches(
        text, rf"-?\d{{1,{max_digits or ''}}}(\.\d+)?"
    ).try_cast(HOURS_TYPE)


def parse_serial_date(number: Column, date1904: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time of day."""
    serial = number.try_cast("double")
    day = F.when(serial >= 0, serial).try_cast("int")
    epoch = F.when(date1904, _EPOCH_1904).otherwise(_EPOCH_1900).cast("date")
    offset = F.when(date1904 | day.between(1, _PHANTOM_LEAP_DAY - 1), day).when(
        day > _PHANTOM_LEAP_DAY, day - 1
    )
    return F.when(
        offset <= F.datediff(F.lit(_LAST_DATE), epoch), F.date_add(epoch, offset)
    )


def opens_quote(line: Column) -> Column:
    """Return whether a line starts a CSV record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:{_CSV_FIELD}),)*+"{_QUOTED_TEXT}\z')


def closes_quote(line: Column) -> Column:
    """Return whether a line starts inside a quoted field and ends a CSV record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,(?:{_CSV_FIELD}))*+\z')


def parse_csv_fields(line: Column) -> Column:
    """Parse one RFC 4180 record into unquoted fields, or null if its quoting is malformed.

    ``from_csv`` is unsuitable: it repairs stray quotes and needs the field count in advance.
    """
    record = _null_unless_matches(
        F.concat(line, F.lit(",")), rf"(?:(?:{_CSV_FIELD}),)++"
    )
    unquoted = F.transform(
        F.regexp_extract_all(record, F.lit(rf"\G({_CSV_FIELD}),")),
        lambda field: F.when(
            field.startswith('"'),
            F.replace(
                F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
            ),
        ).otherwise(field),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
