"""Column expressions for strings and arrays, all subquadratic in the length of a row."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every leftmost non-overlapping match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def positions(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Return the sum of an array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride each pass."""

    def combine_at_stride(values: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            values,
            lambda value, i: combine(
                value, F.coalesce(F.get(values, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.length(F.bin(F.size(values))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), values, combine_at_stride)

    return let(numbers, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open text range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each code point span; empty if the span ends before it starts.

    Slicing a UTF-8 string scans from the start every time, so this slices fixed-width UTF-32.
    """

    def slice_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: slice_span(utf32, s)),
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)
