"""Read CSV exports of the two sheets, where column order can vary by file.

Lines are parsed in the JVM and joined to their file's header, so a large file is distributed across
as many tasks as any other dataset of the same size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewload.functions.text import (
    closes_quote,
    parse_csv_fields,
    opens_quote,
    parse_date,
    parse_hours,
)
from crewload.operators.skew import BlockedWindow, find_hot_keys, salted_join
from crewload.session import materialize
from crewload.sources.files import Folder
from crewload.sources.layouts import (
    LAYOUTS,
    UNKNOWN_KIND_REASON,
    OTHER_KIND,
    Converter,
    Layout,
    field,
    kind_by_header,
    kind_by_path,
    missing_headers,
)

_MAX_HOUR_DIGITS = 7


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files in ``folder`` as ``file_path``, ``line_no`` and ``line``.

    Files are read in splits. A line number is the line's offset within its split plus the line
    counts of the file's earlier splits, so numbering never moves a whole file into one task.
    """
    split_keys = ["uri", "split_start"]
    raw_df = spark.read.text(
        folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    lines_df = raw_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    split_offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            Folder(spark, folder).relative_path(F.col("uri")).alias("file_path"),
            (cumulative_lines - F.col("last_serial")).alias("shift"),
        )
    )
    return salted_join(lines_df, split_offsets_df, split_keys).selectExpr(
        "file_path", "CAST(serial + shift AS INT) AS line_no", "line"
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each line of a record with quoted line breaks to the record's ``first_line`` number.

    A multiline record starts and ends on lines with an odd number of quotes. These are paired by
    opening and closing syntax, not by count, so one stray quote cannot corrupt the rest of a file.
    """
    line = F.col("line")
    unbalanced_df = lines_df.filter(F.regexp_count(line, F.lit('"')) % 2 == 1).select(
        "file_path",
        "line_no",
        opens_quote(line).alias("opens"),
        closes_quote(line).alias("closes"),
    )
    file_window = BlockedWindow(
        ["file_path"], F.expr("shiftright(line_no, 20)"), ["line_no"]
    )
    linked_df = file_window.max_before(
        file_window.rank(materialize(unbalanced_df, "quotes")),
        F.struct("line_no", "opens"),
        "previous",
    ).withColumn("linked", F.expr("closes AND previous.opens IS TRUE"))
    chained_df = file_window.max_before(
        linked_df, F.expr("IF(linked, NULL, rank)"), "chain_start"
    )
    return chained_df.filter("linked AND (rank - chain_start) % 2 = 1").selectExpr(
        "file_path",
        "previous.line_no AS first_line",
        "explode(sequence(previous.line_no, line_no)) AS line_no",
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each multiline record's lines with newlines, keeping the first line number."""
    tagged_df = salted_join(
        lines_df, _find_multiline_records(lines_df), ["file_path", "line_no"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file_path", "first_line")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return tagged_df.filter("first_line IS NULL").drop("first_line").union(merged_df)


def classify_files(
    folder: Folder, records_df: DataFrame, patterns: Mapping[str, str] | None
) -> DataFrame:
    """Return every file in the folder with its ``kind`` and rejection ``reason``, if any."""
    headers_df = records_df.filter("line_no = 1").select(
        "file_path", _parse_header().alias("header")
    )
    reason = (
        F.when(~F.lower("file_path").endswith(".csv"), "not named .csv")
        .when(F.col("unread"), "empty or hidden")
        .when(F.col("kind") == OTHER_KIND, UNKNOWN_KIND_REASON)
        .when(
            F.size(missing_headers()) > 0,
            F.concat_ws(" ", F.lit("lacks"), _format_missing_headers()),
        )
    )
    return (
        folder.files()
        .join(headers_df, "file_path", "left")
        .withColumn(
            "kind",
            F.coalesce(kind_by_path(patterns), kind_by_header(), F.lit(OTHER_KIND)),
        )
        .select("file_path", "kind", reason.alias("reason"))
    )


def _format_missing_headers() -> Column:
    return F.array_join(missing_headers(), ",")


def _parse_header() -> Column:
    return _fields(F.regexp_replace("line", "^\N{BYTE ORDER MARK}", ""))


def _fields(line: Column) -> Column:
    return F.transform(parse_csv_fields(line), lambda text: F.when(text != "", text))


def _date(header: str) -> Column:
    return parse_date(field(header), allow_time=True)


def _parse_hours_field(header: str) -> Column:
    return parse_hours(field(header), _MAX_HOUR_DIGITS)


def _has_conversion_error(
    headers_by_kind: dict[str, list[str]], convert: Converter
) -> Column:
    error_conditions = (
        (F.col("kind") == kind) & field(header).isNotNull() & convert(header).isNull()
        for kind, headers in headers_by_kind.items()
        for header in headers
    )
    return reduce(or_, error_conditions, F.lit(False))


def parse_lines(lines_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse non-empty data lines into ``fields``, adding a rejection ``reason`` to invalid ones.

    If ``lines_df`` has no ``kind`` column, it is inferred from the file name suffix. Files whose
    kind is not in ``layouts`` are filtered out.
    """
    kinds = [layout.kind for layout in layouts]
    if "kind" not in lines_df.columns:
        suffix_cases = (
            F.when(F.col("file_path").endswith(f"{kind}.csv"), kind) for kind in kinds
        )
        lines_df = lines_df.withColumn("kind", F.coalesce(*suffix_cases))
    supported_df = lines_df.filter(F.col("kind").isin(kinds))
    headers_df = (
        supported_df.filter("line_no = 1")
        .withColumn("header", _parse_header())
        .filter(F.size(missing_headers()) == 0)
        .select("file_path", "header")
    )
    data_df = supported_df.filter("line_no > 1 AND line != ''")
    # explode blocks predicate pushdown, which would otherwise reparse the line for each predicate.
    records_df = data_df.withColumn(
        "fields", F.explode(F.array(_fields(F.col("line"))))
    )
    date_headers = {layout.kind: layout.date_headers for layout in layouts}
    hour_headers = {layout.kind: layout.hour_headers for layout in layouts}
    reason = (
        F.when(F.expr("header IS NULL"), "bad_header")
        .when(F.expr("fields = header"), "repeated_header")
        .when(F.expr("fields IS NULL OR size(fields) != size(header)"), "malformed")
        .when(_has_conversion_error(date_headers, _date), "bad_date")
        .when(_has_conversion_error(hour_headers, _parse_hours_field), "bad_hours")
    )
    hot_keys = find_hot_keys(data_df, ["file_path"])
    return salted_join(
        records_df, headers_df, ["file_path"], "left", hot_keys
    ).withColumn("reason", reason)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and the first applicable rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line"
    )


def to_typed_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert the valid lines of the layout's sheet kind to typed rows."""
    valid_df = parsed_df.filter(
        F.col("reason").isNull() & (F.col("kind") == layout.kind)
    )
    return valid_df.select(
        "file_path", "line_no", *layout.typed(_date, _parse_hours_field)
    )
