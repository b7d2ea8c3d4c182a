"""Ingest uploaded files into typed tables and quarantine invalid data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crewload.operators.skew import salted_join
from crewload.schema import InputError
from crewload.session import cached, materialize
from crewload.sources import exports, workbooks
from crewload.sources.files import Folder
from crewload.sources.layouts import LAYOUTS, Layout
from crewload.sources.tables import write_parquet, write_tables


def load_workbooks(
    files_df: DataFrame, output: str, layouts: Sequence[Layout] = LAYOUTS
) -> dict[str, DataFrame]:
    """Parse a ``workbooks`` table once, write the output tables and return them by name.

    The outputs are ``employees``, ``allocations``, ``rejected_files`` (with rejection reasons),
    ``unconverted_cells`` and ``files`` (with each file's validation result).
    """
    with cached(workbooks.parse_sheet_blocks(files_df)) as blocks_df:
        unparseable_dfs = (
            workbooks.unconverted_cells(blocks_df, layout) for layout in layouts
        )
        tables = {
            layout.table: workbooks.parse_typed_rows(blocks_df, layout, "org_unit")
            for layout in layouts
        }
        tables |= {
            "rejected_files": workbooks.rejected_files(blocks_df),
            "unconverted_cells": reduce(DataFrame.union, unparseable_dfs),
            "files": workbooks.audit(blocks_df),
        }
        return write_tables(tables, output)


def load_exports(
    lines_df: DataFrame, output: str, layouts: Sequence[Layout] = LAYOUTS
) -> dict[str, DataFrame]:
    """Parse an ``export_lines`` table once, write the output tables and return them by name.

    The outputs are ``employees``, ``allocations`` and ``rejected_lines``.
    """
    with cached(exports.parse_lines(lines_df, layouts)) as parsed_df:
        tables = {
            layout.table: exports.to_typed_rows(parsed_df, layout) for layout in layouts
        }
        return write_tables(
            tables | {"rejected_lines": exports.get_rejected_lines(parsed_df)}, output
        )


def load_export_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    patterns: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Recursively read the CSV files in ``folder`` and ingest them with :func:`load_exports`.

    Quoted fields may contain line breaks. File kind is inferred from the path (``kind_by_path``),
    falling back to the header. ``files`` lists every file and ``rejected_files`` the skipped ones.
    """
    records_df = exports.merge_multiline_records(
        exports.read_export_folder(spark, folder)
    )
    records_df = materialize(records_df, "records")
    classified_df = exports.classify_files(Folder(spark, folder), records_df, patterns)
    files_df = write_parquet(classified_df, f"{output}/files")
    rejected_df = write_parquet(
        files_df.filter("reason IS NOT NULL"), f"{output}/rejected_files"
    )
    tables = load_exports(
        salted_join(records_df, files_df.drop("reason"), ["file_path"]), output
    )
    return tables | {"files": files_df, "rejected_files": rejected_df}


def require_both_kinds(files_df: DataFrame) -> None:
    """Raise :class:`InputError` if either sheet kind is missing, as everyone would appear idle."""
    for layout in LAYOUTS:
        if files_df.filter(files_df.kind == layout.kind).isEmpty():
            raise InputError(
                f"no usable {layout.kind} file was found; see rejected_files"
            )
