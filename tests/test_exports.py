"""Test CSV export ingestion from folders and CSV report round trips."""

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewload import jobs
from crewload.functions.text import parse_csv_fields
from crewload.schema import ALLOCATED, InputError
from crewload.sources.exports import read_export_folder, merge_multiline_records
from crewload.sources.tables import write_csv
from tests.helpers import table, tuples

MEMBERS_HEADER = (
    "Name,Acc,Branch,Job Title,In SDU From,In SDU To,Off Type,Off From,Off To"
)
BOOKINGS = "Username,From Date,To Date,Hours / Day"
FULL_WEEK = "ann,2023-03-06,2023-03-10,8"


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(records=st.lists(st.lists(st.text('a", é\\😀'), min_size=1), min_size=30))
def test_parses_fields_written_by_stdlib_csv_writer(spark, records):
    records = [*records, ['say "hi", ' * 20_000, "x" * 50_000], ["x"] * 5_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines.select(parse_csv_fields(F.col("line"))).collect()
    ] == records


def test_preserves_line_numbers_across_input_splits(spark, sample_dir, tmp_path):
    files = defaultdict(dict)
    for row in pq.read_table(f"{sample_dir}/export_lines.parquet").to_pylist():
        files[f"a b+é%/{row['file_path']}"][row["line_no"]] = row["line"]
    folder, expected = tmp_path / "up loads", []
    for name, lines in files.items():
        ordered = [lines[line_no] for line_no in sorted(lines)]
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\r\n" for line in ordered).encode())
        ordered[0] = ordered[0].removeprefix("\ufeff")
        expected += [(name, line_no, line) for line_no, line in enumerate(ordered, 1)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert tuples(read_export_folder(session, str(folder))) == sorted(
        expected, key=repr
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [None, "", " padded ", 'a,"b"', "two\nlines", "cr\r\nlf", "back\\slash"]
    texts += ["Đà", "#1", "\\"]
    df = spark.createDataFrame([(text, text) for text in texts], "a string, b string")
    assert tuples(write_csv(df, f"{tmp_path}/rows")) == tuples(df)


def test_report_keeps_extra_columns_and_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/members.csv").write_text(
        f'{MEMBERS_HEADER}\n" Lê, ""A"" ",ann,,,,,,,\n', "utf-8"
    )
    (tmp_path / "in/allocations.csv").write_text(
        "Client,Username,From Date,To Date,Hours / Day,Client,,Branch,USERNAME\n"
        "Acme,ann,2023-03-06,2023-03-10 17:00:00,8,Other,loose,North,Ann\n"
        "Acme,ann,2023-03-06,2023-03-10,8h,,,,\n"
        "Acme,ann,2023-03-06,,8,,,,\n"
    )
    sheets = jobs.report_from_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out", 3, 2)
    extra_columns = ("Client", "Client#6", "#7", "alloc_Branch", "USERNAME_")
    assert tuples(sheets[ALLOCATED], *extra_columns) == [
        ("Acme", "Other", "loose", "North", "Ann")
    ]
    part_files = (tmp_path / "out/allocated").glob("*.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    assert [row["name"] for row in rows] == [' Lê, "A" ']
    rejected = spark.read.parquet(f"{tmp_path}/out/intake/rejected_lines")
    assert tuples(rejected, "line_no", "reason") == [(3, "bad_hours")]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/allocations")
    assert tuples(quarantined, "alloc_line_no") == [(4,)]


def write_uploads(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "in" / name).write_text(text)
    return f"{folder}/in"


@pytest.mark.parametrize("count", [5, 500])
def test_preserves_any_number_of_extra_columns(spark, tmp_path, count):
    extra_columns = [f"c{index}" for index in range(count)]
    extra_csv = ",".join(extra_columns)
    files = {"members.csv": f"{MEMBERS_HEADER}\n,ann,,,,,,,"}
    files["allocations.csv"] = f"{BOOKINGS},{extra_csv}\n{FULL_WEEK},{extra_csv}"
    sheets = jobs.report_from_exports(
        spark, write_uploads(tmp_path, files), f"{tmp_path}/out", 3, 2
    )
    assert len(sheets[ALLOCATED].columns) == 21 + count
    assert tuples(sheets[ALLOCATED], *extra_columns) == [tuple(extra_columns)]


def test_no_input_file_is_silently_skipped(spark, tmp_path):
    files = {
        "all_members.CSV": f"{MEMBERS_HEADER}\n,ann,,,,,,,",
        "a/plan.csv": f'{BOOKINGS},Note\n{FULL_WEEK},"two\n\n""lines"""',
        "a/allocations.csv": "Username\nann",
        "a/b/empty.csv": "",
        "a/_old/members.csv": MEMBERS_HEADER,
        "costs.csv": "Item,Price",
        "readme.txt": "Hello",
    }
    input_dir = write_uploads(tmp_path, files)
    output_dir = f"{tmp_path}/out"
    sheets = jobs.report_from_exports(spark, input_dir, output_dir, 3, 2)
    assert tuples(sheets[ALLOCATED], "acc", "note") == [("ann", 'two\n\n"lines"')]
    assert dict(
        tuples(spark.read.parquet(f"{output_dir}/intake/rejected_files").drop("kind"))
    ) == {
        "a/allocations.csv": "lacks From Date,To Date,Hours / Day",
        "a/b/empty.csv": "empty or hidden",
        "a/_old/members.csv": "empty or hidden",
        "costs.csv": "neither a members nor an allocation sheet",
        "readme.txt": "not named .csv",
    }
    with pytest.raises(InputError, match="no usable allocations file"):
        patterns = {"members": "all_members.CSV", "allocations": "*/pla_.csv"}
        jobs.report_from_exports(spark, input_dir, output_dir, 3, 2, patterns=patterns)


def test_merges_multiline_records_and_isolates_unmatched_quotes(spark):
    records = [
        'a,5" disk',
        'b,"x\ny",c',
        'c,"never closed',
        "d,plain",
        'e,"x\ny","z\n"',
    ]
    records += ['"\n"', '"\n"', 'f,"x\n"']
    numbered_lines = enumerate("\n".join(records).split("\n"), 1)
    lines = [
        {"file_path": "f", "line_no": line_no, "line": text}
        for line_no, text in numbered_lines
    ]
    merged = merge_multiline_records(table(spark, "export_lines", lines)).orderBy(
        "line_no"
    )
    assert [row.line for row in merged.collect()] == records
