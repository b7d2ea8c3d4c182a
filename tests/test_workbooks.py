"""Tests for XLSX ingestion and per-unit reports, using synthetic files and a naive reader."""

import csv
import io
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html import unescape
from pathlib import Path
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from crewload import jobs
from crewload.plans import streams, uploads
from crewload.schema import (
    ALLOCATED,
    ALLOCATION_HEADERS,
    IDLE,
    MEMBER_HEADERS,
    NOT_FULL,
    SHEETS,
    SUMMARY,
    TOTAL,
    InputError,
)
from crewload.sources import xlsx
from crewload.sources.intake import load_workbooks
from crewload.sources.unit_workbooks import (
    get_published_reports_path,
    write_unit_workbooks,
    read_report_summaries,
)
from crewload.sources.workbooks import (
    read_workbook_folder,
    parse_sheet_blocks,
    stream_workbook_folder,
)
from crewload.streaming.uploads import WorkbookIngestion
from tests.helpers import get_file_mtimes, run_named_query, table, tuples, write_data

BOOKING_HEADER = ["Username", "From Date", "To Date", "Hours / Day"]
REQUIRED_HEADERS = {"members": list(MEMBER_HEADERS), "allocations": BOOKING_HEADER}
COLUMNS = {"members": MEMBER_HEADERS, "allocations": ALLOCATION_HEADERS}
MONDAY = date(2023, 3, 6)
FRIDAY = date(2023, 3, 10)


def make_workbook(*rows, edit=None) -> bytes:
    """Build a single-sheet workbook. ``edit`` may mutate its parts, a dict of XML text by name."""
    original, edited = io.BytesIO(), io.BytesIO()
    xlsx.write_tabs(original, [("Sheet", rows)])
    with ZipFile(original) as source, ZipFile(edited, "w") as target:
        parts = {name: source.read(name).decode() for name in source.namelist()}
        if edit:
            edit(parts)
        for name, text in parts.items():
            target.writestr(name, text)
    return edited.getvalue()


def with_rows(raw_rows: str, date1904: bool = False):
    def edit(parts):
        sheet_path = "xl/worksheets/sheet1.xml"
        workbook_path = "xl/workbook.xml"
        parts[sheet_path] = parts[sheet_path].replace(
            "</sheetData>", f"{raw_rows}</sheetData>"
        )
        if date1904:
            parts[workbook_path] = parts[workbook_path].replace(
                "<sheets>", '<workbookPr date1904="true"/><sheets>'
            )

    return edit


def make_upload(
    path: str, content: bytes, kind: str = "allocations", unit: str = "unit"
) -> dict:
    metadata = {"file_path": path, "org_unit": unit, "kind": kind}
    return metadata | {"modified_at": "2023-03-01", "content": content}


def test_all_cell_types_are_parsed_or_reported_as_unparseable(spark, tmp_path):
    raw_rows = """
        <row r="7"><c t="inlineStr"><is><r><t>a</t></r><r><t>nn</t></r><rPh><t>x</t></rPh></is></c>
          <c><v>44991.75</v></c><c t="d"><v>2023-03-10T00:00:00</v></c>
          <c><f>1/3</f><v>5E-5</v></c></row>
        <row><c r="B8" s="1"/></row>
        <row><c r="A9" t="str"><f>A1</f><v>bob</v></c><c r="D9" t="e"><v>#N/A</v></c>
          <c r="E9" t="b"><v>1</v></c></row>"""
    rows = [
        [" é\r_x0041_ ", "2023-03-06", "2023-02-30", "-2.50005"],
        [7, 59, 60, "8h"],
        ["", 1e300, -1, 1e9],
    ]
    files = [
        make_upload(
            "a",
            make_workbook(
                [*BOOKING_HEADER, "Checked"], *rows, edit=with_rows(raw_rows)
            ),
        ),
        make_upload(
            "b",
            make_workbook(
                BOOKING_HEADER, ["cy", 0, 43529, 8], edit=with_rows("", True)
            ),
        ),
    ]
    loaded = load_workbooks(table(spark, "workbooks", files), str(tmp_path))
    columns = (
        "file_path",
        "row_no",
        "username",
        "from_date",
        "to_date",
        "hours_per_day",
        "extra",
    )
    assert tuples(loaded["allocations"], *columns) == [
        ("a", 2, " é\r_x0041_ ", MONDAY, None, Decimal("-2.5001"), {}),
        ("a", 3, "7", date(1900, 2, 28), None, None, {}),
        ("a", 4, None, None, None, None, {}),
        ("a", 7, "ann", MONDAY, FRIDAY, Decimal("0.0001"), {}),
        ("a", 9, "bob", None, None, None, {"Checked": "TRUE"}),
        ("b", 2, "cy", date(1904, 1, 1), MONDAY, 8, {}),
    ]
    assert tuples(loaded["unconverted_cells"], "row_no", "value") == [
        (2, "2023-02-30"),
        (3, "60"),
        (3, "8h"),
        (4, "-1"),
        (4, "1000000000.0"),
        (4, "1e+300"),
        (9, "#N/A"),
    ]


def test_rejects_invalid_files_in_folder(spark, tmp_path):
    valid_workbook = make_workbook(BOOKING_HEADER, ["ann", MONDAY, FRIDAY, 8])
    # The corruption in these files is synthetic.
    files = {
        "a b/allocations.xlsx": valid_workbook,
        "a b/allocations cut.xlsx": valid_workbook[:-40],
        "a b/allocations flipped.xlsx": valid_workbook.replace(b"ann", b"bob"),
        "a b/allocations torn.xlsx": make_workbook(
            BOOKING_HEADER, ["cy"], edit=with_rows("<row>")
        ),
        "c/members.xlsx": make_workbook(
            ["name", "Acc", "Branch", *list(MEMBER_HEADERS)[4:]], ["Ann"]
        ),
        "c/allocations empty.xlsx": b"",
        "c/notes.xlsx": make_workbook(),
        "c/partial.xlsx": make_workbook(
            edit=lambda parts: parts.pop("[Content_Types].xml")
        ),
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    loaded = load_workbooks(
        read_workbook_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    assert tuples(loaded["files"], "file_path", "verdict", "missing", "data_rows") == [
        ("a b/allocations cut.xlsx", "unreadable", None, None),
        ("a b/allocations flipped.xlsx", "unreadable", None, None),
        ("a b/allocations torn.xlsx", "unreadable", None, None),
        ("a b/allocations.xlsx", "ok", None, 1),
        ("c/allocations empty.xlsx", "unreadable", None, None),
        ("c/members.xlsx", "missing_columns", "Name,Job Title", 1),
        ("c/notes.xlsx", "ok", None, 0),
        ("c/partial.xlsx", "unreadable", None, None),
    ]
    reasons = dict(tuples(loaded["rejected_files"], "file_path", "reason"))
    assert all(reasons.values()) and set(reasons) == set(files) - {
        "a b/allocations.xlsx"
    }
    assert tuples(loaded["allocations"], "org_unit", "username") == [("a b", "ann")]


def test_sheet_is_parsed_in_blocks_with_shared_header(spark, tmp_path):
    accounts = [f"p{i}" for i in range(250)]
    content = make_workbook(
        BOOKING_HEADER, *([acc, MONDAY, FRIDAY, 8] for acc in accounts)
    )
    files_df = table(spark, "workbooks", [make_upload("a", content)])
    assert tuples(parse_sheet_blocks(files_df).selectExpr("count(header)")) == [(4,)]
    loaded = load_workbooks(files_df, str(tmp_path))
    assert tuples(loaded["files"], "header", "data_rows") == [(BOOKING_HEADER, 250)]
    assert sorted(tuples(loaded["allocations"], "row_no", "username")) == [
        *enumerate(accounts, 2)
    ]


def naive_rows(content: bytes) -> dict[int, dict] | None:
    """Parse the first sheet with regexes into values keyed by row number and column letter."""
    if b"PK\x05\x06" not in content[-22:]:
        return None
    with ZipFile(io.BytesIO(content)) as package:
        parts = {name: package.read(name).decode() for name in package.namelist()}

    def extract_text(xml):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("</si>")
    ]
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    target = re.search(rf'Id="{rel_id}"[^>]*Target="([^"]+)"', rels_xml)
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )
    rows = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for column, row_no, attrs, body in re.findall(
        cell_pattern, parts[f"xl/{target[1]}"], re.S
    ):
        raw_value = "".join(re.findall("<v>(.*)</v>", body))
        if 't="s"' in attrs or "inlineStr" in attrs:
            value = shared_strings[int(raw_value)] if raw_value else extract_text(body)
        else:
            value = None if 't="e"' in attrs else (Decimal(raw_value), epoch)
        rows.setdefault(int(row_no), {})[column] = value
    return rows


def naive_value(header: str, value):
    if value is not None and header == "Hours / Day":
        text = str(value[0]) if isinstance(value, tuple) else value
        decimal_match = re.fullmatch(r"-?\d+(\.\d+)?", text)
        return (
            Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if decimal_match
            else None
        )
    if value is not None and re.search(r"\b(From|To)\b", header):
        if isinstance(value, tuple):
            return value[1] + timedelta(int(value[0]))
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None
    return value


@pytest.fixture(scope="module")
def naive_files(sample_dir) -> list[dict]:
    """Return the sample workbooks sorted by path, each with its audit result and typed rows."""
    files = (
        pq.read_table(f"{sample_dir}/workbooks.parquet")
        .sort_by("file_path")
        .to_pylist()
    )
    for file in files:
        rows = naive_rows(file["content"])
        file |= {
            "verdict": "unreadable",
            "missing": None,
            "data_rows": None,
            "rows": {},
        }
        if rows is not None:
            column_letters = {header: letter for letter, header in rows.pop(1).items()}
            missing = ",".join(
                name
                for name in REQUIRED_HEADERS[file["kind"]]
                if name not in column_letters
            )
            status = "missing_columns" if missing else "ok"
            file |= {
                "verdict": status,
                "missing": missing or None,
                "data_rows": len(rows),
            }
            file["headings"] = [] if missing else list(column_letters)
            file["cells"] = [
                {
                    header: naive_value(header, row.get(column_letters[header]))
                    for header in column_letters
                }
                for row in ([] if missing else rows.values())
            ]
            for row_no in [] if missing else rows:
                file["rows"][row_no] = {
                    name: naive_value(
                        header, rows[row_no].get(column_letters.get(header))
                    )
                    for header, name in COLUMNS[file["kind"]].items()
                }
    return files


def naive_report(files: list[dict], work_dir) -> list[tuple]:
    members, bookings = (
        [row for file in files if file["kind"] == kind for row in file["rows"].values()]
        for kind in COLUMNS
    )
    allocations = [
        {k: v for k, v in row.items() if k != "alloc_name"} for row in bookings
    ]
    data_dir = write_data(work_dir, employees=members, allocations=allocations)
    return [
        (
            row["sheet"],
            row["label"],
            row["headcount"],
            row["alloc_row_id"] and bookings[row["alloc_row_id"] - 1]["project"],
            row["emp_row_id"] and members[row["emp_row_id"] - 1]["name"],
        )
        for row in run_named_query(data_dir, "weekly_report")
    ]


def group_by_unit(files: list[dict]) -> dict[str, list[dict]]:
    return {
        f["org_unit"]: [g for g in files if g["org_unit"] == f["org_unit"]]
        for f in files
    }


def is_ready(files: list[dict]) -> bool:
    return {file["kind"] for file in files if file["verdict"] == "ok"} == set(COLUMNS)


def test_audit_matches_naive_reader(spark, sample_dir, naive_files):
    audit_df = uploads.workbook_intake_audit(spark, sample_dir)
    expected = [tuple(file[name] for name in audit_df.columns) for file in naive_files]
    assert tuples(audit_df) == sorted(expected, key=repr)


def test_raw_cells_match_naive_reader(spark, sample_dir, naive_files):
    expected = [
        (file["file_path"], row_no, ord(letter) - ord("A") + 1, rows[1][letter], text)
        for file in naive_files
        if (rows := naive_rows(file["content"]))
        for row_no in rows.keys() - {1}
        for letter, value in rows[row_no].items()
        if (text := str(value[0]) if isinstance(value, tuple) else value)
    ]
    assert tuples(uploads.ingest_workbooks(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        ("members", uploads.ingest_member_workbooks),
        ("allocations", uploads.ingest_allocation_workbooks),
    ],
)
def test_typed_rows_match_naive_reader(spark, sample_dir, naive_files, kind, job):
    expected = [
        (file["file_path"], row_no, *row.values())
        for file in naive_files
        if file["kind"] == kind
        for row_no, row in file["rows"].items()
    ]
    assert expected and tuples(job(spark, sample_dir)) == sorted(expected, key=repr)


def test_company_report_matches_naive_report(spark, sample_dir, naive_files, tmp_path):
    expected = sorted(naive_report(naive_files, tmp_path), key=repr)
    assert (
        expected
        and tuples(uploads.workbook_weekly_report(spark, sample_dir)) == expected
    )


def test_unit_reports_match_naive_reports(spark, sample_dir, naive_files, tmp_path):
    expected = [
        (unit, label, headcount, None if label == TOTAL else headcount)
        for unit, files in group_by_unit(naive_files).items()
        if is_ready(files)
        for sheet, label, headcount, *_ in naive_report(files, tmp_path / unit)
        if sheet == SUMMARY
    ]
    summaries_df = uploads.unit_report_workbooks(spark, sample_dir)
    assert expected and tuples(summaries_df) == sorted(expected, key=repr)


def test_streamed_uploads_are_loaded_exactly_once(
    spark, sample_dir, naive_files, tmp_path
):
    expected = [
        (
            unit,
            len(files),
            sum(file["verdict"] != "ok" for file in files),
            *(
                sum(len(file["rows"]) for file in files if file["kind"] == kind)
                for kind in COLUMNS
            ),
            is_ready(files),
            max(file["modified_at"] for file in files),
        )
        for unit, files in group_by_unit(naive_files).items()
    ]
    for _ in ("first run", "resumed run"):
        units_df = streams.stream_workbook_intake(spark, sample_dir, str(tmp_path))
        assert tuples(units_df) == sorted(expected, key=repr)
    for name, count_index in (
        ("rejected_files", 2),
        ("employees", 3),
        ("allocations", 4),
    ):
        stored_df = spark.read.parquet(f"{tmp_path}/{name}/patch")
        assert stored_df.count() == sum(unit[count_index] for unit in expected)


def test_unit_becomes_ready_once_required_files_arrive(spark, tmp_path):
    (tmp_path / "in/north").mkdir(parents=True)
    ingestion = WorkbookIngestion(spark, f"{tmp_path}/out")
    states = []
    for kind, header in REQUIRED_HEADERS.items():
        (tmp_path / f"in/north/{kind}.xlsx").write_bytes(make_workbook(header, ["ann"]))
        ingestion.start(
            stream_workbook_folder(spark, f"{tmp_path}/in")
        ).awaitTermination()
        states += tuples(
            ingestion.units(), "org_unit", "member_rows", "allocation_rows", "ready"
        )
    assert states == [("north", 1, 0, False), ("north", 1, 1, True)]


def make_unit_uploads(unit: str, hours: int) -> list[dict]:
    members = make_workbook(list(MEMBER_HEADERS), ["Ann <&>", "ann"])
    rows = ["ann", MONDAY, FRIDAY, hours, "Acme"], ["ann", MONDAY, MONDAY, 0]
    bookings = make_workbook([*BOOKING_HEADER, f"Client of {unit}"], *rows)
    return [
        make_upload(f"{unit}/m", members, "members", unit),
        make_upload(f"{unit}/a", bookings, unit=unit),
    ]


def test_writes_one_report_per_unit_and_restart_adds_missing_reports(spark, tmp_path):
    output_dir = tmp_path / "unit reports"
    initial_files = make_unit_uploads("north", 8) + make_unit_uploads("lonely", 8)[:1]
    jobs.report_per_unit(
        spark, table(spark, "workbooks", initial_files), str(output_dir), 3, 2
    )
    mtimes_before = get_file_mtimes(output_dir / "reports/1")
    assert list(mtimes_before) == ["north.xlsx"]

    all_files_df = table(
        spark,
        "workbooks",
        initial_files + make_unit_uploads("../N", 0) + make_unit_uploads("", 4),
    )
    units_df = jobs.report_per_unit(spark, all_files_df, str(output_dir), 3, 2)
    assert mtimes_before.items() < get_file_mtimes(output_dir / "reports/1").items()
    assert not get_file_mtimes(output_dir / "_unfinished")
    statuses_df = read_report_summaries(units_df, str(output_dir)).filter(
        f"type != '{TOTAL}'"
    )
    assert tuples(statuses_df) == [
        ("", "Not full Allocated", 1, 1),
        ("../N", "IDLE", 1, 1),
        ("north", "Allocated", 1, 1),
    ]
    unreported_df = spark.read.parquet(f"{output_dir}/unreported_units")
    assert tuples(unreported_df) == [("lonely", "no usable allocations workbook")]

    _, tabs = xlsx.read_tabs((output_dir / "reports/1/north.xlsx").read_bytes(), None)
    assert [(name, len(rows)) for name, rows in tabs.items()] == list(
        zip(SHEETS, (3, 2, 1, 1))
    )
    record = dict(zip(*(row.fields for row in tabs["Allocated"]), strict=False))
    assert (record["name"], record["alloc_row_no"], record["date"]) == (
        "Ann <&>",
        "2",
        "44991",
    )
    assert [item for item in record.items() if "Client" in item[0]] == [
        ("Client of north", "Acme")
    ]
    with pytest.raises(ValueError, match="holds the reports of 2023-03-06"):
        jobs.report_per_unit(spark, all_files_df, str(output_dir), 3, 3)


def test_roster_exceeding_max_rows_is_split_across_sheets(spark, tmp_path):
    idle_df = spark.createDataFrame(
        [("u", acc) for acc in "abcde"], "org_unit string, acc string"
    )
    units_df = idle_df.select("org_unit").distinct()
    write_unit_workbooks(units_df, {IDLE: idle_df}, str(tmp_path), max_rows=2)
    _, tabs = xlsx.read_tabs((tmp_path / "reports/1/u.xlsx").read_bytes(), None)
    assert {name: [row.fields[0] for row in rows] for name, rows in tabs.items()} == {
        "IDLE": ["acc", "a", "b"],
        "IDLE (2)": ["acc", "c", "d"],
        "IDLE (3)": ["acc", "e"],
    }


def test_large_sheet_round_trips():
    rows = [[f"row {i}"] for i in range(25_000)]
    _, tabs = xlsx.read_tabs(make_workbook(*rows), 1)
    assert not isinstance(tabs["Sheet"], list)
    assert [row.fields for row in tabs["Sheet"]] == rows
    with pytest.raises(SyntaxError):
        xlsx.read_tabs(make_workbook(*rows, edit=with_rows("<row>")), 1)


def test_failed_write_leaves_no_partial_file(spark, tmp_path, monkeypatch):
    def fail_mid_write(stream, *_):
        stream.write(b"PK")
        raise OSError("no space left")

    idle_df = spark.createDataFrame([("u", "ann")], "org_unit string, acc string")
    with monkeypatch.context() as patched, pytest.raises(
        PythonException, match="no space left"
    ):
        patched.setattr(xlsx, "write_tabs", fail_mid_write)
        write_unit_workbooks(idle_df.select("org_unit"), {IDLE: idle_df}, str(tmp_path))
    assert not get_file_mtimes(tmp_path)
    assert (
        write_unit_workbooks(idle_df.select("org_unit"), {IDLE: idle_df}, str(tmp_path))
        == 1
    )


def test_rerun_rewrites_only_reports_affected_by_new_uploads(spark, tmp_path):
    initial_files = make_unit_uploads("north", 4) + make_unit_uploads("south", 4)
    jobs.report_per_unit(
        spark, table(spark, "workbooks", initial_files), str(tmp_path), 3, 2
    )
    mtimes_before = get_file_mtimes(tmp_path / "reports/1")
    new_file = make_upload(
        "north/b",
        make_workbook(BOOKING_HEADER, ["ann", MONDAY, FRIDAY, 4]),
        unit="north",
    )
    units_df = jobs.report_per_unit(
        spark, table(spark, "workbooks", [*initial_files, new_file]), tmp_path, 3, 2
    )
    assert dict(
        mtimes_before.items() & get_file_mtimes(tmp_path / "reports/1").items()
    ).keys() == {"south.xlsx"}
    statuses_df = read_report_summaries(units_df, str(tmp_path)).filter(
        f"type != '{TOTAL}'"
    )
    assert tuples(statuses_df, "org_unit", "type") == [
        ("north", ALLOCATED),
        ("south", NOT_FULL),
    ]


@pytest.mark.parametrize("as_csv", [False, True])
def test_rerun_publishes_no_report_for_unit_with_corrupt_upload(
    spark, tmp_path, as_csv
):
    def publish_reports(files: list[dict], output_dir: Path) -> dict:
        files_df = table(spark, "workbooks", files)
        jobs.report_per_unit(
            spark, files_df, output_dir, 3, 2, uploaded_headings=True, as_csv=as_csv
        )
        read = bytes if as_csv else lambda content: xlsx.read_tabs(content, None)
        published_files = Path(get_published_reports_path(spark, output_dir)).iterdir()
        return {file.name: read(file.read_bytes()) for file in published_files}

    valid_batch = make_unit_uploads("a", 8) + make_unit_uploads("b", 4)
    # Use dummy bytes to simulate a corrupt file.
    corrupt_batch = [*valid_batch[:-1], make_upload("b/a", b"not a workbook", unit="b")]
    assert {name[0] for name in publish_reports(valid_batch, tmp_path / "rerun")} == {
        "a",
        "b",
    }
    mtimes_before = get_file_mtimes(tmp_path / "rerun/reports/1")
    fresh_reports = publish_reports(corrupt_batch, tmp_path / "fresh")
    assert publish_reports(corrupt_batch, tmp_path / "rerun") == fresh_reports and {
        name[0] for name in fresh_reports
    } == {"a"}
    assert get_file_mtimes(tmp_path / "rerun/reports/1") == mtimes_before


def test_infers_kind_from_header_when_filename_is_unrecognized(spark, tmp_path):
    (tmp_path / "in").mkdir()
    members, bookings = make_unit_uploads("north", 8)
    (tmp_path / "in/staff.xlsx").write_bytes(members["content"])
    (tmp_path / "in/bookings.xls").write_bytes(bookings["content"])
    with pytest.raises(InputError, match="no usable allocations file"):
        jobs.report_from_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/out", 3, 2)
    (tmp_path / "in/bookings.xlsx").write_bytes(bookings["content"])
    sheets = jobs.report_from_workbooks(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", 3, 2
    )
    assert tuples(sheets[ALLOCATED], "acc") == [("ann",)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/intake/rejected_files")
    assert tuples(rejected_df, "file_path") == [("bookings.xls",)]


def naive_cells(files: list[dict], work_dir) -> list[tuple]:
    naive_report(files, work_dir)
    members, bookings = (
        [row for file in files if file["kind"] == kind for row in file.get("cells", ())]
        for kind in COLUMNS
    )
    booking_headers = {
        h for f in files if f["kind"] == "allocations" for h in f.get("headings", ())
    }
    cells = []
    for row in run_named_query(str(work_dir), "weekly_report"):
        added_fields, booking_fields = {}, {}
        if row["sheet"] == SUMMARY:
            added_fields = {
                "Month": 3,
                "Week number": 2,
                "Acc": row["headcount"],
                "Type": row["label"],
            }
        if row["emp_row_id"]:
            person = members[row["emp_row_id"] - 1]
            added_fields = {
                name: person[name] for name in ("Name", "Acc", "Branch", "Job Title")
            }
        if row["alloc_row_id"]:
            added_fields |= dict.fromkeys(("project_duration", "all_date"), row["date"])
            added_fields |= {"Month": 3, "Week": 10, "Week number": 2}
            booking_fields = {
                h + "_x" * (h in added_fields): v
                for h, v in bookings[row["alloc_row_id"] - 1].items()
            }
            added_fields = {
                h + "_y" * (h in booking_headers): v for h, v in added_fields.items()
            }
        cells += [
            (
                row["sheet"],
                row["label"],
                header,
                str(v[0] if isinstance(v, tuple) else v),
            )
            for header, v in (booking_fields | added_fields).items()
            if v not in (None, "")
        ]
    return cells


def test_report_with_uploaded_headers_matches_naive_cells(
    spark, sample_dir, naive_files, tmp_path
):
    expected = [
        (unit, *cell)
        for unit, files in group_by_unit(naive_files).items()
        if is_ready(files)
        for cell in naive_cells(files, tmp_path / unit)
    ]
    cells_df = uploads.report_in_uploaded_headings(spark, sample_dir)
    assert expected and tuples(cells_df) == sorted(expected, key=repr)


def test_csv_disambiguates_colliding_headers_and_strict_mode_reports_invalid_row(
    spark, tmp_path
):
    header = [
        "Name",
        *BOOKING_HEADER,
        "Month",
        "Month_x",
        "Lot #2",
        "Lot #2",
        None,
        "Unused",
    ]
    rows = ["Setup", "ann", MONDAY, FRIDAY, 8, "May", "x", "left", "right", "loose"], [
        "",
        "ann",
    ]
    members = make_workbook(list(MEMBER_HEADERS), ['Lê, "A"', "ann"])
    files = [
        make_upload("u/plan 1.xlsx", make_workbook(header, *rows)),
        make_upload("u/staff.xlsx", members),
    ]
    patterns = {"members": "u/staff.xlsx", "allocations": "*/plan*"}
    job_args = spark, table(spark, "workbooks", files), str(tmp_path), 3, 2
    with pytest.raises(InputError, match="u/plan 1.xlsx, alloc_row_no 3 lacks a date"):
        jobs.report_per_unit(*job_args, strict=True, patterns=patterns)
    jobs.report_per_unit(
        *job_args, patterns=patterns, uploaded_headings=True, as_csv=True
    )
    assert set(get_file_mtimes(tmp_path / "reports/1")) == {
        f"unit.{sheet}.csv" for sheet in SHEETS
    }
    csv_text = (tmp_path / "reports/1/unit.Allocated.csv").read_text("utf-8")
    assert list(zip(*csv.reader(csv_text.splitlines()), strict=True)) == [
        *(("Name_x", "Setup"), ("Username", "ann"), ("From Date", "2023-03-06")),
        *(("To Date", "2023-03-10"), ("Hours / Day", "8.0000"), ("Month_x_x", "May")),
        *(
            ("Month_x", "x"),
            ("Lot #2", "left"),
            ("Unused", ""),
            ("project_duration", "2023-03-06"),
        ),
        *(
            ("all_date", "2023-03-06"),
            ("Month_y", "3"),
            ("Week", "10"),
            ("Week number", "2"),
        ),
        *(("Name_y", 'Lê, "A"'), ("Acc", "ann"), ("Branch", ""), ("Job Title", "")),
    ]
