"""Generate synthetic tables dense with edge cases that are rare in real data.

Accounts, projects, dates and times are sampled from small pools so that nulls, duplicates, ties,
overlaps, inverted ranges and week, month and year boundaries occur in combination.
"""

from datetime import date, datetime, timedelta
from random import Random

ACCOUNTS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "anna",
    "bob",
    "bo",
    "P1",
    "é",
    "e\u0301",
    "😀",
]
ACCOUNTS += ["\uffee", *(f"user{number}" for number in range(16))]
UNMATCHED_USERNAMES = [
    "\tANN\u00a0",
    "an",
    "annn",
    "nan",
    "x",
    "É",
    "😀😀",
    "user",
    "user1x",
    "q" * 70,
]
PROJECTS = [None, "", "P1", "p1", "P2", "P3", "P4", "😀", "\uffee"]
TITLES = [None, "", "Developer", "Developer", "Tester"]
HOURS = [None, 0, -8, 8, 8, 8, 8, 4, 4, 4, 2, 16, 30, "4.1", "3.8", "0.1"]
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "2022-10-12 2022-12-31 2023-01-31 2023-03-03 2023-03-06 2023-03-06 2023-03-13 2023-04-01 "
        "2023-07-31 2023-09-30 2023-10-02 2023-12-29 2024-01-01 2024-12-30"
    ).split()
]
RAW_NUMERIC_INPUTS = [
    None,
    "",
    "3",
    " 2\t",
    "+05",
    "-1",
    "0",
    "6",
    "7",
    "13",
    "4",
    "2.0",
    "٣",
    "9" * 30,
    "1\n",
]
RAW_NUMERIC_INPUTS += ["0" * 30 + "1", "\u00a03", "\v2\f", "+", "1 2"]


def _random_date_range(
    draw: Random, lengths: list[int], missing: float
) -> tuple[date | None, date | None]:
    start = draw.choice(BOUNDARY_DATES) + timedelta(
        draw.choice([-7, -1, 0, 0, 0, 1, 2, 5])
    )
    end = start + timedelta(draw.choice(lengths))
    return tuple(None if draw.random() < missing else bound for bound in (start, end))


def _random_employee(draw: Random) -> dict:
    unit_from, unit_to = _random_date_range(
        draw, [-3, 0, 30, 120, 400, 400], missing=0.35
    )
    off_from, off_to = _random_date_range(draw, [-1, 0, 1, 4, 20], missing=0.15)
    return {
        "name": draw.choice([None, "", "Ann", 'Bob, "Jr"']),
        "acc": draw.choice(ACCOUNTS),
        "branch": draw.choice([None, "", "North", "north"]),
        "job_title": draw.choice(TITLES),
        "unit_from": unit_from,
        "unit_to": date.max if draw.random() < 0.1 else unit_to,
        "off_type": draw.choice([None, None, "", "Annual", "Sick"]),
        "off_from": off_from,
        "off_to": off_to,
    }


def _random_allocation(draw: Random) -> dict:
    from_date, to_date = _random_date_range(
        draw, [-2, -1, 0, 1, 4, 4, 4, 6, 11, 11, 40], missing=0.04
    )
    return {
        "username": draw.choice(
            [None] * 8 + ["ann"] * 15 + ACCOUNTS + UNMATCHED_USERNAMES
        ),
        "project": draw.choice(PROJECTS),
        "from_date": from_date,
        "to_date": date(2026, 1, 1) if draw.random() < 0.01 else to_date,
        "hours_per_day": draw.choice(HOURS),
        "role": draw.choice(TITLES),
        "name": draw.choice([None, "Build"]),
        "note": draw.choice([None, "", 'two\nlines, "quoted"']),
    }


def _generate_sheet(draw: Random, make_row, id_column: str, count: int) -> list[dict]:
    rows = [make_row(draw) for _ in range(count)]
    rows += draw.choices(rows, k=count // 8)
    ids = draw.sample(range(-5, 2 * count), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_change_feed(
    draw: Random, make_row, id_column: str, snapshot: list[dict], count: int
) -> list[dict]:
    targets = draw.sample(snapshot, count // 5) + [
        make_row(draw) | {id_column: 10**12 + n} for n in range(5)
    ]
    feed = []
    for change_id in draw.sample(range(10 * count), count):
        target = draw.choice(targets)
        op = draw.choice(["insert", "update", "update", "delete"])
        values = draw.choice(
            [{}, target] if op == "delete" else [target, make_row(draw)]
        )
        changed_at = datetime.combine(draw.choice(BOUNDARY_DATES), datetime.min.time())
        changed_at += timedelta(seconds=draw.choice([0, 0, -1, 60, 7200]))
        delay = timedelta(seconds=draw.choice([-0.5, 0, 1, 86400, 86400.000001, 4e6]))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        feed.append(
            values
            | timestamps
            | {"change_id": change_id, id_column: target[id_column], "op": op}
        )
    return feed + draw.choices(feed, k=count // 5)


def _generate_export_lines(draw: Random) -> list[dict]:
    dates = ["2023-03-06", "2023-03-10 09:30:00", '"2023-03-10"', ""] * 9
    dates += [
        "2023-02-30",
        "2023-3-6",
        "2023-03-06 24:00:00",
        " 2023-03-06",
        "0000-01-01",
    ]
    hours = ["8", "8", "4", "", "-0.00005", "1234567.123456"] * 3
    hours += ["12345678", "8.", "+8", '"4,5"']
    texts = ["ann", "bob", "cy", " ann ", '"a,""b"""', '""', "", "é"] * 9 + [
        'a"b',
        '"a',
        '"a"b',
    ]
    members_header = (
        "Acc,Name,Branch,Job Title,In SDU From,In SDU To,Off Type,Off From,Off To"
    )
    headers = {
        "a/members.csv": "\ufeff" + members_header,
        "B/members.csv": members_header + ",Acc,,Checked",
        "c/members.csv": members_header.lower(),
        "a/allocations.csv": '\ufeff"Hours / Day",Username,From Date,To Date',
        "B/old-allocations.csv": "Username,Project,From Date,To Date,Hours / Day,Name,Note,To Date",
        "c/allocations.csv": '"Username,From Date,To Date,Hours / Day',
        "c/notes.csv": members_header,
    }
    lines = [
        {"file_path": "headless/members.csv", "line_no": 2, "line": members_header}
    ]
    for path, header in headers.items():
        pools = [
            (
                dates
                if "From" in name or "To" in name
                else hours if "Hours" in name else texts
            )
            for name in header.split(",")
        ]
        body = [",".join(map(draw.choice, pools)) for _ in range(25)]
        body += ["", " ", header, header.lstrip("\ufeff"), body[0] + ",", body[1]]
        lines += [
            {"file_path": path, "line_no": line_no, "line": line}
            for line_no, line in enumerate([header, *body], 1)
        ]
    return lines


def _generate_work_orders(draw: Random, allocations: list[dict]) -> list[dict]:
    """Generate matching, date-swapped, mismatched and orphaned work orders for the allocations."""
    orders = []
    fields = ("from_date", "to_date", "hours_per_day")
    for allocation in draw.choices(allocations, k=len(allocations)):
        swapped = allocation | {
            "from_date": allocation["to_date"],
            "to_date": allocation["from_date"],
        }
        source = draw.choice(
            [allocation, allocation, swapped, _random_allocation(draw)]
        )
        values = {field: source[field] for field in fields if draw.random() < 0.8}
        orders.append(values | {"alloc_row_id": allocation["alloc_row_id"]})
    return [*orders, orders[0] | {"alloc_row_id": 10**12}]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    draw = Random(seed)
    employees = _generate_sheet(draw, _random_employee, "emp_row_id", 60)
    allocations = _generate_sheet(draw, _random_allocation, "alloc_row_id", 400)
    return {
        "employees": employees,
        "allocations": allocations,
        "employee_changes": _generate_change_feed(
            draw, _random_employee, "emp_row_id", employees, 100
        ),
        "allocation_changes": _generate_change_feed(
            draw, _random_allocation, "alloc_row_id", allocations, 300
        ),
        "export_lines": _generate_export_lines(draw),
        "report_requests": [
            {"requested_at": "2023-05-01", "month_text": month, "week_text": week}
            for month in RAW_NUMERIC_INPUTS
            for week in RAW_NUMERIC_INPUTS
        ],
        "work_orders": _generate_work_orders(draw, allocations),
    }
