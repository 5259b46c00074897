"""Generate a small dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.helpers import make_monthly_orders, write_tables
from vialflow.schema import (
    CSV_HEADERS,
    DATE_COLUMNS,
    LOCATION_COLUMNS,
    NUMBER_COLUMNS,
    RECORD_COLUMNS,
)

SKEWED_MEDICINE = "Velquorin 500"
NAMES = (
    *("Ombrathex", "OMBRATHEX", "Ombrathex ", "Tazrivane Forte", "", "missing"),
    *(
        "Abc 0.5%",
        "Abc-0/5%",
        "Érk 50µg",
        "Érk ½",
        "ｚ",
        "\U0001d400\U0001f48a",
        "a\nb",
        "../x",
    ),
)
CITIES = (
    ("Aldport", 12.5, 77.25),
    ("New Aldport", 12.5, 77.25),
    ("Brae, East", -33.9, -70.6),
    ("Zero", 0.0, 0.0),
    ("Pole", 90.0, 180.0),
    ("West", -88.0, -180.0),
    ("Far", math.inf, -math.inf),
    ("Half", 10.0, None),
    ("Nowhere", math.nan, 5.0),
    ("missing", None, None),
)
LOCATIONS = (
    *(city for city, _, _ in CITIES),
    "",
    "aldport",
    " Aldport",
    "__unknown",
    'Qu"ote',
)
STAGES = ("RMS", "Man", "Dis", "Ret", "Dis", "Ret", "dis", "Ret ", "", "missing")
QUANTITIES = (
    0,
    1,
    -15,
    10,
    100,
    1010,
    10_000,
    10_001,
    90_000,
    99_999,
    290_000,
    300_001,
    4_000_000_000,
)
NUMBER_STRINGS = (
    *(
        "644.0",
        " 70 ",
        "12.5",
        "1.2E+3",
        "+5",
        "-0",
        "0",
        ".5",
        "5.",
        "007",
        "1e-3",
        "1e400",
        "1e",
        "e5",
        ".",
    ),
    *(
        "12,500",
        "9d",
        "9f",
        "0x10",
        "1_000",
        "NaN",
        "Infinity",
        "-inf",
        "\t5",
        "5\n",
        "٣",
        "- 5",
        "",
        "  ",
    ),
)
DATE_STRINGS = (
    *(
        " 2024-02-29 ",
        "2023-02-29",
        "2023-13-01",
        "0000-01-01",
        "2024-00-10",
        "2024-1-5",
        "2024-01",
        "2024",
    ),
    *(
        "31/01/2022",
        "2024-01-05 10:00:00",
        "2024-01-05T",
        "+2024-01-05",
        "2024-01-05\n",
        "0",
        "pending",
        "",
        " ",
    ),
)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(1500)] + _make_patterned_orders()
    records += rng.choices(records[:1500], k=100)
    rng.shuffle(records)
    orders = [
        {
            **record,
            "row_id": row_id,
            "received_at": _random_received_at(rng, record.get("order_date")),
        }
        for row_id, record in zip(rng.sample(range(-50, 5000), len(records)), records)
    ]
    updates = [
        _random_update(rng, update_id, orders)
        for update_id in rng.sample(range(1000), 300)
    ]
    medicine_names = (SKEWED_MEDICINE, *NAMES[:8], "Never Ordered")
    return write_tables(
        data_dir,
        drug_orders=orders,
        order_updates=updates + rng.choices(updates, k=40) + updates[:1] * 150,
        order_exports=[
            {**_random_string_record(rng), "export_id": i}
            for i in rng.sample(range(-9, 999), 600)
        ],
        order_csv_lines=[
            line for file_id in range(-2, 40) for line in _random_csv_file(rng, file_id)
        ],
        order_entries=[
            _random_entry(rng, entry_id)
            for entry_id in rng.sample(range(-9, 2000), 900)
        ],
        medicines=[
            {"medicine_name": name, "medicine_id": f"M-{i}", "description": "Eases."}
            for i, name in enumerate(medicine_names)
        ],
        seasonal_factors=[
            {
                "medicine_name": name,
                "month_no": month_no,
                "factor": rng.choice((0.85, 1.05, 1.15, 2.2)),
            }
            for name in medicine_names
            for month_no in rng.sample(range(0, 14), rng.choice((0, 3, 14)))
        ]
        + [
            {"medicine_name": "Constant", "month_no": month_no, "factor": 1.15}
            for month_no in range(1, 13)
        ],
        cities=[dict(zip(("city", "latitude", "longitude"), city)) for city in CITIES],
    )


def _make_patterned_orders() -> list[dict]:
    return [
        *make_monthly_orders("Constant", [700] * 40),
        *make_monthly_orders("Straight", [5 + 2 * step for step in range(60)]),
        *make_monthly_orders("Returned", [-40 - step % 5 for step in range(30)]),
        *make_monthly_orders("Just Short", range(23), date(2023, 2, 1)),
        *make_monthly_orders("Just Enough", range(24), date(2023, 1, 1)),
        *make_monthly_orders("Paused", range(26), date(2020, 5, 1)),
        *make_monthly_orders("Paused", [90], date(2024, 11, 1)),
        *make_monthly_orders("Early", [9], date(2018, 3, 1)),
        *make_monthly_orders("Early", [4], date(2025, 4, 1)),
        {"medicine_name": "Undated", "order_qty": 5},
        {"medicine_name": "Unsized", "order_date": date(2024, 6, 30)},
        {},
    ]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        column: None if rng.random() < 0.07 else value for column, value in row.items()
    }


def _random_quantity(rng: random.Random) -> int:
    return (
        rng.choice(QUANTITIES[:-1])
        if rng.random() < 0.3
        else int(rng.paretovariate(1.2) * 500)
    )


def _random_record(rng: random.Random) -> dict:
    as_of = date(2024, 12, 31)
    order_date = as_of - timedelta(
        days=rng.choice((-3, 0, 1, 183, 184, *rng.sample(range(1800), 25)))
    )
    expiry_date = rng.choice(
        (
            order_date + timedelta(days=rng.choice((-5, 179, 180, 400, 1095, 1096))),
            as_of + timedelta(days=rng.choice((-1, 0, 1, 30, 31, 90, 91, 180, 181))),
        )
    )
    record = {
        "medicine_id": f"M-{rng.randrange(3)}",
        "order_id": f"O-{rng.randrange(1200)}",
        "medicine_name": SKEWED_MEDICINE if rng.random() < 0.35 else rng.choice(NAMES),
        "description": rng.choice(
            ("Eases.", "Eases.", "", ' Calms "hum", \\ mostly ', "x" * 3000)
        ),
        "batch_number": rng.choice(("B-1", "B-1", "B-2", "b-1", "")),
        "order_date": order_date,
        "order_qty": QUANTITIES[-1] if rng.random() < 0.001 else _random_quantity(rng),
        "stage": rng.choice(STAGES),
        "days_in_stage": rng.choice((0, -2, 7, 30, (as_of - order_date).days)),
        "expiry_date": expiry_date,
        "days_to_expiry": rng.choice((0, 1, -20, (expiry_date - as_of).days)),
        "distributor_stock": _random_quantity(rng),
        "stock_status": rng.choice(("Understock", "Optimal", "Overstock", "0", None)),
        "sales_qty": rng.choice((_random_quantity(rng), None)),
        "sale_date": order_date
        + timedelta(days=rng.choice((-10, 0, 1, rng.randrange(300)))),
        **{
            name: "Aldport" if rng.random() < 0.35 else rng.choice(LOCATIONS)
            for name in LOCATION_COLUMNS
        },
    }
    return _inject_nulls(rng, record)


def _random_received_at(rng: random.Random, order_date: date | None) -> datetime:
    order_date = order_date or date(2022, 2, 2)
    cutoff = datetime(
        order_date.year + order_date.month // 12, order_date.month % 12 + 1, 8
    )
    return cutoff + rng.choice(
        (
            timedelta(0),
            -timedelta(microseconds=1),
            timedelta(hours=rng.randrange(-900, 99)),
        )
    )


def _random_update(rng: random.Random, update_id: int, orders: list[dict]) -> dict:
    return {
        **_random_record(rng),
        **(
            {rng.choice(LOCATION_COLUMNS): rng.choice(("Newtown", "Ötztal"))}
            if rng.random() < 0.2
            else {}
        ),
        "update_id": update_id,
        "row_id": rng.choice(
            (rng.choice(orders[:150])["row_id"], rng.randrange(6000, 6040))
        ),
        "changed_at": datetime(2025, 1, rng.randrange(1, 4)),
    }


def _random_entry(rng: random.Random, entry_id: int) -> dict:
    entry_fields = {
        "order_no": rng.randrange(-5, 500),
        "batch_no": rng.choice((None, rng.randrange(-3, 9999))),
        "stage_days": rng.randrange(30),
        **{
            name: _random_quantity(rng)
            for name in ("base_qty", "counted_stock", "sold_qty")
        },
    }
    return {
        **_random_record(rng),
        **_inject_nulls(rng, entry_fields),
        "entry_id": entry_id,
    }


def _random_string_record(rng: random.Random) -> dict:
    record = {
        column: None if value is None else str(value)
        for column, value in _random_record(rng).items()
    }
    for columns, edge_cases in (
        (NUMBER_COLUMNS, NUMBER_STRINGS),
        (DATE_COLUMNS, DATE_STRINGS),
    ):
        record.update(
            {column: rng.choice(edge_cases) for column in columns if rng.random() < 0.2}
        )
    return record


def _random_csv_line(rng: random.Random, fields: list[str | None]) -> str:
    def quote_field(field: str) -> str:
        needs_quotes = '"' in field or "," in field or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    line = ",".join(quote_field(field or "") for field in fields)
    pos = rng.randrange(len(line) + 1)
    corrupted_lines = (
        "",
        line[:pos],
        line + ",",
        f'{line[:pos]}"{line[pos:]}',
        " " + line,
        line + '""',
    )
    return rng.choice(corrupted_lines) if rng.random() < 0.2 else line


def _random_csv_file(rng: random.Random, file_id: int) -> list[dict]:
    columns = rng.sample(RECORD_COLUMNS, rng.choice((20, 20, 20, 18, 12)))
    headers = [
        rng.choice(("{}", "{}", " {}  ")).format(CSV_HEADERS[column])
        for column in columns
    ]
    extra_headers = rng.sample(
        ("Name", "Order Date", "order date", "Remarks", "", "\tName"),
        rng.choice((0, 0, 2)),
    )
    lines = [_random_csv_line(rng, headers + extra_headers)]
    for _ in range(rng.choice((0, 1, 8, 40))):
        record = _random_string_record(rng)
        lines.append(
            _random_csv_line(
                rng,
                [record[column] for column in columns] + ["extra"] * len(extra_headers),
            )
        )
    line_numbers = sorted(rng.sample(range(-3, 99), len(lines)))
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in zip(line_numbers, lines)
    ]
    return rng.sample(rows, len(rows))
