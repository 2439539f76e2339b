"""Generate a small random shop dataset in which nearly every row is an edge case.

All names, contact details and corrupted records are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from shelfline.schema import ColumnSpec, TableSpec
from shelfline.shop import STORED_TABLES

_INT_MAX = 2**31 - 1
_BOUNDARY_TIMES = [
    datetime(2025, 8, 1, 12),
    datetime(2025, 2, 28, 12),
    datetime(2024, 9, 29, 2, 30),
    datetime(2025, 1, 1),
]
_TIMES = [
    boundary + timedelta(days=days, seconds=seconds)
    for boundary in _BOUNDARY_TIMES
    for days in (0, 30)
    for seconds in (-1, 0, 1)
]
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    " a",
    'say "hi", twice',
    "line\r\nbreak",
    "\\",
    "é😀",
    "x" * 10 + "  ",
    "y" * 256,
]
_VALUES = {
    "genre": ["Romance", "romance", "Romance ", "Fiction", "Dystopian", ""],
    "status": ["Delivered", "Delivered ", "Pending", "Pending", "Cancelled", ""],
    "account_creation_date": [
        "2024-2-29",
        " 2023-01-05 ",
        "1/2/2022",
        "31/02/2022",
        "1/2/22",
        "1/2/2022\n",
        "soon",
    ],
    "payment_method": [
        "Cash",
        "Cash",
        "CASH",
        "Cash ",
        " Cash",
        "Gift Card",
        "Chèque",
        "",
    ],
    "email": [
        "a@x.test",
        " A@X.test ",
        "é@x.test",
        "É@x.test",
        "none",
        *[f"{n}@x.test" for n in range(30)],
    ],
    "phone": ["+1 (2)", "12", "012", "n/a", "٣", *map(str, range(100, 130))],
    "price": [
        Decimal(text)
        for text in ("0", "14.99", "15", "19.99", "20", "24.50", "25", "9999.99")
    ],
    "total_amount": [Decimal(n) for n in (-5, 0, 19, 20, 100, 101, 10**17)],
    "stock": [0, 0, 0, -1, 5, 6, 9, 10, _INT_MAX],
    "rating": [-7, -1, 0, 4, 5, 5, 9, 10, 11],
    "int": [-3, 0, 1, 1, 2, 19, 20, _INT_MAX],
    "date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(2025, 3, 1),
        date(9999, 12, 31),
    ],
    "timestamp_ntz": _TIMES,
    "string": _TEXTS,
}
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        "+7",
        " 007 ",
        "-0",
        "1e3",
        "1.",
        ".5",
        "18.50",
        "-18.5",
        "9999.995",
        "0." + "4" * 50,
        "٣",
        "7\n",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "999999999999999999.5",
        "\t7",
    ),
    *(
        "2023-12-2",
        "2023-02-29",
        "0000-01-01",
        "0001-1-1",
        "2023",
        "2023-1-2 03:04:05",
        "2023-01-02 24:00:00",
    ),
    *(
        "2023-01-02T03:04:05",
        "2023-01-02 3:04:05",
        'a"b',
        '"a"b',
        ' "a"',
        '"',
        '"""',
        '"7"',
        '" 7"',
        '","',
    ),
]
_OPS = [
    "update_book",
    "delete_book",
    "rekey_book",
    "update_order",
    "update_review",
    "delete_review",
    "UPDATE_BOOK",
]


def generate_edge_case_tables(seed: int, size: int = 60) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables. Only not-null and primary key constraints are guaranteed to hold."""
    rng = random.Random(seed)
    tables = {}
    for spec in STORED_TABLES:
        # Narrow the ID range of restricting foreign keys so that some books can still be deleted or re-keyed.
        restricts_books = any(
            key.parent == "books" and key.restricts for key in spec.foreign_keys
        )
        id_range = size // 6 if restricts_books else size
        rows = [
            {c.name: _random_value(rng, spec, c, id_range) for c in spec.columns}
            for _ in range(size)
        ]
        if restricts_books and "id" in spec.column_names:
            rows = [{**row, "id": row_id} for row_id, row in enumerate(rows)]
        rows_by_key = {
            tuple(row[name] for name in spec.primary_key): row for row in rows
        }
        tables[spec.name] = (
            list(rows_by_key.values()) if spec.primary_key else rows + rows[:5]
        )
    records = generate_edge_case_records(rng, 15 * size, 2 * size)
    requests = [_request(rng, change_id, size) for change_id in range(4 * size)]
    return {
        **tables,
        "import_rows": records + records[:40],
        "change_requests": requests + requests[:20],
    }


def generate_edge_case_records(
    rng: random.Random, count: int, id_range: int
) -> list[dict]:
    """Generate import rows, about half of which are invalid in some way."""
    rows = []
    for row_id in rng.sample(range(count), count):
        spec = rng.choice(STORED_TABLES)
        listed_columns = [
            c for c in rng.sample(spec.columns, len(spec.columns)) if rng.random() < 0.9
        ]
        is_positional = not listed_columns or rng.random() < 0.3
        fields = [
            _format_csv_field(rng, _random_value(rng, spec, c, id_range))
            for c in (spec.columns if is_positional else listed_columns)
        ]
        row = {
            "row_id": row_id,
            "batch_id": rng.randrange(count // 2),
            "table_name": spec.name,
            "received_at": rng.choice(_TIMES),
            "column_list": (
                None
                if is_positional
                else ",".join(column.name for column in listed_columns)
            ),
            "csv_text": ",".join(fields),
        }
        corruptions = [
            {"table_name": rng.choice(["", "Books", "import_rows"])},
            {
                "column_list": rng.choice(
                    ["", "id,id", "id, name", f"{row['column_list']},"]
                )
            },
            {"csv_text": rng.choice([None, "", row["csv_text"] + ","])},
        ]
        rows.append(row | rng.choice(corruptions) if rng.random() < 0.08 else row)
    return rows


def _random_value(
    rng: random.Random, spec: TableSpec, column: ColumnSpec, id_range: int
) -> object:
    if not column.required and rng.random() < 0.15:
        return None
    if column.type == "bigint":
        return rng.randint(-1, id_range if rng.random() < 0.75 else 1)
    if column.name.startswith("publisher") or (spec.name, column.name) == (
        "publishers",
        "name",
    ):
        return f"P{rng.randrange(12 if spec.name == 'publishers' else 14)}{rng.choice(['', '', '', ' '])}"
    if column.name in ("title", "isbn"):
        return rng.choice(
            [f"T{rng.randrange(3 * id_range)}"] * 4 + [rng.choice(_TEXTS)]
        )
    return rng.choice(_VALUES.get(column.name) or _VALUES[column.type])


def _format_csv_field(rng: random.Random, value: object) -> str:
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_FIELDS)
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or "," in text or rng.random() < 0.1
        else text
    )


def _request(rng: random.Random, change_id: int, id_range: int) -> dict:
    values = {
        name: rng.randint(-1, id_range)
        for name in ("book_id", "new_book_id", "order_id", "review_id")
    }
    values |= {
        name: rng.choice(_VALUES[name]) for name in ("price", "status", "rating")
    }
    values["stock_delta"] = rng.choice(_VALUES["int"])
    sampled_values = {
        name: value for name, value in values.items() if rng.random() < 0.85
    }
    return {
        "change_id": change_id,
        "changed_at": rng.choice(_TIMES),
        "op": rng.choice(_OPS),
        **sampled_values,
    }
