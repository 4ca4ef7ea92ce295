"""A small extract of edge-case rows. All names, contact details and corrupt values are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

from tillhouse.schema import TABLES

VALID_DELIVERY = {
    "categories": ["1,Tea,", '2.0,"Pots, pans","two\nlines"', "3,Idle,NA"],
    "products": [
        "10,Green,1,2.50,1.00,5,yes",
        "011,Wok,2,30,12.5,1e1, N ",
        "12,Stray,,1,1,2.5,t",
    ],
    "customers": [
        "1,Ada,Ash,ada@x.example,+0155,Oslo,2023-01-02T09:00,Plus",
        "2,Bo,Birch,bo@x.example,5-5,,2023-02-03,",
    ],
    "sales_transactions": [
        "100,1.0,7,2024-01-31,10:00:00,Cash,5.00,0,0.5,5.50",
        "101,,7,2024-02-01,10:00:00,Card,30,0,3,33",
        "102,2,8,2023-12-31,23:59:59,Card,2.5,0,0,2.5",
    ],
    "sales_items": [
        "1,100,10,2,2.50,5.00",
        "2,101,11,1,30,30",
        "9007199254740993,102,10,1,2.5,2.5",
    ],
    "vouchers": ["1,TEA-1,Amount,1,0,,2024-01-01,2024-12-31,true"],
    "voucher_redemptions": ["1,1,100,1,2024-01-31,1"],
    "product_returns": [
        "1,100,1,1,10,2024-02-02,1,Stale,2.505,PROCESSED",
        '2,101,2,2,11,2024-02-03,1,Bent,30,"Processed\r"',
    ],
}

EDGE_CASE_FIELDS = [
    "",
    '""',
    " ",
    "NA",
    '"NA"',
    " NA",
    "null",
    "7",
    "7.0",
    "+7",
    "007",
    "7.",
    ".7e1",
    "70e-1",
    "7.5",
    "-7",
    "-0.00",
    "0",
    "1e3",
    "1e20",
    "99999999999999999999",
    "18446744073709551615",
    "18446744073709551616",
    "4294967296",
    "2147483648",
    "1.0000000000000000000000001",
    "1e-30",
    "0e999",
    "1.015",
    "9999999999.995",
    "-0.004",
    "1d",
    "0x1",
    "Infinity",
    "٧",
    '" 7\r\n"',
    "A7",
    '"a""b"',
    '"a,b"',
    'a"b',
    '"a"b',
    '"open',
    "a\nb",
    "x" * 101,
    "\U0001f600" * 30,
    "2024-02-29",
    "2023-02-29",
    "2024-1-1",
    " 2024-03-01 x",
    "2024-03-01x",
    "0001-01-01",
    "24:00:00",
    "09:30:00",
    "YES",
    "\tn",
    "t",
    "TÉA",
    "téa",
    "tea ",
    "ADA@x.example",
    "back\\",
]
TEXTS = [
    "Plus",
    " plus\r",
    "",
    "PLUS\t",
    'a "b", c',
    "two\nlines",
    "x\r\ny",
    "Ås",
    "\U0001f600",
    "NA",
    "\\",
    '"',
    "#",
]
STATUSES = ["Processed", "PROCESSED", "Processed\r", " Processed", "Open", ""]
TIMES = [
    "10:00:00",
    "10:02:00",
    "10:04:01",
    "23:59:30",
    "00:00:30",
    "02:30:00",
    "24:00:00",
    "9:00:00",
    "",
    "10:00:00\n",
]
PHONES = [
    None,
    "",
    "+00 555 0100 1",
    "555-01001",
    "55501001",
    "0000000001",
    "1e3",
    "7.5",
    "555 0199 22",
    "n/a",
]


def csv_header(table: str) -> str:
    return ",".join(TABLES[table].columns)


def delivery_records(**deliveries: dict[str, list[str]]) -> list[tuple]:
    """Build CSV records with schema headers. Each delivery maps table names to CSV lines."""
    record_ids = count(1)
    return [
        (next(record_ids), delivery_name, table, csv_header(table), line)
        for delivery_name, lines_by_table in deliveries.items()
        for table, lines in lines_by_table.items()
        for line in lines
    ]


def write_csv_folder(folder: Path, lines_by_table: dict[str, list[str]]) -> str:
    """Write a delivery as one CSV file per table, with schema headers, and return the folder path."""
    folder.mkdir(parents=True)
    for table, lines in lines_by_table.items():
        (folder / f"{table}.csv").write_bytes(
            "\n".join([csv_header(table), *lines, ""]).encode()
        )
    return str(folder)


def with_extra_lines(**extra_lines: list[str]) -> dict[str, list[str]]:
    return {
        table: lines + extra_lines.get(table, [])
        for table, lines in VALID_DELIVERY.items()
    }


def _random_csv_records(rng: Random) -> list[tuple]:
    deliveries = {
        "sound": VALID_DELIVERY,
        "Sound/ü=1": VALID_DELIVERY,
        "": with_extra_lines(sales_items=["4,100,10,2.5,2,5"]),
        "007": with_extra_lines(
            sales_items=["4,,,,3,0"],
            categories=["4,TÉA,"],
            products=["13,Orphan,4,1,1,1,1"],
        ),
        "repeats": with_extra_lines(
            categories=["1.0,Other,", "5,other,"],
            voucher_redemptions=["2,1.0,1e2,1,2024-01-31,1"],
        ),
    }
    records = [record[1:] for record in delivery_records(**deliveries)]
    records.append(("strangers", "Customers", "customer_id", "1"))
    for i in range(900):
        table = rng.choice(list(TABLES))
        line = rng.choice([line for line in VALID_DELIVERY[table] if '"' not in line])
        columns = list(TABLES[table].columns)
        fields = line.split(",")
        if rng.random() < 0.5:
            fields[0] = str(rng.randrange(1, 20))
        for _ in range(rng.choice([0, 1, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        column_index = rng.randrange(len(columns))
        match rng.randrange(16):
            case 0:
                del columns[column_index], fields[column_index]
            case 1:
                columns, fields = columns[::-1], fields[::-1]
            case 2:
                fields = fields[:column_index]
            case 3:
                fields.append("surplus")
            case 4:
                columns.append(rng.choice([columns[column_index], "", " note"]))
                fields.append(rng.choice(["TRUE", "false"]))
        records.append((f"mixed{i % 4}", table, ",".join(columns), ",".join(fields)))
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _random_change_log(
    rng: Random, rows: list[tuple], new_keys: list[int]
) -> list[tuple]:
    """Generate an out-of-order change log with duplicates, deletes, nulls, timestamp ties and no-op updates."""
    rows_by_key = {row[0]: row for row in rows}
    keys = [*list(rows_by_key)[:12], *new_keys, *[rows[0][0]] * 8]
    changes = []
    for change_id in range(1, 90):
        key = rng.choice(keys)
        is_delete = rng.random() < 0.2
        values = [
            None if rng.random() < 0.1 else value for value in rng.choice(rows)[1:]
        ]
        if key in rows_by_key and rng.random() < 0.4:
            values = rows_by_key[key][1:]
        changed_at = datetime(2024, 3, 9, 10) + timedelta(
            minutes=rng.choice([0, 2, 990, 1440, 30_000, 300_000])
        )
        changes.append(
            (
                change_id,
                changed_at,
                is_delete,
                key,
                *([None] * len(values) if is_delete else values),
            )
        )
    changes += [
        (90, changed_at, True, -5, *[None] * len(values)),
        *rng.choices(changes, k=25),
    ]
    rng.shuffle(changes)
    return changes


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def random_amount() -> Decimal:
        return Decimal(pick([0, 0, 1, 10, 250, 999, 123_456, -250])) / 100

    def random_date() -> date:
        base_date = pick(
            [
                date(2022, 12, 28),
                date(2023, 12, 30),
                date(2024, 3, 9),
                date(2024, 9, 29),
                date(2024, 12, 30),
            ]
        )
        return base_date + timedelta(
            pick([0, 1, 1, 2, 3, 12, 31, 62, 93, 124, 155, 200])
        )

    categories = [
        (1, "Tea", None),
        (2, "tea", ""),
        (10, "Tea", "NA"),
        (4, "No products", "x"),
        (5, "É|", " y "),
    ]
    products = [
        (
            key,
            pick(TEXTS),
            pick([1, 2, 10, 5, 99, 100, None]),
            random_amount(),
            random_amount(),
            pick([0, 7, -3]),
            key % 4 != 1,
        )
        for key in [*range(1, 20), 2**31 + 5]
    ]
    customer_ids = [*range(1, 25), -3, 40_000, 2**40]
    emails = ["a@x.example", " A+shop@X.example\n", "a+b@c@x.example", "nobody", ""]
    emails += [f"{i}@y.example" for i in range(30)]
    cities, tiers = [*TEXTS, None], [*TEXTS[:3], None]
    customers = [
        (
            key,
            pick(TEXTS),
            pick(TEXTS),
            pick(emails),
            pick(PHONES),
            pick(cities),
            random_date(),
            pick(tiers),
        )
        for key in customer_ids
    ]
    buyer_ids = [*customer_ids[:20], *[None] * 5, *[1] * 10, 777, 2**40]
    transactions = [
        (
            key,
            pick(buyer_ids),
            pick([1, 1, 2, 30, 70_000]),
            random_date(),
            pick(TIMES),
            pick(TEXTS),
            *(random_amount() for _ in range(4)),
        )
        for key in range(1, 200)
    ]
    items = []
    for transaction_id in [*range(1, 190), 999]:
        for _ in range(60 if transaction_id == 5 else pick([1, 2, 3, 5])):
            quantity = pick([1, 1, 2, 3, 0, -1])
            price = random_amount()
            product_id = pick(
                [1, 1, 1, 2, 2, 3, 3, 555, pick(products)[0], pick(products)[0]]
            )
            items.append(
                (
                    len(items) + 1,
                    transaction_id,
                    product_id,
                    quantity,
                    price,
                    pick([quantity * price] * 9 + [random_amount()]),
                )
            )
    for key in range(200, 240):
        date_and_time = (pick([date(2024, 3, 9), date(2024, 3, 10)]), pick(TIMES))
        transactions.append(
            (key, pick([None, 1]), 2, *date_and_time, "Cash", 3, 0, 0, 3)
        )
        basket = [(1, 1, 1, 1), (2, 1, 2, 2), *[(2, 1, 2, 2)] * pick([0, 0, 0, 2])]
        items += [
            (1000 + 10 * key + i, key, *line_item)
            for i, line_item in enumerate(rng.sample(basket, len(basket)))
        ]
    vouchers = [
        (
            key,
            pick(TEXTS),
            "Amount",
            random_amount(),
            random_amount(),
            pick([None, random_amount()]),
            random_date(),
            random_date(),
            True,
        )
        for key in range(1, 8)
    ]
    redemptions = [
        (
            key,
            pick([1, 1, 1, 2, 3, 4, 99]),
            pick([*range(1, 12), 999]),
            pick([1, 2, 777]),
            random_date(),
            random_amount(),
        )
        for key in range(1, 60)
    ]
    sale_dates = {row[0]: row[3] for row in transactions}
    returns = []
    for key in range(1, 120):
        item_id, transaction_id, product_id, *_ = pick(
            [*items, *[items[0]] * 200, *[(-1, 1, 1)] * 30, *[items[-200]] * 30]
        )
        return_date = sale_dates.get(transaction_id, random_date()) + timedelta(
            pick([-1, 0, 5, 30, 31])
        )
        return_details = (
            pick([1, 2, 0, -1]),
            pick(TEXTS),
            random_amount(),
            pick(STATUSES),
        )
        foreign_keys = (
            pick([transaction_id] * 5 + [3]),
            item_id,
            pick([1, 2, 777]),
            pick([product_id] * 5 + [4]),
        )
        returns.append((key, *foreign_keys, return_date, *return_details))

    return {
        "categories": categories,
        "products": products,
        "customers": customers,
        "sales_transactions": transactions,
        "sales_items": items,
        "vouchers": vouchers,
        "voucher_redemptions": redemptions,
        "product_returns": returns,
        "stores": [
            (1, "Open", None, date(2020, 1, 1), None),
            (2, "Late", "", date(2023, 9, 1), None),
            (30, "Gone", None, date(2020, 1, 1), date(2024, 5, 1)),
        ],
        "store_shutdowns": [
            (1, 1, date(2023, 8, 1), date(2023, 9, 30), None),
            (2, 1, date(2023, 8, 1), date(2023, 9, 30), "Entered twice"),
            (3, 2, date(2025, 2, 1), None, None),
        ],
        "csv_records": _random_csv_records(rng),
        "transaction_changes": _random_change_log(
            rng, transactions, [500, 501, 502, 503]
        ),
        "customer_changes": _random_change_log(rng, customers, [0, 777, 50_000]),
        "return_changes": _random_change_log(rng, returns, [500, 501, 502]),
    }
