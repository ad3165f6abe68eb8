"""Helpers for building small test exports. All names, contact details and malformed files are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.schemas import CUSTOMERS, NUMBERED_ORDER_ITEMS, ORDERS, PRODUCTS
from tillflow.sources.deliveries import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_IDS = ["", " ", "x ", "X", "x", "～", "\U0001f600"]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05\n",
    "05/01/2024",
    "0000-01-01",
    "",
]
EDGE_CASE_AMOUNTS = [
    "1000",
    "1000.004",
    "1000.005",
    "-0.005",
    " 1.25E3 ",
    ".5",
    "7.",
    "+3",
    "0",
]
EDGE_CASE_AMOUNTS += ["NaN", "1e16", "1,5", "\t4", ""]
STATUSES = [
    "pending",
    " Pending ",
    "shipped",
    "completed",
    "cancelled",
    "CANCELLED ",
    "\tcancelled",
    "",
    " ",
    None,
]
CATEGORIES = [
    "Toys/Games",
    " décor ",
    "a=b%20{c}",
    "x:y*",
    "007",
    "Pantry",
    "pantry",
    "",
    " ",
    None,
]


def write_export(output_dir, **tables):
    """Write each export table as Parquet from a list of tuples. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = [field.replace("`", "").split() for field in schema.split(", ")]
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate small tables with many ties, nulls, duplicates, boundary values and slightly malformed strings."""
    rng = random.Random(seed)

    def pick(common_values, edge_cases=(), edge_case_rate=0.15):
        return rng.choice(
            [*edge_cases, None] if rng.random() < edge_case_rate else common_values
        )

    def make_skewed_ids(prefix, count):
        return [f"{prefix}{i}" for i in range(count)] + [f"{prefix}0"] * (count // 3)

    order_ids = make_skewed_ids("o", 120)
    customer_ids = make_skewed_ids("c", 14)
    product_ids = make_skewed_ids("p", 12)
    arrival_times = [
        datetime(year, month, 1) + timedelta(hours=hours, microseconds=micros)
        for year, month in ((2024, 1), (2025, 1), (2025, 7), (2025, 10))
        for hours in (0, 24, 14 * 24)
        for micros in (-1, 0)
    ]
    order_dates = [
        "2021-03-09",
        "2023-12-31",
        "2024-01-01",
        "2024-12-31",
        "2025-01-30",
        "2025-07-01",
        "2025-09-30",
    ]
    order_dates += ["2025-06-30", "2025-10-03", "2025-12-04", "2026-01-01"]

    def make_order():
        return (
            pick(order_ids, EDGE_CASE_IDS, 0.05),
            pick(customer_ids, EDGE_CASE_IDS, 0.05),
            pick(product_ids[:2]),
            pick(order_dates, EDGE_CASE_DATES),
            pick(
                ["10.00", "10.01", "10.05", "11", "999.99", "2500", "-40"],
                EDGE_CASE_AMOUNTS,
                0.3,
            ),
            rng.choice(STATUSES),
            pick([1], [0, -1]),
        )

    def make_customer():
        return (
            pick(customer_ids[2:] + ["idle"], EDGE_CASE_IDS),
            pick([f" U{i}@Shop.test" for i in range(12)], ["", " ", "É@shop.test"]),
            pick(["Ada Quill", " Quill, Ada ", 'Bo "B" Reed'], ["\tBo", ""]),
            pick([f"+1 (555) 010{i}" for i in range(9)], ["none", "098", "१२"]),
            pick(["IN", " in ", "NA"], ["", " "], 0.3),
        )

    def make_product():
        return (
            pick(product_ids[1:] + ["unsold"], EDGE_CASE_IDS),
            pick([" Tin Robot ", "Oat Flakes", "Wall Lamp"], ["", "two\nlines"]),
            rng.choice(CATEGORIES),
            pick(
                ["499.99", "499.995", "500", "1999.99", "2000"], EDGE_CASE_AMOUNTS, 0.3
            ),
        )

    def make_numbered_item():
        return (
            pick(
                [str(i) for i in range(25)],
                ["007", "+7", " 7", "9" * 18, "9" * 19, "seven"],
                0.3,
            ),
            pick(order_ids[:3], EDGE_CASE_IDS),
            pick(product_ids[:2]),
            pick([1, 2], [0, -3, "two"]),
            pick(["9.99"], EDGE_CASE_AMOUNTS, 0.5),
        )

    def make_raw_rows(make_record, count):
        rows = [
            (
                *make_record(),
                rng.choice(arrival_times),
                rng.choice(["a", "B", "é"]),
                line,
            )
            for line in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        return rng.sample(rows, len(rows))

    def make_csv(source, make_record):
        header = rng.sample(
            [*source.columns, "coupon_code"], len(source.columns) + rng.choice([0, 1])
        )
        lines = [header]
        for _ in range(rng.randrange(30)):
            values = dict(
                zip(source.columns, make_record()), coupon_code=pick(["SAVE,10"])
            )
            fields = [
                "" if values[name] is None else str(values[name]).replace("\n", "")
                for name in header
            ]
            lines.append(
                pick([fields], [fields[:-2], [*fields, "extra"], ["  "], header])
                or [""]
            )
        quoted = [
            [
                '"' + f.replace('"', '""') + '"' if set(f) & set(',"') else f
                for f in line
            ]
            for line in lines
        ]
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", f" {newline}"])
            + newline.join(map(",".join, quoted))
            + rng.choice(["", newline])
        )

    def make_json():
        records = [
            dict(zip(PRODUCTS.columns, make_product()), tags=["new"])
            for _ in range(rng.randrange(1, 9))
        ]
        return json.dumps(
            records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    contents_by_source = {
        "orders": [make_csv(ORDERS, make_order) for _ in range(8)]
        + ["", " \n", "order_id,extra\n"],
        "customers": [make_csv(CUSTOMERS, make_customer) for _ in range(3)],
        "products": [
            make_json(),
            make_json(),
            make_json()[:-9],
            '{"price": 12.5}',
            "[]",
            "{}",
            "\n",
        ],
        "returns": ["not,ingested\n1,2\n"],
    }
    path_templates = ["{}/{}.txt", "_{}/.{}", "a b+c%41/{}:{}.gz", "../{}/é[{}]*"]
    return {
        "raw_orders": make_raw_rows(make_order, 400),
        "raw_customers": make_raw_rows(make_customer, 80),
        "raw_products": make_raw_rows(make_product, 60),
        "order_items": [
            (
                pick(order_ids[20:], [*EDGE_CASE_IDS, "unknown"]),
                pick(product_ids, [*EDGE_CASE_IDS, "unknown"]),
                pick([1, 2], [0, -3, 2**31 - 1]),
                rng.choice(arrival_times),
            )
            for _ in range(500)
        ],
        "landing_files": [
            (
                rng.choice(path_templates).format(source, i),
                source,
                rng.choice(arrival_times),
                content,
            )
            for source, contents in contents_by_source.items()
            for i, content in enumerate(contents)
        ],
        "landing_line_files": [
            (
                name,
                "order_items",
                rng.choice(arrival_times[:2]),
                make_csv(NUMBERED_ORDER_ITEMS, make_numbered_item),
            )
            for name in ("a", "B", "é", "～", "\U0001f600")
        ],
    }
