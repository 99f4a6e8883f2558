"""A small synthetic e-commerce dataset for tests. Many rows are deliberately corrupted."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_note",
        "sales_channel",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        "coupon_code",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_title",
        "product_weight_g",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    ),
}

SCHEMAS = {
    **{
        f"raw_{entity}": pa.schema(
            [*((name, pa.string()) for name in columns), ("landed_on", pa.date32())]
        )
        for entity, columns in TEXT_COLUMNS.items()
    },
    "landing_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("entity", pa.string()),
            ("landed_on", pa.date32()),
            ("content", pa.string()),
        ]
    ),
    "taxi_trips": pa.schema(
        [
            ("pickup_time", pa.timestamp("us")),
            ("dropoff_time", pa.timestamp("us")),
            ("trip_distance", pa.float64()),
            ("fare_amount", pa.float64()),
            ("pickup_zip", pa.int32()),
            ("dropoff_zip", pa.int32()),
        ]
    ),
}

_START_TIME = datetime(2023, 1, 1)
_STATUSES = ["delivered"] * 12 + [
    "shipped",
    "invoiced",
    "processing",
    "canceled",
    "DELIVERED",
    " shipped",
]
_CATEGORIES = ["toys", "books", "garden", "TOYS", " books", ""]
_CITIES = [
    "São Luís",
    "Sao Luis",
    "SÃO LUÍS ",
    "Sa\N{COMBINING TILDE}o Luís",
    "Lyon",
    "lyon",
    "Metz, Nord",
    "",
]
_PRICES = [
    "10.00",
    "10",
    " 10.0",
    "5.50",
    "0",
    "1.005",
    "0.004",
    "+7",
    "999.99",
    "-0.40",
    "n/a",
    "12,90",
    "",
]
_FREIGHTS = ["1.00", "2.345", "0", "-1.255", " 3 ", "n/a"]
_TIMESTAMP_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 8 + [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S.250Z",
    "%Y-%m-%dT23:30:00-03:00",
    "%Y-%m-%d 00:15:00+05:30",
    "%d/%m/%Y %H:%M",
    "%Y-02-30 10:00:00",
    "1970-01-01 00:00:00",
]

Rows = Sequence[tuple]


def write_data_folder(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _inject_nulls_and_duplicates(rng: random.Random, rows: Rows) -> list[tuple]:
    """Set random values to null, duplicate some rows (possibly with a later landing date) and shuffle the result."""
    rows_with_nulls = [
        (*(None if rng.random() < 0.03 else value for value in row[:-1]), row[-1])
        for row in rows
    ]
    duplicates = [
        (*row[:-1], row[-1] + timedelta(rng.choice([0, 0, 1, 200])))
        for row in rows_with_nulls
        if rng.random() < 0.1
    ]
    return rng.sample(rows_with_nulls + duplicates, len(rows_with_nulls + duplicates))


def _generate_orders_and_items(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    orders, items, order_time = [], [], _START_TIME

    def add_item(
        order_id: str, line_number: int, product_id: str, base_date: date
    ) -> None:
        coupon = rng.choice([None, None, "SAVE20-X", "save20", "WELCOME"])
        landed_on = base_date + timedelta(
            rng.choice([0] * 10 + [-31, -30, 7, 8, 30, 31])
        )
        items.append(
            (
                order_id,
                str(line_number),
                product_id,
                rng.choice(_PRICES),
                rng.choice(_FREIGHTS),
                coupon,
                landed_on,
            )
        )

    for order_number in range(600):
        order_time += timedelta(minutes=rng.choice([0, 30, 31, 2000, 4000, 4500]))
        customer_id = "guest" if rng.random() < 1 / 3 else f"c{rng.randrange(130)}"
        landed_on = order_time.date() + timedelta(rng.choice([1] * 8 + [0, 7, 8, 45]))
        for version in range(rng.choice([1] * 9 + [2])):
            purchase_timestamp = order_time.strftime(rng.choice(_TIMESTAMP_FORMATS))
            note = rng.choice([None, "ring twice, please"])
            channel = rng.choice(["web", "app"])
            version_landed_on = landed_on + timedelta(version * rng.choice([0, 3, 20]))
            orders.append(
                (
                    f"o{order_number}",
                    customer_id,
                    rng.choice(_STATUSES),
                    purchase_timestamp,
                    note,
                    channel,
                    version_landed_on,
                )
            )
        for line_index in range(rng.randrange(5)):
            product_id = (
                "wrap" if rng.random() < 1 / 3 else f"p{int(rng.random() ** 2 * 45)}"
            )
            add_item(f"o{order_number}", line_index + 1, product_id, landed_on)

    for line_index in range(len(items) // 2):
        add_item("bulk", line_index % 400, f"p{rng.randrange(60)}", date(2024, 3, 31))
    add_item("unknown", 1, "p1", date(2024, 5, 5))
    bulk_order = (
        "bulk",
        "guest",
        "delivered",
        "2024-03-10 02:30:00",
        None,
        "web",
        date(2024, 3, 31),
    )
    return [
        *_inject_nulls_and_duplicates(rng, orders),
        bulk_order,
        bulk_order,
    ], _inject_nulls_and_duplicates(rng, items)


def _generate_products(rng: random.Random) -> list[tuple]:
    rows = []
    for product_id in ["wrap", *(f"p{number}" for number in range(2, 55))]:
        for version in range(rng.choice([1, 1, 1, 2, 3])):
            category = rng.choice(_CATEGORIES)
            weight = rng.choice(["120", "900", "4000", "0", "n/a"])
            landed_on = _START_TIME.date() + timedelta(version * rng.choice([0, 300]))
            rows.append(
                (
                    product_id,
                    category,
                    rng.choice([f"Acme {category} set", "", "42"]),
                    weight,
                    landed_on,
                )
            )
    return _inject_nulls_and_duplicates(rng, rows)


def _generate_customers(rng: random.Random) -> list[tuple]:
    rows = [("guest", "visitor", "Lyon", "AR", _START_TIME.date())]
    for customer_number in range(120):
        for version in range(rng.choice([1, 1, 2, 4])):
            unique_id = rng.choice(["u{}"] * 8 + [" u{} ", "u{}\t", "U{}", " "]).format(
                (customer_number + version) // 2
            )
            landed_on = _START_TIME.date() + timedelta(
                rng.choice([0, 100, 364, 365, 500])
            )
            rows.append(
                (
                    f"c{customer_number}",
                    unique_id,
                    rng.choice(_CITIES),
                    rng.choice(["AR", "MA", "ma"]),
                    landed_on,
                )
            )
    return [rows[0], *_inject_nulls_and_duplicates(rng, rows)]


def _generate_csv_text(rng: random.Random, columns: Sequence[str], rows: Rows) -> str:
    """Render rows as CSV with shuffled columns and the formatting inconsistencies of different exporters."""

    def format_field(value: str | None) -> str:
        return (
            f'"{value or ""}"'
            if "," in (value or "") or rng.random() < 0.1
            else value or ""
        )

    column_order = rng.sample(range(len(columns)), len(columns) - (rng.random() < 0.15))
    lines = [
        ",".join(
            format_field(rng.choice([columns[index], columns[index].upper()]))
            for index in column_order
        )
    ]
    lines[0] += rng.choice(
        ["", "", ",", f",{columns[column_order[0]]}", ",Extra.Column"]
    )
    for row in rows:
        fields = [format_field(row[index]) for index in column_order]
        lines.append(
            ",".join(rng.choice([fields] * 20 + [fields[:2], [*fields, "x", "y"]]))
        )
        lines += rng.choice([[]] * 20 + [[""], [" \t"]])
    line_end = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "", line_end, "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return prefix + line_end.join(lines) + rng.choice([line_end, ""])


def _generate_landing_files(
    rng: random.Random, raw_tables: Mapping[str, Rows]
) -> list[tuple]:
    files = [("suppliers", date(2024, 2, 2), "name\nAcme\n")]
    for entity, columns in TEXT_COLUMNS.items():
        rows = sorted(raw_tables[f"raw_{entity}"], key=lambda row: row[-1])
        for start in range(0, len(rows), 150):
            batch = rows[start : start + 150]
            file_columns = columns[:-1] if batch[-1][-1].year < 2024 else columns
            files.append(
                (entity, batch[-1][-1], _generate_csv_text(rng, file_columns, batch))
            )
        landed_on = date(2024, 8, 1)
        files += [
            (entity, landed_on, files[-1][2]),
            (entity, landed_on, ""),
            (entity, landed_on, " \n"),
            (entity, landed_on, columns[0]),
        ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def generate_skewed_tables() -> dict[str, Rows]:
    """Generate tables in which one order, one product and one customer each account for about a third of the rows."""
    rng = random.Random(7)
    orders, items = _generate_orders_and_items(rng)
    raw_tables = {
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_products": _generate_products(rng),
        "raw_customers": _generate_customers(rng),
    }
    fares = [
        (10, 0.1),
        (10, 0.2),
        (10, 0.2),
        (10, None),
        (11, -4.5),
        (12, None),
        (None, 7.0),
        (13, 1e15),
        (13, 1.0),
    ]
    fares += [(14, float("nan")), (14, 3.0)]
    trips = [
        (datetime(2024, 3, 10, 2, 30), None, 1.5, fare, pickup_zip, None)
        for pickup_zip, fare in fares
    ]
    return {
        **raw_tables,
        "landing_files": _generate_landing_files(rng, raw_tables),
        "taxi_trips": trips,
    }
