"""Small test tables of edge-case rows. All names and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import BIGINT, DATE, INT, TABLES, TEXT
from tillstar.streaming.live import feed_schema


def _build_schema(**column_types: DataType) -> StructType:
    return StructType([StructField(*column) for column in column_types.items()])


_AMOUNT = DecimalType(12, 2)
_COST = DecimalType(18, 4)
CSV_LINES_SCHEMA = _build_schema(fichier=TEXT, no_ligne=BIGINT, ligne=TEXT)
SCHEMAS = {
    **{spec.extract: spec.schema for spec in TABLES},
    **{f"raw_{spec.feed}": feed_schema(spec) for spec in TABLES},
    "csv_ventes": CSV_LINES_SCHEMA,
    "stock_magasins": _build_schema(
        produit_id=TEXT,
        magasin_id=TEXT,
        date_stock=DATE,
        stock=INT,
        cout_unitaire=_COST,
    ),
    "offres": _build_schema(offre_id=BIGINT, offre=TEXT, moment=TEXT, cout=_AMOUNT),
    "envois": _build_schema(
        client_id=BIGINT,
        campagne_id=BIGINT,
        debut=DATE,
        offre_id=BIGINT,
        depense=_AMOUNT,
    ),
}
SALES_CSV_HEADER = "date_id,produit_id,client_id,magasin_id,quantite,montant"

JAN, FEB, MAR = (date(2021, month, 5) for month in (1, 2, 3))
MINIMAL_TABLES = {
    "dim_temps": [
        (day, 5, day.isocalendar().week, f"{day:%B}", 2021, day.month)
        for day in (JAN, FEB, MAR)
    ],
    "dim_produits": [
        ("007", "Thé", "Épicerie", Decimal(2), "Ada"),
        ("7", "Savon", "Entretien", None, "Bob"),
    ],
    "dim_clients": [
        (1, "Ann", 24, "Pau", "VIP"),
        (2, "Ben", None, None, "Particulier"),
    ],
    "dim_magasins": [("S1", "Pau", "Sud", 100), ("S2", "Lens", "Nord", 0)],
    "fact_ventes": [
        (JAN, "007", 1, "S1", 2, Decimal("4.00")),
        (FEB, "7", 2, "S2", None, Decimal("1.50")),
    ],
}


def make_arrival_time(hours: float) -> datetime:
    """Return an arrival timestamp offset by `hours` from 2021-01-01 00:00 UTC."""
    return datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


_DAYS = [
    start + timedelta(days=offset)
    for start, offsets in {
        date(2019, 11, 4): [*range(0, 56, 7), 56, 57, 58, 59, 63],
        date(2020, 3, 2): [0, 1],
        date(2020, 12, 7): [0, 7, 14, 21, 24, 25, 27, 28],
    }.items()
    for offset in offsets
]
_PRODUCTS = [
    "7",
    "007",
    "é",
    "Z",
    "z",
    "😀",
    "￮",
    "x" * 51,
    *[f"P{n:02}" for n in range(26)],
]
_CUSTOMERS = [-5, 0, 2**40, *range(1, 28)]
_STORES = ["S1", "s1", "S1 ", "S2", "S3", "S4", "STORE-TOO-LONG"]
_SMALL_STORES = {"T1": ["7", "Z", "z"], "T2": ["7", "Z"], "T3": ["7"]}
_LABELS = ["Cave", "cave", "Épicerie", "nan", "", " ", None]

_BAD_TEXTS = [
    None,
    "",
    " \t",
    "NA",
    " NA ",
    "nan",
    "#N/A N/A",
    "y" * 300,
    'a,"b"\\',
    "a\r\nb",
    "#c",
]
_BAD_NUMBERS = [
    *[
        None,
        "",
        "NULL",
        "abc",
        "12,5",
        "inf",
        "1d",
        "0x1",
        "١",
        "-",
        ".",
        "1e",
        "1e28",
        "9e27",
    ],
    *[
        "0",
        "0.4",
        "-0.4",
        "-0.004",
        "-1",
        "2.5",
        "1.005",
        ".5",
        "5.",
        "+3",
        "1.2e1",
        "25E-1",
        "54",
        "32",
    ],
    *["2147483647.4", "2147483647.5", "9999999999.995", "9223372036854775808"],
]
_BAD_DATES = [
    None,
    "N/A",
    "2020-02-30",
    "2020-3-2",
    "2020",
    "02/03/2020",
    "2020-03-02 24:00:00",
    "2020-03-02T10:00:00",
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_dimensions(rng),
        "fact_ventes": _generate_sales(rng),
        **_generate_feeds(rng),
        "csv_ventes": _generate_csv_lines(rng),
        **_generate_planning_tables(rng),
    }


def _generate_planning_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate the inventory, offer and campaign tables.

    Campaign 3 has no control group. Offer 9 is missing from `offres`, and one of its
    treatment arms has a single customer.
    """
    choice = rng.choice
    stock_dates = [
        _DAYS[0] + timedelta(days=days) for days in (0, 91, 92, 364, 365, 420)
    ]
    costs = [None, *map(Decimal, ["0", "-1", "1.25", "2.5", "0.3333"])]
    spend_amounts = [None, *map(Decimal, ["0", "0", "-3", "12.34", "5000"])]
    arms_by_campaign = {1: [None, 1, 2, 9], 2: [None, 1, 2], 3: [1, 2]}
    return {
        "stock_magasins": [
            (
                product,
                store,
                choice(stock_dates),
                choice([None, -2, 0, 0, 1, 3, 3, 8, 40]),
                choice(costs),
            )
            for product in [*_PRODUCTS[2:], "unsold"]
            for store in [*_STORES, *_SMALL_STORES, "idle"]
        ],
        "offres": [
            (1, "Points", "mardi", Decimal("1.10")),
            (2, "Points", "samedi", Decimal(0)),
        ],
        "envois": [
            (
                customer,
                campaign,
                JAN,
                choice(arms_by_campaign[campaign]),
                choice(spend_amounts),
            )
            for customer in _CUSTOMERS
            for campaign in arms_by_campaign
        ]
        + [(900, 2, JAN, 9, Decimal(1))],
    }


def _generate_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate the dimension tables. Each omits two keys referenced by sales and adds one unreferenced key."""
    choice = rng.choice
    prices = [
        None,
        Decimal(0),
        Decimal(-1),
        Decimal("2.5"),
        Decimal("1.1111"),
        Decimal(5),
    ]
    ages = [None, -1, 0, 24, 25, 40, 41]

    def maybe_invalidate(valid_value: object, *invalid_values: object) -> object:
        return valid_value if rng.random() < 0.8 else choice([None, *invalid_values])

    return {
        "dim_produits": [
            (
                key,
                choice(["Thé", "thé", "", "nan", "😀", "￮", key]),
                choice(_LABELS),
                choice(prices),
                choice(_LABELS),
            )
            for key in [*_PRODUCTS[:-2], "unsold"]
        ]
        + [("blank", "Blank", "Only nulls", None, None)],
        "dim_clients": [
            (
                key,
                choice(["Ann", "", "nan"]),
                choice(ages),
                choice(_LABELS),
                choice(["VIP", "vip", "Entreprise", None]),
            )
            for key in [*_CUSTOMERS[:-2], 900, 901]
        ],
        "dim_magasins": [
            (
                key,
                choice(_LABELS),
                choice(["Nord", "nord", None]),
                choice([None, 0, -5, 100, 250, 250]),
            )
            for key in [*_STORES[:4], _STORES[-1], "idle"]
        ]
        + [
            ("blank", None, "Only nulls", 10),
            *[(store, "Pau", "Sud", 50) for store in _SMALL_STORES],
        ],
        "dim_temps": [
            (
                day,
                maybe_invalidate(day.day, 32),
                maybe_invalidate(day.isocalendar().week, 0),
                maybe_invalidate(f"{day:%B}", "MAY", "mai"),
                maybe_invalidate(day.year, 1999),
                maybe_invalidate(day.month, 13),
            )
            for day in [*_DAYS[:-2], date(2020, 2, 29), date(2020, 2, 3)]
        ],
    }


def _generate_sales(rng: random.Random) -> list[tuple]:
    amounts = [
        None,
        *map(Decimal, ["0", "-2", "2.25", "2.5", "2.75", "5", "5", "10", "123.45"]),
    ]
    sales = {}
    for _ in range(420):
        customer = rng.choice(_CUSTOMERS)
        day = rng.choice(_DAYS if customer % 4 else _DAYS[:15])
        store, product_offset = rng.choice(_STORES), rng.randrange(0, len(_PRODUCTS), 3)
        for product in [
            *_PRODUCTS[product_offset : product_offset + rng.randint(1, 4)],
            rng.choice(_PRODUCTS),
        ]:
            sales[day, product, customer, store] = (
                rng.choice([None, 0, -1, 1, 1, 2, 2, 9]),
                rng.choice(amounts),
            )
    # Add a product, store, customer and month whose measures are all null.
    sales[date(2020, 2, 3), "blank", 901, "blank"] = (None, None)
    for store, products in _SMALL_STORES.items():
        sales |= {
            (_DAYS[-3], product, 1, store): (1, Decimal(3)) for product in products
        }
    return [(*key, *measures) for key, measures in sales.items()]


def _maybe_corrupt(
    rng: random.Random, value: object, bad_values: list, rate: float = 0.08
) -> str | None:
    draw = rng.random()
    if draw < rate:
        return rng.choice(bad_values)
    return f"\u3000{value}\xa0\t" if draw < rate + 0.04 else str(value)


def _generate_sale_fields(rng: random.Random) -> list[str | None]:
    day = rng.choice([_DAYS[0], _DAYS[-3], _DAYS[-3], _DAYS[-4], _DAYS[-1]])
    return [
        _maybe_corrupt(rng, rng.choice([day, day, f"{day} 23:59:59"]), _BAD_DATES),
        _maybe_corrupt(
            rng,
            rng.choice([*_PRODUCTS[:4], *_PRODUCTS[:4], *_PRODUCTS[-2:]]),
            _BAD_TEXTS,
        ),
        _maybe_corrupt(
            rng,
            rng.choice([*_CUSTOMERS[:6], "1.9", *_CUSTOMERS[-2:], 77]),
            _BAD_NUMBERS,
        ),
        _maybe_corrupt(
            rng, rng.choice(["S1", "S1", "s1", "S2", "S2", "S3"]), _BAD_TEXTS
        ),
        _maybe_corrupt(rng, rng.randint(1, 2), _BAD_NUMBERS),
        _maybe_corrupt(rng, rng.choice(["5", "2.50"]), _BAD_NUMBERS),
    ]


def _generate_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_feed(num_rows: int, generate_fields) -> list[tuple]:
        rows = [
            (
                *generate_fields(),
                rng.choice([-1, 2, 3, 10]),
                make_arrival_time(rng.randrange(60) * 36),
            )
            for _ in range(num_rows)
        ]
        return rows + rows[: num_rows // 20]

    def sample_text(*values: object) -> str | None:
        return _maybe_corrupt(rng, rng.choice(values), _BAD_TEXTS)

    def sample_number(*values: object) -> str | None:
        return _maybe_corrupt(rng, rng.choice(values), _BAD_NUMBERS, rate=0.15)

    day = str(_DAYS[0])
    batch_outcome_rows = [
        (day, "7", "1", "S1", "1", "1", 4, make_arrival_time(0.5)),
        (day, "7", "1", "nowhere", "0", "1", 4, make_arrival_time(-460000.5)),
        (day, "7", "2", "S1", "0", "1", 5, make_arrival_time(1)),
        (day, "7", "3", "S1", "1", "1", 6, make_arrival_time(2)),
        (day, "7", "3.0", "S1", "1", "1", 6, make_arrival_time(2)),
        (day, "7", "1", "S1", "3", "8", 7, make_arrival_time(3000)),
        (day, "7", "1", _STORES[-1], "3", "8", 8, make_arrival_time(3)),
    ]
    return {
        "raw_ventes": generate_feed(700, lambda: _generate_sale_fields(rng))
        + batch_outcome_rows,
        "raw_clients": generate_feed(
            130,
            lambda: (
                sample_number(*_CUSTOMERS, *_CUSTOMERS[-2:]),
                sample_text("Ann", "ann"),
                sample_number(24, "24.9"),
                sample_text("Cave", "", "Pau"),
                sample_text("vip", "VIP", "vıp", "ENTREPRISE", "particulier", "Gold"),
            ),
        ),
        "raw_produits": generate_feed(
            70,
            lambda: (
                sample_text(*_PRODUCTS[:8], *_PRODUCTS[-2:]),
                sample_text("Thé"),
                sample_text("Cave"),
                sample_number("2.5", "2.50", 5),
                sample_text("Ada"),
            ),
        ),
        "raw_magasins": generate_feed(
            40,
            lambda: (
                sample_text(*_STORES),
                sample_text("Pau"),
                sample_text("Nord", "Sud"),
                sample_number(100, "99.5"),
            ),
        ),
        "raw_temps": generate_feed(
            40,
            lambda: (
                _maybe_corrupt(rng, rng.choice(_DAYS[-7:]), _BAD_DATES),
                sample_number(1),
                sample_number(53),
                sample_text("mai"),
                sample_number(2021),
            ),
        ),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    field_names = SALES_CSV_HEADER.split(",")
    headers = [
        SALES_CSV_HEADER,
        f"\ufeff{SALES_CSV_HEADER}\r",
        ",".join(f'"{name}"' for name in reversed(field_names)),
        f"note,{SALES_CSV_HEADER},montant,note,",
        SALES_CSV_HEADER.upper(),
        SALES_CSV_HEADER.replace(",", ";"),
        SALES_CSV_HEADER.replace("quantite", " quantite"),
        f'"{SALES_CSV_HEADER}',
        "",
        None,
    ]
    rows = [("header-only.csv", 1, SALES_CSV_HEADER)]
    for index, header in enumerate(headers):
        columns = (
            (header or SALES_CSV_HEADER).strip("\ufeff\r").replace('"', "").split(",")
        )
        lines = [
            "",
            "\r",
            "\r\r",
            " ",
            header or SALES_CSV_HEADER,
            '"a"b,,,,,',
            ',,,,,"',
            "\ufeff,,,,,",
            '"",,"""",",",,\r',
        ]
        for _ in range(60):
            sale = dict(zip(field_names, _generate_sale_fields(rng)))
            values = [
                (sale.pop(name, "x,y") or "").replace("\n", "") for name in columns
            ]
            quoted = [
                (
                    '"' + v.replace('"', '""') + '"'
                    if "," in v or rng.random() < 0.1
                    else v
                )
                for v in values
            ]
            lines.append(",".join(quoted) + rng.choice(["", "", "", "", "\r", ","]))
        rows += [
            (f"f{index}.csv", line_number, line)
            for line_number, line in enumerate([header, *lines], 1)
            if line is not None
        ]
    return rows
