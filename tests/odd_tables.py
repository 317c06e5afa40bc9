"""Small input tables of mostly edge cases: null, duplicate, unknown, blank, very large and boundary values.

All names, addresses, files and API responses are synthetic.
"""

import json
from random import Random

from tests.support import csv_text, sales_line
from tillhouse.sources.schemas import (
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    SALES,
)

TEXTS = [
    None,
    "",
    "   ",
    " jean-luc O'BRIEN ",
    "\tTAB\t",
    "a\xa0b",
    "ÉCOLE  élan",
    "x/y(z)_[w]",
    "東京",
    "😀 ok",
    "A",
]
FIRST_NAMES = [None, "", " ann ", "ANN", "anne", "Änne", "hannah", "😀n"]
LAST_NAMES = [None, " ", "lee", "Lee ", "leigh", "le e"]
ADDRESSES = [
    None,
    "",
    " Unknown ",
    "1 Elm St",
    " 1 ELM ST",
    "2 Oak Rd",
    "2  Oak Rd",
    "long " * 900,
]
CUSTOMER_IDS = [None, -(2**63), 0, 2**63 - 1, *range(1, 25)]
SALE_TIMES = [
    None,
    "0001-01-01 00:00:00",
    "1200-01-01 00:00:00",
    "1969-12-31 23:59:59.9995",
    "2000-01-01 00:00:00",
    "2023-10-01 00:30:00.123456",
    "2024-02-29 23:59:59.999999",
    "2025-11-30 12:00:00.5",
    "2025-12-31 23:59:59.05",
    "2026-01-01 00:00:00",
    "2026-01-07 08:00:00",
    "2026-01-08 08:00:00",
    "2026-01-29 08:00:00",
    "2026-03-01 00:00:00",
    "2026-04-06 00:00:00",
    "2026-05-01 10:00:00",
    "2026-06-04 00:00:00",
    "9999-12-30 10:00:00",
]
LOAD_DAYS = [
    "2026-01-01",
    "2026-01-08",
    "2026-03-31",
    "2026-04-01",
    "2026-04-30",
    "2026-05-01",
    "2026-06-03",
]
EMPLOYEE_TIMES = [
    None,
    "1976-06-04 08:00",
    "1976-06-05",
    "2016-02-29",
    "2021-06-04 09:00",
    "2026-06-04",
    "2026-06-04 00:01",
]

CUSTOMER_VALUES = {
    "customer_id": CUSTOMER_IDS,
    "first_name": FIRST_NAMES,
    "middle_initial": [None, "", " ", "b", " C "],
    "last_name": LAST_NAMES,
    "city_id": [None, 1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 99],
    "address": ADDRESSES,
}
PRODUCT_VALUES = {
    "product_id": [None, -1, *range(1, 11)],
    "product_name": TEXTS,
    "price": [
        None,
        0,
        "-1.5",
        "0.0001",
        "2.5",
        "2.5",
        "19.9999",
        "98765432.1234",
        "99999999999999.9999",
    ],
    "category_id": [None, 1, 2, 3, 99],
    "product_class": [None, "", " PREMIUM", "premium", "economy"],
    "modify_date": SALE_TIMES,
    "resistant": [None, "durable", " Durable", ""],
    "is_allergic": [None, "TRUE", "false"],
    "vitality_days": [None, 0, "-1", "0.99", "7.5", "21", "9999999.99"],
}
SALE_VALUES = {
    "sales_id": [None, None, None, -5, 2**62, *[7] * 20, *range(1, 200)],
    "sales_person_id": [None, 1, 2, 3, 4, 5, 99],
    "customer_id": [*[1] * 10, *CUSTOMER_IDS[:20], 99],
    "product_id": [None, -1, 99, *range(1, 10)],
    "quantity": [None, 0, -2, 1, 1, 1, 2, 3, 40_000, 2**31 - 1, -(2**31)],
    "discount": [None, 0, 0, 0, "0.1", "0.3333", "-0.05", 1, "1.5", "-9.9999"],
    "total_price": [None, 0, "2.5", "2.49", "2.5101", "-3"],
    "sales_date": SALE_TIMES,
    "transaction_number": [
        None,
        "",
        " ",
        "t1",
        "T1 ",
        *(f"T{number}" for number in range(60)),
    ],
    "load_date": LOAD_DAYS,
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)

    def sample_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 6]

    sales = sample_rows(300, **SALE_VALUES)
    person_values = {
        column: CUSTOMER_VALUES[column]
        for column in ("first_name", "middle_initial", "last_name", "city_id")
    }
    return {
        "raw_sales": [
            *sales,
            *({**row, "load_date": "2026-06-02"} for row in sales[100:110]),
        ],
        "raw_customers": sample_rows(60, **CUSTOMER_VALUES),
        "customer_updates": sample_rows(
            90,
            **{**CUSTOMER_VALUES, "customer_id": [*CUSTOMER_IDS, 99]},
            load_date=LOAD_DAYS,
        ),
        "raw_employees": sample_rows(
            10,
            employee_id=[None, 1, 2, 3, 4, 5, 6],
            birth_date=EMPLOYEE_TIMES,
            gender=[None, "f", " M ", "female", "\tF"],
            hire_date=EMPLOYEE_TIMES,
            **person_values,
        ),
        "raw_products": sample_rows(16, **PRODUCT_VALUES),
        "product_updates": sample_rows(40, **PRODUCT_VALUES, load_date=LOAD_DAYS),
        "raw_categories": sample_rows(
            6, category_id=[None, 1, 2, 3, 4], category_name=TEXTS
        ),
        "raw_cities": [
            {
                "city_id": 1,
                "city_name": "port ash",
                "zipcode": " 007 ",
                "country_id": 1,
            },
            *sample_rows(
                8,
                city_id=[None, 2, 3, 4, 5],
                city_name=TEXTS,
                zipcode=TEXTS,
                country_id=[None, 1, 2, 3, 99],
            ),
        ],
        "raw_countries": [
            {"country_id": 1, "country_name": " NORLAND", "country_code": "nl "},
            *sample_rows(
                3, country_id=[None, 2, 3], country_name=TEXTS, country_code=TEXTS
            ),
        ],
        "landing_files": _make_archive_rows(VALID_FILES),
        "backfill_files": _make_archive_rows(MALFORMED_FILES),
        "crew_documents": [
            {
                "document_id": i,
                "fetched_at": "2023-10-01 00:30",
                "http_status": status,
                "payload": payload,
            }
            for i, (status, payload) in enumerate(API_RESPONSES)
        ],
    }


def _make_archive_rows(files: dict[str, str | None]) -> list[dict]:
    return [
        {
            "file_path": path,
            "landed_at": f"2026-06-0{1 + i % 2} 08:00",
            "file_text": text,
        }
        for i, (path, text) in enumerate(files.items())
    ]


VALID_FILES = {
    "sales/a.csv": csv_text(
        SALES, sales_line(901), sales_line(901), '"902",,"",77,-1,,,," t,""1"" "'
    ),
    "sales/2026/06/sent again + 100%.csv": csv_text(
        SALES, sales_line(901), line_end="\r\n"
    ),
    "sales/once more.csv": csv_text(SALES, "", sales_line(901)),
    "sales/day=1/blank lines é.csv": "\n\r\n"
    + csv_text(SALES, "", sales_line(903, time="2023-10-01 00:30:00.120")),
    "sales/header only.csv": csv_text(SALES).rstrip(),
    "sales/empty.csv": "",
    "sales/null.csv": None,
    "sales/upper.CSV": "not, a feed's file",
    "sales/half.csv.tmp": "sales_id,sal",
    "sales_old/a.csv": "not, a feed's file",
    "customers/a.csv": csv_text(CUSTOMERS, '99, mia ,,"o\'hara, jr",77,"  "', ",,,,,"),
    "cities/a.csv": csv_text(CITIES, "77,new-town,00123,77"),
    "countries/a.csv": csv_text(COUNTRIES, "77,#ostland,\\N"),
    "products/a.csv": csv_text(
        PRODUCTS, "77,oat\\milk,1.5,1,economy,2026-06-01 00:00:00.000,fragile,true,7"
    ),
}

MALFORMED_FILES = {
    "sales/faults.csv": csv_text(
        SALES,
        sales_line(1),
        sales_line(2, quantity="two"),
        sales_line(3, quantity="1.5"),
        sales_line(4, quantity=2**31),
        "",
        sales_line(5, time="2026-02-30 10:00:00.000"),
        sales_line(6, time="01-06-2026 10:00:00.000"),
        sales_line(7) + ",extra",
        "8,1,1",
        "9,1,1,1,1,10%,1,,T",
        "10,1,1,1,1,10.0,1,,T",
        " ",
        ",".join(SALES.columns),
        "TOTAL,12",
    ),
    "sales/no header.csv": f"{sales_line(11)}\n{sales_line(12)}\n",
    "sales/semicolons.csv": csv_text(SALES, sales_line(13)).replace(",", ";"),
    "sales/late header.csv": "\nexported by hand\n" + csv_text(SALES, sales_line(14)),
    "sales/sound.csv": csv_text(SALES, sales_line(15), line_end="\r\n"),
    "sales/empty.csv": None,
    "customers/swapped.csv": "first_name,customer_id,middle_initial,last_name,city_id,address\n",
    "employees/blank.csv": "\n\n",
    "employees/sound.csv": csv_text(EMPLOYEES, "8,al,,bo,1990-01-01 00:00:00.000,F,1,"),
    "categories/sound.csv": csv_text(CATEGORIES, "8,tea"),
}

_PEOPLE = [
    {"name": 'Zoë "Z"', "craft": "Heron"},
    {"craft": "heron"},
    {"name": "Al", "craft": None},
    {},
    None,
]
API_RESPONSES = [
    (
        200,
        json.dumps(
            {"people": _PEOPLE * 2, "extra": {"number": "x"}, "number": 3}, indent=2
        ),
    ),
    (399, '{"number": 1, "people": [{"craft": "Heron", "name": "Bo"}]}'),
    (400, '{"number": 1, "people": [{"craft": "Heron", "name": "Bo"}]}'),
    (None, '{"number": 0, "people": []}'),
    (200, '{"number": 0, "people": []}'),
    (200, '{"number": -1, "people": ["Bo", 3]}'),
    (200, '{"number": "1", "people": []}'),
    (200, '{"number": 1.5, "people": []}'),
    (200, '{"number": 1, "people": {"craft": "Heron", "name": "Bo"}}'),
    (200, '{"number": 1, "people": null}'),
    (200, '{"people": []}'),
    (200, '[{"number": 0, "people": []}]'),
    (200, '{"number": 0, "people": []} trailing text'),
    (200, "{'number': 0, 'people': []}"),
    (200, '{"number": 1, "people": [{"craft": "He'),
    (200, "<html>busy</html>"),
    (200, ""),
    (200, None),
]
