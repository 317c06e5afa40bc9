"""Check reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime

import pytest

from tests.support import (
    make_valid_tables,
    csv_text,
    customer,
    collect_rows,
    sale,
    sales_line,
    write_data_dir,
)
from tillhouse.queries import get_named_queries
from tillhouse.sources.schemas import SALES

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
LAST_YEAR = date(2025, 1, 1)


def make_invoice_line(
    sales_id,
    invoice_number,
    sales_date,
    load_date,
    customer_id,
    product_id,
    quantity,
    discount=0,
):
    invoice_fields = {
        "customer_id": customer_id,
        "sales_person_id": customer_id,
        "transaction_number": invoice_number,
    }
    item_fields = {"product_id": product_id, "quantity": quantity, "discount": discount}
    return sale(
        sales_id,
        sales_date=sales_date,
        load_date=load_date,
        **invoice_fields,
        **item_fields,
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the test dataset and collects its rows.

    Milk costs 10 and tea 20, so the six invoice lines have net revenues of 10, 20, 30, 20, 40 and 80.
    """
    milk = {
        "product_id": 1,
        "price": 10,
        "category_id": 1,
        "vitality_days": "10.9",
        "product_class": "economy",
    }
    tea = {
        "product_id": 2,
        "price": 20,
        "category_id": 2,
        "product_class": " PREMIUM",
        "resistant": "durable",
    }
    shared_lines = [sales_line(1), sales_line(2)]
    files = {
        "a": shared_lines,
        "_again": shared_lines[::-1],
        "more": [*shared_lines, sales_line(3)],
        "none": [],
        "nil": [],
    }
    tables = make_valid_tables()
    tables["raw_cities"].append({"city_id": 2, "city_name": "elmby", "country_id": 1})
    tables["raw_categories"].append({"category_id": 2, "category_name": "drinks"})
    tables |= {
        "raw_products": [
            {**milk, "resistant": "fragile", "is_allergic": "true"},
            {**tea, "is_allergic": "false"},
        ],
        "raw_customers": [customer(1), customer(2, city_id=2)],
        "raw_employees": [
            {
                "employee_id": 1,
                "gender": "f",
                "birth_date": "1986-06-04",
                "hire_date": "2021-06-05",
            },
            {
                "employee_id": 2,
                "gender": "F",
                "birth_date": "1986-06-05",
                "hire_date": "2021-06-04",
            },
        ],
        "raw_sales": [
            make_invoice_line(
                1,
                "A",
                "2025-12-22",
                "2025-12-23",
                customer_id=1,
                product_id=1,
                quantity=1,
            ),
            make_invoice_line(
                2,
                "A",
                "2025-12-22",
                "2026-01-05",
                customer_id=1,
                product_id=2,
                quantity=1,
            ),
            make_invoice_line(
                3,
                "B",
                "2026-01-21",
                "2026-01-22",
                customer_id=2,
                product_id=1,
                quantity=3,
            ),
            make_invoice_line(
                4,
                "C",
                "2026-02-02",
                "2026-02-03",
                customer_id=1,
                product_id=2,
                quantity=2,
                discount="0.5",
            ),
            make_invoice_line(
                5,
                " c",
                "2026-02-02",
                "2026-02-03",
                customer_id=2,
                product_id=2,
                quantity=2,
            ),
            make_invoice_line(
                6, "D", None, "2026-02-10", customer_id=2, product_id=1, quantity=8
            ),
        ],
        "landing_files": [
            {
                "file_path": f"sales/{name}.csv",
                "landed_at": "2026-06-01",
                "file_text": csv_text(SALES, *lines),
            }
            for name, lines in files.items()
        ],
    }
    data_dir = write_data_dir(tmp_path_factory.mktemp("by-hand"), tables)
    return lambda name, **options: collect_rows(
        get_named_queries()[name](spark, data_dir, **options)
    )


EXPECTED_ROWS = {
    "invoice_baskets": [
        (" c", datetime(2026, 2, 2), 1, 1, 1, 2, 40, 40, 0),
        ("A", datetime(2025, 12, 22), 2, 2, 1, 2, 30, 30, 0),
        ("B", datetime(2026, 1, 21), 1, 1, 1, 3, 30, 30, 0),
        ("C", datetime(2026, 2, 2), 1, 1, 1, 2, 40, 20, 0),
        ("D", None, 1, 1, 1, 8, 80, 80, 0),
    ],
    "basket_kpis": [
        (None, 1, 80, 1, 8, 80),
        (DECEMBER, 1, 30, 2, 2, 30),
        (JANUARY, 1, 30, 1, 3, 30),
        (FEBRUARY, 2, 60, 1, 2, 30),
    ],
    "monthly_trend": [
        (DECEMBER, 2, 2, 30, 30, None, None, 30),
        (JANUARY, 1, 3, 30, 30, 30, 0, 30),
        (FEBRUARY, 2, 4, 80, 60, 30, 1, 90),
    ],
    "yearly_trend": [(LAST_YEAR, 1, 1, 2, 30, None), (JANUARY, 3, 2, 7, 90, 2)],
    "volume_revenue_correlation": [
        ("Dairy", 3, pytest.approx(1)),
        ("Drinks", 3, pytest.approx(0.5)),
    ],
    "discount_rate_by_product": [
        (1, 3, 0, 120, 120, 0, 0),
        (2, 3, 1, 100, 80, 20, 0.2),
    ],
    "date_status_report": [
        (DECEMBER, "Valid", 1, 10, 1, 1),
        (JANUARY, "Valid", 2, 50, 1, 1),
        (FEBRUARY, "Data_Error", 1, 80, 1 / 3, 80 / 140),
        (FEBRUARY, "Valid", 2, 60, 2 / 3, 60 / 140),
    ],
    "product_class_performance": [
        ("Economy", 3, 1, 12, 120, 10, 0.6),
        ("Premium", 3, 1, 5, 80, 16, 0.4),
    ],
    "category_share_rank": [
        (LAST_YEAR, "Dairy", 10, 1 / 3, 2, 1),
        (LAST_YEAR, "Drinks", 20, 2 / 3, 1, 2),
        (JANUARY, "Dairy", 30, 1 / 3, 2, 1),
        (JANUARY, "Drinks", 60, 2 / 3, 1, 2),
    ],
    "special_product_groups": [
        ("Durable", "False", 3, 1, 2, 5, 80, 1),
        ("Fragile", "True", 3, 1, 2, 12, 120, 1),
    ],
    "replacement_demand": [(1, JANUARY, 2, 4, 2)],
    "market_rollup": [
        ("city", "Norland", "Elmby", 3, 1, 150),
        ("city", "Norland", "Port Ash", 3, 1, 50),
        ("country", "Norland", None, 6, 2, 200),
        ("total", None, None, 6, 2, 200),
    ],
    "sales_force_profile": [
        ("age", "30", 1, 3, 150, 150),
        ("age", "40", 1, 3, 50, 50),
        ("gender", "Female", 2, 6, 200, 100),
        ("tenure", "0", 1, 3, 50, 50),
        ("tenure", "5", 1, 3, 150, 150),
    ],
    "audit_invoices": [("C", 2, True, True, True, False)],
    "audit_resent_files": [("sales/a.csv", "sales", 2, "sales/_again.csv")],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(report, name):
    assert report(name) == EXPECTED_ROWS[name]


def test_lapsed_customer_count_is_null_until_next_month_ends(report):
    finalized_rows = [(DECEMBER, 1, 1, 0, 0, 1), (JANUARY, 1, 1, 0, 0, 0)]
    assert report("customer_flows", as_of=datetime(2026, 3, 31, 23)) == [
        *finalized_rows,
        (FEBRUARY, 2, 0, 1, 1, None),
    ]
    assert report("customer_flows", as_of=datetime(2026, 4, 1)) == [
        *finalized_rows,
        (FEBRUARY, 2, 0, 1, 1, 2),
    ]


def test_month_completeness_is_null_until_arrival_window_elapses(report):
    assert report("audit_month_completeness", as_of=datetime(2026, 3, 2)) == [
        (DECEMBER, 2, 0.5, 1, 1, None, date(2026, 1, 5)),
        (JANUARY, 1, 1, 1, None, None, date(2026, 1, 22)),
        (FEBRUARY, 2, 1, None, None, None, date(2026, 2, 3)),
    ]


def test_delivery_volume_is_compared_with_same_weekday_baseline(report):
    metrics_by_day = {
        day: metrics
        for day, *metrics in report(
            "audit_delivery_volumes", as_of=datetime(2026, 2, 12)
        )
    }
    assert (min(metrics_by_day), max(metrics_by_day), len(metrics_by_day)) == (
        date(2025, 12, 23),
        date(2026, 2, 11),
        51,
    )
    assert metrics_by_day[date(2025, 12, 23)] == [1, None, "usual"]
    assert metrics_by_day[date(2025, 12, 30)] == [0, 1, "missing"]
    assert metrics_by_day[date(2026, 1, 6)] == [0, 0.5, "missing"]
    assert metrics_by_day[date(2026, 2, 3)] == [2, 0, "high"]
