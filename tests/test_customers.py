"""Tests for entity resolution of accounts into persons and households. All customer data is synthetic."""

from hashlib import sha1

from tests.support import (
    customer,
    collect_rows,
    sale,
    fetch_duckdb_rows,
    table,
    collect_values,
    write_data_dir,
)
from tillhouse.customers import queries
from tillhouse.customers.golden import build_golden_records
from tillhouse.customers.identity import (
    find_duplicate_pairs,
    resolve_households,
    resolve_persons,
)
from tillhouse.history.duckdb_sql import CUSTOMER_ROWS


def test_typos_and_address_and_surname_changes_resolve_to_one_golden_record(spark):
    accounts = [
        customer(1, "anna lindqvist", middle_initial="m"),
        customer(2, "Ana Lindqvist"),
        customer(3, "Anna Berg", "9 Oak Rd", middle_initial="M."),
        customer(4, "Olof Lindqvist"),
        customer(5, "Anna Lindqvist", "unknown"),
        customer(6, "Anna Lindqvist", "Unknown "),
        customer(7, "Jan Ek", "3 Fir Way", middle_initial="A"),
        customer(8, "Jon Ek", "3 Fir Way", middle_initial="B"),
        customer(None),
    ]
    updates = [
        customer(
            1, "anna berg-lind", " 9 Oak Rd", middle_initial="m", load_date="2026-02-01"
        ),
        customer(2, " ", None, load_date="2026-03-01"),
    ]
    customers_df = table(spark, "raw_customers", accounts)
    updates_df = table(spark, "customer_updates", updates)
    persons_df = resolve_persons(customers_df, updates_df)
    assert dict(collect_rows(persons_df)) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 7,
        8: 8,
    }

    cities_df = table(
        spark, "raw_cities", [{"city_id": 1, "city_name": "port ash"}] * 2
    )
    sales_df = table(
        spark,
        "raw_sales",
        [sale(1, customer_id=2), sale(2, customer_id=2), sale(3, customer_id=3)],
    )
    records = collect_rows(
        build_golden_records(
            persons_df, customers_df, updates_df, cities_df, sales_df
        ).drop("last_sold_at")
    )
    assert [record[0] for record in records] == [1, 4, 5, 6, 7, 8]
    assert records[0] == (
        1,
        2,
        3,
        "Anna",
        "M",
        "Berg-Lind",
        1,
        "Port Ash",
        "9 Oak Rd",
        3,
    )
    assert records[2] == (5, 5, 1, "Anna", None, "Lindqvist", 1, "Port Ash", None, 0)


def resolve_person_ids(spark, accounts):
    persons_df = resolve_persons(
        table(spark, "raw_customers", accounts), table(spark, "customer_updates", [])
    )
    return [person_id for _, person_id in collect_rows(persons_df)]


def test_keeps_relatives_with_short_names_separate_but_merges_transpositions(spark):
    names = [
        "Tom Lee",
        "Kim Lee",
        "Mia Lee",
        "Eva Lee",
        "Tim Lee",
        "Maria Lee",
        "Mraia Lee",
        "Marco Lee",
    ]
    assert resolve_person_ids(
        spark, [customer(n, name) for n, name in enumerate(names)]
    ) == [0, 1, 2, 3, 4, 5, 5, 7]


def test_missing_initial_does_not_transitively_link_conflicting_initials(spark):
    people = [("Jan Ek", "A"), ("Jan Ek", "B"), ("Jan Ek", None), ("Jon Ek", "B")]
    people += [
        ("Kristina Berg", "A"),
        ("Kristine Berg", None),
        ("Kristine Borg", ""),
        ("Krystine Borg", "B"),
    ]
    accounts = [
        customer(n, name, middle_initial=initial)
        for n, (name, initial) in enumerate(people)
    ]
    assert resolve_person_ids(spark, accounts) == [0, 1, 2, 3, 4, 5, 5, 7]


def test_multi_letter_initial_is_not_truncated(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {"raw_customers": [customer(1, middle_initial=" TH. ")]}
    )
    assert collect_values(
        queries.customer_golden_records(spark, data_dir), "middle_initial"
    ) == ["Th"]


def test_golden_records_count_each_account_and_its_sales_once(spark, odd_data):
    accounts_sql = f"(SELECT DISTINCT customer_id FROM {CUSTOMER_ROWS})"
    totals_sql = f"""SELECT count(DISTINCT customer_id), count(load_date)
                 FROM {accounts_sql} LEFT JOIN raw_sales USING (customer_id)"""
    golden_df = queries.customer_golden_records(spark, odd_data)
    assert collect_rows(
        golden_df, "sum(accounts)", "sum(sales_rows)"
    ) == fetch_duckdb_rows(totals_sql, odd_data)


def test_finds_duplicates_at_address_shared_by_thousands_of_accounts(spark):
    unrelated = [
        customer(n, f"{sha1(str(n).encode()).hexdigest()[:16]} lee")
        for n in range(10, 3000)
    ]
    duplicates = [
        customer(1, "Marta Nilsson"),
        customer(2, "MARTA NILSSON "),
        customer(3, "Märta Nilson"),
    ]
    assert collect_rows(
        find_duplicate_pairs(table(spark, "raw_customers", unrelated + duplicates))
    ) == [(1, 2, 0), (1, 3, 2), (2, 3, 2)]


def test_links_household_transitively_through_address_changes(spark):
    accounts = [customer(n, address=f"{n} Elm St") for n in range(1, 13)]
    updates = [
        customer(n, address=f"{n + 1} ELM ST", load_date="2026-01-01")
        for n in range(1, 11)
    ]
    households_df = resolve_households(
        table(spark, "raw_customers", accounts),
        table(spark, "customer_updates", updates),
    )
    assert collect_values(
        households_df.filter("household_id = 1 AND household_size = 11"), "customer_id"
    ) == list(range(1, 12))
    assert collect_rows(households_df.filter("household_id <> 1")) == [(12, 12, 1)]
