"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.schemas import TABLE_COLUMNS, Feed, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input DataFrame from dicts. Omitted columns are null; dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), to_ddl(TABLE_COLUMNS[name])
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = TABLE_COLUMNS[name]
    typed_rows = [
        {column: _cast_value(value, columns[column]) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def _cast_value(value: object, dtype: str) -> object:
    if value is None or dtype in ("string", "int", "bigint"):
        return value
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, Decimal
    )
    return parse(str(value))


def sale(sales_id: int | None, **changes: object) -> dict:
    """Build a sales row with default values, overridden by `changes`."""
    return {
        "sales_id": sales_id,
        "sales_person_id": 1,
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "discount": 0,
        "sales_date": "2026-01-15 10:00",
        "transaction_number": "T1",
        "load_date": "2026-01-16",
        **changes,
    }


def customer(
    customer_id: int | None,
    name: str = "Ann Lee",
    address: str | None = "1 Elm St",
    **changes,
) -> dict:
    """Build a synthetic customer row with default values, overridden by `changes`."""
    first_name, last_name = name.split(" ", 1)
    defaults = {
        "first_name": first_name,
        "last_name": last_name,
        "city_id": 1,
        "address": address,
    }
    return {"customer_id": customer_id, **defaults, **changes}


def make_valid_tables() -> dict[str, list[dict]]:
    """Build synthetic raw tables that pass every declared data quality check."""
    return {
        "raw_categories": [{"category_id": 1, "category_name": "dairy"}],
        "raw_countries": [
            {"country_id": 1, "country_name": "norland", "country_code": "NL"}
        ],
        "raw_cities": [
            {"city_id": 1, "city_name": "port ash", "zipcode": "007", "country_id": 1}
        ],
        "raw_customers": [customer(1)],
        "raw_employees": [
            {
                "employee_id": 1,
                "first_name": "bo",
                "last_name": "ek",
                "gender": "m",
                "city_id": 1,
            }
        ],
        "raw_products": [
            {"product_id": 1, "product_name": "milk", "price": "2.5", "category_id": 1}
        ],
        "raw_sales": [
            sale(1),
            sale(2, quantity=4, discount="0.1", sales_date="2026-02-01 09:00"),
        ],
    }


def csv_text(feed: Feed, *records: str, line_end: str = "\n") -> str:
    """Return CSV text with the feed's header followed by the given records."""
    return line_end.join([",".join(feed.columns), *records, ""])


def sales_line(
    sales_id: int | str, quantity: int | str = 1, time: str = "2026-06-01 10:00:00.000"
) -> str:
    """Return one CSV record for the sales feed."""
    return f"{sales_id},1,1,1,{quantity},0.1,2.25,{time},T{sales_id}"


def write_landing_files(landing_dir: Path, files: Mapping[str, str]) -> str:
    """Write files to a landing directory and return its path."""
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter(
        F.raise_error("stopped on purpose").isNull() | F.isnull(df.columns[0])
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as sorted tuples with nulls first."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the sorted values of one column or SQL expression."""
    return [value for (value,) in collect_rows(df, column)]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _run_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            if name in query:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(query).to_arrow_table()


def fetch_duckdb_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and return the sorted rows."""
    return _sorted_rows(_run_duckdb(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result: doubles to nine significant digits, the rest exactly."""
    reference = _run_duckdb(query, data_dir)
    assert (
        df.columns == reference.column_names
    ), f"columns {df.columns} instead of {reference.column_names}"
    actual = collect_rows(df)
    expected = _sorted_rows(reference)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
