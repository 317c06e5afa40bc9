"""DuckDB reference SQL for the end-to-end pipelines. Tests compare the Spark output against these queries."""

from tillhouse.history.duckdb_sql import UPSERT_CUSTOMERS, UPSERT_SALES
from tillhouse.loading.duckdb_sql import validate_files_sql, strict_load_sql
from tillhouse.models.duckdb_sql import FCT_SALES, MODEL_STATEMENTS, WITH_MODELS
from tillhouse.models.graph import MODELS, get_lineage
from tillhouse.quality.duckdb_sql import CHECK_SUITE, union_all_sql
from tillhouse.sources.schemas import FEEDS, Feed

_MODEL_COUNTS = union_all_sql(
    f"SELECT '{name}', count(*), count(DISTINCT #1) FROM {name}" for name in MODELS
)

BUILD_MARTS = f"""{WITH_MODELS}
SELECT model, IF(model[:3] IN ('stg', 'int'), model[:3], 'marts') AS layer,
       CASE layer WHEN 'stg' THEN 'view' WHEN 'int' THEN 'none' ELSE 'table' END AS published_as,
       row_count, key_count
FROM ({_MODEL_COUNTS}) sizes(model, row_count, key_count)"""

_ANCESTORS = ", ".join(
    f"('{name}', '{ancestor.name}')"
    for name in MODELS
    for ancestor in get_lineage(name)[:-1]
)

GATED_BUILD = f"""
WITH results AS ({CHECK_SUITE}),
stopped AS (SELECT DISTINCT model FROM (VALUES {_ANCESTORS}) lineage(model, ancestor)
            WHERE ancestor IN (SELECT model FROM results WHERE NOT passed))
SELECT model, IF(bool_and(passed), 'passed', 'failed') AS status, count(*)::INT AS checks_run,
       (count(*) FILTER (NOT passed))::INT AS checks_failed, sum(failures)::BIGINT AS failures
FROM results ANTI JOIN stopped USING (model) GROUP BY model
UNION ALL SELECT model, 'skipped', NULL, NULL, NULL FROM stopped"""

_COMBINED_RAW_CTES = ",\n".join(
    f"enlarged_{feed.name} AS (SELECT {', '.join(feed.columns)}"
    f" FROM (FROM {feed.table} UNION ALL BY NAME ({strict_load_sql('landing_files', feed)})))"
    for feed in FEEDS
)

DAILY_REFRESH = f"""
WITH {_COMBINED_RAW_CTES}
FROM ({FCT_SALES.replace("FROM raw_", "FROM enlarged_")})
WHERE NOT EXISTS (FROM ({validate_files_sql("landing_files")}) WHERE NOT header_ok OR malformed_records > 0)"""

_DEDUP_ORDER_COLUMNS = {"products": ["modify_date"], "sales": ["load_date"]}
_TRUSTED_CONDITIONS = {
    "cities": "country_id NOTNULL",
    "customers": "city_id NOTNULL",
    "employees": "city_id NOTNULL",
    "products": "category_id NOTNULL AND price >= 0 AND coalesce(vitality_days, 0) >= 0",
    "sales": """quantity >= 0 AND coalesce(discount, 0) >= 0 AND transaction_number NOTNULL
        AND customer_id IN (SELECT customer_id FROM newest_customers WHERE trusted)
        AND product_id IN (SELECT product_id FROM newest_products WHERE trusted)
        AND sales_person_id IN (SELECT employee_id FROM newest_employees WHERE trusted)""",
}


def _latest_records_cte(feed: Feed) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in [*_DEDUP_ORDER_COLUMNS.get(feed.name, []), *feed.columns]
    )
    return f"""newest_{feed.name} AS (
        SELECT *, ({feed.key} NOTNULL AND {_TRUSTED_CONDITIONS.get(feed.name, "true")}) IS TRUE AS trusted FROM {feed.table}
        QUALIFY {feed.key} ISNULL OR row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by}) = 1)"""


CERTIFIED_BUILD = f"WITH {', '.join(map(_latest_records_cte, FEEDS))}\n" + union_all_sql(
    f"""SELECT '{feed.name}' AS feed, (SELECT count(*) FROM {feed.table}) AS raw_rows,
               (SELECT count(*) FROM {feed.table}) - count(*) AS superseded_rows,
               count(*) FILTER (NOT trusted) AS held_back_rows, count(*) FILTER (trusted) AS certified_rows
        FROM newest_{feed.name}""" for feed in FEEDS
)


def _gated_run_sql(run_number: int, *archives: str) -> str:
    """Return the SQL for one gated run's report. The run loads the last of ``archives``; earlier runs processed the rest."""
    table_ctes, count_queries = [], []
    for feed in FEEDS:
        sources = [
            f"FROM newest_{feed.name} WHERE trusted",
            *(strict_load_sql(archive, feed) for archive in archives),
        ]
        union_sql = union_all_sql(
            f"SELECT {', '.join(feed.columns)} FROM ({source})" for source in sources
        )
        table_ctes.append(f"run_{feed.name} AS MATERIALIZED ({union_sql})")
        count_queries.append(
            f"SELECT '{feed.name}' AS step, count(*) AS built_rows FROM run_{feed.name}"
        )
    validation_sql = validate_files_sql(
        archives[-1] if archives else "(FROM landing_files LIMIT 0)"
    )
    build_sql = f"({GATED_BUILD}) JOIN ({BUILD_MARTS}) USING (model)".replace(
        "FROM raw_", "FROM run_"
    )
    return f"""(
    WITH {", ".join(table_ctes)},
    aborted AS (SELECT feed FROM ({validation_sql}) WHERE NOT header_ok OR malformed_records > 0)
    SELECT {run_number} AS run_number, step, IF(step IN (FROM aborted), 'aborted', 'loaded') AS status,
           NULL::BIGINT AS failures, built_rows
    FROM ({union_all_sql(count_queries)})
    UNION ALL
    SELECT {run_number}, model, IF(stopped, 'skipped', status), IF(stopped, NULL, failures),
           IF(stopped OR status = 'skipped' OR layer <> 'marts', NULL, row_count)
    FROM {build_sql}, (SELECT count(*) > 0 AS stopped FROM aborted))"""


_RUNS = union_all_sql(
    [
        _gated_run_sql(1),
        _gated_run_sql(2, "landing_files"),
        _gated_run_sql(3, "landing_files", "backfill_files"),
    ]
)

GATED_REFRESH = f"""
WITH {", ".join(map(_latest_records_cte, FEEDS))}
SELECT run_number, step, status, failures,
       last_value(built_rows IGNORE NULLS) OVER (PARTITION BY step ORDER BY run_number) AS stored_rows,
       bool_and(status IN ('loaded', 'passed')) OVER (PARTITION BY run_number) AS run_passed
FROM ({_RUNS})"""


def _union_builds_sql(model: str) -> str:
    old_sql = MODEL_STATEMENTS[model]
    new_sql = old_sql.replace("FROM raw_sales", f"FROM ({UPSERT_SALES})")
    new_sql = new_sql.replace("FROM raw_customers", f"FROM ({UPSERT_CUSTOMERS})")
    return union_all_sql(
        f"SELECT '{model}' AS model, #1 AS row_id, {is_new} AS is_new, to_json(whole) AS cells FROM ({model_sql}) whole"
        for is_new, model_sql in ((False, old_sql), (True, new_sql))
    )


_VALUES = "list_sort(list_distinct([coalesce(json_extract(cells, name)::VARCHAR, 'null') FOR cells IN {}]))"

DIFF_MARTS = f"""
SELECT model, row_id, CASE WHEN olds ISNULL THEN 'added' WHEN news ISNULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(olds), 0) AS old_rows, coalesce(len(news), 0) AS new_rows,
       IF(change = 'changed', coalesce(array_to_string(
           [name FOR name IN json_keys(olds[1]) IF {_VALUES.format("olds")} <> {_VALUES.format("news")}], ','), ''),
          NULL) AS changed_columns
FROM (SELECT model, row_id, list(cells ORDER BY cells) FILTER (NOT is_new) AS olds,
             list(cells ORDER BY cells) FILTER (is_new) AS news
      FROM ({union_all_sql(_union_builds_sql(name) for name, model in MODELS.items() if model.layer == "marts")}) GROUP BY ALL)
WHERE olds IS DISTINCT FROM news"""
