"""DuckDB reference SQL for the loads, run on archived file contents. Tests compare the Spark results against it."""

from tillhouse.quality.duckdb_sql import union_all_sql
from tillhouse.sources.schemas import FEEDS, SALES, Feed

_FIELDS = """list_transform(
    regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""


def _parse_field_sql(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    if data_type == "timestamp_ntz":
        return f"try_strptime({field}, '%Y-%m-%d %H:%M:%S.%g')"
    if data_type.endswith("int"):
        return f"IF(contains({field}, '.'), NULL, try_cast({field} AS {data_type}))"
    return f"try_cast({field} AS {data_type})"


def _files(archive: str, feed: Feed) -> str:
    return f"(FROM {archive} WHERE file_path LIKE '{feed.name}/%.csv')"


def _parse_lines_sql(archive: str, feed: Feed) -> str:
    """Build SQL that parses a feed's non-empty lines and adds ``is_record``, ``header_ok`` and ``fault``."""
    column_exprs = {
        name: _parse_field_sql(n, data_type)
        for n, (name, data_type) in enumerate(feed.columns.items(), 1)
    }
    has_bad_value = " OR ".join(
        f"fields[{n}] NOTNULL AND {expr} ISNULL"
        for n, expr in enumerate(column_exprs.values(), 1)
    )
    return rf"""(
    SELECT file_path, line_number, text, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())},
           row_number() OVER file > 1 AS is_record,
           first(fields) OVER file IS NOT DISTINCT FROM {list(feed.columns)} AS header_ok,
           CASE WHEN len(fields) <> {len(column_exprs)} THEN 'bad_field_count' WHEN {has_bad_value} THEN 'bad_value' END AS fault
    FROM (SELECT *, {_FIELDS} AS fields
          FROM (SELECT file_path, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_number
                FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS texts
                      FROM {_files(archive, feed)}))
          WHERE text <> '')
    WINDOW file AS (PARTITION BY file_path ORDER BY line_number))"""


def validate_files_sql(archive: str) -> str:
    """Build SQL that reports header validity and record counts for each feed file in an archive."""
    return union_all_sql(
        f"""SELECT file_path, '{feed.name}' AS feed, coalesce(bool_and(header_ok), true) AS header_ok,
                   count(*) FILTER (is_record) AS records, count(fault) FILTER (is_record) AS malformed_records
            FROM {_files(archive, feed)} LEFT JOIN {_parse_lines_sql(archive, feed)} USING (file_path) GROUP BY file_path"""
        for feed in FEEDS
    )


def strict_load_sql(archive: str, feed: Feed) -> str:
    """Build SQL that returns all typed records of a feed, or no rows if any of its files fails validation."""
    return f"""
    SELECT {", ".join(feed.columns)}, file_path FROM {_parse_lines_sql(archive, feed)}
    QUALIFY is_record AND bool_and(IF(is_record, fault ISNULL, header_ok)) OVER ()"""


LOAD_SALES_FILES = strict_load_sql("landing_files", SALES)

VALIDATE_BACKFILL_FILES = f"""
SELECT *, bool_and(header_ok AND malformed_records = 0) OVER (PARTITION BY feed) AS feed_loadable
FROM ({validate_files_sql("backfill_files")})"""

LOAD_BACKFILL_QUARANTINE = f"""
SELECT file_path, line_number, IF(header_ok, coalesce(fault, 'loaded'), 'bad_header') AS outcome,
       IF(outcome = 'loaded', sales_id, NULL) AS sales_id, IF(outcome = 'loaded', NULL, text) AS rejected_text
FROM {_parse_lines_sql("backfill_files", SALES)} WHERE is_record"""

_ROWS_BEFORE = union_all_sql(
    f"SELECT '{feed.name}' AS feed, count(*) AS rows_before FROM {feed.table}"
    for feed in FEEDS
)
_LOADS = union_all_sql(
    f"""SELECT {load_order} AS turn, '{archive}' AS source_table, feed, rows_before, count(file_path) AS files_matched,
               coalesce(bool_and(header_ok AND malformed_records = 0), true) AS sound,
               IF(sound, coalesce(sum(records), 0), 0)::BIGINT AS rows_loaded
        FROM ({_ROWS_BEFORE}) LEFT JOIN ({validate_files_sql(archive)}) USING (feed) GROUP BY feed, rows_before"""
    for load_order, archive in enumerate(["landing_files", "backfill_files"])
)

LOAD_ENTITY_FOLDERS = f"""
SELECT source_table, feed, IF(sound, 'loaded', 'aborted') AS status, files_matched, rows_loaded,
       rows_before + (sum(rows_loaded) OVER (PARTITION BY feed ORDER BY turn))::BIGINT AS rows_after
FROM ({_LOADS})"""

_CONTENTS = union_all_sql(rf"""SELECT file_path, '{feed.name}' AS feed,
                list_sort(list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda text: text <> '')) AS texts
         FROM {_files("landing_files", feed)}""" for feed in FEEDS)

AUDIT_RESENT_FILES = f"""
SELECT file_path, feed, len(texts) - 1 AS records, min(file_path) OVER (PARTITION BY feed, texts) AS same_as
FROM ({_CONTENTS}) WHERE records > 0 QUALIFY file_path <> same_as"""
