"""Run sales warehouse jobs. A command exits with status 1 if the data fails validation."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime
from inspect import getdoc, signature

from pyspark.sql import DataFrame

from tillhouse.defaults import get_date_params
from tillhouse.history.sales import SalesByMonth
from tillhouse.loading.changes import UNCHANGED, audit_loaded_files
from tillhouse.loading.loads import LOADED, load_feed, validate_files
from tillhouse.loading.quarantine import load_with_quarantine
from tillhouse.loading.raw_table import copy_history, register_raw_tables
from tillhouse.models.enrichment import Dimensions
from tillhouse.models.staging import Staging
from tillhouse.plans.build import (
    PASSED,
    build_models,
    build_with_gates,
    model_sizes,
    open_models,
)
from tillhouse.plans.certify import build_certified
from tillhouse.plans.diff import compare_builds
from tillhouse.plans.refresh import refresh, refresh_with_gates, store_check_results
from tillhouse.quality import all_passed
from tillhouse.queries import get_named_queries
from tillhouse.session import build_session, map_concurrently
from tillhouse.sources.catalog import CatalogSources
from tillhouse.sources.csv_files import VALID_FILE_CONDITION
from tillhouse.sources.folder import attach_table, read_raw_tables, read_table
from tillhouse.sources.schemas import FEEDS
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.intake import ingest_files
from tillhouse.streaming.sales import (
    CustomerTotalsAggregator,
    DailyRevenueAggregator,
    DeliveryMonitor,
    SalesDeduplicator,
    WideSalesAppender,
)

MAX_DISPLAY_ROWS = 50
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

STREAMS = {
    "wide-sales": lambda warehouse, inbox, raw: WideSalesAppender(
        warehouse, inbox, Dimensions.open(warehouse)
    ),
    "first-arrivals": lambda warehouse, inbox, raw: SalesDeduplicator(warehouse, inbox),
    "daily-revenue": lambda warehouse, inbox, raw: DailyRevenueAggregator(
        warehouse, inbox, raw["raw_products"]
    ),
    "customer-totals": lambda warehouse, inbox, raw: CustomerTotalsAggregator(
        warehouse, inbox, raw["raw_products"]
    ),
    "deliveries": lambda warehouse, inbox, raw: DeliveryMonitor(
        warehouse, inbox, raw["raw_customers"], raw["raw_products"]
    ),
}

DAY = {"type": date.fromisoformat, "metavar": "DAY"}

# Each command's options are derived from its function's parameter names.
OPTIONS = {
    "warehouse": {
        "required": True,
        "metavar": "DIR",
        "help": "the warehouse's root folder",
    },
    "target": {
        "default": "retail",
        "help": "the prefix of the warehouse's namespaces (default: retail)",
    },
    "landing": {
        "required": True,
        "metavar": "DIR",
        "help": "the landing area, with one folder per feed",
    },
    "data": {
        "required": True,
        "metavar": "DIR",
        "help": "a folder of <table>.parquet, or a warehouse's root",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the time to take as now",
    },
    "load_date": {**DAY, "help": "the new rows' load day (default: today)"},
    "cutoff": {
        **DAY,
        "help": "the first held-out day (default: the start of the month three before now)",
    },
    "first_week": {
        **DAY,
        "help": "the Monday of the first forecast week (default: eight weeks before now)",
    },
    "merge_from": {
        **DAY,
        "help": "the first load day that is merged in (default: the start of last month)",
    },
    "gated": {
        "action": "store_true",
        "help": "build nothing downstream of a failed check, and exit with 1 then",
    },
    "sources": {
        "type": CatalogSources,
        "metavar": "NAMESPACE",
        "help": "read Sales, Products and so on from here",
    },
    "drop_copies": {
        "action": "store_true",
        "help": "let staging keep just one of equal rows",
    },
    "resume": {
        "action": "store_true",
        "help": "take the models that passed in the last run as they are",
    },
    "feed": {
        "choices": list(FEEDS_BY_NAME),
        "default": "sales",
        "help": "the feed to load (default: sales)",
    },
    "through": {**DAY, "help": "the last load day to merge (default: today)"},
    "job": {
        "required": True,
        "choices": list(STREAMS),
        "help": "the table to keep current",
    },
    "inbox": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder in which raw sales arrive as Parquet",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch per interval such as '5 minutes'",
    },
    "publish_to": {
        "metavar": "DIR",
        "help": "the warehouse for the table or model that the query stores",
    },
    "output": {
        "metavar": "DIR",
        "help": "a new folder to write the whole result to, as Parquet",
    },
}


def run_refresh(
    warehouse: Warehouse,
    landing: str,
    as_of: datetime | None,
    drop_copies: bool,
    gated: bool,
) -> bool:
    """Run the daily job: load new files, rebuild the star schema and store the check results."""
    if gated:
        gated_run = refresh_with_gates(warehouse, landing, as_of, drop_copies)
        _show(gated_run.report)
        return gated_run.passed
    run = refresh(warehouse, landing, as_of, drop_copies)
    print(*run.loads, sep="\n")
    if run.check_results is None:
        return False
    _show(run.check_results.filter("NOT passed"))
    return True


def run_adopt(warehouse: Warehouse, data: str) -> bool:
    """Initialize a new warehouse's raw tables from the historical data in a data folder."""
    copy_history(warehouse, read_raw_tables(warehouse.spark, data))
    return True


def run_validate(landing: str) -> bool:
    """List the files that fail validation, without loading any data."""
    invalid_files = validate_files(build_session(), landing).filter(
        f"NOT ({VALID_FILE_CONDITION})"
    )
    _show(invalid_files)
    return invalid_files.isEmpty()


def run_load(warehouse: Warehouse, landing: str, load_date: date | None) -> bool:
    """Load new files atomically per feed."""
    effective_load_date = load_date or date.today()
    results = map_concurrently(
        warehouse.spark,
        lambda feed: load_feed(warehouse, landing, feed, effective_load_date),
        FEEDS,
    )
    print(*results, sep="\n")
    return all(result.status == LOADED for result in results)


def run_intake(warehouse: Warehouse, landing: str, load_date: date | None) -> bool:
    """Ingest new files as a stream, skipping invalid files."""
    ingest_files(warehouse, landing, load_date)
    return True


def run_backfill(
    warehouse: Warehouse, landing: str, feed: str, load_date: date | None
) -> bool:
    """Load valid records from one feed's new files and quarantine invalid records."""
    records = load_with_quarantine(
        warehouse, landing, FEEDS_BY_NAME[feed], load_date or date.today()
    )
    _show(records.groupBy("outcome").count())
    return True


def run_changes(warehouse: Warehouse, landing: str) -> bool:
    """List files modified or deleted since they were loaded, comparing file contents."""
    audit = audit_loaded_files(warehouse, landing)
    changed_files = materialize(audit.filter(audit.status != UNCHANGED))
    _show(changed_files)
    return changed_files.isEmpty()


def run_build(
    warehouse: Warehouse,
    as_of: datetime | None,
    drop_copies: bool,
    sources: CatalogSources | None,
) -> bool:
    """Rebuild all models from the raw tables."""
    _show(
        model_sizes(
            build_models(
                warehouse, _prepare_staging(warehouse, as_of, drop_copies, sources)
            )
        )
    )
    return True


def run_diff(
    warehouse: Warehouse, as_of: datetime | None, drop_copies: bool, output: str | None
) -> bool:
    """List the IDs that a rebuild would insert, delete or update, without overwriting the marts."""
    staging = _prepare_staging(warehouse, as_of, drop_copies)
    scratch_warehouse = Warehouse.scratch(warehouse.spark)
    map_concurrently(
        warehouse.spark,
        lambda feed: attach_table(scratch_warehouse, warehouse.root, feed.table),
        FEEDS,
    )
    _write_or_show(
        compare_builds(
            open_models(warehouse, staging), build_models(scratch_warehouse, staging)
        ),
        output,
    )
    return True


def run_gated_build(
    warehouse: Warehouse,
    as_of: datetime | None,
    drop_copies: bool,
    sources: CatalogSources | None,
    resume: bool,
) -> bool:
    """Rebuild and check the models, skipping those downstream of a failed check."""
    report = build_with_gates(
        warehouse, _prepare_staging(warehouse, as_of, drop_copies, sources), resume
    )
    _show(report)
    return report.filter(report.status != PASSED).isEmpty()


def run_certify(warehouse: Warehouse, data: str, as_of: datetime | None) -> bool:
    """Populate a separate warehouse with validated rows and marts that pass every check."""
    _show(
        build_certified(
            warehouse, read_raw_tables(warehouse.spark, data), Staging(as_of)
        )
    )
    return True


def run_merge(warehouse: Warehouse, through: date | None) -> bool:
    """Incrementally merge newly loaded sales into the wide table of current sales."""
    sales = read_table(warehouse.spark, warehouse.root, "raw_sales")
    through = through or date.today()
    changed_months = SalesByMonth.wide(warehouse, Dimensions.open(warehouse)).advance(
        sales, through
    )
    print(f"merged through {through}; {len(changed_months)} stored months changed")
    return True


def run_stream(warehouse: Warehouse, job: str, inbox: str, every: str | None) -> bool:
    """Run a streaming job that updates its target table with new sales from the inbox folder."""
    stream = STREAMS[job](
        warehouse, inbox, read_raw_tables(warehouse.spark, warehouse.root)
    )
    if every:
        stream.start(every).awaitTermination()
    else:
        stream.catch_up()
    return True


def run_check(
    warehouse: Warehouse,
    as_of: datetime | None,
    drop_copies: bool,
    sources: CatalogSources | None,
) -> bool:
    """Run the declared data quality checks on the models from the last build."""
    results = store_check_results(
        warehouse,
        open_models(
            warehouse, _prepare_staging(warehouse, as_of, drop_copies, sources)
        ),
    )
    _show(results)
    return all_passed(results)


def run_list() -> bool:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{getdoc(query)}")
    return True


def run_query(
    name: str,
    data: str,
    as_of: datetime | None,
    cutoff: date | None,
    first_week: date | None,
    merge_from: date | None,
    output: str | None,
    publish_to: str | None,
    target: str,
) -> bool:
    """Run a named query, as of now by default, and show the first rows or write the full result."""
    spark = build_session()
    query = get_named_queries()[name]
    date_args = {
        "as_of": as_of,
        "cutoff": cutoff,
        "first_week": first_week,
        "merge_from": merge_from,
    }
    optional_args = {
        **date_args,
        "warehouse": publish_to and Warehouse(spark, publish_to, target),
    }
    provided_args = {
        parameter: value for parameter, value in optional_args.items() if value
    }
    query_params = signature(query).parameters.keys()
    # The other dates default to offsets from as_of, so it is valid for any query with a date parameter.
    if (
        unsupported_args := provided_args.keys()
        - query_params
        - ({"as_of"} if query_params & date_args.keys() else set())
    ):
        raise SystemExit(f"{name} has no use for {' or '.join(unsupported_args)}")
    arguments = {**get_date_params(as_of or datetime.now()), **provided_args}
    _write_or_show(
        query(
            spark,
            data,
            **{key: value for key, value in arguments.items() if key in query_params},
        ),
        output,
    )
    return True


COMMANDS = {
    "refresh": run_refresh,
    "adopt": run_adopt,
    "validate": run_validate,
    "load": run_load,
    "intake": run_intake,
    "backfill": run_backfill,
    "changes": run_changes,
    "build": run_build,
    "diff": run_diff,
    "gated-build": run_gated_build,
    "check": run_check,
    "certify": run_certify,
    "merge": run_merge,
    "stream": run_stream,
    "list": run_list,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            build_session(), options["warehouse"], options.pop("target")
        )
    command = COMMANDS[options.pop("command")]
    return 0 if command(**options) else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        for parameter in signature(handler).parameters:
            if parameter == "name":
                subparser.add_argument(
                    "name", choices=list(get_named_queries()), metavar="NAME"
                )
            else:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
            if parameter == "warehouse":
                subparser.add_argument("--target", **OPTIONS["target"])
    return parser


def _prepare_staging(
    warehouse: Warehouse,
    as_of: datetime | None,
    drop_copies: bool,
    sources: CatalogSources | None = None,
) -> Staging:
    """Return the staging settings, registering the raw tables unless catalog sources are provided."""
    if sources is None:
        register_raw_tables(warehouse)
    return Staging(as_of, drop_copies, sources)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
