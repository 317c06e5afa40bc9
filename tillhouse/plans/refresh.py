"""The daily job: load new files, rebuild the star schema, and store the data quality check results."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from tillhouse.loading.loads import LOADED, LoadResult, load_feed
from tillhouse.loading.raw_table import RawTable
from tillhouse.models.graph import MODELS
from tillhouse.models.staging import Staging
from tillhouse.operators.frames import Frames, create_literal_df
from tillhouse.plans.build import (
    PASSED,
    SKIPPED,
    Outcome,
    build_models,
    build_with_gates,
)
from tillhouse.quality import run_checks
from tillhouse.quality.declared import MODEL_CHECKS
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.warehouse import MARTS, QUALITY, RAW, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

CHECK_RESULTS = "check_results"
GATED_RUNS = "gated_runs"
GATED_RUNS_SCHEMA = "run_number int, step string, status string, failures bigint, stored_rows bigint, run_passed boolean"


@dataclass(frozen=True)
class Refresh:
    """Result of a daily run. ``models`` and ``check_results`` are None if a load aborted."""

    loads: list[LoadResult]
    models: Frames | None = None
    check_results: DataFrame | None = None


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: datetime | None = None,
    drop_copies: bool = False,
) -> Refresh:
    """Load all feeds and, unless one of them aborts, rebuild and check all models.

    Failed checks are stored but do not block the run. Every step is idempotent, so a step that raises
    is retried once, and an interrupted run can be resumed by rerunning it. ``as_of`` and ``drop_copies``
    are passed to ``Staging``; the date of ``as_of`` is also the load date of the new rows.
    """
    loads = _load_all_feeds(warehouse, landing_dir, as_of)
    if any(result.status != LOADED for result in loads):
        return Refresh(loads)
    models = _run_with_retry(build_models, warehouse, Staging(as_of, drop_copies))
    return Refresh(
        loads, models, _run_with_retry(store_check_results, warehouse, models)
    )


@dataclass(frozen=True)
class GatedRefresh:
    """Result of a gated run. ``passed`` is true if every step loaded or passed; ``report`` has one row per step."""

    passed: bool
    report: DataFrame


def refresh_with_gates(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: datetime | None = None,
    drop_copies: bool = False,
) -> GatedRefresh:
    """Run like ``refresh``, but skip the models downstream of a failed check, or all models if a load aborts.

    A skipped mart keeps its existing table. Each run's report is appended to the ``GATED_RUNS`` table.
    """
    loads = _load_all_feeds(warehouse, landing_dir, as_of)
    outcomes = [Outcome(name, SKIPPED) for name in MODELS]
    if all(load.status == LOADED for load in loads):
        outcomes = _run_with_retry(
            build_with_gates, warehouse, Staging(as_of, drop_copies)
        ).collect()
    steps = [
        *((load.feed, load.status, None) for load in loads),
        *((o.model, o.status, o.failures) for o in outcomes),
    ]
    passed = all(status in (LOADED, PASSED) for _, status, _ in steps)

    tables = {feed.name: warehouse.table(RAW, feed.table) for feed in FEEDS}
    tables |= {
        name: warehouse.table(MARTS, name)
        for name, model in MODELS.items()
        if model.layer == MARTS
    }
    counts = map_concurrently(
        warehouse.spark,
        lambda table: table.read().count() if table.exists else 0,
        tables.values(),
    )
    counts_by_step = dict(zip(tables, counts))
    runs_table = warehouse.table(QUALITY, GATED_RUNS)
    rows = [
        (runs_table.version.number + 1, *step, counts_by_step.get(step[0]), passed)
        for step in steps
    ]
    report = create_literal_df(warehouse.spark, rows, GATED_RUNS_SCHEMA)
    runs_table.append(report.coalesce(1))
    return GatedRefresh(passed, report)


def _load_all_feeds(
    warehouse: Warehouse, landing_dir: str, as_of: datetime | None
) -> list[LoadResult]:
    load_date = (as_of or datetime.now()).date()

    def load(feed: Feed) -> LoadResult:
        result = load_feed(warehouse, landing_dir, feed, load_date)
        RawTable(warehouse, feed).register()
        return result

    return map_concurrently(
        warehouse.spark, lambda feed: _run_with_retry(load, feed), FEEDS
    )


def store_check_results(warehouse: Warehouse, models: Frames) -> DataFrame:
    """Run the declared checks on the models, and publish and return the results."""
    return warehouse.publish_table(
        QUALITY, CHECK_RESULTS, run_checks(models, MODEL_CHECKS)
    )


def _run_with_retry(step: Callable[..., Result], *args: object) -> Result:
    try:
        return step(*args)
    except Exception:
        log.warning(
            "step %s failed and is tried once more", step.__name__, exc_info=True
        )
        return step(*args)
