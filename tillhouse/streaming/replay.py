"""Backfill a new streaming job's table by replaying historical data in arrival order."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of
from tillhouse.sources.archive import restore_files
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.intake import ingest_files
from tillhouse.streaming.sales import SalesJob

DEFAULT_NUM_DELIVERIES = 3


def replay_sales(
    sales: DataFrame, job: SalesJob, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay ``sales`` through the job in evenly spaced load date ranges, and return the job's table.

    The job starts after each delivery and stops once it has processed the available data.
    """
    load_date = F.col("load_date")
    min_date, max_date = (
        day or date.today()
        for day in sales.agg(F.min(load_date), F.max(load_date)).first()
    )
    num_days = (max_date - min_date).days + 1
    boundaries = {
        min_date + timedelta(num_days * step // num_deliveries)
        for step in range(num_deliveries + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        sales.filter((load_date >= start) & (load_date < end)).write.parquet(
            f"{job.inbox}/from-{start}"
        )
        job.catch_up()
    return job.read()


def replay_files(archive: DataFrame, warehouse: Warehouse, landing: str) -> None:
    """Restore archived files to ``landing`` one day at a time, ingesting all feeds after each day."""
    landing_date = day_of("landed_at")
    for (day,) in sorted(archive.select(landing_date).distinct().collect()):
        restore_files(archive.filter(landing_date == day), landing)
        ingest_files(warehouse, landing, day)
