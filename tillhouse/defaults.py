"""Default date parameters for the named queries, fixed so that results are reproducible."""

from datetime import date, datetime, timedelta

AS_OF = datetime(2026, 6, 4)
"""The reference timestamp that queries use as the current time."""

UPSERTS_FROM = date(2026, 4, 1)
"""The first load date upserted into the current sales table. Earlier dates are part of the initial load."""

INCREMENTS_FROM = date(2026, 5, 1)
"""The first load date merged incrementally into the tables partitioned by month."""

HOLDOUT_FROM = date(2026, 3, 1)
"""The start of the holdout period. Customer models train on earlier sales and are evaluated on the rest."""

FORECAST_FROM = date(2026, 4, 6)
"""The Monday of the first forecast week."""


def get_date_params(now: datetime) -> dict[str, date]:
    """Return query date parameters for a live warehouse, offset from ``now`` as the defaults are from ``AS_OF``."""

    def get_month_start(months_ago: int) -> date:
        year, month = divmod(now.year * 12 + now.month - 1 - months_ago, 12)
        return date(year, month + 1, 1)

    first_week = now.date() - timedelta(days=now.weekday(), weeks=8)
    return {
        "as_of": now,
        "cutoff": get_month_start(3),
        "first_week": first_week,
        "merge_from": get_month_start(1),
    }
