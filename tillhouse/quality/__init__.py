"""Data quality: declarative checks, failing-row reports, audits and quarantine."""

from tillhouse.quality import kinds
from tillhouse.quality.checks import (
    Check,
    ChecksFailed,
    all_passed,
    failing_rows,
    raise_on_failure,
    row_check,
    run_checks,
    table_check,
)

__all__ = [
    "Check",
    "ChecksFailed",
    "all_passed",
    "failing_rows",
    "kinds",
    "raise_on_failure",
    "row_check",
    "run_checks",
    "table_check",
]
