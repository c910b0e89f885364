"""Run parameters shared by the reports and the extract run."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# The irregularity domain: only findings in it count for holdings and block
# an animal from the clean lists.
IRREGULARITY_DOMAIN = "CII IRREGULARITY CODES"

# Batch sizes accepted by a claim.
MIN_BATCH_SIZE = 1
MAX_BATCH_SIZE = 5000


@dataclass(frozen=True)
class RunContext:
    """Frozen settings of one extract run.

    ``run_ts`` stands in for the clock: every date derived from "now" (file
    stem, scheme year, ledger run date) comes from it, so a rerun of the same
    batch produces the same lines.
    """

    run_ts: _dt.datetime = _dt.datetime(2019, 3, 20, 7, 0, 0)
    file_ref: str | None = None
    prefix: str = "SIACS"
    batch_size: int = 100
    user: str = "CIIRUNNER"
    # Output pattern for dates in the extracts, upper-cased after formatting.
    date_format: str = "dd-MMM-yyyy"
    late_gap_seconds: int = 60

    def with_file_ref(self, file_ref: str) -> "RunContext":
        return replace(self, file_ref=str(file_ref))

    def with_run_ts(self, run_ts: _dt.datetime) -> "RunContext":
        return replace(self, run_ts=run_ts)


def check_batch_size(n: int) -> int:
    """Reject a batch size outside the accepted range."""
    if not isinstance(n, int) or isinstance(n, bool) or not (MIN_BATCH_SIZE <= n <= MAX_BATCH_SIZE):
        raise ValueError(f"batch size must be an integer from {MIN_BATCH_SIZE} to {MAX_BATCH_SIZE}, got {n!r}")
    return n
