"""Jobs that read inputs, apply operators, write results and log metrics.

Every job is idempotent: rerunning after an interrupted or successful run gives the same output.
"""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's main output table, as stored, and the metrics it reported."""

    table: DataFrame
    figures: dict[str, Any]


def finish_job(job: str, df: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output table."""
    for name, value in metrics.items():
        _log.info("%s: %s = %s", job, name.replace("_", " "), value)
    return JobResult(df, metrics)
