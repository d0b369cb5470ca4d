"""Query results are unaffected by repeated shuffle output loss, which simulates executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from feverline.plans.catalog import QUERIES
from feverline.primitives.concurrency import run_concurrently
from tests.comparing import assert_matches_sql

FAILURE_COUNT = 40


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Unregister all shuffle output twice a second to force Spark to recompute stages."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_output() -> None:
        for _ in range(FAILURE_COUNT):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_queries_recover_from_lost_shuffle_output(crowded, awkward_dir):
    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](crowded, awkward_dir), name, awkward_dir)

    names = [
        "risk_ranking_from_files",
        "upsert_report_corrections",
        "roc_curve",
        "surge_features",
    ]
    with losing_shuffle_output(crowded):
        run_concurrently(crowded, *[partial(check_query, name) for name in names])
