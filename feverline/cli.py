"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from feverline.errors import FeverlineError, SettingError
from feverline.jobs import (
    JobResult,
    clean,
    corrections,
    ingest,
    reporting,
    streams,
    training,
)
from feverline.operators.cleaning import DEFAULT_STATE_FILTER
from feverline.plans.catalog import QUERIES
from feverline.plans.dataset import STATE_FILTER_SETTING, TABLES, Dataset
from feverline.session import get_session
from feverline.sources.files import require_no_input_overwrite
from feverline.sources.tables import write_parquet

# Default paths, chosen so that each job reads the output of its upstream job.
_RAW = "data/raw"
_CLEAN = "data/clean"
_CURATED = "data/curated"


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
    limit: int | None = None,
) -> JobResult:
    """Run a predefined query against a data directory."""
    dataset = Dataset(spark, data)
    query = QUERIES[name]
    if output:
        require_no_input_overwrite(spark, output, *dataset.paths(*TABLES))
    if limit is not None:
        if "limit" not in inspect.signature(query).parameters:
            raise SettingError(f"{name} is not a top list, so it takes no limit")
        query = partial(query, limit=limit)
    previous_filter = dataset.state_filter
    spark.conf.set(STATE_FILTER_SETTING, state_filter)
    try:
        result = query(spark, data)
    finally:
        spark.conf.set(STATE_FILTER_SETTING, previous_filter)
    return JobResult(write_parquet(result, output) if output else result, {})


# Maps each command to its job and default paths. The job's parameters become the CLI options.
COMMANDS: dict[str, tuple[Callable[..., JobResult], dict[str, str]]] = {
    "rank": (clean.rank_districts, {"reports": _RAW, "output": _CLEAN}),
    "rank-states": (
        clean.rank_every_state,
        {"reports": _RAW, "output": "results/rankings"},
    ),
    "ingest": (ingest.ingest_files, {"deliveries": _RAW, "output": "data/ingested"}),
    "profile": (
        reporting.profile_reports,
        {"reports": _RAW, "output": "results/profile"},
    ),
    "clean": (clean.clean_reports, {"reports": _RAW, "output": _CLEAN}),
    "clean-states": (
        clean.clean_every_state,
        {"reports": _RAW, "output": "data/states"},
    ),
    "curate": (clean.curate_reports, {"reports": _RAW, "output": _CURATED}),
    "correct": (
        corrections.upsert_corrections,
        {"reports": _RAW, "output": "data/corrected"},
    ),
    "refresh": (
        corrections.refresh_clean_reports,
        {"reports": _RAW, "output": "data/refreshed"},
    ),
    "surges": (reporting.list_surges, {"reports": _RAW, "output": "results/surges"}),
    "charts": (
        reporting.publish_charts,
        {"curated": _CURATED, "output": "results/charts"},
    ),
    "features": (
        training.export_features,
        {"clean": _CLEAN, "output": "data/features"},
    ),
    "train": (
        training.train_standard_model,
        {"clean": _CLEAN, "output": "results/standard"},
    ),
    "train-chart": (
        training.train_and_chart,
        {"curated": _CURATED, "output": "results/charted"},
    ),
    "tune": (
        training.train_tuned_model,
        {"curated": _CURATED, "output": "results/tuned"},
    ),
    "boost": (
        training.train_boosted_model,
        {"clean": _CLEAN, "output": "results/boosted"},
    ),
    "backtest": (
        training.backtest_model,
        {"clean": _CLEAN, "output": "results/backtest"},
    ),
    "forecast": (
        training.forecast_surges,
        {
            "clean": _CLEAN,
            "model": "results/standard/model",
            "output": "results/forecast",
        },
    ),
    "warn": (
        training.warn_weeks_ahead,
        {"clean": _CLEAN, "output": "results/warnings"},
    ),
    "stream-enrich": (streams.enrich_reports, {}),
    "stream-totals": (streams.monthly_totals, {}),
    "stream-rolling": (streams.rolling_means, {}),
    "stream-alerts": (streams.surge_alerts, {}),
    "stream-risk": (streams.risk_scores, {}),
    "stream-forecasts": (streams.monitor_forecasts, {}),
    "query": (run_query, {}),
}

_OPTION_HELP = {
    "allowed": "table of official district names; those of Tamil Nadu if left out",
    "census": "table of districts with population and area_sq_km; Tamil Nadu's if left out",
    "clean": "table saved by the clean command",
    "corrections": "table of corrections",
    "curated": "table saved by the curate command",
    "data": "data folder of Parquet tables",
    "deliveries": "CSV file, folder of CSV files, or Parquet table of their lines",
    "deviations": "standard deviations above the district's mean that make a surge",
    "files_per_batch": "most files to take in one batch",
    "history": "table of past reports, with received_at",
    "inbox": "folder in which Parquet files arrive",
    "interval": 'keep running, with a batch every so often, such as "5 minutes"',
    "limit": "length of a top list",
    "max_training_rows": "most training rows to fit a forest to; all rows are scored",
    "model": "model saved by the train or tune command",
    "name": "name of the query",
    "only_state": "rebuild this state alone",
    "output": "folder to write to",
    "readings": "table of weather readings per district",
    "reports": "raw reports: a CSV file, a folder of CSV files or a Parquet table",
    "seed": "seed of all random draws",
    "spellings": "table of spellings with the district that each means; Tamil Nadu's if left out",
    "state_filter": "regular expression that a report's state must contain, in any case",
    "test_months": "number of months to test on",
    "test_share": "share of the rows to test on",
    "threshold": "lowest probability that raises an alert; the model's own if left out",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="feverline", description="Disease surveillance on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, default_paths) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        _spark, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(
                subparser,
                parameter,
                default_paths.get(parameter.name, parameter.default),
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    name = parameter.name
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"help": _OPTION_HELP[name], "metavar": name.upper(), "type": value_type}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif default is not None:
        kwargs["default"] = default
        kwargs["help"] += f" (default: {default})"
    if name == "name":
        kwargs["choices"] = sorted(QUERIES)
    subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("feverline").setLevel(logging.INFO)
    try:
        result = job(get_session(), **options)
    except FeverlineError as error:
        print(f"feverline: {error}", file=sys.stderr)
        return 1
    if rows_to_show:
        result.table.show(rows_to_show, truncate=40)
    return 0
