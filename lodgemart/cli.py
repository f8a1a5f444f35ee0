"""Run a job from the command line. Job parameters of supported types become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lodgemart.entities.contracts import CHURN_WINDOW
from lodgemart.jobs import JOBS
from lodgemart.loads.periods import Period
from lodgemart.plans.refresh import RefreshError
from lodgemart.quality.values import BadValuesError
from lodgemart.session import build_session
from lodgemart.sinks.table import Table, WriteConflictError
from lodgemart.sources import Source, catalog_source
from lodgemart.sources.reader import SchemaMismatchError

log = logging.getLogger(__name__)


class _Names(argparse.Action):
    """Parse ``NAME=DATABASE.NAME`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes arguments of the form {self.metavar}")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_CATALOG_PREFIX = "catalog:"
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TABLE_MAPPING_ARG_KWARGS = {
    "action": _Names,
    "nargs": "+",
    "metavar": "NAME=DATABASE.NAME",
}
_ARG_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: _DATE_ARG_KWARGS,
    date | None: _DATE_ARG_KWARGS,
    int | None: {"type": int},
    str | None: {},
    Sequence[Period]: {
        "type": Period.parse,
        "nargs": "+",
        "metavar": "[SINCE]..[BEFORE]",
    },
    Mapping[str, str] | None: _TABLE_MAPPING_ARG_KWARGS,
}
# Default cutoff per job. Predictions start at the run date, and churn analyses end at it.
CUTOFFS: dict[str, Callable[[date], date]] = {
    "churn_risk_model": lambda run_date: run_date,
    "next_channel_recommendation": lambda run_date: run_date,
    "reservation_forecast": lambda run_date: run_date
    - timedelta(days=run_date.weekday()),
    "churn_by_channel_use": lambda run_date: run_date - CHURN_WINDOW,
    "product_effect_on_churn": lambda run_date: run_date - CHURN_WINDOW,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, print its first rows and return the exit code."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name, source, tables = (
        options.pop(option) for option in ("job", "source", "tables")
    )
    if tables and not source.startswith(_CATALOG_PREFIX):
        parser.error(f"--tables needs --source {_CATALOG_PREFIX}[DATABASE]")
    if name in CUTOFFS:
        default_cutoff = CUTOFFS[name](options.pop("run_date"))
        options["cutoff"] = options["cutoff"] or default_cutoff
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lodgemart").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"lodgemart {name}")
    if source.startswith(_CATALOG_PREFIX):
        source = catalog_source(spark, source.removeprefix(_CATALOG_PREFIX), tables)
    try:
        _run_job(spark, JOBS[name], source, **options).show(truncate=40)
    except (
        RefreshError,
        BadValuesError,
        SchemaMismatchError,
        WriteConflictError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_job(
    spark: SparkSession, job: Callable, source: Source, target: str, **options
) -> DataFrame:
    if "target" in inspect.signature(job).parameters:
        return job(spark, source, target, **options)
    table = Table(spark, f"{target}/{job.__name__}")
    table.replace(job(spark, source, **options))
    log.info("Stored the result in %s", table.path)
    return table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodgemart", description="Account analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "--source",
        required=True,
        help=f"folder of the tables, or {_CATALOG_PREFIX}[DATABASE]",
    )
    add(
        "--tables",
        help="catalog names of source tables that lie elsewhere",
        **_TABLE_MAPPING_ARG_KWARGS,
    )
    add("--target", required=True, help="folder for the resulting tables")
    if "run_date" in parameters or "cutoff" in parameters:
        add(
            "--run-date",
            default=datetime.now(UTC).date(),
            help="default: today (UTC)",
            **_DATE_ARG_KWARGS,
        )
    if "cutoff" in parameters:
        add("--cutoff", help="default: follows the run date", **_DATE_ARG_KWARGS)
    for name, parameter in parameters.items():
        if (
            name not in ("target", "run_date", "cutoff")
            and parameter.annotation in _ARG_KWARGS_BY_TYPE
        ):
            add(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARG_KWARGS_BY_TYPE[parameter.annotation],
            )
