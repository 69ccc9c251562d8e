"""Command-line interface for running jobs: ``python -m riskframe JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from riskframe.plans.evaluation import back_tests, outside_scores
from riskframe.plans.features import build, storage
from riskframe.plans.history import conduct, refresh, rollups
from riskframe.plans.inspection import associations, profiles
from riskframe.plans.preparation import cleaning, derivations
from riskframe.plans.sampling import borderline, splits
from riskframe.plans.serving import explanations, records, scoring, trained
from riskframe.plans.training import end_to_end, models, search, supplied
from riskframe.session import build_session
from riskframe.sources.folders import replace_table
from riskframe.streaming import fetched, payments, requests

_JOB_MODULES = (
    profiles,
    associations,
    derivations,
    cleaning,
    rollups,
    conduct,
    refresh,
    build,
    storage,
    splits,
    borderline,
    outside_scores,
    back_tests,
    models,
    search,
    end_to_end,
    supplied,
    records,
    scoring,
    explanations,
    trained,
    requests,
    payments,
    fetched,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions in the job modules."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and print its first rows. With ``--output-dir``, store its whole result too."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "output_dir")
    )
    job = discover_jobs(modules)[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result_df = job(build_session(), data_dir, **options)
    if output_dir:
        result_df = replace_table(result_df, f"{output_dir}/results/{job_name}")
    result_df.show()


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and signature.return_annotation is DataFrame
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("riskframe", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, dir_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "data_dir", metavar=dir_param.name, help="where the input tables are"
        )
        subparser.add_argument(
            "--output-dir", help="where the result and all side outputs go"
        )
        for param in params:
            if param.name != "output_dir":
                _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Expose a primitive-typed parameter as a CLI option. Other types are Python API only."""
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    flag = "--" + param.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in (str, int, float) and isinstance(
        param.default, param_type | None
    ):
        default = param.default
        parser.add_argument(
            flag, type=param_type, default=default, help=f"default: {default}"
        )
