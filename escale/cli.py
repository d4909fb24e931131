"""Command-line interface: `python -m escale <job> <data folder> [options]`.

Job options are derived from the job's function signature. A failed quality gate exits with status 1.
"""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from escale import plans, streaming
from escale.plans.runs import model_quality_gate
from escale.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that the `plans` and `streaming` modules export in `__all__`, by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _build_parser(
    known: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="escale", description="Trip-satisfaction analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(known.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            arg_kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **arg_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run one job, then save its result or show its first rows; return the exit status."""
    known = known or discover_jobs()
    options = vars(_build_parser(known).parse_args(argv))
    job = known[options.pop("job")]
    save_path = options.pop("save")
    try:
        result_df = job(build_session(), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(50, truncate=80)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"escale: {error}", file=sys.stderr)
        return 1
    return int(
        job is model_quality_gate and not result_df.filter("NOT passed").isEmpty()
    )
