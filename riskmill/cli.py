"""Run any job from the command line: ``python -m riskmill JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskmill.plans import (
    deployment,
    evaluation,
    explanation,
    exploration,
    features,
    ingestion,
    modelling,
    monitoring,
    quality,
    sampling,
    scoring,
    training,
    tuning,
)
from riskmill.runtime import build_session
from riskmill.sources.bundles import BundleNotFoundError
from riskmill.streaming import jobs as streams

JOB_MODULES = (
    *(ingestion, quality, exploration, features, sampling, modelling, tuning, training),
    *(deployment, evaluation, explanation, scoring, monitoring, streams),
)
_OPTION_TYPES = {str: str, int: int, float: float, dict: json.loads}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then show its first rows or write the full result to Parquet."""
    options = vars(_parser().parse_args(argv))
    job_name, result_path, num_rows = (
        options.pop(name) for name in ("job", "result", "rows")
    )
    spark = build_session()
    spark.sparkContext.setLogLevel(options.pop("log_level"))
    try:
        result_df = jobs()[job_name](spark, **options)
    except BundleNotFoundError as error:
        raise SystemExit(f"riskmill: {error}") from None
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=False)


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function):
        return False
    signature = inspect.signature(function)
    positional = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.KEYWORD_ONLY
    ]
    return (
        positional == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskmill", description=__doc__)
    parser.add_argument("--log-level", default="ERROR", help="how much Spark logs")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument(
            "--result", help="store the result in this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=40, help="how many rows to show otherwise"
        )
        for option in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{option.name.replace('_', '-')}"
            if option.annotation is bool:
                command.add_argument(flag, action="store_true")
            for option_type, parse in _OPTION_TYPES.items():
                if option.annotation in (option_type, option_type | None):
                    command.add_argument(
                        flag,
                        type=parse,
                        default=argparse.SUPPRESS,
                        required=option.default is option.empty,
                    )
    return parser
