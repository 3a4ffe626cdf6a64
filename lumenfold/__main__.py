"""Command-line interface: `python -m lumenfold JOB --input DIR --output DIR [--set NAME=VALUE ...]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lumenfold.plans.registry import all_jobs
from lumenfold.session import build_session
from lumenfold.sources.folders import clear_scratch
from lumenfold.sources.store import Store


def _get_option_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _parse_options(function: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `NAME=VALUE` pairs, decoding values as JSON. String options and invalid JSON are left as strings."""
    defaults = _get_option_defaults(function)
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{function.__name__} has no option {name!r}; its options are {list(defaults)}"
            )
        try:
            options[name] = (
                raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            options[name] = raw_value
    return options


def run_job(
    spark: SparkSession,
    function: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str,
    options: Mapping[str, object],
) -> str:
    """Run a job, publish its result as a table under the job's name, and return that table's path."""
    dir_args = (
        [data_dir, output_dir]
        if "output_dir" in inspect.signature(function).parameters
        else [data_dir]
    )
    store = Store(spark, output_dir)
    store.publish(function.__name__, function(spark, *dir_args, **options))
    return store.current_path(function.__name__)


def run_command(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected on the command line and print its output path."""
    job_help = "\n".join(
        f"  {name:32}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in jobs.items()
    )
    parser = argparse.ArgumentParser(
        program,
        epilog=f"jobs:\n{job_help}".replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder that receives the job's tables"
    )
    parser.add_argument(
        "--scratch",
        help="a shared folder for intermediate tables (default: spark.checkpoint.dir)",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    args = parser.parse_args(argv)
    try:
        options = _parse_options(jobs[args.job], args.set)
    except ValueError as exc:
        parser.error(str(exc))

    spark = build_session(
        settings={"spark.checkpoint.dir": args.scratch} if args.scratch else None
    )
    try:
        print(run_job(spark, jobs[args.job], args.input, args.output, options))
    finally:
        clear_scratch(spark)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("lumenfold", all_jobs(), argv)


if __name__ == "__main__":
    main()
