"""Run Tallyward jobs, and query or maintain their data folders."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs import Job, find_jobs, get_job_options, writes_to_database
from tallyward.session import build_session, create_local_session
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "metavar": "NAME=VALUE",
        "type": _assignment,
        "action": "append",
        "default": [],
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--cores", metavar="N", type=int, help="run on this machine, not on a cluster"
    )
    session_parser.add_argument(
        "--conf",
        **key_value_kwargs,
        help="a Spark setting that replaces Tallyward's own",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the resulting rows to a new Parquet folder",
    )
    output_parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print when not saving",
    )
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("job", choices=find_jobs(), metavar="job")

    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    commands.add_parser(
        "describe", parents=[job_parser], help="explain a job"
    ).set_defaults(command=_describe)

    run_parser = commands.add_parser(
        "run", parents=[job_parser, output_parser], help="run a job"
    )
    run_parser.add_argument("archive", help="the input folder")
    run_parser.add_argument(
        "database", nargs="?", help="the output folder of a job that writes"
    )
    run_parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="an option of the job, as `describe` lists them",
    )
    run_parser.set_defaults(command=_run)

    sql_parser = commands.add_parser(
        "sql", parents=[output_parser], help="query the tables and views of a database"
    )
    sql_parser.add_argument("database")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_sql)

    pack_parser = commands.add_parser(
        "pack",
        parents=[session_parser],
        help="copy an archive's loose files into Parquet",
    )
    pack_parser.add_argument("archive")
    pack_parser.add_argument("target")
    pack_parser.set_defaults(command=_pack)

    unused_parser = commands.add_parser(
        "unused", parents=[session_parser], help="list a database's superseded folders"
    )
    unused_parser.add_argument("database")
    unused_parser.set_defaults(command=_list_unused)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    folders = ["ARCHIVE", "DATABASE"] if writes_to_database(job) else ["ARCHIVE"]
    options = [
        f"[--set {name}={json.dumps(default)}]"
        for name, default in get_job_options(job).items()
    ]
    print("tallyward run", arguments.job, *folders, *options, end="\n\n")
    print(inspect.getdoc(job))


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    if writes_to_database(job) != bool(arguments.database):
        raise UsageError(
            f"{arguments.job} {'needs a' if writes_to_database(job) else 'takes no'} database folder"
        )
    folders = (
        [arguments.archive, arguments.database]
        if writes_to_database(job)
        else [arguments.archive]
    )
    options = {
        name: _parse_option_value(job, name, text) for name, text in arguments.set
    }
    _save_or_show(job(_create_session(arguments), *folders, **options), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    Database(spark, arguments.database).register()
    _save_or_show(spark.sql(arguments.query), arguments)


def _pack(arguments: argparse.Namespace) -> None:
    for name in Archive(_create_session(arguments), arguments.archive).pack(
        arguments.target
    ):
        print(f"Packed {name}")


def _list_unused(arguments: argparse.Namespace) -> None:
    for folder in Database(
        _create_session(arguments), arguments.database
    ).unused_folders():
        print(folder)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _parse_option_value(job: Job, name: str, text: str) -> object:
    """Return string options unchanged and parse all others as JSON, e.g. `true`, `0.5` or `[10, 12]`."""
    defaults = get_job_options(job)
    if name not in defaults:
        raise UsageError(f"{job.__name__} has no option {name}")
    try:
        return text if isinstance(defaults[name], str) else json.loads(text)
    except json.JSONDecodeError:
        raise UsageError(
            f"{name} takes a value such as {json.dumps(defaults[name])}"
        ) from None


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    spark_conf = dict(arguments.conf)
    return (
        create_local_session(arguments.cores, spark_conf)
        if arguments.cores
        else build_session(spark_conf)
    )


def _save_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show(arguments.show, truncate=40)
