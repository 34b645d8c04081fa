"""The command line. A job's arguments are the parameters of its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from songmart.registry import TOPICS, Topics, index_jobs_by_name
from songmart.session import build_session
from songmart.sources.csv_records import STANDARD_FORMAT, CsvFormat
from songmart.sources.shop import Shop
from songmart.streaming.runner import read_table_stream

# The parameters that take a stream, with the table whose rows it carries.
_STREAM_TABLES = {
    "lines": "invoice_lines",
    "invoices": "invoices",
    "updates": "catalog_updates",
}

_OPTION_HELP = {
    "data_dir": "folder of the Parquet export",
    "shop": "folder of the Parquet export",
    "stage_dir": "folder into which the CSV files are delivered",
    "mart_dir": "folder of a built mart",
    "dump_dir": "folder of a mart that was dumped as three Parquet tables",
    "loads": "work off the new deliveries in at most so many loads",
    "fact_dir": "folder of the stored fact",
    "table_dir": "folder of a stored table",
    "load_no": "number that marks the rows which this load writes",
    "by": "column names, separated by commas",
    "key": "columns that identify a row, separated by commas",
    "database": "database of the catalog in which to keep lasting views of the mart",
    "require_sound": "fail before publishing if any file is refused",
    "max_genres": "most genres that a model may have to hold",
    "max_batch_bytes": "work off a backlog in batches of about this size",
    "output_dir": "folder that keeps the job's tables from run to run",
    "as_of": "day on which ages and recency are measured, or 'today'",
    "years": "one year, or a span such as 2021-2025",
    "every": "keep running at this interval, such as '1 minute', instead of stopping when done",
    **{
        name: f"folder in which Parquet files of {table} land"
        for name, table in _STREAM_TABLES.items()
    },
}


def main(
    argv: Sequence[str] | None = None,
    topics: Topics = TOPICS,
    program: str = "songmart",
) -> None:
    """Run the job among `topics` that `argv` names, then show or save the rows that it returns."""
    options = _build_parser(topics, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("songmart").setLevel(logging.INFO)
    spark = build_session(f"songmart {options.job}", options.cores)
    job = index_jobs_by_name(topics)[options.job]
    result = job(
        **{
            name: _resolve_argument(name, options, spark)
            for name in _get_parameters(job)
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _build_parser(topics: Topics, program: str) -> argparse.ArgumentParser:
    plain_text = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        program, epilog=_format_job_list(topics), formatter_class=plain_text
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in index_jobs_by_name(topics).items():
        command = commands.add_parser(
            name, description=inspect.getdoc(job), formatter_class=plain_text
        )
        for parameter in _get_parameters(job).values():
            _add_option(command, parameter)
        command.add_argument(
            "--cores", type=int, help="run on this machine, with so many threads"
        )
        if inspect.signature(job).return_annotation is not StreamingQuery:
            command.add_argument(
                "--save", metavar="NEW_DIR", help="write the result as Parquet"
            )
            command.add_argument(
                "--show", type=int, default=20, help="or else print so many rows"
            )
    return parser


def _format_job_list(topics: Topics) -> str:
    def line(job: Callable) -> str:
        return f"  {job.__name__:33}{inspect.getdoc(job).splitlines()[0]}"

    lists = (
        "\n".join([f"{topic}:", *map(line, jobs)]) for topic, jobs in topics.items()
    )
    return "\n\n".join(lists)


def _get_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "spark":
        return
    if parameter.name == "csv_format":
        command.add_argument(
            "--null-token",
            default=STANDARD_FORMAT.null_token,
            help="word for a missing value; '' if there is none (default: %(default)s)",
        )
        command.add_argument(
            "--any-header", action="store_true", help="do not check column names"
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        command.add_argument(
            flag, action="store_true", help=_OPTION_HELP[parameter.name]
        )
        return
    about = {
        "type": _get_converter(parameter.annotation),
        "help": _OPTION_HELP.get(parameter.name, ""),
    }
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **about)
    else:
        about["help"] += " (default: %(default)s)"
        command.add_argument(flag, default=parameter.default, **about)


def _get_converter(annotation) -> Callable[[str], object]:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    converters = {
        int: int,
        float: float,
        Fraction: Fraction,
        date: lambda day: date.today() if day == "today" else date.fromisoformat(day),
        range: _years,
        Sequence[str]: lambda names: names.split(","),
    }
    return converters.get(annotation, str)


def _years(span: str) -> range:
    first, _, last = span.partition("-")
    return range(int(first), int(last or first) + 1)


def _resolve_argument(name: str, options: argparse.Namespace, spark: SparkSession):
    if name == "spark":
        return spark
    if name == "csv_format":
        return CsvFormat(
            options.null_token or None, check_header=not options.any_header
        )
    if name == "shop":
        return Shop.open(spark, options.shop)
    if name in _STREAM_TABLES:
        return read_table_stream(spark, _STREAM_TABLES[name], getattr(options, name))
    return getattr(options, name)
