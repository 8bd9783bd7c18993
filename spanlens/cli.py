"""Start a spanlens job from a shell or a scheduler. Spark's settings come from spark-submit or its defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

import spanlens
from spanlens.jobs import backfill, clips, exports, ingest, requests, retention, sheets
from spanlens.plans.catalog import all_queries
from spanlens.sinks.csv_files import write_csv
from spanlens.sinks.store import Store
from spanlens.sources import capture_files
from spanlens.sources.tables import Tables
from spanlens.streaming.files import watch_folder
from spanlens.workspace import temporary_stages

_ARGUMENT_HELP = {
    "source": "a file, or a folder that is searched at any depth",
    "data_dir": "a folder of Parquet tables",
    "output": "the folder to write to",
    "table": "the name of a table or view",
    "heading": "the heading of the column to sort by",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its output location."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(spanlens.__name__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName("spanlens").getOrCreate()
    with temporary_stages():
        print(options.pop("run")(spark, **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanlens", description=__doc__)
    parser.add_argument("--version", action="version", version=spanlens.__version__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, summary: str, handler: Callable[..., str], *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    def add_export_job(
        name: str, description: str, function: Callable[..., Store], *extra_args: str
    ) -> None:
        summary = f"write {description} of each capture file as CSV"
        add_job(
            name, summary, partial(_export, function), "source", "output", *extra_args
        )

    add_export_job("profile", "the exclusive-time profile", exports.export_profiles)
    add_export_job("totals", "the cycles per zone name", exports.export_totals)
    add_export_job("timeline", "the zones in wall time", exports.export_timelines)
    add_export_job("list", "the table names", exports.export_table_lists)
    add_export_job("dump", "one table", exports.export_table, "table")
    add_job(
        "validate",
        "write which capture files can be opened, as CSV",
        _validate,
        "source",
        "output",
    )
    ingest_parser = add_job(
        "ingest", "load new capture files into a store", _ingest, "source", "output"
    )
    add_job(
        "requests",
        "answer the export requests of a data folder",
        _requests,
        "data_dir",
        "output",
    )
    add_job(
        "import-timelines",
        "load archived CSV timelines into a store",
        _import_timelines,
        "source",
        "output",
    )
    add_job(
        "clips",
        "write each capture's stutters as a capture file",
        _clips,
        "data_dir",
        "output",
    )
    add_job(
        "compact",
        "rewrite a store's scattered partitions into few files",
        _compact,
        "output",
    )
    add_job(
        "superseded",
        "list the folders that a store no longer needs",
        _superseded,
        "output",
    )

    watch_parser = add_job(
        "watch",
        "keep zone totals current while capture files arrive",
        _watch,
        "source",
        "output",
    )
    watch_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="go on looking at this interval"
    )
    for subparser in (ingest_parser, watch_parser):
        help_text = "what to find in the paths of one capture's files, such as '.*/' for their folder"
        subparser.add_argument(
            "--capture",
            default=capture_files.FULL_PATH_PATTERN,
            metavar="REGEX",
            help=help_text,
        )

    expire_parser = add_job(
        "expire",
        "archive and erase a store's old captures",
        _expire,
        "data_dir",
        "output",
    )
    expire_parser.add_argument(
        "--keep-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="counted from the latest upload",
    )

    sort_parser = add_job(
        "sort",
        "sort CSV sheets by a column, numbers by value",
        _sort,
        "source",
        "output",
        "heading",
    )
    sort_parser.add_argument("--descending", action="store_true")

    backfill_parser = add_job(
        "backfill",
        "store the profiles of a range of upload days",
        _backfill,
        "data_dir",
        "output",
    )
    backfill_parser.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min
    )
    backfill_parser.add_argument(
        "--last-day", type=date.fromisoformat, default=date.max
    )
    backfill_parser.add_argument(
        "--recompute", action="store_true", help="do finished days again"
    )
    help_text = "whether to do the captures without an upload day; by default only if no day is named"
    backfill_parser.add_argument(
        "--unlisted",
        dest="include_unlisted",
        action=argparse.BooleanOptionalAction,
        help=help_text,
    )

    query_parser = add_job(
        "query",
        "write the result of a ready-made query to a new folder",
        _query,
        "data_dir",
        "output",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = [
        f"  {name:26}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in all_queries().items()
    ]
    query_parser.epilog = "\n".join(["queries:", *summaries])
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    return parser


def _export(function: Callable[..., Store], spark: SparkSession, **options: str) -> str:
    return function(spark, **options).location("reports")


def _validate(spark: SparkSession, source: str, output: str) -> str:
    write_csv(capture_files.validate(capture_files.from_folder(spark, source)), output)
    return output


def _ingest(spark: SparkSession, source: str, output: str, capture: str) -> str:
    return ingest.ingest(
        spark, capture_files.from_folder(spark, source, capture=capture), output
    ).folder


def _watch(
    spark: SparkSession, source: str, output: str, capture: str, every: float | None
) -> str:
    return watch_folder(spark, source, output, capture, every).folder


def _requests(spark: SparkSession, data_dir: str, output: str) -> str:
    tables = Tables(spark, data_dir)
    return requests.answer_requests(
        tables.requests, tables.capture_files, output
    ).folder


def _import_timelines(spark: SparkSession, source: str, output: str) -> str:
    return sheets.import_timelines(spark, source, output).folder


def _clips(spark: SparkSession, data_dir: str, output: str) -> str:
    tables = Tables(spark, data_dir)
    store = clips.export_stutter_clips(
        tables.zones, tables.texts, tables.ticks, tables.sessions, output
    )
    return store.location("clips")


def _expire(spark: SparkSession, data_dir: str, output: str, keep_days: int) -> str:
    if remaining_paths := retention.expire_captures(
        Store(spark, output), Tables(spark, data_dir).captures, keep_days
    ):
        message = "Expiry is incomplete. Expired rows are out of the tables, but stay on disk until you remove:"
        raise SystemExit("\n".join([message, *remaining_paths]))
    return output


def _compact(spark: SparkSession, output: str) -> str:
    Store(spark, output).compact()
    return output


def _superseded(spark: SparkSession, output: str) -> str:
    return "\n".join(Store(spark, output).superseded())


def _sort(
    spark: SparkSession, source: str, output: str, heading: str, descending: bool
) -> str:
    sheets.sort_sheets(spark, source, output, heading, descending)
    return Store(spark, output).location("sheets")


def _backfill(spark: SparkSession, data_dir: str, **options: object) -> str:
    tables = Tables(spark, data_dir)
    return backfill.backfill_profiles(
        tables.zones, tables.texts, tables.captures, **options
    ).folder


def _query(
    spark: SparkSession, data_dir: str, output: str, name: str, csv: bool
) -> str:
    result = all_queries()[name](spark, data_dir)
    if csv:
        write_csv(result, output)
    else:
        result.write.parquet(output)
    return output
