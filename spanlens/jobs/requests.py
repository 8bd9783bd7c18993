"""Process a batch of export requests, each for one report on one capture file."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline

from spanlens.cluster import run_in_parallel
from spanlens.functions.sql import columns
from spanlens.jobs import reports
from spanlens.jobs.exports import DUMP_ORDER
from spanlens.operators.joins import lookup_join, union_all
from spanlens.sinks.csv_files import write_variable_column_reports
from spanlens.sinks.store import Append, Store
from spanlens.sources.capture_files import (
    Source,
    ParsedFiles,
    resolve_files,
    parse_files,
)
from spanlens.workspace import materialise, temporary_stages

# The first flag that is set determines the request's mode.
_MODE_EXPR = """
    CASE WHEN want_list THEN 'list' WHEN want_timeline THEN 'timeline' WHEN want_totals THEN 'totals'
         WHEN want_profile THEN 'profile' WHEN table_name IS NOT NULL THEN 'table' ELSE 'none' END
"""

_STATUS_EXPR = """
    CASE WHEN file_status IS NULL THEN 'missing' WHEN file_status != 'ok' THEN file_status
         WHEN mode = 'none' THEN 'no_table_name' WHEN fault IS NOT NULL THEN 'failed' ELSE 'ok' END
"""


@temporary_stages()
def answer_requests(requests: DataFrame, source: Source, output: str) -> Store:
    """Write a CSV report for each request that can be fulfilled, and log all requests in the ``outcomes`` table.

    Each outcome has the request's ``mode`` and ``status``. Failures have a ``reason``; successes have ``out_rows`` and
    ``report``, the report directory relative to ``output``. Each file is opened once, however many requests use it.
    Requests that already have an outcome are skipped, so the job can be restarted or run incrementally.
    """
    spark = requests.sparkSession
    store = Store(spark, output)
    requests = store.unrecorded(requests, "outcomes", "request_id")
    if "outcomes" in store and requests.isEmpty():
        return store

    pending_requests = requests.select(
        "request_id", "file_id", "table_name", *columns(mode=_MODE_EXPR)
    )
    required_reads = pending_requests.select(
        "request_id", "file_id", inline(_required_reads())
    )
    parsed_files = _unpack_required_tables(resolve_files(spark, source), required_reads)
    statuses = materialise(
        _resolve_request_status(pending_requests, required_reads, parsed_files)
    )

    reports_dir = store.new_part("reports")
    modes = [*reports.REPORTS_BY_MODE, "list", "table"]
    write_tasks = [
        partial(
            _write_reports_for_mode,
            mode,
            statuses,
            parsed_files,
            f"{store.folder}/{reports_dir}/{mode}",
        )
        for mode in modes
    ]
    row_counts = union_all(*run_in_parallel(spark, write_tasks))
    outcomes = statuses.join(row_counts, "request_id", "left").select(
        "request_id",
        "mode",
        "status",
        *columns(
            out_rows="if(status = 'ok', coalesce(count, 0), NULL)",
            report=f"if(status = 'ok', concat('{reports_dir}/', mode, '/request_id=', request_id), NULL)",
        ),
        "reason",
    )
    store.commit({"outcomes": Append(outcomes)})
    return store


def _required_reads() -> Column:
    """Return the reads a request depends on, as an array of (``purpose``, ``table_name``) structs."""

    def build_read_expr(purpose: str, table_expr: str) -> str:
        return f"named_struct('purpose', '{purpose}', 'table_name', {table_expr})"

    reads_by_mode = {
        mode: [build_read_expr("load", f"'{t}'") for t in report.needs]
        for mode, report in reports.REPORTS_BY_MODE.items()
    }
    reads_by_mode["table"] = [build_read_expr("dump", "table_name")]
    when_clauses = " ".join(
        f"WHEN '{mode}' THEN array({', '.join(reads)})"
        for mode, reads in reads_by_mode.items()
    )
    return expr(
        f"CASE mode {when_clauses} ELSE array({build_read_expr('open', 'NULL')}) END"
    )


def _unpack_required_tables(files: DataFrame, required_reads: DataFrame) -> ParsedFiles:
    agg_exprs = {
        purpose: f"collect_set(if(purpose = '{purpose}', table_name, NULL))"
        for purpose in ("load", "dump")
    }
    # Materialise the table lists so Spark knows their size: if small, it can broadcast them and not shuffle the files.
    files_to_parse = files.join(
        materialise(required_reads.groupBy("file_id").agg(*columns(**agg_exprs))),
        "file_id",
    )
    return parse_files(files_to_parse, load=col("load"), dump=col("dump"))


def _resolve_request_status(
    requests: DataFrame, required_reads: DataFrame, unpacked: ParsedFiles
) -> DataFrame:
    """Determine the status of every request before any report is written."""
    file_statuses = unpacked.files.selectExpr(
        "file_id", "status AS file_status", "fault AS file_fault"
    )
    failed_reads = required_reads.join(
        unpacked.faults, ["file_id", "purpose", "table_name"]
    )
    return (
        requests.join(file_statuses, "file_id", "left")
        .join(
            failed_reads.groupBy("request_id").agg(*columns(fault="min(fault)")),
            "request_id",
            "left",
        )
        .select(
            *requests.columns,
            *columns(
                status=_STATUS_EXPR,
                reason="if(file_status IS NULL, 'unknown file', coalesce(file_fault, fault))",
            ),
        )
    )


def _write_reports_for_mode(
    mode: str, verdicts: DataFrame, unpacked: ParsedFiles, path: str
) -> DataFrame:
    """Write the reports for one mode, and return the data row ``count`` of each non-empty report."""
    valid_requests = verdicts.filter(f"status = 'ok' AND mode = '{mode}'")
    join_keys = ["file_id", "table_name"] if mode == "table" else ["file_id"]
    request_keys = valid_requests.select("request_id", *join_keys)
    if mode == "table":
        dump_rows = unpacked.dumps()
        write_variable_column_reports(
            lookup_join(dump_rows, request_keys, join_keys),
            path,
            "request_id",
            DUMP_ORDER,
        )
        rows = dump_rows.filter("row_no > 0")
    elif mode == "list":
        rows = reports.list_table_names(unpacked)
        reports.write_table_names(
            lookup_join(rows, request_keys, join_keys), path, request_keys, "request_id"
        )
    else:
        report = reports.REPORTS_BY_MODE[mode]
        rows = materialise(report.rows(unpacked, valid_requests))
        report.write(
            lookup_join(rows, request_keys, join_keys), path, request_keys, "request_id"
        )
    return lookup_join(
        request_keys, rows.groupBy(*join_keys).count(), join_keys
    ).select("request_id", "count")
