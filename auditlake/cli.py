"""Run the warehouse's jobs from a shell or a scheduler: ``python -m auditlake --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.loads import merge
from auditlake.loads.append import append_responses
from auditlake.loads.audit import CALL_AUDIT, LOAD_AUDIT
from auditlake.loads.backfill import CLAIMED_RESPONSES, RESPONSE_LOG, backfill
from auditlake.loads.daily_rollup import refresh_daily_counts
from auditlake.loads.feeds import serve_summary_requests, serve_window_requests
from auditlake.loads.missing_sites import fill_missing_sites
from auditlake.loads.organization_settings import upsert_settings
from auditlake.loads.quarantine import (
    BAD_RECORDS,
    REJECTED_RESPONSES,
    quarantine_records,
)
from auditlake.loads.snapshot import apply_snapshots
from auditlake.models import accreditation_risk, adjusted_scores, site_clusters, themes
from auditlake.plans.listing import all_plans
from auditlake.quality import tables
from auditlake.reports import (
    activity,
    compliance,
    estimates,
    history,
    identity,
    questions,
    standard,
)
from auditlake.reports.answer_facts import build_answer_facts
from auditlake.reports.stored import StoredAudits
from auditlake.schemas import (
    CONFIG_DOCUMENTS,
    DETAILS,
    HEADERS,
    LOAD_REQUESTS,
    STORED_TABLES,
    TRACERS,
    WINDOW_RESPONSES,
)
from auditlake.scratch import clear_scratch, materialize_with_metrics
from auditlake.session import build_session
from auditlake.settings import ENVIRONMENTS, PRODUCTION, Settings
from auditlake.sources.data_folder import DataFolder
from auditlake.sources.envelopes import FEEDS, MASTER, SNAPSHOT, WINDOW
from auditlake.sources.fetch import fetch_snapshots, fetch_windows
from auditlake.sources.service import HttpService, RecordedService, Service
from auditlake.streaming import alerts, closed_days, counts, ingest, monitors
from auditlake.validation.settings_documents import settings_from_document
from auditlake.warehouse import export, upkeep
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import ConcurrentWriteError

_FEEDS = {feed.name: feed for feed in FEEDS}

# Each merge's job, and the table that it takes in.
_MERGES = {
    "headers": (merge.merge_fetched_headers, WINDOW.responses),
    "answers": (merge.merge_fetched_answers, WINDOW.responses),
    "tracers": (merge.merge_fetched_tracers, MASTER.responses),
    "settings": (upsert_settings, CONFIG_DOCUMENTS),
    "daily-counts": (refresh_daily_counts, HEADERS),
}

# Each stream's job, and the tables that it follows.
_STREAMS = {
    "window-ingest": (ingest.ingest_windows, WINDOW_RESPONSES),
    "current-headers": (ingest.keep_current_headers, HEADERS),
    "recent-counts": (counts.keep_recent_counts, HEADERS),
    "program-report": (counts.keep_program_report, HEADERS),
    "closed-days": (closed_days.publish_closed_days, HEADERS),
    "finding-alerts": (alerts.raise_finding_alerts, HEADERS, DETAILS),
    "feed-health": (monitors.track_feed_health, *(feed.responses for feed in FEEDS)),
    "feed-outages": (monitors.track_outages, WINDOW_RESPONSES),
    "unanswered-requests": (
        monitors.track_unanswered_requests,
        LOAD_REQUESTS,
        WINDOW_RESPONSES,
    ),
}

_BUILDS = {
    "answer-facts": build_answer_facts,
    "daily-sketches": estimates.build_daily_sketches,
    "current-headers": lambda audits, warehouse: merge.merge_stored_headers(warehouse),
}

# The reports that need nothing but the stored tables of one environment.
_REPORTS = {
    report.__name__: report
    for report in (
        standard.active_tracers,
        standard.recent_observations,
        standard.accredited_organizations,
        standard.program_summary,
        compliance.observation_scores,
        compliance.program_monthly_compliance,
        compliance.department_rollup,
        compliance.category_scorecard,
        compliance.weakest_questions,
        compliance.site_peer_ranking,
        compliance.compliance_drop_alerts,
        questions.finding_episodes,
        questions.finding_resolution_curve,
        questions.question_cofailure,
        questions.choice_distribution,
        activity.accredited_site_activity,
        activity.overdue_tracers,
        activity.unpublished_tracer_use,
        activity.auditor_leniency,
        activity.auditor_rounds,
        activity.late_entry_report,
        activity.review_sample,
        history.header_revision_log,
        identity.site_identity_groups,
        estimates.estimated_program_summary,
        estimates.entry_lag_quantiles,
        tables.summary_reconciliation,
        tables.answer_rule_violations,
        adjusted_scores.adjusted_site_scores,
        accreditation_risk.accreditation_risk,
        site_clusters.site_profile_clusters,
        themes.finding_themes,
    )
}

# The tables besides the six to which every load or batch adds files.
_APPEND_ONLY_TABLES = (
    LOAD_AUDIT,
    CALL_AUDIT,
    RESPONSE_LOG,
    CLAIMED_RESPONSES,
    BAD_RECORDS,
    REJECTED_RESPONSES,
    alerts.FINDING_ALERTS,
    alerts.ALERT_JOIN_STATE,
    counts.OBSERVATION_OCCURRENCES,
    counts.COUNTED_OBSERVATIONS,
    closed_days.CLOSED_DAY_COUNTS,
    closed_days.LATE_HEADERS,
    monitors.FETCH_ATTEMPTS,
    monitors.REQUEST_EVENTS,
)


class RefusedInputError(Exception):
    """A command has done all that it could, but some of its input was refused."""


def main() -> None:
    """Run the command on the command line, with a log of its writes, and clean up after it."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("auditlake").setLevel(logging.INFO)
    try:
        run()
    finally:
        clear_scratch()


def run(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. Bad settings, refused input or a refused write end it with a message and a non-zero status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(spark or build_session(), options)
    except (ValueError, ConcurrentWriteError, RefusedInputError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _validate(spark: SparkSession, options: Namespace) -> None:
    """check a settings document without touching any warehouse"""
    print(settings_from_document(spark, options.settings.read_text(encoding="utf-8")))


def _setup(spark: SparkSession, options: Namespace) -> None:
    """create missing tables and publish the views"""
    _open_warehouse(spark, options).set_up(options.clock)


def _import(spark: SparkSession, options: Namespace) -> None:
    """append the six typed tables of a data folder"""
    data = DataFolder(spark, options.data)
    _open_warehouse(spark, options).append_all(
        {spec: data.read(spec) for spec in STORED_TABLES}, options.load_id
    )


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """call the audit service for a folder's requests and save the answers as a new data folder"""
    fetch = fetch_windows if options.feed == WINDOW.name else fetch_snapshots
    fetch(*_build_fetch_args(spark, options))


def _load(spark: SparkSession, options: Namespace) -> None:
    """load a feed's saved responses; fails afterwards if any, or the newest snapshot, was refused"""
    warehouse = _open_warehouse(spark, options)
    feed = _FEEDS[options.feed]
    responses = DataFolder(spark, options.data).read_spread(feed.responses)
    if feed == SNAPSHOT:
        refused = apply_snapshots(responses, warehouse)
        what = "snapshots newer than the stored one"
    else:
        refused = append_responses(responses, feed, warehouse, options.load_id)
        what = "responses"
    if options.quarantine:
        quarantine_records(responses, feed, warehouse, options.load_id)
    if refused:
        raise RefusedInputError(f"{refused} {what} were refused; see {LOAD_AUDIT.name}")


def _serve(spark: SparkSession, options: Namespace) -> None:
    """check, fetch, load and answer a folder's requests; fails afterwards if any request did"""
    serve = (
        serve_window_requests if options.feed == WINDOW.name else serve_summary_requests
    )
    served = serve(*_build_fetch_args(spark, options), _open_warehouse(spark, options))
    replies, seen = materialize_with_metrics(served, failed=F.count("error"))
    _write_or_show(replies, options)
    if seen["failed"]:
        raise RefusedInputError(
            f"{seen['failed']} requests failed; see their replies and {CALL_AUDIT.name}"
        )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """fill in the missing sites of stored headers, with a data folder's window responses as evidence"""
    warehouse = _open_warehouse(spark, options)
    responses = DataFolder(spark, options.data).read_spread(WINDOW_RESPONSES)
    _write_or_show(
        fill_missing_sites(
            warehouse.table(HEADERS), responses, warehouse.read(TRACERS)
        ),
        options,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """load, day by day, the saved window responses that are not loaded yet"""
    responses = DataFolder(spark, options.data).read(WINDOW_RESPONSES)
    backfill(responses, _open_warehouse(spark, options), options.days_per_pass)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """merge a data folder into a table that holds only what is current"""
    job, spec = _MERGES[options.name]
    job(
        DataFolder(spark, options.data).read_spread(spec),
        _open_warehouse(spark, options),
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """follow a data folder as files land in it"""
    start, *specs = _STREAMS[options.name]
    streams = map(DataFolder(spark, options.data).stream, specs)
    start(
        *streams,
        _open_warehouse(spark, options),
        options.interval,
        **_get_clock_kwargs(start, options),
    ).awaitTermination()


def _build(spark: SparkSession, options: Namespace) -> None:
    """rebuild a derived table"""
    warehouse = _open_warehouse(spark, options)
    _BUILDS[options.name](StoredAudits(warehouse, options.merged), warehouse)


def _report(spark: SparkSession, options: Namespace) -> None:
    """run a report or a model on the stored tables"""
    report = _REPORTS[options.name]
    audits = StoredAudits(_open_warehouse(spark, options), options.merged)
    _write_or_show(report(audits, **_get_clock_kwargs(report, options)), options)


def _export(spark: SparkSession, options: Namespace) -> None:
    """write each observation with its answers as a JSON document"""
    audits = StoredAudits(_open_warehouse(spark, options), options.merged)
    export.write_documents(export.observation_documents(audits), options.to)


def _expire(spark: SparkSession, options: Namespace) -> None:
    """apply the retention to answers and headers"""
    warehouse = _open_warehouse(spark, options)
    upkeep.apply_retention(
        warehouse, warehouse.settings.retention_days, options.clock
    ).show()


def _optimize(spark: SparkSession, options: Namespace) -> None:
    """remove exact copies from headers and answers, recluster, and merge small files"""
    warehouse = _open_warehouse(spark, options)
    for spec in WINDOW.tables:
        upkeep.deduplicate_table(warehouse.table(spec)).show()
    for table in map(warehouse.table, STORED_TABLES):
        if table.spec.cluster_by:
            upkeep.write_clustered(table)
    for spec in (DETAILS, *_APPEND_ONLY_TABLES):
        if warehouse.has_table(spec):
            upkeep.merge_small_files(warehouse.table(spec))


def _retired(spark: SparkSession, options: Namespace) -> None:
    """list the folders that no table reads any more and that may be deleted"""
    warehouse = _open_warehouse(spark, options)
    for path in (
        warehouse.uncommitted_drafts()
        if options.drafts
        else warehouse.retired_folders()
    ):
        print(path)


def _plan(spark: SparkSession, options: Namespace) -> None:
    """run a ready-made plan over a data folder"""
    plan = all_plans()[options.name]
    _write_or_show(
        plan(spark, options.data, **_get_clock_kwargs(plan, options)), options
    )


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.settings:
        settings = settings_from_document(
            spark, options.settings.read_text(encoding="utf-8")
        )
    else:
        settings = Settings(
            options.project,
            options.dataset,
            options.environment,
            options.retention_days,
        )
    return Warehouse(
        spark, options.warehouse, replace(settings, track_origin=options.track_origin)
    )


def _build_fetch_args(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Service, str]:
    """The requests, the service that answers them, and the folder for its answers."""
    data = DataFolder(spark, options.data)
    responses = _FEEDS[options.feed].responses
    if options.url:
        service = HttpService(options.url, options.connections, options.timeout_seconds)
    else:
        service = RecordedService(DataFolder(spark, options.replay).read(responses))
    return data.read(LOAD_REQUESTS), service, f"{options.to}/{responses.name}.parquet"


def _get_clock_kwargs(job: Callable, options: Namespace) -> dict[str, datetime]:
    """The ``clock`` argument, if one was given and the job depends on the time."""
    return (
        {"clock": options.clock}
        if options.clock and "clock" in inspect.signature(job).parameters
        else {}
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    clock, data, output, load_id, merged = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    clock.add_argument(
        "--clock", type=datetime.fromisoformat, help="fixed time to use instead of now"
    )
    data.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    output.add_argument(
        "--output",
        help="new folder for the whole result; else the first rows are shown",
    )
    load_id.add_argument(
        "--load-id", help="name under which this load is applied at most once"
    )
    merged.add_argument(
        "--merged", action="store_true", help="read the merged table of current headers"
    )

    warehouse = ArgumentParser(add_help=False, parents=[clock])
    warehouse.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse.add_argument(
        "--settings", type=Path, help="JSON settings document, instead of the next four"
    )
    warehouse.add_argument("--project", default="")
    warehouse.add_argument("--dataset", default="")
    warehouse.add_argument("--environment", choices=ENVIRONMENTS, default=PRODUCTION)
    warehouse.add_argument(
        "--retention-days", type=int, default=Settings.retention_days
    )
    warehouse.add_argument(
        "--track-origin", action="store_true", help="store each row's response id"
    )

    calls = ArgumentParser(add_help=False, parents=[data])
    calls.add_argument("feed", choices=(WINDOW.name, SNAPSHOT.name))
    service = calls.add_mutually_exclusive_group(required=True)
    service.add_argument("--url", help="address of the feed")
    service.add_argument(
        "--replay", help="data folder whose saved responses stand in for the service"
    )
    calls.add_argument("--to", required=True, help="data folder for the answers")
    calls.add_argument("--connections", type=int, default=HttpService.connections)
    calls.add_argument(
        "--timeout-seconds", type=float, default=HttpService.timeout_seconds
    )

    parser = ArgumentParser(
        prog="auditlake", description="A Spark warehouse for accreditation audits."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=parents
        )
        sub.set_defaults(command=command)
        return sub

    add(_validate).add_argument("settings", type=Path)
    add(_setup, warehouse)
    add(_import, warehouse, data, load_id)
    add(_fetch, calls)
    add(_serve, warehouse, calls, output)
    add(_repair, warehouse, data, output)
    load = add(_load, warehouse, data, load_id)
    load.add_argument("feed", choices=_FEEDS)
    load.add_argument(
        "--quarantine", action="store_true", help="also store the bad records"
    )
    add(_backfill, warehouse, data).add_argument("--days-per-pass", type=int, default=1)
    add(_merge, warehouse, data).add_argument("name", choices=_MERGES)
    stream = add(_stream, warehouse, data)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help='such as "1 minute"; else stop once all files are taken'
    )
    add(_build, warehouse, merged).add_argument("name", choices=_BUILDS)
    report = add(_report, warehouse, merged, output)
    report.add_argument("name", choices=_REPORTS, metavar="name", help="%(choices)s")
    add(_export, warehouse, merged).add_argument(
        "--to", required=True, help="new folder for the documents"
    )
    add(_expire, warehouse)
    add(_optimize, warehouse)
    add(_retired, warehouse).add_argument(
        "--drafts", action="store_true", help="list unfinished writes instead"
    )
    add(_plan, data, clock, output).add_argument(
        "name", choices=all_plans(), metavar="name", help="%(choices)s"
    )
    return parser
