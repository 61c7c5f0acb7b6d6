"""Command-line interface with one subcommand per deployment job, plus the predefined queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import intake, log_upkeep, retraining
from tillwatch.model.detector import Detector
from tillwatch.operators.log_reports import INSPECTOR_ROWS, get_latest_rows, totals
from tillwatch.operators.series import SERIES_SCHEMA, chart_summaries
from tillwatch.operators.training import THOROUGH_SETTINGS, TrainingSettings
from tillwatch.plans.catalog import all_queries
from tillwatch.schema import ALERT_THRESHOLD, REQUEST_SCHEMA
from tillwatch.session import build_session
from tillwatch.sources.alert_log import FolderAlertLog
from tillwatch.sources.models import get_active_model
from tillwatch.sources.site import MAX_BYTES_PER_TRIGGER, Site
from tillwatch.sources.tables import TABLE_SCHEMAS
from tillwatch.streaming import metrics
from tillwatch.streaming.archiving import start_archiving
from tillwatch.streaming.monitor import IDLE_SECONDS, tail
from tillwatch.streaming.routing import Outputs, start_rolling_scoring, start_scoring
from tillwatch.streaming.runner import DEFAULT_INTERVAL, LiveTable, Runner

_METRICS = {
    "alert-rates": metrics.alert_rates,
    "banner": metrics.banner,
    "heavy-recipients": metrics.heavy_recipients,
    "incidents": metrics.incidents,
    "percentiles": metrics.hourly_percentiles,
    "senders": metrics.sender_records,
}
_SITE_OPTIONS = ("kafka", "kafka-option", "database", "max-batch-bytes")
_OPTIONS = {
    "kafka": {"help": "bootstrap servers, to keep the topics in Kafka"},
    "kafka-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "help": "name and value of a connector option",
    },
    "database": {"help": "JDBC URL, to keep the alert log in a database"},
    "max-batch-bytes": {
        "type": int,
        "default": MAX_BYTES_PER_TRIGGER,
        "help": "how much a stream takes at a time",
    },
    "history": {
        "nargs": "+",
        "required": True,
        "help": "folders of CSV exports; the first that has any is read",
    },
    "requests": {"required": True, "help": "Parquet table of payment requests"},
    "payments": {
        "help": "Parquet table of payments, to use instead of the installation's archive"
    },
    "start-from": {
        "help": "Parquet table of earlier payments to fill a new archive with"
    },
    "key": {
        "required": True,
        "help": "name of this batch; running again with the same key adds nothing",
    },
    "version": {"help": "model version to use instead of the active one"},
    "save-as": {"help": "name of the new model version"},
    "day": {
        "type": date.fromisoformat,
        "help": "UTC day to run for; the archive's latest by default",
    },
    "thorough": {
        "action": "store_true",
        "help": "take enough steps to converge even on little data",
    },
    "max-alert-rate": {
        "type": float,
        "default": 1.0,
        "help": "refuse a model that flags more of the normal payments",
    },
    "log-alerts": {
        "action": "store_true",
        "help": "also score the new payments, and log their alerts",
    },
    "threshold": {
        "type": float,
        "default": ALERT_THRESHOLD,
        "help": "flag scores strictly above this",
    },
    "interval": {
        "default": DEFAULT_INTERVAL,
        "help": "how often the stream looks for input",
    },
    "drain": {"action": "store_true", "help": "stop once the stream has caught up"},
    "only-new": {
        "action": "store_true",
        "help": "on the first start, skip what the topic already holds",
    },
    "deduplicate": {
        "action": "store_true",
        "help": "score a redelivered message only once",
    },
    "rollover": {
        "action": "store_true",
        "help": "use the model in force when each message was sent",
    },
    "metric": {"choices": _METRICS, "required": True, "help": "the metric to keep"},
    "idle-seconds": {
        "type": float,
        "default": IDLE_SECONDS,
        "help": "stop after this long without a message",
    },
}


def _load_model(site: Site, arguments: Namespace) -> Detector:
    return (
        site.models.load(arguments.version)
        if arguments.version
        else get_active_model(site.models.table())
    )


def _get_training_settings(arguments: Namespace) -> TrainingSettings:
    return THOROUGH_SETTINGS if arguments.thorough else TrainingSettings()


def _read_payments(site: Site, path: str) -> DataFrame:
    return site.spark.read.schema(TABLE_SCHEMAS["payments"]).parquet(path)


def _read_requests(site: Site, arguments: Namespace) -> DataFrame:
    return site.spark.read.schema(REQUEST_SCHEMA).parquet(arguments.requests)


def _build_runner(site: Site, stream_name: str, arguments: Namespace) -> Runner:
    return Runner(
        site.checkpoint(stream_name), None if arguments.drain else arguments.interval
    )


def _get_folder_alert_log(site: Site) -> FolderAlertLog:
    if not isinstance(site.alert_log, FolderAlertLog):
        raise SystemExit("Only an alert log in a folder can be rewritten.")
    return site.alert_log


def init(site: Site, arguments: Namespace) -> None:
    """Create the alert log if it does not exist."""
    print(f"The alert log is ready; its highest id is {site.alert_log.highest_id()}.")


def retrain(site: Site, arguments: Namespace) -> None:
    """Train a model on the CSV history and make it the active version."""
    version = arguments.save_as or site.models.unused_name("history")
    result = retraining.retrain_from_history(
        site.spark,
        arguments.history,
        site.models,
        version,
        _get_training_settings(arguments),
    )
    print(
        f"Saved {version}: {result.fit.n_train} training rows, validation loss {result.validation_loss}."
    )


def daily(site: Site, arguments: Namespace) -> None:
    """Retrain on the archive if the run day has enough new payments."""
    payments = (
        _read_payments(site, arguments.payments)
        if arguments.payments
        else site.archive.read()
    )
    settings = _get_training_settings(arguments)
    max_alert_rate = arguments.max_alert_rate
    print(
        retraining.run_daily(
            payments,
            site,
            arguments.day,
            settings=settings,
            max_alert_rate=max_alert_rate,
        )
    )


def replay(site: Site, arguments: Namespace) -> None:
    """Publish the CSV history to the incoming topic."""
    intake.publish_history(site.spark, arguments.history, arguments.key, site.incoming)


def backfill(site: Site, arguments: Namespace) -> None:
    """Score the CSV history as one batch and write the predictions."""
    intake.score_history(
        site.spark,
        arguments.history,
        arguments.key,
        _load_model(site, arguments),
        Outputs.of(site),
    )


def ingest(site: Site, arguments: Namespace) -> None:
    """Validate payment requests and publish the accepted ones."""
    intake.ingest(
        _read_requests(site, arguments), arguments.key, site.incoming, site.refused
    )


def score(site: Site, arguments: Namespace) -> None:
    """Score the incoming topic and write predictions, alerts, log rows and dead letters."""
    model = _load_model(site, arguments)
    runner = _build_runner(site, intake.SCORING_STREAM, arguments)
    messages = (
        site.incoming.follow(runner.checkpoint)
        if arguments.only_new
        else site.incoming.stream()
    )
    start_query, model_source = (
        (start_rolling_scoring, site.models.table)
        if arguments.rollover
        else (start_scoring, model)
    )
    start_query(
        messages,
        model_source,
        Outputs.of(site),
        runner,
        arguments.threshold,
        arguments.deduplicate,
    ).awaitTermination()


def retry(site: Site, arguments: Namespace) -> None:
    """Reprocess dead letters that have not been retried yet, using the request validation rules."""
    intake.retry_new_dead_letters(site, _load_model(site, arguments))


def run(site: Site, arguments: Namespace) -> None:
    """Run the pipeline end to end, from payment requests to the alert log."""
    intake.run_end_to_end(
        _read_requests(site, arguments),
        arguments.key,
        _load_model(site, arguments),
        site,
    )


def archive(site: Site, arguments: Namespace) -> None:
    """Archive messages from the incoming topic, skipping duplicates."""
    if arguments.start_from:
        site.archive.start_from(_read_payments(site, arguments.start_from))
    messages = site.incoming.stream()
    runner = _build_runner(site, "archive", arguments)
    if arguments.log_alerts:
        start_archiving(
            messages, _load_model(site, arguments), site.archive, site.alert_log, runner
        ).awaitTermination()
    else:
        runner.start(messages, site.archive.merge).awaitTermination()


def monitor(site: Site, arguments: Namespace) -> None:
    """Tail the predictions topic until it is idle, then summarize each chart."""
    scratch_site = Site.scratch(site.spark)
    series = scratch_site.table("score_series", SERIES_SCHEMA)
    tail(
        site.predictions,
        series,
        Runner(scratch_site.checkpoint("monitor"), arguments.interval),
        arguments.idle_seconds,
    )
    chart_summaries(series.read()).orderBy("segment").show(INSPECTOR_ROWS)


def watch(site: Site, arguments: Namespace) -> None:
    """Compute a streaming metric over the predictions topic and show it when the stream stops."""
    name = f"metrics/{arguments.metric}"
    table = LiveTable(
        _METRICS[arguments.metric](site.predictions.stream()), site.path(name)
    )
    table.start(_build_runner(site, name, arguments)).awaitTermination()
    table.read().show(truncate=False)


def report(site: Site, arguments: Namespace) -> None:
    """Show the latest alert log rows with their count and total."""
    latest_df = get_latest_rows(site.alert_log.read())
    latest_df.show(INSPECTOR_ROWS, truncate=False)
    totals(latest_df).show()


def compact(site: Site, arguments: Namespace) -> None:
    """Deduplicate the alert log and compact it by day."""
    log_upkeep.compact_log(_get_folder_alert_log(site))


def rescore(site: Site, arguments: Namespace) -> None:
    """Rescore the archive and upsert the predictions into the alert log."""
    payments = (
        _read_payments(site, arguments.payments)
        if arguments.payments
        else site.archive.read()
    )
    log_upkeep.rescore_archive(
        _get_folder_alert_log(site), payments, _load_model(site, arguments)
    ).groupBy("action").count().show()


_JOBS: dict[Callable[[Site, Namespace], None], tuple[str, ...]] = {
    init: (),
    retrain: ("history", "save-as", "thorough"),
    daily: ("payments", "day", "thorough", "max-alert-rate"),
    replay: ("history", "key"),
    backfill: ("history", "key", "version"),
    ingest: ("requests", "key"),
    score: (
        "version",
        "threshold",
        "interval",
        "drain",
        "only-new",
        "deduplicate",
        "rollover",
    ),
    retry: ("version",),
    run: ("requests", "key", "version"),
    archive: ("start-from", "log-alerts", "version", "interval", "drain"),
    monitor: ("interval", "idle-seconds"),
    watch: ("metric", "interval", "drain"),
    report: (),
    compact: (),
    rescore: ("payments", "version"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwatch", description="Find unusual payments with Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "root",
            help="the installation's folder, on storage that all executors share",
        )
        for option in (*_SITE_OPTIONS, *options):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'queries' lists",
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if one is needed and none is given."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    if arguments.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
    elif arguments.command == "query":
        result_df = all_queries()[arguments.name](
            spark or build_session(), arguments.data_dir
        )
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show()
    else:
        locations = arguments.root, arguments.kafka, arguments.database
        site = Site(
            spark or build_session(),
            *locations,
            arguments.max_batch_bytes,
            dict(arguments.kafka_option),
        )
        arguments.job(site, arguments)
