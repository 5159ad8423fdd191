"""Load and maintain a chat warehouse, or run a ready-made job over Parquet extracts.

Cluster, catalog and shared folder are those of the Spark session, so give them to spark-submit.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.plans.catalogue import all_jobs
from chatyard.plans.parameters import (
    get_default_parameters,
    read_instant,
    parse_parameters,
)
from chatyard.session import local_session
from chatyard.sources import landing
from chatyard.sources.api import BasicAuth, HttpSource, pull_by_day
from chatyard.sources.erasure import erase_landed
from chatyard.sources.request import ChatRequest
from chatyard.sources.responses import get_latest_pull
from chatyard.staging import temporary_results
from chatyard.streaming.responses import append_responses
from chatyard.streaming.runner import start
from chatyard.warehouse import cleanup, loads, privacy
from chatyard.warehouse.backlog import replay_backlog
from chatyard.warehouse.compaction import compact_warehouse
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.erasure import erase_visitors
from chatyard.warehouse.legacy import fold_in_messages
from chatyard.warehouse.schedule import check_quality, load_and_check

_MAINTENANCE_COMMANDS: dict[str, Callable[[Warehouse], object]] = {
    "compact": compact_warehouse,
    "dedupe": cleanup.remove_copies,
    "repair-undated": cleanup.repair_undated,
    "fold-in-messages": fold_in_messages,
    "drop-messages": lambda warehouse: warehouse.messages.drop(),
    "mask-cards": privacy.mask_stored_card_numbers,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. What a command did is logged, and what it was asked to show is printed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatyard").setLevel(logging.INFO)
    if options.local:
        local_session(cores=options.local)
    with temporary_results():
        options.command(options)


def run(options: Namespace) -> None:
    """The daily run: reload the mode's window, then report on the table."""
    window = get_pull_window(options.mode, get_run_date(options.run_time))
    load_and_check(
        _warehouse(options), _pull(options, window), window, options.run_time, show=True
    )


def append(options: Namespace) -> None:
    """Append a date range, deleting nothing, and rebuild the messages table from it."""
    filters = {
        "app_id": options.app,
        "visitor_id": options.visitor,
        "timezone": options.timezone,
    }
    pull = _pull(options, _get_date_range(options), **filters)
    print(loads.append_pull(_warehouse(options), pull, options.run_time).chats_pulled)


def backfill(options: Namespace) -> None:
    """Replace a date range in a way that can safely be repeated."""
    window = _get_date_range(options)
    load = loads.reload_source_days if options.source_days else loads.backfill_window
    load(_warehouse(options), _pull(options, window), window, options.run_time)


def catch_up(options: Namespace) -> None:
    """Apply every landed page that an earlier catch-up has not."""
    replay_backlog(
        _warehouse(options), landing.read_responses(_spark(), options.landing)
    )


def stream(options: Namespace) -> None:
    """Append the chats of responses as they land, each response exactly once."""
    responses = landing.stream_responses(_spark(), options.landing)
    writer = append_responses(_warehouse(options), responses)
    start(_spark(), writer, options.checkpoint, options.every).awaitTermination()


def report(options: Namespace) -> None:
    """Print the number of stored chats and the volume of the recent days."""
    print(check_quality(_warehouse(options), get_run_date(options.run_time)).as_text())


def upkeep(options: Namespace) -> None:
    """Do housekeeping tasks, in the order given."""
    for task in options.tasks:
        _MAINTENANCE_COMMANDS[task](_warehouse(options))


def delete(options: Namespace) -> None:
    """Delete the chats of a date range."""
    print(cleanup.delete_range(_warehouse(options), _get_date_range(options)))


def erase(options: Namespace) -> None:
    """Delete the chats of the visitors who asked for it."""
    requests = _spark().read.parquet(options.requests)
    if options.landing:
        erase_landed(requests, options.landing)
    print(erase_visitors(_warehouse(options), requests, options.run_time))


def jobs(_options: Namespace) -> None:
    """List the ready-made jobs with their parameters."""
    for name, function in all_jobs().items():
        print(
            f"{name:28}{_get_docstring_summary(function)}",
            *(f"[{key}=]" for key in get_default_parameters(function)),
        )


def job(options: Namespace) -> None:
    """Run a ready-made job over a folder of Parquet extracts."""
    function = all_jobs()[options.name]
    arguments = parse_parameters(function, options.parameters)
    result = function(_spark(), options.data_dir, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _spark() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.database, options.location)


def _get_date_range(options: Namespace) -> DateRange:
    return DateRange(options.first, options.last)


def _pull(options: Namespace, window: DateRange, **filters: str | None) -> DataFrame:
    """The responses to load: fresh from the API if there is a URL, else the latest landed pull."""
    request = ChatRequest(window.first, window.last, **filters)
    if not options.url:
        if request.is_selective:
            raise SystemExit("--app, --visitor and --timezone need --url")
        return get_latest_pull(
            landing.read_responses(_spark(), options.landing), window
        )
    headers = BasicAuth(options.credentials) if options.credentials else dict
    source = HttpSource(options.url, headers)
    pulled = pull_by_day(_spark(), source, request, datetime.now(UTC), options.landing)
    if pulled.failed_dates:
        raise SystemExit(
            f"{len(pulled.failed_dates)} days could not be pulled; nothing was loaded"
        )
    return pulled.responses


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> ArgumentParser:
    table, landed, api, dates = (ArgumentParser(add_help=False) for _ in range(4))
    table.add_argument(
        "--database", required=True, help="the database; created if absent"
    )
    table.add_argument("--location", help="the folder of a new database")
    table.add_argument(
        "--run-time",
        type=read_instant,
        default=datetime.now(UTC),
        help="ISO time; default: now",
    )
    landed.add_argument(
        "--landing", required=True, help="the folder of landed responses"
    )
    api.add_argument(
        "--url", help="pull from this chat-history endpoint first, day by day"
    )
    api.add_argument(
        "--credentials", help="a file on the executors that holds ACCOUNT:TOKEN"
    )
    dates.add_argument(
        "first", type=date.fromisoformat, help="the first date, YYYY-MM-DD"
    )
    dates.add_argument("last", type=date.fromisoformat, help="the last date, included")

    parser = ArgumentParser(prog="chatyard", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine instead"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *groups: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = commands.add_parser(
            name, parents=groups, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add(run, table, landed, api).add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.FULL, help="default: full"
    )
    appending = add(append, dates, table, landed, api)
    appending.add_argument("--app", help="pull only this app's chats")
    appending.add_argument("--visitor", help="pull only this visitor's chats")
    appending.add_argument(
        "--timezone", default=DESK_TIMEZONE, help="the zone of the dates"
    )
    add(backfill, dates, table, landed, api).add_argument(
        "--source-days",
        action="store_true",
        help="replace local days instead of UTC dates",
    )
    add(catch_up, table, landed)
    streaming = add(stream, table, landed)
    streaming.add_argument(
        "--checkpoint", required=True, help="a folder all executors share"
    )
    streaming.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    add(report, table)
    add(upkeep, table).add_argument("tasks", nargs="+", choices=_MAINTENANCE_COMMANDS)
    add(delete, dates, table)
    erasing = add(erase, table)
    erasing.add_argument(
        "requests", help="Parquet: request_id, visitorId, visitorEmail"
    )
    erasing.add_argument(
        "--landing", help="also erase from the raw responses in this folder"
    )
    add(jobs)
    one_job = add(job)
    one_job.add_argument(
        "name", choices=all_jobs(), metavar="name", help="see the jobs command"
    )
    one_job.add_argument("data_dir", help="the folder of the extracts")
    one_job.add_argument(
        "parameters", nargs="*", metavar="key=value", help="to replace a default"
    )
    one_job.add_argument(
        "--output", help="a new folder for the result; default: show its top"
    )
    return parser
