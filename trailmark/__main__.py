"""Command line: list the reports and jobs, or run one over a folder of tables.

    python -m trailmark list
    python -m trailmark run leads_by_source --data /path/to/tables --show 20
    python -m trailmark run revenue_daily --data /path/to/tables --from 2026-05-01 --to 2026-05-31 --out /path/to/result
    python -m trailmark run utm_breakdown --data /path/to/tables --days 7 --dimension utm_medium --filter utm_source=google

Reports of a period cover the 30 days up to now, or the days that ``--days``,
``--from`` and ``--to`` name; other options are for the reports that have them.
With ``--sessions``, reports keep visitor sessions in that folder, so that the next
one reads only page hits that are new.  With ``--events``, the feeds of events and
leads keep the event log likewise, and read no more of it than fills their page.

``--data`` is a folder holding one ``<table>.parquet`` per input table.  On a
cluster, call the functions in :mod:`trailmark.plans` from a submitted job
(or submit this module); the session must name a shared
``spark.checkpoint.dir``, where intermediate and job tables are written.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys
import time

from trailmark.config import ReportWindow
from trailmark.plans.catalog import REPORTS
from trailmark.plans.common import SESSIONS_FOLDER
from trailmark.session import build_session
from trailmark.streaming.jobs import EVENTS_FOLDER

OPTIONS = ("event", "limit", "offset", "include_bots", "transaction_id", "dimension", "filters")


def report_window(first: str | None, last: str | None, days: int | None) -> ReportWindow:
    """Whole UTC days from ``first`` to ``last``, by default today.  Without
    ``first``, ``days`` of them; without either, the ``days`` up to this moment."""
    if first and days:
        raise ValueError("--days and --from exclude each other")
    if not first and not last:
        return ReportWindow(int(time.time()), 30 if days is None else days)
    last = last or datetime.datetime.now(datetime.timezone.utc).date().isoformat()
    if not first:
        first = (datetime.date.fromisoformat(last) - datetime.timedelta((30 if days is None else days) - 1)).isoformat()
    return ReportWindow.between(first, last)


def report_arguments(name: str, args: argparse.Namespace) -> dict:
    """What the report ``name`` is called with; refuses options that it doesn't have."""
    known = inspect.signature(REPORTS[name]).parameters
    given = {option: getattr(args, option) for option in OPTIONS if getattr(args, option) is not None}
    if "filters" in given:
        given["filters"] = dict(pair.split("=", 1) if "=" in pair else (pair, "") for pair in given["filters"])
    if "window" in known:
        given["window"] = report_window(args.first_day, args.last_day, args.days)
    elif {"date_from", "date_to"} <= set(known):
        given |= {k: v for k, v in (("date_from", args.first_day), ("date_to", args.last_day)) if v}
    elif args.first_day or args.last_day or args.days:
        raise ValueError(f"{name} covers all time and takes no dates")
    unknown = [option for option in given if option not in known]
    if unknown:
        raise ValueError(f"{name} has no option {', '.join(unknown)}")
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trailmark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report and job names")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument("--from", dest="first_day", metavar="DAY", help="first day of the report, as 2026-05-01")
    run.add_argument("--to", dest="last_day", metavar="DAY", help="last day of the report; default: today")
    run.add_argument("--days", type=int, help="length of the report's period, instead of --from; default: 30")
    run.add_argument("--event", help="only events of this name")
    run.add_argument("--limit", type=int, help="rows of a feed's page")
    run.add_argument("--offset", type=int, help="rows of a feed to skip")
    run.add_argument("--include-bots", action="store_true", default=None, help="list bots' events too")
    run.add_argument("--transaction", dest="transaction_id", help="only this transaction")
    run.add_argument("--dimension", help="campaign tag to group by, as utm_medium")
    run.add_argument("--filter", dest="filters", action="append", metavar="TAG=VALUE", help="only purchases with this campaign tag; may be repeated")
    run.add_argument("--sessions", help="folder where reports keep visitor sessions between runs")
    run.add_argument("--events", help="folder where feeds keep the event log between runs")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    try:
        arguments = report_arguments(args.name, args)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(args.master, app_name=f"trailmark-{args.name}")
    if args.sessions:
        spark.conf.set(SESSIONS_FOLDER, args.sessions)
    if args.events:
        spark.conf.set(EVENTS_FOLDER, args.events)
    df = REPORTS[args.name](spark, args.data, **arguments)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
