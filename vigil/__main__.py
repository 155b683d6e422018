"""Command line: ``python -m vigil <command> ...``.

Commands:

* ``daily``: write the outbox of one report day;
* ``backfill``: write one output kind for a range of report days, resuming
  after a stop;
* ``ingest``: load the runner feed into rule_results, with quarantine;
* ``show``: print the first rows of a named job, for a quick look.
"""

from __future__ import annotations

import argparse
import os

from vigil.operators.render import Links
from vigil.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="vigil")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily")
    d.add_argument("--source", required=True)
    d.add_argument("--outbox", required=True)
    d.add_argument("--as-of", required=True)
    b = sub.add_parser("backfill")
    b.add_argument("--source", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--kind", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)
    b.add_argument("--chunk-days", type=int, default=31)
    b.add_argument("--rerun", action="store_true", help="replace days that are already complete")
    for command in (d, b):
        command.add_argument("--env", default="DEV")
        command.add_argument("--dashboard", default=Links().dashboard_url)
        command.add_argument("--contact", default=Links().contact)
        command.add_argument("--threshold", type=float, default=50)
    i = sub.add_parser("ingest")
    i.add_argument("--feed", required=True, help="folder of feed files, or one feed file")
    i.add_argument("--results", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--continuous", action="store_true")
    s = sub.add_parser("show")
    s.add_argument("job")
    s.add_argument("--source", required=True)
    s.add_argument("--rows", type=int, default=20)
    args = p.parse_args(argv)

    spark = build_session("vigil-" + args.command)
    if args.command == "daily":
        from vigil.plans.outputs import run_daily

        run_daily(spark, args.source, args.outbox, args.as_of, args.env, Links(args.dashboard, args.contact), args.threshold)
    elif args.command == "backfill":
        from vigil.plans.outputs import backfill

        links = Links(args.dashboard, args.contact)
        backfill(
            spark, args.source, args.output, args.kind, args.first, args.last, args.chunk_days,
            env=args.env, links=links, threshold=args.threshold, rerun=args.rerun,
        )
    elif args.command == "ingest":
        from vigil.streaming.ingest import start_feed_ingest

        folder, name = args.feed, None
        if os.path.isfile(args.feed):
            folder, name = os.path.dirname(os.path.abspath(args.feed)), os.path.basename(args.feed)
        queries = start_feed_ingest(
            spark, folder, args.results, args.quarantine, args.checkpoint, available_now=not args.continuous, file_filter=name
        )
        for q in queries:
            q.awaitTermination()
    elif args.command == "show":
        from vigil.plans import continuous, jobs

        job = getattr(jobs, args.job, None) or getattr(continuous, args.job)
        job(spark, os.path.abspath(args.source)).show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
