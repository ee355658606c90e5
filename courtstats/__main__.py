"""Command line: ``python -m courtstats refresh --source DIR --output DIR [--layout tree|tables]``.

``refresh`` rebuilds every cleaned table and report; ``compact`` writes the compacted play table;
``stream`` runs the raw box score and play-by-play streams over a landing folder.
"""

from __future__ import annotations

import argparse

from courtstats.plans import refresh
from courtstats.session import build_session
from courtstats.streaming import jobs as stream_jobs
from courtstats.streaming.sources import line_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtstats")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild every cleaned table and report")
    r.add_argument("--source", required=True, help="stored line tables, or a CSV game tree with --layout tree")
    r.add_argument("--output", required=True)
    r.add_argument("--layout", choices=["tables", "tree"], default="tables")
    r.add_argument("--year", default="2017", help="season of the win-prediction rows")
    c = sub.add_parser("compact", help="compact play lines into a table partitioned by Gender and Year")
    c.add_argument("--source", required=True)
    c.add_argument("--output", required=True)
    s = sub.add_parser("stream", help="stream raw box score and play lines from a landing folder")
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", default=None, help="processing-time trigger, such as '30 seconds'; default drains once")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        refresh.season_refresh(spark, args.source, args.output, args.layout, args.year).show(truncate=False)
    elif args.command == "compact":
        lines = refresh.load_lines(spark, args.source)["play_lines"]
        refresh.compact_play_files(lines, args.output)
    else:
        box = line_stream(spark, f"{args.landing}/box_lines", "box_lines")
        plays = line_stream(spark, f"{args.landing}/play_lines", "play_lines")
        queries = [
            stream_jobs.start_raw_stream(box, f"{args.output}/box_lines", f"{args.checkpoint}/box_lines",
                                         processing_time=args.every),
            stream_jobs.start_raw_stream(plays, f"{args.output}/play_lines", f"{args.checkpoint}/play_lines",
                                         processing_time=args.every),
        ]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
