"""Command line: ``python -m tidemark list`` and ``python -m tidemark run JOB --raw DIR --out DIR``."""

from __future__ import annotations

import argparse
import sys

from tidemark.jobs import catalogue
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result as Parquet")
    run.add_argument("job")
    run.add_argument("--raw", required=True, help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder, used only if the cluster names none")
    for name, text in (("silver", "the daily cleaning job: raw tables to five silver tables"),
                       ("refresh", "the daily refresh: silver, gold star schema and data tests")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--raw", required=True, help="folder holding the raw tables as <name>.parquet")
        cmd.add_argument("--out", required=True, help="folder receiving the written tables")
        cmd.add_argument("--sla", default=None, help="service-level lookup as a headed UTF-8 CSV (refresh only)")
        cmd.add_argument("--master", default=None)
        cmd.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    if args.command in ("silver", "refresh"):
        from tidemark.plans.medallion import run_refresh
        from tidemark.plans.silver import run_bronze_to_silver

        spark = build_session(app=f"tidemark-{args.command}", master=args.master, checkpoint_dir=args.checkpoint_dir)
        if args.command == "silver":
            run_bronze_to_silver(spark, args.raw, args.out)
        else:
            run_refresh(spark, args.raw, args.out, sla_path=args.sla)
        return 0
    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    spark = build_session(app=f"tidemark-{args.job}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    jobs[args.job](spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
