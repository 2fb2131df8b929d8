"""Command line: ``python -m adlens <job> [arguments]``.

Jobs that write take their input and output locations as arguments; report
jobs print their rows. Database settings come from arguments or the
environment variables named by ``--user-env`` and ``--password-env``, never
from code.
"""

from __future__ import annotations

import argparse
import os
import sys

from adlens.session import build_session
from adlens.sinks.tables import write_new_parquet


def _jdbc_target(args):
    from adlens.sinks.jdbc import JdbcTarget

    props = {}
    if args.driver:
        props["driver"] = args.driver
    if args.user_env:
        props["user"] = os.environ[args.user_env]
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    return JdbcTarget(args.url, args.table, props)


def run_stream(spark, args) -> None:
    from adlens.streaming import jobs as S

    once = not args.continuous
    cp = args.checkpoint
    if args.kind == "ingest":
        query = S.start_ingest(spark, args.landing, args.output, cp, once)
    elif args.kind == "dedup":
        stage = os.path.join(cp, "stage")
        first = S.start_batch_first_seen(spark, args.landing, stage, os.path.join(cp, "first"), once)
        if once:
            S.run_to_end(first)
        query = S.start_emit_new_lines(spark, stage, args.output, os.path.join(cp, "emit"), once)
        if not once:
            spark.streams.awaitAnyTermination()      # raises the error of whichever query failed
    elif args.kind == "hourly":
        query = S.start_hourly_region_counts(spark, args.landing, args.output, cp, once)
    elif args.kind == "funnel":
        query = S.start_region_funnel(spark, args.landing, args.output, cp, once)
    elif args.kind == "dict-updates":
        query = S.start_dictionary_updates(spark, args.landing, args.output, cp, once)
    else:
        from adlens.plans.profiles import load_tag_sources
        from adlens.sources.tables import read_table
        if not args.tables:
            raise SystemExit("--tables is required for this job")
        if args.kind == "unresolved":
            query = S.start_unresolved_locations(
                spark, args.landing, read_table(spark, args.tables, "geo_replies"),
                args.output, cp, once)
        else:
            query = S.start_user_tag_profiles(spark, args.landing,
                                              load_tag_sources(spark, args.tables),
                                              args.output, cp, once)
    S.run_to_end(query)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="adlens")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("log-to-parquet", help="landed text log -> typed Parquet table")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--format", default="text", choices=["text", "parquet"])
    s.add_argument("--longitude-layout", action="store_true",
                   help="name position 22 'longitude' (second stored layout)")

    s = sub.add_parser("region-counts-json", help="region counts as JSON folders")
    s.add_argument("log")
    s.add_argument("output")

    s = sub.add_parser("region-counts-text", help="text-log region counts, one folder per province")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--format", default="text", choices=["text", "parquet"])

    for name, help_text in [("region-counts-jdbc", "append region counts to a table"),
                            ("region-funnel-jdbc", "replace a table with the region funnel")]:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("log")
        s.add_argument("url")
        s.add_argument("table")
        s.add_argument("--driver")
        s.add_argument("--user-env")
        s.add_argument("--password-env")

    s = sub.add_parser("app-dict-to-store", help="load a dictionary file into the app store")
    s.add_argument("dictionary")
    s.add_argument("store")
    s.add_argument("--format", default="text", choices=["text", "parquet"])

    for name, names in [("app-requests", "dictionary"), ("app-requests-from-store", "store")]:
        s = sub.add_parser(name, help=f"requests per app name of a landed log, named by a {names}")
        for a in ("input", names, "output"):
            s.add_argument(a)
        s.add_argument("--format", default="text", choices=["text", "parquet"])

    s = sub.add_parser("user-profiles-text", help="tag profiles, one text line per user")
    for a in ("log", "dictionary", "stopwords", "replies", "output"):
        s.add_argument(a)
    s.add_argument("--side-format", default="parquet", choices=["text", "parquet"],
                   help="format of the dictionary and the stop words")

    s = sub.add_parser("stream", help="run a streaming job over a landing folder")
    s.add_argument("kind", choices=["ingest", "dedup", "unresolved", "hourly", "funnel",
                                    "profiles", "dict-updates"])
    s.add_argument("landing")
    s.add_argument("output", help="output table, or the store for dict-updates")
    s.add_argument("checkpoint")
    s.add_argument("--continuous", action="store_true",
                   help="keep running and pick up files as they land")
    s.add_argument("--tables", help="table folder with app_dict, stopwords and geo_replies")

    s = sub.add_parser("report", help="print one report over a table folder")
    s.add_argument("name", help="region_funnel, app_requests, user_tag_profiles, ...")
    s.add_argument("tables_dir")
    s.add_argument("--rows", type=int, default=50)

    args = p.parse_args(argv)
    spark = build_session(f"adlens-{args.job}")

    if args.job == "log-to-parquet":
        from adlens.plans.ingest import log_to_parquet_job
        log_to_parquet_job(spark, args.input, args.output, fmt=args.format,
                           longitude_name="longitude" if args.longitude_layout else "long")
    elif args.job == "region-counts-json":
        from adlens.plans.regions import region_counts_to_json_job
        region_counts_to_json_job(spark, args.log, args.output)
    elif args.job == "region-counts-text":
        from adlens.plans.ingest import read_raw_lines
        from adlens.plans.regions import region_counts_to_text_job
        res = region_counts_to_text_job(spark, read_raw_lines(spark, args.input, args.format),
                                        args.output)
        print(f"provinces: {res.provinces}")
    elif args.job == "region-counts-jdbc":
        from adlens.plans.regions import region_counts_to_jdbc_job
        region_counts_to_jdbc_job(spark, args.log, _jdbc_target(args))
    elif args.job == "region-funnel-jdbc":
        from adlens.plans.regions import region_funnel_to_jdbc_job
        region_funnel_to_jdbc_job(spark, args.log, _jdbc_target(args))
    elif args.job == "app-dict-to-store":
        from adlens.plans.apps import app_dict_to_store_job
        app_dict_to_store_job(spark, args.dictionary, args.store, fmt=args.format)
    elif args.job == "user-profiles-text":
        from adlens.plans.profiles import user_profiles_to_text_job
        user_profiles_to_text_job(spark, args.log, args.dictionary, args.stopwords,
                                  args.replies, args.output, args.side_format)
    elif args.job == "app-requests":
        from adlens.plans.apps import app_requests_job
        write_new_parquet(app_requests_job(spark, args.input, args.dictionary, args.format), args.output)
    elif args.job == "app-requests-from-store":
        from adlens.plans.apps import app_requests_from_store_job
        write_new_parquet(app_requests_from_store_job(spark, args.input, args.store, args.format), args.output)
    elif args.job == "stream":
        run_stream(spark, args)
    elif args.job == "report":
        from adlens.plans import REPORTS
        REPORTS[args.name](spark, args.tables_dir).show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
