"""Command line: run one batch job over a tables folder, or start the streaming jobs.

    python -m salewise run sales_by_category /data/tables --output /data/out/by_category
    python -m salewise reports --topics /data/topics --checkpoint /data/ckpt/reports
    python -m salewise load --topics /data/topics --warehouse /data/warehouse --checkpoint /data/ckpt/load

``--kafka host:port`` replaces ``--topics`` to read and publish through Kafka.
"""

from __future__ import annotations

import argparse

from salewise.plans import event_path, files, loading, monitoring, quality, reports, warehouse_path
from salewise.schemas import SALE_TOPIC
from salewise.session import build_session

BATCH_MODULES = [event_path, warehouse_path, loading, reports, files, quality, monitoring]


def batch_jobs() -> dict:
    jobs = {}
    for module in BATCH_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "root") and returns == "DataFrame":
                    jobs[name] = fn
    return jobs


def _topics(spark, args):
    from salewise.sources.topics import FileTopics, KafkaTopics

    if args.kafka:
        return KafkaTopics(spark, args.kafka)
    return FileTopics(spark, args.topics)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salewise")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("tables")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    for name in ("reports", "load"):
        p = sub.add_parser(name, help=f"start the streaming {name}")
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka")
        src.add_argument("--topics")
        p.add_argument("--checkpoint", required=True)
        if name == "load":
            p.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"salewise-{args.command}")
    if args.command == "run":
        df = batch_jobs()[args.job](spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return
    topics = _topics(spark, args)
    source = topics.read_stream([SALE_TOPIC])
    if args.command == "reports":
        from salewise.streaming.running_reports import run_running_reports

        run_running_reports(spark, source, topics, args.checkpoint)
    else:
        from salewise.sources.warehouse import ParquetWarehouse
        from salewise.streaming.control import await_all
        from salewise.streaming.warehouse_load import start_warehouse_load

        await_all(spark, [start_warehouse_load(source, ParquetWarehouse(spark, args.warehouse), args.checkpoint)])


if __name__ == "__main__":
    main()
