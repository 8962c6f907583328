"""Command line: run one job over a folder of tables, or import documents into a registry.

    python -m herdbook jobs
    python -m herdbook run JOB TABLES_DIR OUT_DIR [--format parquet|csv]
    python -m herdbook import TABLES_DIR REGISTRY STAGING REPORTS
    python -m herdbook import-files FOLDER REGISTRY STAGING REPORTS

``import`` reads the document table, ``import-files`` a folder of delivered JSON array files. All but ``jobs`` need ``spark.checkpoint.dir`` (pass ``--checkpoint-dir`` when the
cluster configuration does not set it).
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import functions as F

from herdbook.plans import document_jobs, flat_jobs, importer, perturb_jobs, reconcile_jobs, registry_jobs, stream_jobs
from herdbook.session import build_session
from herdbook.sources import tables

JOB_MODULES = [document_jobs, flat_jobs, registry_jobs, reconcile_jobs, perturb_jobs, stream_jobs]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="herdbook", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for intermediate tables, if unset")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    imp = commands.add_parser("import", help="import all documents, reconcile and report")
    for name in ("tables_dir", "registry", "staging", "reports"):
        imp.add_argument(name)
    files = commands.add_parser("import-files", help="import delivered JSON array files, reconcile and report")
    for name in ("folder", "registry", "staging", "reports"):
        files.add_argument(name)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    jobs = available_jobs()
    if args.command == "jobs":
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; see 'python -m herdbook jobs'")
        result = jobs[args.job](spark, args.tables_dir)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out_dir)
    elif args.command == "import-files":
        files = importer.import_delivered_files(spark, args.folder, args.registry, args.staging, args.reports)
        for row in files.groupBy("status").agg(F.count("*").alias("files"), F.sum("appended").alias("added")).collect():
            print(f"{row['files']} file(s) {row['status']}, {row['added']} animal(s) added")
    else:
        outcome = importer.import_and_reconcile(tables.pedigree_docs(spark, args.tables_dir), args.registry,
                                                args.staging, args.reports)
        print(f"run {outcome.run_id}: {outcome.divergences.count()} divergence(s), {outcome.added} animal(s) added")
    return 0


if __name__ == "__main__":
    sys.exit(main())
