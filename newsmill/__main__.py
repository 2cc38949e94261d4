"""Command line: monthly ingest and page validation.

    python -m newsmill ingest --tables DIR --listing 2025/03 --out DIR
    python -m newsmill ingest --listing-file URI --source URL --stage DIR --listing 2025/03 --out DIR
    python -m newsmill validate --tables DIR --model package.module:factory --out DIR
    python -m newsmill validate --wrc-folder DIR --model package.module:factory --out DIR

``--tables`` is a folder of input tables (Parquet).  The second form reads a
month's ``warc.paths.gz`` and fetches the archives from ``--source`` (a URL
prefix) into ``--stage`` (shared storage) before reading them.  ``--out`` should be
shared storage on a cluster; the ingest keeps its corpus, rejects, outcomes
and ledger there, so running it again continues where it stopped.
"""

from __future__ import annotations

import argparse
import importlib
import sys


def _factory(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="newsmill")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="build a month's cleaned corpus, resumably")
    ing.add_argument("--tables", help="folder of input tables")
    ing.add_argument("--listing-file", help="the month's listing file, instead of --tables")
    ing.add_argument("--ledger-file", help="plain-text ledger of completed output names")
    ing.add_argument("--source", help="URL prefix the listed archive paths are fetched from")
    ing.add_argument("--stage", help="shared folder the archives are staged in")
    ing.add_argument("--listing", required=True, help="YYYY/MM")
    ing.add_argument("--rule-set", default="default")
    ing.add_argument("--out", required=True)
    ing.add_argument("--master", default=None)
    val = sub.add_parser("validate", help="label cleaned pages with a model")
    val.add_argument("--tables", help="folder of input tables")
    val.add_argument("--wrc-folder", help="folder of WRC files, instead of --tables")
    val.add_argument("--model", required=True, help="module:factory returning predict(prompts) -> answers")
    val.add_argument("--batch-size", type=int, default=4)
    val.add_argument("--out", required=True)
    val.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from newsmill.session import build_session
    from newsmill.sources.tables import read_table

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "ingest":
        from newsmill.operators.rules import DEFAULT_RULES, load_rule_set
        from newsmill.plans.ingest import ingest_month, ingest_month_from_files

        if args.listing_file:
            if not (args.source and args.stage):
                parser.error("--listing-file needs --source and --stage")
            rules = (load_rule_set(read_table(spark, args.tables, "cleaning_rules"), args.rule_set)
                     if args.tables else DEFAULT_RULES)
            run = ingest_month_from_files(spark, args.listing_file, args.listing, args.source, args.stage,
                                          args.out, rules, args.ledger_file)
        else:
            if not args.tables:
                parser.error("give --tables or --listing-file")
            tables = [read_table(spark, args.tables, t)
                      for t in ("manifest_lines", "ledger_lines", "archive_probes", "warc_records")]
            rules = load_rule_set(read_table(spark, args.tables, "cleaning_rules"), args.rule_set)
            run = ingest_month(spark, *tables, rules, args.listing, args.out)
        for row in run.outcomes.groupBy("state").count().collect():
            print(f"{row['state']}\t{row['count']}")
    else:
        from newsmill.plans.labels import label_pages, write_labelled
        from newsmill.sinks.wrc import wrc_record
        from newsmill.sources.wrc import read_wrc
        from pyspark.sql import functions as F

        if args.wrc_folder:
            from newsmill.plans.labels import wrc_pages_from_files

            good = wrc_pages_from_files(spark, args.wrc_folder)
        elif args.tables:
            good = read_wrc(read_table(spark, args.tables, "wrc_records"))
        else:
            parser.error("give --tables or --wrc-folder")
        labelled = label_pages(good, _factory(args.model), args.batch_size).select(
            "wrc_file", "record_no", "url", "html",
            F.coalesce(F.col("label"), F.lit("failed")).alias("label"), "error",
        ).withColumn("record", wrc_record(F.col("url"), F.col("html"), F.col("label")))
        write_labelled(labelled, args.out)
        for row in spark.read.parquet(f"{args.out}/table").groupBy("label").count().collect():
            print(f"{row['label']}\t{row['count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
