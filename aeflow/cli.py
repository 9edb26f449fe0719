"""Command-line steps of the pipeline.

    python -m aeflow.cli ingest-pages   --data DIR [--store DIR]
    python -m aeflow.cli replay-archive --data DIR [--store DIR]
    python -m aeflow.cli full-refresh   --data DIR [--store DIR]
    python -m aeflow.cli append         --data DIR [--store DIR]
    python -m aeflow.cli analysis       --data DIR [--store DIR]

``--data`` holds the landed tables; ``--store`` is where tables are written
(default: under the session's checkpoint folder). ``full-refresh`` exits with
status 1 when a key check fails (the gold layer is then left as it was).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from aeflow.plans import queries as Q


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aeflow")
    parser.add_argument("step", choices=["ingest-pages", "replay-archive", "full-refresh", "append", "analysis"])
    parser.add_argument("--data", required=True)
    parser.add_argument("--store")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"aeflow-{args.step}").getOrCreate()
    if args.store:
        spark.conf.set("aeflow.store.dir", args.store)
    if args.step == "ingest-pages":
        Q.ingest_pages_to_raw(spark, args.data).groupBy("term").count().show(truncate=False)
    elif args.step == "replay-archive":
        Q.archive_replay_to_raw(spark, args.data).groupBy("term").count().show(truncate=False)
    elif args.step == "full-refresh":
        recon = Q.full_refresh_run(spark, args.data)
        recon.reconciliation.show(truncate=False)
        if not recon.gold_written:
            logging.error("key checks failed; gold layer not replaced")
            return 1
    elif args.step == "append":
        Q.incremental_warehouse_append(spark, args.data).groupBy("drug_name").count().show()
    elif args.step == "analysis":
        Q.reaction_profile_analysis(spark, args.data).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
