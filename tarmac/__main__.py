"""Command line: ``python -m tarmac {facts,refresh} --input DIR ...``.

``facts`` builds the departure facts from the input tables and writes them
as Parquet partitioned by scheduled month. ``refresh`` runs the five jobs
against a warehouse folder and prints each job's load bounds.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.plans.jobs import month_partition, refresh
from tarmac.plans.mart import build_fact_departure
from tarmac.plans.refresh import context, fresh_store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac")
    parser.add_argument("command", choices=["facts", "refresh"])
    parser.add_argument("--input", required=True, help="folder holding the <name>.parquet input tables")
    parser.add_argument("--output", help="where 'facts' writes the fact table")
    parser.add_argument("--warehouse", help="warehouse folder for 'refresh' (a new run folder is made inside)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tarmac").getOrCreate()
    if args.command == "facts":
        if not args.output:
            parser.error("facts needs --output")
        facts = build_fact_departure(spark, args.input)
        facts.withColumn("scheduled_month", month_partition(F.col("flight_scheduled_ts"))).write.mode(
            "overwrite"
        ).partitionBy("scheduled_month").parquet(args.output)
        return
    ctx = context(spark, args.input, fresh_store(spark, args.warehouse), dt.datetime.now().replace(microsecond=0))
    for result in refresh(ctx):
        print(f"{result.job}: {result.ts1} .. {result.ts2} marker_advanced={result.marker_advanced}")
    print(f"warehouse: {ctx.store.root}")


if __name__ == "__main__":
    main()
