"""Command-line entry point: run a JSON job document on the current Spark cluster.

    spark-submit --py-files quarry.zip quarry/cli.py job.json
    python -m quarry.cli job.json --validate-only

The session comes from ``spark-submit`` (master, executors, memory); the job
document only names inputs, steps and outputs. Credentials are read from the
environment variables the document names, never from the document itself.
"""

from __future__ import annotations

import argparse
import json
import sys

from quarry.plans.job import run_job, validate_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="path of a JSON job document")
    parser.add_argument("--validate-only", action="store_true", help="check the document and exit")
    parser.add_argument("--run", help="id of this run in the document's ledger; repeat it to finish a run that stopped")
    args = parser.parse_args(argv)
    with open(args.job, encoding="utf-8") as fh:
        doc = json.load(fh, object_pairs_hook=_reject_duplicate_keys)
    validate_job(doc)
    if args.validate_only:
        print("job document is valid")
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("quarry-job").getOrCreate()
    for row in run_job(spark, doc, args.run).collect():
        print(f"{row.output_name}: {row.rows_written} rows written")
    return 0


def _reject_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    dups = sorted({k for k in keys if keys.count(k) > 1})
    if dups:
        raise ValueError(f"duplicate keys in job document: {dups}")
    return dict(pairs)


if __name__ == "__main__":
    sys.exit(main())
