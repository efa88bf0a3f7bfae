"""Run one job over a folder of landed tables and write its result.

    python -m syncframe <job> <tables folder> <output folder>

On a cluster the session's `spark.checkpoint.dir` (the shared folder for run outputs and
checkpoints) must be set, for example with `--conf spark.checkpoint.dir=...` under spark-submit;
a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from syncframe.catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    job, base, out = argv
    spark = SparkSession.builder.appName(f"syncframe-{job}").getOrCreate()
    JOBS[job](spark, base).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
