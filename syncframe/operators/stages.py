"""Batches that go on where they stopped: a finished stage is noted with the tables it left.

A stage writes its tables to fresh folders and is noted last, so what a crashed attempt left behind is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

NOTE = "stage string, outcomes string, state string"


def finished_stages(spark: SparkSession, run: str) -> dict[str, Row]:
    """The finished stages of a batch by name, each with the paths of its outcomes and of the state it left."""
    try:
        notes = spark.read.schema(NOTE).parquet(f"{run}/finished").collect()  # one row per stage
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {note.stage: note for note in notes}


def note_finished(spark: SparkSession, run: str, stage: str, outcomes: str | None, state: str | None) -> None:
    """Note a stage as finished, once its tables are written."""
    spark.createDataFrame([(stage, outcomes, state)], NOTE).coalesce(1).write.mode("append").parquet(f"{run}/finished")
