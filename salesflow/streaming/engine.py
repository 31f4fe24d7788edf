"""Micro-batch loads whose rows are each published once, and only when they are final.

Every batch writes its own folder, ``<root>/<table>/input=<name>/batch_id=<id>``, in one job.  A batch
that is replayed after a stop has the same id and replaces exactly what it left, so stopping and
restarting at any point neither loses nor repeats a row, and the work of a batch grows with the batch
and not with what arrived before.

Decoded sheet rows need more care.  Rows of a workbook's first sheet are final as they arrive.  The
rotation of a later sheet's rows depends on how many rows the sheets before it have, which no single
batch can tell.  So these rows are held until the caller says that their workbook is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.datasets import SHEET_ROWS_SCHEMA
from salesflow.operators.repair import LAST_SHEET, sheet_offsets
from salesflow.plans import pipeline as P
from salesflow.sources.tables import read_or_empty

def write_batch(df: DataFrame, table: str, source: str, batch_id: int, by: str | None = None) -> None:
    """Store one batch of the input ``source``, replacing what an earlier attempt at it left."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(f"{table}/input={source}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All batches of a table; with a ``schema``, a table without any batch reads as empty."""
    rows = read_or_empty(spark, table, schema) if schema else spark.read.parquet(table)
    return rows.drop("input", "batch_id")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop; resumable from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


BATCH = "input string, batch_id int"

#: Takes bronze rows that are final, with the name of their input and the number of their batch.  A batch that is
#: repeated after a stop comes with the same name and number.
Publish = Callable[[DataFrame, str, int], None]


def append_to(table: str, derive: Callable[[DataFrame], DataFrame], by: str | None = None) -> Publish:
    """Appends to ``table`` what ``derive`` makes of the bronze rows."""
    return lambda bronze, source, number: write_batch(derive(bronze), table, source, number, by)


def load_workbooks(stream: DataFrame, checkpoint: str, publish: Publish) -> None:
    """Publish the bronze rows of arriving workbook files.

    A file is decoded whole inside one batch, so all its rows are final and appear together.
    """
    run_available(stream, lambda batch, number: publish(P.bronze_from_workbooks(batch), "workbooks", number), checkpoint)


class SheetRowLoad:
    """Publishes the bronze rows of arriving sheet rows; ``staging`` is a folder for the rows held back."""

    def __init__(self, spark: SparkSession, staging: str, publish: Publish):
        self.spark, self.publish = spark, publish
        self.positions, self.held = f"{staging}/positions", f"{staging}/held"
        self.asked, self.released = f"{staging}/asked", f"{staging}/released"

    def arrive(self, batch: DataFrame, number: int) -> None:
        """Publish the first-sheet rows of a batch and hold the others."""
        counted = batch.filter(F.col("sheet_idx") < LAST_SHEET).select("source", "sheet_idx", "row_idx")
        write_batch(counted, self.positions, "sheet_rows", number)
        write_batch(batch.filter(F.col("sheet_idx") > 0), self.held, "sheet_rows", number)
        first = P.bronze_from_sheet_rows(batch.filter(F.col("sheet_idx") == 0), carry=False)
        self.publish(first, "sheet_rows", number)

    def complete(self, workbooks: DataFrame | None = None) -> None:
        """Publish the held rows of ``workbooks`` (column ``source``), which are whole; by default of all.

        Only rows that no earlier call has published are written.  Rows of a complete workbook that arrive
        later are published by the next call that names it.
        """
        self._release()  # what an earlier call was stopped at
        held = read_or_empty(self.spark, self.held, f"source string, {BATCH}")
        asked = read_or_empty(self.spark, self.asked, f"source string, upto int, {BATCH}")
        sources = held.groupBy("source").agg(F.max("batch_id").alias("upto"))
        if workbooks is not None:
            sources = sources.join(workbooks.select("source").distinct(), "source", "left_semi")
        before = asked.groupBy("source").agg(F.max("upto").alias("before"))
        news = sources.join(before, "source", "left").filter(F.col("before").isNull() | (F.col("upto") > F.col("before")))
        newest = asked.agg(F.max("batch_id")).first()[0]
        write_batch(news.select("source", "upto", "before"), self.asked, "calls", 0 if newest is None else newest + 1)
        self._release()

    def _release(self) -> None:
        """Publish the rows that the last call of ``complete`` asked for, unless that is done."""
        asked = read_or_empty(self.spark, self.asked, f"source string, upto int, before int, {BATCH}")
        number = asked.agg(F.max("batch_id")).first()[0]
        done = read_or_empty(self.spark, self.released, f"id long, {BATCH}").agg(F.max("batch_id")).first()[0]
        if number is None or number == done:
            return
        wanted = asked.filter(F.col("batch_id") == number).select("source", "upto", "before")
        held = read_or_empty(self.spark, self.held, f"{SHEET_ROWS_SCHEMA}, {BATCH}").join(wanted, "source")
        rows = held.filter((F.col("batch_id") <= F.col("upto")) & (F.col("before").isNull() | (F.col("batch_id") > F.col("before"))))
        counted = read_batches(self.spark, self.positions, "source string, sheet_idx int, row_idx bigint")
        offsets = sheet_offsets(counted.join(wanted, "source", "left_semi"))
        self.publish(P.bronze_from_sheet_rows(rows.drop("upto", "before", "input", "batch_id"), offsets=offsets), "completed", number)
        write_batch(self.spark.range(1), self.released, "calls", number)

    def run(self, stream: DataFrame, checkpoint: str, complete: bool | DataFrame) -> None:
        """Take what has arrived; then complete all workbooks if ``complete`` is true, or those it lists."""
        run_available(stream, self.arrive, checkpoint)
        if isinstance(complete, DataFrame):
            self.complete(complete)
        elif complete:
            self.complete()
