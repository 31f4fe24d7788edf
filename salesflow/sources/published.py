"""Stored tables that change together, in one switch, and never by half.

Every write goes to a folder of its own beside the data in use.  What the tables consist of is said by small
records ``<root>/_published/<n>.json``, each naming the folders of every table; the one with the highest
number counts.  A record appears whole, by a rename, so readers find the tables before or after a change and
nothing between.  A run that fails leaves the tables as they were, since nobody reads what it wrote.

Nothing is ever deleted: folders that no record of interest names can be cleared when no job runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: The ``version`` of a folder and its partition columns, as text; None stands for NULL.
Partition = dict[str, str | None]


def everything(partition: Partition) -> bool:
    return True


class _Files:
    """Small files in any file system that Spark can reach."""

    def __init__(self, spark: SparkSession):
        self._spark, self._jvm, self._conf = spark, spark._jvm, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self._conf)

    def matching(self, pattern: str) -> list[str]:
        """Names of the files and folders that match, as paths behind the fixed beginning of the pattern."""
        place, fs = self._at(pattern)
        fixed = pattern[:pattern.index("*")].rpartition("/")[0]
        found = [f.getPath().toString() for f in fs.globStatus(place) or []]
        depth = pattern.count("/") - fixed.count("/")
        return ["/".join(path.rsplit("/", depth)[1:]) for path in found]

    def read(self, path: str) -> str:
        place, fs = self._at(path)
        stream = fs.open(place)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """The file appears with its whole text; raises if there is one of that name."""
        folder, _, name = path.rpartition("/")
        draft, fs = self._at(f"{folder}/.{name}-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(text.encode())
        stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self._conf)
        options = self._spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(draft, self._jvm.org.apache.hadoop.fs.Path(path), options)


class Store:
    """The tables under ``root``: as last published, with what this object has written since.

    With ``run``, a name for the work to be done, finished tables survive a failure: the next store opened for
    the same run, as long as nothing was published in between, has them and ``build`` passes them over.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark, self.root, self._files = spark, root.rstrip("/"), _Files(spark)
        numbers = [int(name.removesuffix(".json")) for name in self._files.matching(f"{self.root}/_published/*.json")]
        self.number = max(numbers, default=0)
        record = json.loads(self._files.read(self._record(self.number))) if numbers else {"tables": {}, "merged": {}}
        self._tables: dict[str, list[str]] = record["tables"]
        #: The last batch of each input that the tables hold.
        self.merged: dict[str, int] = record["merged"]
        self.finished: set[str] = set()
        self._drafts = run and f"{self.root}/_runs/{run}-{self.number}"
        for name in self._files.matching(f"{self._drafts}/*.json") if run else []:
            table = name.removesuffix(".json")
            self._tables[table] = json.loads(self._files.read(f"{self._drafts}/{name}"))
            self.finished.add(table)

    def _record(self, number: int) -> str:
        return f"{self.root}/_published/{number:08d}.json"

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    # ------------------------------------------------------------ writing

    def replace(self, table: str, rows: DataFrame, by: tuple[str, ...] = (),
                covers: Callable[[Partition], bool] = everything, rebalance: bool = True) -> list[Partition]:
        """Write ``rows`` in place of the partitions that ``covers`` accepts: by default the whole table.

        Returns the partitions that now hold the rows.

        ``by`` names the partition columns, always the same for a table.  Rows are rebalanced by them first, so
        files follow the data and not the tasks before; ``rebalance=False`` skips that shuffle.
        """
        version = f"version={uuid.uuid4().hex}"
        writer = (rows.hint("rebalance", *by) if by and rebalance else rows).write
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(f"{self.root}/{table}/{version}")
        if by:
            written = self._files.matching(f"{self.root}/{table}/{version}" + "/*=*" * len(by))
            fresh = [f"{version}/{place}" for place in written]
        else:
            fresh = [version]
        kept = [place for place in self._tables.get(table, []) if not covers(self._partition(place))]
        self._tables[table] = kept + fresh
        if self._drafts:
            self._files.write_new(f"{self._drafts}/{table}.json", json.dumps(self._tables[table]))
        self.finished.add(table)
        return [self._partition(place) for place in fresh]

    def append(self, table: str, rows: DataFrame, by: tuple[str, ...] = (), rebalance: bool = True) -> list[Partition]:
        """Write ``rows`` beside what the table holds; returns the partitions they went to."""
        return self.replace(table, rows, by, covers=lambda partition: False, rebalance=rebalance)

    def build(self, table: str, make: Callable[[], DataFrame], by: tuple[str, ...] = (), **options) -> None:
        """Replace a table, unless this run has finished it before it failed."""
        if table not in self.finished:
            self.replace(table, make(), by, **options)

    def publish(self, **merged: int) -> None:
        """Switch all readers to the tables as this store sees them.

        ``merged`` notes the last batch taken from an input.  Raises if someone else has published since this
        store was opened; their tables then stay.
        """
        self.merged |= merged
        self._files.write_new(self._record(self.number + 1), json.dumps({"tables": self._tables, "merged": self.merged}))
        self.number, self.finished, self._drafts = self.number + 1, set(), None

    # ------------------------------------------------------------ reading

    @staticmethod
    def _partition(place: str) -> Partition:
        pairs = (part.split("=", 1) for part in place.split("/"))
        return {name: None if value == NULL_PARTITION else unquote(value) for name, value in pairs}

    def partitions(self, table: str) -> list[tuple[Partition, str]]:
        """The partitions of a table with the folder of each."""
        return [(self._partition(place), f"{self.root}/{table}/{place}") for place in self._tables.get(table, [])]

    def read(self, table: str, schema: str, where: Callable[[Partition], bool] = everything) -> DataFrame:
        """A table with its partition columns, which ``schema`` names too; raises if it was never written.

        Only the partitions that ``where`` accepts are read.
        """
        if table not in self._tables:
            raise LookupError(f"there is no table {table} under {self.root}")
        folders = [folder for partition, folder in self.partitions(table) if where(partition)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders).drop("version")

    def read_or_empty(self, table: str, schema: str, where: Callable[[Partition], bool] = everything) -> DataFrame:
        return self.read(table, schema, where) if table in self else self.spark.createDataFrame([], schema)


def fingerprint(*tables: DataFrame, **parameters: object) -> str:
    """A name for the state of stored tables, which changes when any of their files does, and for ``parameters``."""
    parts = [json.dumps(parameters, sort_keys=True, default=str)]
    for table in tables:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        parts.append(str(table.select(file.alias("file")).distinct().agg(F.bit_xor("file"), F.count("*")).first()[:]))
    return uuid.uuid5(uuid.NAMESPACE_OID, "|".join(parts)).hex


def catalog_table(store: Store, table: str, schema: str, by: tuple[str, ...] = ()) -> str:
    """Name of a catalog table that shows ``table`` as last published; ``schema`` names the columns ``by``, too.

    There is one for each publication, and it only says where the folders are.  Views built on it can be
    replaced in one statement.  Those before the last but one are dropped.
    """
    spark, own = store.spark, f"{table}__{uuid.uuid5(uuid.NAMESPACE_OID, store.root).hex[:8]}_"
    newest, parts = f"{own}{store.number}", store.partitions(table)
    if not spark.catalog.tableExists(newest):
        place = parts[0][1] if parts and not by else f"{store.root}/{table}/version=none"
        partitioned = f"PARTITIONED BY ({', '.join(by)})" if by else ""
        spark.sql(f"CREATE TABLE `{newest}` ({schema}) USING parquet {partitioned} LOCATION '{place}'")
        if by and parts:
            value = lambda v: "NULL" if v is None else "'" + v.replace("'", "\\'") + "'"
            spark.sql(f"ALTER TABLE `{newest}` ADD " + " ".join(
                f"PARTITION ({', '.join(f'{c} = {value(p[c])}' for c in by)}) LOCATION '{folder}'" for p, folder in parts))
    for old in spark.catalog.listTables(pattern=f"{table}__*"):
        if old.name not in (newest, f"{own}{store.number - 1}"):
            spark.sql(f"DROP TABLE `{old.name}`")
    return newest
