"""Warehouse sinks.

Two interchangeable back ends share one interface:

* :class:`LakeWarehouse` keeps each table as Parquet under a shared folder. It needs no
  database and is what jobs use when no JDBC URL is configured.
* :class:`JdbcWarehouse` writes to a database through Spark's JDBC writer.

Micro-batch sinks must survive replays: Structured Streaming re-runs the last batch after a
failure, with the same batch id. ``append_batch`` therefore replaces whatever an earlier
attempt of the same batch wrote. Batches are told apart by the id of their query, which its
checkpoint keeps, so a query with a new checkpoint adds to a table instead of replacing rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STREAM_COL = "stream_id"
BATCH_COL = "batch_id"


def stream_id(batch: DataFrame) -> str:
    """The id of the streaming query that runs this micro-batch, ``none`` outside of one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class LakeWarehouse:
    """Warehouse tables as Parquet folders under ``root``. Every table has one writer at a time."""

    def __init__(self, root: str, fold_every: int = 50):
        self.root, self.fold_every = root.rstrip("/"), fold_every

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- whole-table writes -------------------------------------------------------------
    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the table's contents."""
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows. With ``schema`` it is one that batches are appended to: those still being
        written are left out, and before the first the table is empty."""
        if schema is None:
            return spark.read.parquet(self.path(table)).drop(STREAM_COL, BATCH_COL)
        return self._read_batches(spark, table, schema, self._batches(spark, table).values())

    def _read_batches(self, spark: SparkSession, table: str, schema: T.StructType, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(*schema.fieldNames())

    # -- idempotent appends ------------------------------------------------------------
    def append_batch(self, df: DataFrame, table: str, batch_id: int, partition_by: Iterable[str] = ()) -> None:
        """Append one micro-batch; a replay of it replaces its earlier attempt."""
        path = f"{self.path(table)}/{STREAM_COL}={stream_id(df)}/{BATCH_COL}={batch_id}"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)

    def _batches(self, spark: SparkSession, table: str) -> dict[tuple[str, range], str]:
        """Folders of complete batches, by stream and the batch ids they hold. Where several batches
        were folded into one, only that one."""
        found = {}
        for stream in _children(spark, self.path(table)):
            for name in _children(spark, f"{self.path(table)}/{stream}") if stream.startswith(f"{STREAM_COL}=") else ():
                path = f"{self.path(table)}/{stream}/{name}"
                if name.startswith(f"{BATCH_COL}=") and "_SUCCESS" in _children(spark, path):
                    first, _, last = name.partition("=")[2].partition("-")
                    found[stream.partition("=")[2], range(int(first), int(last or first) + 1)] = path
        folded = {(stream, i) for stream, ids in found if len(ids) > 1 for i in ids}
        return {(stream, ids): path for (stream, ids), path in found.items() if len(ids) > 1 or (stream, ids[0]) not in folded}

    def read_batch(self, batch: DataFrame, table: str, batch_id: int) -> DataFrame:
        """The rows that this batch has appended, with its columns."""
        path = self._batches(batch.sparkSession, table)[stream_id(batch), range(batch_id, batch_id + 1)]
        return self._read_batches(batch.sparkSession, table, batch.schema, [path])

    def other_batches(self, batch: DataFrame, table: str, batch_id: int, schema: T.StructType, before: bool = False) -> DataFrame:
        """Rows that every batch but this one has appended; with ``before``, only earlier ones of its stream."""
        spark, own = batch.sparkSession, stream_id(batch)
        batches = self._batches(spark, table).items()
        wanted = (lambda s, ids: s == own and ids[-1] < batch_id) if before else (lambda s, ids: s != own or batch_id not in ids)
        return self._read_batches(spark, table, schema, [path for (stream, ids), path in batches if wanted(stream, ids)])

    def append_part(self, part: DataFrame, table: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Append what one micro-batch adds to a table whose reader applies ``combine`` to all rows.

        ``combine`` adds rows up by key and keeps the columns, so it can be applied in steps. Every
        ``fold_every`` batches are combined into one folder, which stands for them from then on;
        older folders are never written again.
        """
        self.append_batch(part, table, batch_id)
        first = batch_id + 1 - self.fold_every
        if self.fold_every > 1 and first >= 0 and (batch_id + 1) % self.fold_every == 0:
            folder = f"{self.path(table)}/{STREAM_COL}={stream_id(part)}"
            paths = [f"{folder}/{BATCH_COL}={i}" for i in range(first, batch_id + 1)]
            there = [path for path in paths if "_SUCCESS" in _children(part.sparkSession, path)]
            rows = combine(self._read_batches(part.sparkSession, table, part.schema, there))
            rows.write.mode("overwrite").parquet(f"{folder}/{BATCH_COL}={first}-{batch_id}")


class JdbcWarehouse:
    """Warehouse tables in a database reached through JDBC.

    Appends tag every row with the query's id and the batch id, and delete rows carrying
    the same tags before writing, so a replayed micro-batch does not add duplicates. The
    delete is one statement issued from the driver.
    """

    TAG_QUERY = "_stream_query"
    TAG_BATCH = "_stream_batch"

    def __init__(self, url: str, properties: dict[str, str] | None = None, num_partitions: int | None = None,
                 batch_size: int = 10_000):
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def _writer(self, df: DataFrame, mode: str):
        writer = df.write.mode(mode).option("batchsize", self.batch_size)
        if self.num_partitions:
            writer = writer.option("numPartitions", self.num_partitions)
        return writer

    def overwrite(self, df: DataFrame, table: str) -> None:
        self._writer(df, "overwrite").jdbc(self.url, table, properties=self.properties)

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        df = spark.read.jdbc(self.url, table, properties=self.properties)
        df = df.drop(self.TAG_QUERY, self.TAG_BATCH)
        return df if schema is None else df.select(*schema.fieldNames())

    def _delete_batch(self, spark: SparkSession, table: str, tags: list[int]) -> None:
        """Delete the rows of one batch, if the table exists."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            tables, known = conn.getMetaData().getTables(conn.getCatalog(), None, "%", None), set()
            while tables.next():
                known.add(tables.getString("TABLE_NAME").lower())
            if table.split(".")[-1].strip('"`').lower() not in known:
                return
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {self.TAG_QUERY} = ? AND {self.TAG_BATCH} = ?")
            for i, tag in enumerate(tags, start=1):
                stmt.setLong(i, tag)
            stmt.executeUpdate()
        finally:
            conn.close()

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        tags = {self.TAG_QUERY: zlib.crc32(stream_id(df).encode("utf-8")), self.TAG_BATCH: batch_id}
        self._delete_batch(df.sparkSession, table, list(tags.values()))
        tagged = df.withColumns({name: F.lit(tag).cast("bigint") for name, tag in tags.items()})
        self._writer(tagged, "append").jdbc(self.url, table, properties=self.properties)
