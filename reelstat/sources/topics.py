"""Message topics.

Jobs read topics either from a broker through Spark's Kafka source or, offline, from
landed message files that carry the same columns (``key, value, topic, partition, offset,
timestamp, timestampType``). Either way the transforms downstream see the same frame, in
batch or as a stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.session import path_kind


def read_topic(
    spark: SparkSession,
    topics: Sequence[str],
    *,
    landed_dir: str | None = None,
    landed_glob: str = "*.parquet",
    kafka_servers: str | None = None,
    starting: str = "earliest",
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` from the ``starting`` offsets.

    With ``kafka_servers`` the broker is read; otherwise the landed message files under
    ``landed_dir`` matching ``landed_glob`` are. ``streaming=False`` gives the same rows as a
    batch frame, for backfills.

    ``max_files_per_trigger`` limits how many landed files a micro-batch of a stream takes in, so a
    catch-up proceeds in steps. Without it, the session's setting ``spark.reelstat.maxFilesPerTrigger`` does.
    """
    if kafka_servers:
        src = spark.readStream if streaming else spark.read
        reader = (
            src.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting)
            .options(**(kafka_options or {}))
        )
        return reader.load()
    if landed_dir is None:
        raise ValueError("either kafka_servers or landed_dir is required")
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGE).option("pathGlobFilter", landed_glob)
        most = max_files_per_trigger or spark.conf.get("spark.reelstat.maxFilesPerTrigger", None)
        if most:
            reader = reader.option("maxFilesPerTrigger", most)
    else:
        reader = spark.read.schema(schemas.MESSAGE).option("pathGlobFilter", landed_glob)
    frame = reader.parquet(landed_dir)
    return frame.where(F.col("topic").isin(list(topics)))


def read_landed_topic(spark: SparkSession, topics: Sequence[str], table: str, **options) -> DataFrame:
    """:func:`read_topic` from one landed table, stored as a file or as a folder of part files.

    A stream can only watch folders, so a single file is found by its name in the folder above.
    """
    kind = path_kind(spark, table)
    if kind is None:
        raise FileNotFoundError(f"no message table at {table}")
    if kind == "folder":
        return read_topic(spark, topics, landed_dir=table, **options)
    folder, name = os.path.split(table)
    return read_topic(spark, topics, landed_dir=folder, landed_glob=name, **options)


def message_frame(df: DataFrame, key_col: str, value_cols: Iterable[str]) -> DataFrame:
    """Serialise each row as one JSON message: ``key`` is the UTF-8 bytes of ``key_col``
    (NULL stays NULL) and ``value`` one JSON object of the non-NULL ``value_cols``."""
    cols = list(value_cols)
    return df.select(
        F.encode(F.col(key_col), "UTF-8").alias("key"),
        F.to_json(F.struct(*cols)).alias("value"),
    )


def publish_records(df: DataFrame, key_col: str, value_cols: Iterable[str], topic: str) -> DataFrame:
    """Messages for ``topic``, in the shape of Spark's Kafka sink (key, value, topic)."""
    return message_frame(df, key_col, value_cols).withColumn("topic", F.lit(topic))


def write_topic(messages: DataFrame, *, kafka_servers: str | None = None, landed_dir: str | None = None) -> None:
    """Send messages (key, value, topic) to a broker, or append them to a landed message
    folder partitioned by topic when working offline."""
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    if landed_dir is None:
        raise ValueError("either kafka_servers or landed_dir is required")
    messages.write.mode("append").partitionBy("topic").parquet(landed_dir)
