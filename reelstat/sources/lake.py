"""Lake zones: raw JSON records, CSV files, Parquet stages and Avro conversions.

Paths are any Hadoop URI (local, HDFS, S3A); zones live in separate folders so that a
raw-zone glob never picks up a stage's output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.functions.timeparts import utc_stamp

# Spark's Avro data source, addressed by class name so it loads without a short-name alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Timestamps in landed JSON: ISO-8601 in UTC with microseconds, so a round trip is exact.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read JSON record files: one object per line, or a single-line array of objects per
    line (each element becomes a row). With a schema no inference pass is made; absent keys
    give NULL and unknown keys are ignored."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read files that each hold one (possibly pretty-printed, multi-line) JSON document,
    such as an array of objects; each array element becomes a row."""
    return spark.read.schema(schema).options(multiLine=True, **options).json(path)


# Spark's CSV reader and writer trim surrounding white space unless told not to.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _breaks_inside_fields(spark: SparkSession, path: str) -> bool:
    """Whether any line has an odd number of quotes, as only a line break inside a quoted field leaves."""
    return not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read CSV files with a header line and standard double-quote quoting; white space around values
    is kept. A declared schema avoids the inference pass; without one, types are inferred.

    A file whose fields hold line breaks has to be read by one task; others are split over many.
    Unless ``multi_line`` says which it is, one pass over the lines finds out.
    """
    if multi_line is None:
        multi_line = _breaks_inside_fields(spark, path)
    reader = spark.read.options(header=True, multiLine=multi_line, escape='"', **_KEEP_SPACES)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header; fields with commas, quotes or line breaks are quoted."""
    df.write.mode("overwrite").options(header=True, escape='"', **_KEEP_SPACES).csv(path)


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = False, recursive: bool = False) -> DataFrame:
    """Read a Parquet stage. ``merge_schema`` unions the columns of files written with
    different schemas (missing columns read as NULL); ``recursive`` reads every file under
    ``path`` without treating sub-folders as partitions."""
    reader = spark.read.option("mergeSchema", merge_schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Replace a lake dataset."""
    writer = df.write.mode("overwrite")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def land_raw(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Append raw records to the raw zone as JSON lines; earlier files are never touched.

    NULL fields are omitted and timestamps are written as UTC text with microseconds. With
    ``partition_by`` each value (a fetch day, say) is appended to its own folder in the same
    job.
    """
    writer = df.write.mode("append").options(timestampFormat=JSON_TIMESTAMP, timeZone="UTC")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.json(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def convert_records(
    spark: SparkSession, src: str, dst: str, fmt: str, schema: T.StructType, partition_by: Iterable[str] = ()
) -> None:
    """Convert landed JSON records to ``parquet`` or ``avro`` files in their own folder,
    with the declared types."""
    records = scan_json(spark, src, schema)
    writer = records.write.mode("overwrite")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.format(AVRO_FORMAT if fmt == "avro" else fmt).save(dst)


def export_snapshots(
    df: DataFrame,
    root: str,
    prefix: str,
    time_col: str,
    page_col: str,
    record_cols: list[str],
) -> None:
    """Write one file per page: a pretty-printed JSON array, in a folder named
    ``snapshot=<prefix>_<yyyyMMdd_HHmmss>`` after ``time_col`` (UTC), which pages fetched in the
    same second share. NULL members are written as JSON null. Pages without records write nothing.

    A page of records is a group bounded by the API's page size,
    so building its array in one task is safe.
    """
    named = df.withColumn("snapshot", F.concat(F.lit(f"{prefix}_"), utc_stamp(time_col)))
    docs = named.groupBy("snapshot", page_col).agg(
        F.to_json(
            F.collect_list(F.struct(*record_cols)), {"pretty": "true", "ignoreNullFields": "false"}
        ).alias("value")
    )
    pages = docs.select("snapshot", "value").repartition("snapshot")
    pages.write.mode("append").option("maxRecordsPerFile", 1).partitionBy("snapshot").text(root)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` arbitrary rows, untruncated."""
    return df.limit(n)
