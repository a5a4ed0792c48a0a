"""Readers and writers: the lake (JSON, CSV, Parquet, Avro), the warehouse and topics."""

from reelstat.sources.lake import (
    AVRO_FORMAT,
    convert_records,
    export_snapshots,
    land_raw,
    preview,
    read_avro,
    scan_csv,
    scan_json,
    scan_json_documents,
    scan_parquet,
    sink_parquet,
    write_csv,
)
from reelstat.sources.topics import message_frame, publish_records, read_landed_topic, read_topic, write_topic
from reelstat.sources.warehouse import JdbcWarehouse, LakeWarehouse

__all__ = [
    "AVRO_FORMAT", "convert_records", "export_snapshots", "land_raw", "preview", "read_avro", "scan_csv",
    "scan_json", "scan_json_documents", "scan_parquet", "sink_parquet", "write_csv", "message_frame",
    "publish_records", "read_landed_topic", "read_topic", "write_topic", "JdbcWarehouse", "LakeWarehouse",
]
