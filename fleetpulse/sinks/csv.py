"""CSV exports that survive a round trip.

Values keep commas, double quotes (doubled inside quotes), accents, outer
spaces, line breaks and long text; an empty text is written as ``""`` and
a NULL as nothing, and reading back tells them apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpulse.sinks import fs

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# When reading, only a missing field is NULL; a quoted empty field stays empty text.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by these exports back with its declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).select(*schema.fieldNames())


def export_zone_csv(lines: DataFrame, destinations: list[str], by: str = "zona") -> None:
    """Write one CSV file with a header per ``by`` value into every destination folder.

    Rows are shuffled by zone so that one task writes each zone's file; a
    zone without rows gets no file. They are computed once for all
    destinations; what a lost executor held of them is computed again.
    """
    per_zone = lines.repartition(by).persist()
    try:
        for dest in destinations:
            per_zone.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(by).csv(dest)
    finally:
        per_zone.unpersist()


def export_single_csv(spark: SparkSession, df: DataFrame, file_path: str) -> None:
    """Write a result as exactly one CSV file with a header at ``file_path``.

    The result is computed in parallel; one task then streams its rows into
    a staging folder made for this run. The file is renamed to its fixed
    name, replacing the previous export in the same step, and the staging
    folder is removed.
    """
    staging = f"{file_path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.options(**CSV_OPTIONS).csv(staging)
    parts = [f for f in fs.list_files(spark, staging) if f.startswith("part-") and f.endswith(".csv")]
    if len(parts) != 1:
        raise OSError(f"expected one CSV part in {staging}, found {len(parts)}")
    fs.publish_file(spark, f"{staging}/{parts[0]}", file_path)
    fs.remove_own(spark, staging)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Seed a CSV dataset only when nothing exists at ``path`` yet."""
    df.write.mode("ignore").options(**CSV_OPTIONS).csv(path)
