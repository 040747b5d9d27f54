"""Delimited source files read into typed columns by position.

Fields bind to a fixed schema by position (the header row is skipped, never
matched by name), padding is kept, an empty field is null and quotes are
ordinary characters. Lines that do not fit the schema (wrong field count, or
a value that does not parse as its column's type) are set aside with their
file name and text instead of being loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
SOURCE_FILE = "_source_file"
REJECTED = "_rejected"

# Text formats of dates and timestamps in the extracts.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


@dataclass
class ParsedSource:
    """All parsed rows of a source, with each line's file, whether it was rejected, and its text if so."""

    frame: DataFrame
    columns: list[str]

    def good_rows(self, table: str) -> str:
        """SQL for the accepted rows of ``table``, where ``frame`` is stored."""
        return f"SELECT {', '.join(self.columns)} FROM {table} WHERE NOT {REJECTED}"

    def rejected_rows(self, table: str) -> str:
        """SQL for the rejected lines of ``table`` and their files."""
        return f"SELECT {SOURCE_FILE} AS file_name, {CORRUPT} AS line FROM {table} WHERE {REJECTED}"


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> ParsedSource:
    """Reads delimited files at ``path`` (a file or a folder of parts) with a fixed DDL schema.

    The result must be materialised whole (for example written once) before
    good and rejected rows are told apart: Spark only detects a malformed line
    when it parses all of its columns.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT} STRING").options(**READ_OPTIONS).option("sep", sep)
    df = reader.csv(path)
    columns = [c for c in df.columns if c != CORRUPT]
    framed = df.select(*columns, CORRUPT, F.col("_metadata.file_path").alias(SOURCE_FILE), F.col(CORRUPT).isNotNull().alias(REJECTED))
    return ParsedSource(framed, columns)


def write_csv(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Writes ``df`` as unquoted delimited text with a header, null as an empty field.

    Padding is kept. One part file per partition; values must not contain the
    separator, a quote or a line break. ``read_csv`` also takes files with ``compression``,
    such as ``gzip``, each in one task.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("sep", sep).csv(path, compression=compression)
