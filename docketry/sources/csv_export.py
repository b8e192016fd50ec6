"""CSV exports that round-trip values losslessly.

An export is a directory of numbered CSV files that any tool can read. The next export stages all
of its files before overwriting the existing ones. A non-empty directory without the export marker
is rejected, so a mistyped path cannot overwrite unrelated files.
"""

import uuid
from collections.abc import Mapping
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.folder import Folder
from docketry.sources.schemas import to_ddl

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 500_000

_MARKER_FILE = "_EXPORT"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new or empty directory, or overwrite a previous export.

    Files left over from a larger export are truncated to their header rather than deleted.
    """
    target = Folder(df.sparkSession, path)
    if not target.exists(_MARKER_FILE):
        if target.names():
            raise FileExistsError(f"{path} holds files that are not an earlier export")
        target.create_text(
            _MARKER_FILE, "The next export replaces the files rows-*.csv here.\n"
        )
    try:
        staged_files = _write_to_staging(df, target)
        existing_file_count = sum(
            1 for _ in takewhile(target.exists, map(_file_name, count()))
        )
        if existing_file_count > len(staged_files):
            (header_file,) = _write_to_staging(df.limit(0), target)
            header = target.read_text(header_file)
            for number in range(len(staged_files), existing_file_count):
                staged_files.append(f"{header_file}-{number}")
                target.create_text(staged_files[-1], header)
        for number, staged_file in enumerate(staged_files):
            target.put(staged_file, _file_name(number))
    finally:
        target.remove_new_subfolders()


def read_export(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a CSV export with the given schema."""
    # Strings equal to nullValue are read as null even when quoted, so use a random sentinel.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(to_ddl(schema)).csv(
        path, mode="FAILFAST", pathGlobFilter="rows-*.csv"
    )


def _write_to_staging(df: DataFrame, target: Folder) -> list[str]:
    """Write CSV files to a staging directory that readers skip, and return their relative paths."""
    staging_dir = target.new_subfolder("_")
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        target / staging_dir
    )
    return [
        f"{staging_dir}/{name}"
        for name in target.names(staging_dir)
        if name.endswith(".csv")
    ]


def _file_name(number: int) -> str:
    return f"rows-{number:05d}.csv"
