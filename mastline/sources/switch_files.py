"""Reader for the semicolon-delimited CDR files delivered by voice switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_millis

from mastline.sources.schemas import SCHEMAS
from mastline.sources.tables import blanks_to_null

# Switch file format: no header, day-first timestamps, empty fields as null, significant whitespace.
FILE_FORMAT = {
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "dd.MM.yyyy HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MALFORMED_LINE = "malformed_line"
SOURCE_FILE = "source_file"


def read_switch_files(
    spark: SparkSession, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read CDRs from switch files. Lines that do not match the schema are kept in ``malformed_line``.

    ``source_file`` identifies each delivery by file path, size and modification time.
    Enable ``quoted_line_breaks`` only if fields may contain line breaks: each file is then read by a single task.
    """
    reader = spark.read.schema(f"{SCHEMAS['cdrs']}, {MALFORMED_LINE} string").options(
        **FILE_FORMAT
    )
    raw_df = reader.csv(
        path,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED_LINE,
        multiLine=quoted_line_breaks,
    )
    metadata = col("_metadata")
    file_id = concat_ws(
        " ",
        metadata.file_path,
        metadata.file_size,
        unix_millis(metadata.file_modification_time),
    )
    return blanks_to_null(raw_df.withColumn(SOURCE_FILE, file_id))
