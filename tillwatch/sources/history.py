"""Read and write CSV exports of labelled payment history.

A location contains either plain ``*.csv`` files or, as written by ``write_history_files``, one partition
directory of part files per export. Every file, including each part file, starts with a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.csv_cells import parse_payments
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_FIELDS
from tillwatch.sources.files import SharedPath

# Folders to search in priority order; only the first one containing exports is used.
HISTORY_FOLDERS = ("primary", "fallback")
HEADER = ",".join(field.key for field in PAYMENT_FIELDS)
LINES_PER_PART = 1_000_000
_IS_EXPORT = "endswith(file_name, '.csv')"


def find_history_location(
    spark: SparkSession, locations: Sequence[object]
) -> SharedPath:
    """Return the first of ``locations`` that contains a CSV export."""
    for location in (SharedPath(spark, location) for location in locations):
        if location.last_name("*.csv"):
            return location
    raise FileNotFoundError(
        f"No CSV history in any of: {', '.join(map(str, locations))}."
    )


def read_history(
    spark: SparkSession, locations: Sequence[object], in_order: bool = False
) -> DataFrame:
    """Read valid records from the first location with exports, returning ``file_name`` and the typed fields.

    Spark's CSV reader accepts unclosed quotes and parses ``1f`` as a number, so fields are read as strings
    with quotes preserved, then reassembled into lines for stricter parsing.
    ``in_order`` sorts the records by file name and position within the file.
    """
    location = find_history_location(spark, locations)
    raw_schema = ", ".join(f"{name} string" for name in (*PAYMENT_COLUMNS, "odd_line"))
    reader = spark.read.options(
        header=True, quote="", lineSep="\n", columnNameOfCorruptRecord="odd_line"
    )
    if location.last_name("file_name=*.csv"):
        parts_df = reader.csv(
            str(location), schema=f"{raw_schema}, file_name string, part bigint"
        )
        lines_df = parts_df.where(_IS_EXPORT)
    else:
        files_df = reader.csv(
            str(location), schema=raw_schema, pathGlobFilter="*.csv"
        ).withColumn("part", F.lit(0))
        lines_df = files_df.withColumn(
            "file_name", F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        )
    line_col = F.expr(
        f"coalesce(odd_line, array_join(array({', '.join(PAYMENT_COLUMNS)}), ',', ''))"
    )
    columns = ["file_name", line_col.alias("line_text")]
    if not in_order:
        return parse_payments(lines_df.select(columns))
    # Each file block is read sequentially by one task, so the generated IDs follow line order within the block.
    indexed_df = lines_df.select(
        *columns,
        "part",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    sorted_df = indexed_df.orderBy("file_name", "part", "file_block_start", "row")
    return parse_payments(sorted_df.select("file_name", "line_text"))


def select_history_folder(lines_df: DataFrame) -> str:
    """Return the highest-priority folder in ``lines_df`` that contains a CSV export."""
    exports_df = lines_df.where(_IS_EXPORT)
    for folder in HISTORY_FOLDERS:
        if not exports_df.where(F.col("folder") == folder).isEmpty():
            return folder
    raise FileNotFoundError(f"No CSV history in any of: {', '.join(HISTORY_FOLDERS)}.")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``read_history`` would try to parse, including malformed ones."""
    folder_df = lines_df.where(F.col("folder") == select_history_folder(lines_df))
    return folder_df.where(
        f"{_IS_EXPORT} AND line_no > 1 AND line_text NOT IN ('', chr(13))"
    )


def write_history_files(
    lines_df: DataFrame, root: object, lines_per_part: int = LINES_PER_PART
) -> list[str]:
    """Write ``lines_df`` as partitioned CSV exports and return the locations to search.

    Large exports are split into part files, each written by a separate task with its own header.
    """
    partition_cols = ("folder", "file_name", "part")
    lines_df = lines_df.withColumn("part", F.expr(f"line_no DIV {lines_per_part}"))
    headers_df = (
        lines_df.select(*partition_cols)
        .distinct()
        .withColumns({"line_no": F.lit(1), "line_text": F.lit(HEADER)})
    )
    parts_df = (
        lines_df.where("line_no > 1")
        .unionByName(headers_df)
        .repartition(*partition_cols)
    )
    sorted_df = parts_df.sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.drop("line_no").write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).text(str(root))
    return [f"{root}/folder={folder}" for folder in HISTORY_FOLDERS]
