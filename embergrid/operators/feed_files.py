"""Parse downloaded hotspot files using each file's own header.

Spark's CSV reader applies one header to a whole folder by position, which silently swaps values when files
order their columns differently. This module resolves column positions per file instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.text import SPACE, is_not_blank, let, split_csv_line, strip
from embergrid.operators.cleaning import FEED_FIELDS, REQUIRED_FIELDS, validate_hotspots

# Only files with these extensions (case-sensitive) are part of the feed.
EXTENSIONS = ("txt", "csv")

_LEADING_BOM_AND_BLANK_LINES = rf"\A\x{{FEFF}}?(?:{SPACE}*\n)?"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into one row per data line, with `file_name` and the feed fields as raw strings."""
    lines = _with_header(files).select(
        "file_name", "places", F.posexplode("lines").alias("number", "line")
    )
    return _with_fields(
        lines.filter("number > 0").filter(is_not_blank(F.col("line"))), "file_name"
    )


def get_header_fields(files: DataFrame) -> list[str]:
    """Return the feed fields that appear in at least one file's header."""
    [positions] = (
        _with_header(files)
        .agg(*[F.max(F.col("places")[i]) for i in range(len(FEED_FIELDS))])
        .collect()
    )
    return [name for name, position in zip(FEED_FIELDS, positions) if position]


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, missing required columns, and total and valid data row counts."""
    is_feed_file = F.col("file_name").rlike(rf"\.(?:{'|'.join(EXTENSIONS)})\z")
    missing_fields = [
        F.when(F.col("places")[FEED_FIELDS.index(name)] == 0, name)
        for name in REQUIRED_FIELDS
    ]
    status = (
        F.when(~is_feed_file, "ignored")
        .when(F.isnull("places"), "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    metadata_cols = ("file_id", "file_name", "status", "missing_columns")
    lines = (
        _with_header(
            files.withColumn("content", F.when(is_feed_file, F.col("content")))
        )
        .withColumn("missing_columns", F.array_compact(F.array(*missing_fields)))
        .withColumn("status", status)
        .select(
            *metadata_cols,
            "places",
            F.posexplode_outer("lines").alias("number", "line"),
        )
        .withColumn("is_data", (F.col("number") > 0) & is_not_blank(F.col("line")))
    )
    return (
        validate_hotspots(_with_fields(lines, *metadata_cols, "is_data"))
        .groupBy(*metadata_cols)
        .agg(
            F.expr("count_if(is_data) AS data_rows"),
            F.expr("count_if(is_data AND reason IS NULL) AS clean_rows"),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, starting at the header, and its field positions as `places` (null if no header)."""
    header = F.col("lines")[0]
    lines = F.split(F.regexp_replace("content", _LEADING_BOM_AND_BLANK_LINES, ""), "\n")
    return files.withColumn("lines", lines).withColumn(
        "places", F.when(is_not_blank(header), _find_field_positions(header))
    )


def _find_field_positions(header: Column) -> Column:
    """Return the 1-based position of each feed field's first occurrence in the header, or 0 if absent."""
    names = F.transform(_split_line(header), lambda name: F.lower(strip(name)))

    def find_positions(header_names: Column) -> Column:
        return F.transform(
            F.lit(list(FEED_FIELDS)),
            lambda field: F.array_position(header_names, field).cast("int"),
        )

    return let(names, find_positions)


def _with_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    fields = [
        f"nullif(get(values, places[{i}] - 1), '') AS {name}"
        for i, name in enumerate(FEED_FIELDS)
    ]
    return lines.withColumn("values", _split_line(F.col("line"))).selectExpr(
        *passthrough_cols, *fields
    )


def _split_line(line: Column) -> Column:
    return split_csv_line(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    )
