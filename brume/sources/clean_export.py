"""The clean table as CSV text: writing the export and reading it back.

Exports are never overwritten in place. Each write goes to a new version folder
and becomes current only when complete, by appending one row to the export's
commit log; readers take the latest committed version. A write with no rows
commits nothing, so the earlier export stays current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import schemas
from brume.functions.timefmt import parse_utc_timestamp
from brume.sources import versions

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TEXT_SCHEMA = ", ".join(f"{c} STRING" for c in schemas.CLEAN_COLUMNS)


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _whole_aqi(text: Column) -> Column:
    """``aqi`` is read as a number that must be whole: ``2.0`` gives 2."""
    d = text.cast("double")
    return F.when(d.isNull(), F.lit(None).cast("int")).when(d == F.floor(d), d.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("aqi is not a whole number: "), text)).cast("int")
    )


def type_clean_fields(fields: DataFrame, keep: list[str]) -> DataFrame:
    """Typed clean rows from the fourteen text fields (named as the clean columns)."""
    out = [F.col(k) for k in keep]
    for f in schemas.CLEAN_TYPED.fields:
        c = _empty_to_null(F.col(f.name))
        if f.name == "aqi":
            out.append(_whole_aqi(c).alias("aqi"))
        elif f.name == "timestamp_utc":
            out.append(parse_utc_timestamp(c).alias("timestamp_utc"))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return fields.select(*out)


def split_csv_line(line: Column | str) -> Column:
    """The fourteen fields of one CSV line; quotes group commas, ``""`` is one quote."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _TEXT_SCHEMA, {"quote": '"', "escape": '"', "nullValue": "",
                                        "ignoreLeadingWhiteSpace": "false",
                                        "ignoreTrailingWhiteSpace": "false"})


def scan_clean_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed clean rows from export text kept one line per row.

    ``lines``: ``(file_name, line_no, line)``; line 1 of each file is the header.
    Rows equal in file and line number are copies and count once.
    """
    data = lines.filter(F.col("line_no") > 1).dropDuplicates(["file_name", "line_no"])
    fields = data.select("file_name", "line_no", split_csv_line("line").alias("f")).select(
        "file_name", "line_no", "f.*"
    )
    return type_clean_fields(fields, ["file_name", "line_no"])


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed clean rows from CSV files at ``path`` (a folder or a glob); missing is an error."""
    # A city name may hold a line end, so lines alone don't part the rows; each part file is one task's read.
    text = spark.read.options(**CSV_OPTIONS).option("multiLine", True).schema(_TEXT_SCHEMA).csv(path)
    typed = type_clean_fields(text.withColumn("file_name", F.col("_metadata.file_path")), ["file_name"])
    return typed


def write_clean_csv(clean: DataFrame, export_root: str) -> str | None:
    """Writes the clean rows as CSV in export order under a new version; returns its path.

    Part files are range-partitioned by (instant text, city), so reading them in
    name order gives the export order. With no rows nothing is committed
    and ``None`` is returned: the earlier export stays current.
    """
    spark = clean.sparkSession
    ordered = clean.select(*schemas.CLEAN_COLUMNS).orderBy(
        F.col("timestamp_utc").asc(), F.col("ville").asc_nulls_last()
    )
    version = versions.new_version()
    path = versions.version_path(export_root, version)
    ordered.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    if read_clean_csv(spark, path).isEmpty():
        return None
    versions.commit(spark, export_root, version, {"clean_csv": -1})
    return path


def read_current_export(spark: SparkSession, export_root: str) -> DataFrame:
    """Typed clean rows of the latest committed export; no export is an error."""
    version = versions.current_version(spark, export_root)
    if version is None:
        raise FileNotFoundError(f"no committed clean export under {export_root}")
    return read_clean_csv(spark, versions.version_path(export_root, version))
