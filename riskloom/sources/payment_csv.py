"""Payment input files: CSV with one record per line and a header in line 1.

Spark's CSV reader skips blank lines, pads short ones and applies one header to all files, any of which would
hide malformed input. Files are therefore read as splittable text and parsed with column expressions.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType

from riskloom.functions.parsing import parse_csv_line, parse_as
from riskloom.operators.integrity import first_failed_rule
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import running_totals
from riskloom.schemas import PAYMENT, PAYMENT_HEADERS
from riskloom.session import checkpoint, materialize, rows_per_slice
from riskloom.sources.publishing import get_absolute_path

FILE_COLUMNS = ["file_id", "file_name"]
_URI_PREFIX_PATTERN = r"\A[^:]+:(?://[^/]*)?"


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Write rows of `file_id`, `line_no` and `line_text` as one CSV file per id, in `folder/file_id=N/`.

    Large files are split into parts that each repeat the header, so no task writes an unbounded file.
    """
    lines_per_part = rows_per_slice(lines.sparkSession)
    header = lines.filter("line_no = 1")
    last_parts = lines.groupBy("file_id").agg(
        floor(F.max("line_no") / lines_per_part).alias("last_part")
    )
    part_headers = header.join(last_parts, "file_id").withColumn(
        "part", explode(sequence(lit(0), "last_part"))
    )
    body = lines.filter("line_no > 1").withColumn(
        "part", floor(col("line_no") / lines_per_part)
    )
    (
        body.unionByName(part_headers.drop("last_part"))
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "line_text")
        .write.partitionBy("file_id", "part")
        .text(folder, lineSep="\n")
    )


class CsvFolder:
    """A folder of CSV input files, listed once at construction.

    `file_name` is the path relative to the folder, and `file_id` is parsed from the digits in that name. All parts
    inside a `file_id=N` folder count as one file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        self._listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        depth = (
            re.sub(_URI_PREFIX_PATTERN, "", get_absolute_path(spark, folder))
            .rstrip("/")
            .count("/")
        )
        self._prefix = f"{_URI_PREFIX_PATTERN}(?:/[^/]+){{0,{depth}}}/"

    def files(self) -> DataFrame:
        """Return the `file_id` and `file_name` of each non-empty file without opening it."""
        return (
            self._listing.withColumns(self._identity(col("_metadata.file_path")))
            .select(*FILE_COLUMNS)
            .distinct()
        )

    def lines(
        self, file_names: list[str] | None = None, parse: Callable | None = None
    ) -> DataFrame:
        """Return one row per line: file columns, `path`, per-file `line_no`, `is_header`, `line_id` and `fields`.

        A task that reads the middle of a file can't know its line numbers, so lines are materialized with their
        position in the block, then offset by the line counts of the preceding blocks. The optional `parse`
        transform runs before materialization and can reduce the data written.
        """
        path = col("_metadata.file_path")
        value = col("value")
        text = self._text
        if file_names is not None:
            # Filtering on the path prunes the other files from the scan.
            text = text.filter(self._identity(path)["file_name"].isin(file_names))
        lines = text.select(
            path.alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            when(value.endswith("\r"), left(value, length(value) - 1))
            .otherwise(value)
            .alias("line"),
        )
        lines = lines.withColumn("fields", parse_csv_line(col("line"))).drop("line")
        return self._numbered(
            materialize(parse(lines) if parse else lines, "csv-lines")
        )

    def _numbered(self, lines: DataFrame) -> DataFrame:
        blocks = lines.groupBy("path", "block").agg(
            count("*").alias("size"), F.max("place").alias("last")
        )
        blocks = checkpoint(blocks.withColumns(self._identity(col("path"))))
        # Sort by path length first so that part 2 of a file precedes part 10.
        block_order = [length("path"), "path", "block"]
        file_window = Window.partitionBy("file_name").orderBy(*block_order)
        repeated_headers = count_if(col("block") == 0).over(file_window) - 1
        offsets = running_totals(
            blocks, [*FILE_COLUMNS, *block_order], {"n_so_far": col("size")}
        ).select(
            "path",
            "block",
            *FILE_COLUMNS,
            (col("n_so_far") - col("last")).alias("line_id"),
            (F.sum("size").over(file_window) - repeated_headers - col("last")).alias(
                "line_no"
            ),
            when(col("block") == 0, col("last") - col("size") + 1).alias(
                "header_place"
            ),
        )
        joined = lookup_join(
            lines, checkpoint(offsets), ["path", "block"], spread_by="place"
        )
        line_numbers = {
            name: col(name) + col("place") for name in ("line_id", "line_no")
        }
        is_header = col("place").eqNullSafe(col("header_place"))
        return joined.withColumns({**line_numbers, "is_header": is_header}).drop(
            "block", "place", "header_place"
        )

    def _identity(self, path: Column) -> dict[str, Column]:
        name = url_decode(
            replace(regexp_replace(path, self._prefix, ""), lit("+"), lit("%2B"))
        )
        parts_folder = nullif(
            regexp_extract(name, r"\A(.*\bfile_id=-?[0-9]+)/", 1), lit("")
        )
        file_id = coalesce(
            substring_index(parts_folder, "=", -1), regexp_replace(name, r"[^0-9]", "")
        )
        return {
            "file_id": file_id.try_cast("bigint"),
            "file_name": coalesce(parts_folder, name),
        }


def _with_payment_columns(lines: DataFrame) -> DataFrame:
    """Add the payment columns, parsed by position from the `fields` array.

    Fields of the same type share one lambda. Parsing each separately generates a method too large to compile.
    """
    positions = defaultdict(list)
    for position, column in enumerate(PAYMENT):
        positions[column.dataType].append(position)

    def parse_fields(data_type: DataType) -> Column:
        return transform(
            lit(positions[data_type]),
            lambda position: parse_as(get("fields", position), data_type),
        )

    column_exprs = [
        f"_{column.dataType.typeName()}[{positions[column.dataType].index(position)}] AS {column.name}"
        for position, column in enumerate(PAYMENT)
    ]
    parsed = lines.withColumns(
        {f"_{data_type.typeName()}": parse_fields(data_type) for data_type in positions}
    )
    return parsed.selectExpr(*lines.columns, *column_exprs)


def read_by_position(
    csv_folder: CsvFolder, file_names: list[str] | None = None
) -> DataFrame:
    """Map each data line's fields to the payment columns by position, ignoring the header.

    `problem` is null for a valid line. Otherwise it reports a wrong field count or the first unparseable column.
    """
    parse_rules = {
        f"unreadable {name}": expr(
            f"{name} IS NOT NULL OR get(fields, {position}) = ''"
        )
        for position, name in enumerate(PAYMENT.names)
    }
    problem = first_failed_rule(
        {"wrong number of fields": size("fields") == len(PAYMENT), **parse_rules}
    )

    def parse(lines: DataFrame) -> DataFrame:
        return (
            _with_payment_columns(lines).withColumn("problem", problem).drop("fields")
        )

    return csv_folder.lines(file_names, parse).filter("NOT is_header")


@dataclass(frozen=True)
class CsvRows:
    rows: DataFrame
    misfits: DataFrame
    """Malformed lines: blank, or with a different number of `fields` than their header."""


def read_named_fields(
    spark: SparkSession, folder: str, column_names: list[str]
) -> CsvRows:
    """Read rows whose `fields` hold the requested columns, resolved against each file's own header.

    Duplicate header names resolve to the first occurrence. Missing columns are null.
    """
    lines = CsvFolder(spark, folder).lines()
    positions = transform(
        lit(column_names), lambda name: array_position("fields", name).cast("int") - 1
    )
    headers = lines.filter("is_header").select(
        "path", size("fields").alias("width"), positions.alias("positions")
    )
    body = lookup_join(
        lines.filter("NOT is_header"),
        checkpoint(headers),
        ["path"],
        spread_by="line_id",
    )
    is_well_formed = (size("fields") == col("width")) & (
        col("fields") != array(lit(""))
    )
    selected_fields = transform("positions", lambda position: get("fields", position))
    return CsvRows(
        rows=body.filter(is_well_formed).select(
            *FILE_COLUMNS, "line_id", selected_fields.alias("fields")
        ),
        misfits=body.filter(~is_well_formed).select(
            *FILE_COLUMNS, "path", "line_no", "fields"
        ),
    )


def read_payments(spark: SparkSession, folder: str) -> CsvRows:
    """Read typed payments by header name for training and scoring. Unparseable values become null."""
    csv_rows = read_named_fields(spark, folder, list(PAYMENT_HEADERS.values()))
    return CsvRows(
        _with_payment_columns(csv_rows.rows).drop("fields"), csv_rows.misfits
    )
