"""Handle schema drift in CSV exports by mapping columns by header name.

A *layout* lists the zero-based field index of each of the 21 source columns, or -1 if it is absent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import is_true
from onblock.functions.csv_text import column_name, is_blank, repair_line, split_fields
from onblock.functions.numbers import floor_div
from onblock.operators.joins import as_lookup
from onblock.schema import SOURCE_SCHEMA, SOURCE_COLUMNS
from onblock.sources.csv_exports import parse_records

LINES_PER_BLOCK = 10_000

_DEFAULT_LAYOUT = ",".join(map(str, range(len(SOURCE_COLUMNS))))
_KNOWN_COLUMN_PATTERN = (
    rf"""(?i)(?:\A|,)[" ]*+(?=[a-z]{{3}})(?:{"|".join(SOURCE_COLUMNS)})"""
)


def parse_records_by_header(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse each data line into the 21 typed source columns using the nearest preceding header.

    A header is any line with two or more known column names, even mid-file. Before the first
    header, fields are mapped by position. A column missing from a header is treated as renamed if
    the number of unknown names between its nearest matched neighbours equals the number of columns
    missing there. Otherwise it is null. A column that is duplicated in the header is also null.
    """
    non_blank_lines = lines.filter(~is_blank("line_text"))
    lines_with_block = non_blank_lines.withColumn(
        "block", floor_div(F.col("line_no"), lines_per_block)
    )
    drift_ranges = as_lookup(_find_schema_drift_ranges(lines_with_block))
    line_no = F.col("line_no")
    fields = F.col("fields")
    join_conditions = [
        F.col("file_name") == F.col("drift_file"),
        F.col("block") == F.col("drift_block"),
        ~is_true((line_no < F.col("after")) | (line_no > F.col("before"))),
    ]
    reordered_fields = F.transform(
        F.split("layout", ",").cast("array<int>"), lambda i: F.get(fields, i)
    )
    return (
        lines_with_block.filter(~_is_header())
        .join(drift_ranges, join_conditions, "left")
        .withColumn("fields", F.when(F.isnotnull("layout"), split_fields("line_text")))
        .withColumn(
            "reordered",
            F.when(fields.isNotNull(), repair_line(reordered_fields, SOURCE_SCHEMA)),
        )
        .transform(parse_records, F.coalesce("reordered", "line_text"))
    )


def _header_column_names() -> Column:
    return F.transform(split_fields("line_text"), column_name)


def _is_header() -> Column:
    known_name_count = F.size(
        F.array_intersect(_header_column_names(), F.lit(list(SOURCE_COLUMNS)))
    )
    return F.when(
        F.col("line_text").rlike(_KNOWN_COLUMN_PATTERN), known_name_count >= 2
    ).otherwise(False)


def _find_schema_drift_ranges(lines: DataFrame) -> DataFrame:
    """Return the line ranges (``after``, ``before``) with a non-default layout, per file and block.

    Headers are aggregated by block first, so the per-file window handles only one row per block,
    even for a very large file.
    """
    header = F.when(
        _is_header(), F.struct("line_no", _header_column_names().alias("names"))
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    previous_layout = F.last(
        F.try_element_at("starts", F.lit(-1))["layout"], ignorenulls=True
    ).over(file_window.rowsBetween(Window.unboundedPreceding, -1))

    def open_range(after: Column, layout: Column) -> Column:
        return F.struct(after.cast("bigint").alias("after"), layout.alias("layout"))

    def close_range(range_start: Column, index: Column) -> Column:
        return range_start.withField("before", F.get("starts", index + 1)["after"])

    return (
        lines.groupBy("file_name", "block")
        .agg(F.sort_array(F.collect_list(header)).alias("headers"))
        .withColumn(
            "starts",
            F.transform(
                "headers", lambda h: open_range(h.line_no, _encode_layout(h.names))
            ),
        )
        .withColumn(
            "starts",
            F.array_prepend("starts", open_range(F.lit(None), previous_layout)),
        )
        .select(
            F.col("file_name").alias("drift_file"),
            F.col("block").alias("drift_block"),
            F.inline(F.transform("starts", close_range)),
        )
        .filter(F.col("layout") != _DEFAULT_LAYOUT)
    )


def _encode_layout(names: Column) -> Column:
    """Encode a header's layout as a string. The helpers use 1-based positions, with 0 before the first."""
    expected = F.lit(list(SOURCE_COLUMNS))
    count = len(SOURCE_COLUMNS)
    ordinals = F.sequence(F.lit(1), F.lit(count))

    def find_position(ordinal: Column) -> Column:
        position = F.array_position(names, F.get(expected, ordinal - 1)).cast("int")
        return (
            F.when(ordinal < 1, 0)
            .when(ordinal > count, F.size(names) + 1)
            .otherwise(position)
        )

    def resolve_source_position(ordinal: Column) -> Column:
        matched = F.filter(ordinals, lambda i: find_position(i) > 0)
        left = F.array_max(F.array_append(F.filter(matched, lambda i: i < ordinal), 0))
        right = F.array_min(
            F.array_append(F.filter(matched, lambda i: i > ordinal), count + 1)
        )
        names_between = F.slice(names, find_position(left) + 1, right - left - 1)
        occurrences = F.size(names) - F.size(
            F.array_remove(names, F.get(expected, ordinal - 1))
        )
        return (
            F.when(occurrences == 1, find_position(ordinal))
            .when(
                (occurrences > 1)
                | (find_position(right) - find_position(left) != right - left),
                0,
            )
            .when(F.arrays_overlap(names_between, expected), 0)
            .otherwise(find_position(left) + ordinal - left)
        )

    field_indices = F.transform(
        ordinals, lambda ordinal: resolve_source_position(ordinal) - 1
    )
    return F.array_join(field_indices.cast("array<string>"), ",")
