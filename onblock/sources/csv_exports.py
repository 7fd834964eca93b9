"""Raw CSV exports, as files in a landing folder and as an archive table with one row per line.

An export is a single file, or an ``export=<name>`` folder of parts that each start with a header.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName
from onblock.functions.csv_text import is_blank, parse_line
from onblock.functions.numbers import floor_div
from onblock.schema import CSV_LINES_SCHEMA, SOURCE_SCHEMA
from onblock.sources import files
from onblock.sources.scratch import materialize

LINES_PER_PART = 1_000_000

# Placeholder header for every part after the first in a multi-part export.
CONTINUATION_HEADER = "continued"

_PATH = "_metadata.file_path"


def read_exports(
    spark: SparkSession, landing: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read the exports at ``landing``, a file or a folder, into 21 typed columns.

    Blank lines and each file's first non-blank line are skipped. Lines may have any field count.
    If ``only`` is given, only the files of the named exports are opened.
    """
    lines = spark.read.text(landing, recursiveFileLookup=True)
    return _parse_data_lines(lines.filter(export_name().isin(*only)) if only else lines)


def watch_exports(spark: SparkSession, landing: str, **options: str | int) -> DataFrame:
    """Stream exports like `read_exports`, with source ``options`` (e.g. ``maxFilesPerTrigger``)."""
    return _parse_data_lines(
        spark.readStream.options(**options).text(landing, recursiveFileLookup=True)
    )


def parse_records(lines: DataFrame, line: ColumnOrName) -> DataFrame:
    """Parse CSV lines into 21 typed columns, assuming fields are in `SOURCE_SCHEMA` order."""
    return lines.select(parse_line(line, SOURCE_SCHEMA).alias("record")).select(
        "record.*"
    )


def export_name(path: ColumnOrName = _PATH) -> Column:
    """Return the name of the source export for a row of `read_exports` or `watch_exports`."""
    folder = F.regexp_extract(path, "/export=([^/]+)/part=[^/]+/[^/]+$", 1)
    # A folder's name is escaped twice: once as a partition value and once as part of a URI.
    return F.when(
        folder != "", _decode_path_segment(_decode_path_segment(folder))
    ).otherwise(_decode_path_segment(F.substring_index(path, "/", -1)))


def list_exports(spark: SparkSession, landing: str) -> DataFrame:
    """List each export's ``file_name`` and a ``signature`` of its file paths, sizes and mtimes.

    No file is opened. Files with the same name in different folders count as parts of one export.
    """
    files_df = spark.read.load(landing, "binaryFile", recursiveFileLookup=True)
    file_hashes_df = files_df.select(
        _PATH, F.xxhash64("path", "length", "modificationTime")
    )
    # Spark returns no row for an empty file, but does include it in inputFiles().
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    return (
        paths_df.withColumn("stamp", F.lit(0))
        .union(file_hashes_df)
        .groupBy(export_name("path").alias("file_name"))
        .agg(F.bit_xor("stamp").alias("signature"))
    )


def archive_exports(spark: SparkSession, landing: str) -> DataFrame:
    """Return the raw lines of every file a load reads, with line numbers and relative file paths.

    Tasks number the lines within each file block; cumulative line counts then give the offsets.
    """
    landing_prefix_pattern = (
        rf"\A[^/]*+(?://[^/]*+)?(?:/[^/]++){{0,{files.depth(spark, landing)}}}/"
    )
    lines = materialize(
        spark.read.text(landing, recursiveFileLookup=True).select(
            F.monotonically_increasing_id().alias("line_id"),
            _decode_path_segment(
                F.regexp_replace(_PATH, landing_prefix_pattern, "")
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets_df = lines.groupBy("file_name", "block").agg(
        (last_line_no - F.max("line_id")).alias("offset")
    )
    return (
        lines.join(block_offsets_df, ["file_name", "block"])
        .withColumn("line_no", F.col("line_id") + F.col("offset"))
        .select(*CSV_LINES_SCHEMA.names)
    )


def restore_exports(
    lines: DataFrame,
    landing: str,
    partition_cols: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write archived lines back as CSV files into the new folder ``landing``.

    A large export is split into parts so that no single task writes all of it. ``partition_cols``
    partition the exports into subfolders and must be constant within each export.
    """
    all_partition_cols = [*partition_cols, "export", "part"]
    parts_df = lines.select(
        *partition_cols,
        F.col("file_name").alias("export"),
        floor_div(F.col("line_no"), lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    continuation_headers_df = (
        parts_df.filter(~is_blank("line_text"))
        .select(*all_partition_cols)
        .distinct()
        .withColumn("first_part", F.min("part").over(Window.partitionBy("export")))
        .filter(F.col("part") > F.col("first_part"))
        .select(*all_partition_cols, F.lit(CONTINUATION_HEADER).alias("line_text"))
    )
    (
        parts_df.unionByName(continuation_headers_df, allowMissingColumns=True)
        .repartition(*all_partition_cols)
        .sortWithinPartitions(*all_partition_cols, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*all_partition_cols)
        .text(landing)
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return parse_records(
        lines.filter(~is_blank("value")).filter(~_is_first_row_in_file()), "value"
    )


def _is_first_row_in_file() -> Column:
    """Flag the first row that a task reads from the start of a file.

    No built-in function can access the previous row without a shuffle, and Spark's CSV source
    would also skip tab-only lines. The Arrow UDF receives one block hash per line, not the text.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last = pa.nulls(1, pa.int64())
        for batch in batches:
            extended = pa.concat_arrays([last, batch])
            previous, last = extended[:-1], extended[-1:]
            yield pc.or_kleene(previous.is_null(), pc.not_equal(batch, previous))

    block_start = F.col("_metadata.file_block_start")
    return differs_from_previous.asNondeterministic()(
        F.xxhash64(_PATH, block_start)
    ) & (block_start == 0)


def _decode_path_segment(path_segment: Column) -> Column:
    return F.url_decode(F.replace(path_segment, F.lit("+"), F.lit("%2B")))
