"""I/O for the raw landing directory, where the two bar feeds deliver ``*.csv`` and ``*.json`` files.

A delivery is a file, or a directory of part files, matching one of these patterns. Other names, such as ``*.tmp``
for an incomplete upload, are ignored. Lines end in LF or CRLF. They are read as plain text and go through the same
parsers as archived lines, so malformed content cannot fail a load or cause a line to be skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_json,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    right,
    row_number,
    split,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tickloom.operators.inference import infer_fields, flatten_json_lines
from tickloom.operators.raw_bars import (
    CSV_FIELDS,
    is_non_blank,
    parse_csv_lines,
    parse_json_lines,
)
from tickloom.sources.file_streams import create_file_stream_reader
from tickloom.sources.folders import Folder, batched_listing, parallel_writes

# In a restored file's path, this marker is followed by <landing time in microseconds>_<file id>_<part>_<file name>.
_RESTORED_PATH_MARKER = "/delivery="

# By default, Spark also treats a lone carriage return as a line separator.
_LINE_SEP_OPTIONS = {"lineSep": "\n"}


def read_bars_csv(
    spark: SparkSession, raw_dir: str, with_order: bool = False
) -> DataFrame:
    """Read ``*.csv`` as ``symbol, timestamp, open, high, low, close``, the time still as text.

    Each file's first line is skipped and fields bind by position. A bad field becomes null and its row stays.
    ``with_order`` adds ``delivered``, a struct that sorts bars by ``landed_at``, file and line.
    """
    return _parse_csv_bars(
        _read_lines(spark, raw_dir, "*.csv"),
        _delivery_order_columns() if with_order else {},
    )


def read_typed_json_bars(
    spark: SparkSession, raw_dir: str, with_order: bool = False
) -> DataFrame:
    """Read ``*.json`` bars with a fixed schema, so that one malformed value cannot change a column's type."""
    return _parse_json_bars(
        _read_lines(spark, raw_dir, "*.json"),
        _delivery_order_columns() if with_order else {},
    )


def read_bars_json(
    spark: SparkSession, raw_dir: str, schema: str | None = None
) -> DataFrame:
    """Read ``*.json`` with ``schema``, or infer the schema with an extra scan if none is given."""
    lines = (
        _read_lines(spark, raw_dir, "*.json")
        .select(_strip_carriage_return())
        .filter(is_non_blank(col("line")))
    )
    if schema:
        return lines.select(from_json("line", schema).alias("bar")).select("bar.*")
    return flatten_json_lines(lines, infer_fields(lines))


def stream_bars_csv(spark: SparkSession, raw_dir: str, **options: str) -> DataFrame:
    """Stream new files, parsing them like :func:`read_bars_csv` and adding source file metadata."""
    return _parse_csv_bars(
        create_file_stream_reader(
            spark, "text", "line string", _LINE_SEP_OPTIONS | options
        ).load(f"{raw_dir}/*.csv"),
        _file_metadata_columns(),
    )


def stream_typed_json_bars(
    spark: SparkSession, raw_dir: str, **options: str
) -> DataFrame:
    """Stream new files, parsing them like :func:`read_typed_json_bars` and adding source file metadata."""
    lines = create_file_stream_reader(
        spark, "text", "line string", _LINE_SEP_OPTIONS | options
    ).load(f"{raw_dir}/*.json")
    return _parse_json_bars(lines, _file_metadata_columns())


def _read_lines(spark: SparkSession, raw_dir: str, pattern: str) -> DataFrame:
    """Read matching files as text lines. Return no rows if none match, and raise if the directory is missing."""
    folder = Folder(spark, raw_dir)
    if not folder.exists():
        raise FileNotFoundError(f"no raw folder at {raw_dir}")
    with batched_listing(spark):
        return spark.read.schema("line string").text(
            f"{raw_dir}/{pattern}" if folder.holds(pattern) else [], **_LINE_SEP_OPTIONS
        )


def _strip_carriage_return() -> Column:
    line = col("line")
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line")
    )


def _parse_json_bars(raw_df: DataFrame, extra_cols: dict[str, Column]) -> DataFrame:
    return parse_json_lines(
        raw_df.withColumns(extra_cols).select(*extra_cols, _strip_carriage_return())
    ).drop("line")


def _parse_csv_bars(raw_df: DataFrame, extra_cols: dict[str, Column]) -> DataFrame:
    in_first_block = col("_metadata.file_block_start") == 0
    file_hash = when(
        in_first_block, xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    lines = raw_df.withColumns(extra_cols).select(
        *extra_cols, _strip_carriage_return(), file_hash.alias("opening")
    )
    return parse_csv_lines(
        lines.mapInArrow(_skip_header_rows, lines.drop("opening").schema)
    ).drop("line")


def _skip_header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first row of each file. ``opening`` is a nonzero path hash in a file's first block and 0 elsewhere.

    Spark's CSV reader can skip headers too, but it also drops lines consisting of control characters and treats the
    second line as the header if the first is blank.
    """
    prev_hash = 0
    for batch in batches:
        file_hashes = np.append(prev_hash, batch["opening"].to_numpy())
        prev_hash = file_hashes[-1]
        yield batch.drop_columns("opening").filter(
            (file_hashes[1:] == 0) | (file_hashes[1:] == file_hashes[:-1])
        )


def _extract_restored_path_field(index: int) -> Column:
    """Extract the numeric field at ``index`` from a restored delivery's name, or return null for other files."""
    path = col("_metadata.file_path")
    delivery_name = when(
        path.contains(_RESTORED_PATH_MARKER),
        substring_index(path, _RESTORED_PATH_MARKER, -1),
    )
    return get(split(delivery_name, "_", 4), index).try_cast("bigint")


def _file_metadata_columns() -> dict[str, Column]:
    """Build ``file_id`` and ``landed_at``: archived values for restored files, otherwise the path hash and mtime."""
    return {
        "file_id": coalesce(
            _extract_restored_path_field(1), xxhash64("_metadata.file_path")
        ),
        "landed_at": coalesce(
            timestamp_micros(_extract_restored_path_field(0)),
            col("_metadata.file_modification_time"),
        ),
    }


def _delivery_order_columns() -> dict[str, Column]:
    file_metadata = _file_metadata_columns()
    sort_key = struct(
        file_metadata["landed_at"].alias("landed_at"),
        file_metadata["file_id"].alias("file_id"),
        _extract_restored_path_field(2).alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    return {"delivered": sort_key}


def restore_raw_files(
    lines: DataFrame, raw_dir: str, headed: bool = False, lines_per_part: int = 500_000
) -> None:
    """Restore archived lines (``file_id, line_no, file_name, landed_at, line``) as new files in ``raw_dir``.

    Large files are split into parts to parallelize the write. Set ``headed`` if line 1 is a header. Readers skip
    the first line of every part, so the standard header is then prepended to any part without one.
    """
    line, line_no = col("line"), col("line_no")
    delivery_name = concat_ws(
        "_",
        unix_micros("landed_at"),
        "file_id",
        floor(F.abs(line_no - 1) / lines_per_part),
        regexp_replace(right("file_name", lit(120)), lit(r"[^\w.-]"), lit("_")),
    )
    df = lines.select(delivery_name.alias("delivery"), line_no, line).repartition(
        "delivery"
    )
    if headed:
        is_first_in_part = (
            row_number().over(
                Window.partitionBy("delivery").orderBy(line_no != 1, line_no)
            )
            == 1
        )
        header = when(line_no == 1, line).otherwise(",".join(CSV_FIELDS))
        header_and_line = array(
            when(col("opens_part"), header), when(line_no != 1, line)
        )
        df = (
            df.withColumn("opens_part", is_first_in_part)
            .select(
                "delivery",
                line_no,
                posexplode(header_and_line).alias("section", "line"),
            )
            .filter(line.isNotNull())
            .sortWithinPartitions("delivery", "section", "line_no")
        )
    else:
        df = df.sortWithinPartitions("delivery", "line_no")
    # Double a trailing carriage return to preserve it, since readers strip one as part of a CRLF line ending.
    escaped_line = when(line.endswith("\r"), concat(line, lit("\r"))).otherwise(line)
    writer = (
        df.select("delivery", escaped_line)
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    with parallel_writes(lines.sparkSession):
        writer.partitionBy("delivery").text(raw_dir)
