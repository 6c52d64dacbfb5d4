"""Read event files from storage and restore them from a table of archived lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)

from fadeout.functions.frames import union_all
from fadeout.operators.skew import FIELD_BYTES, broadcast_or_salted_join
from fadeout.runtime import checkpoint, materialize
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources import filesystem
from fadeout.sources.delimited_events import parse_header_layout, parse_delimited_lines
from fadeout.sources.json_events import parse_json_lines
from fadeout.sources.parquet_events import read_parquet_events, require_key_columns
from fadeout.sources.parsed import to_parsed_frame

FILE_TYPES = ("json", "csv", "parquet")
MAX_RESTORED_LINES = 250_000


@dataclass(frozen=True)
class EventFiles:
    """Event files identified by a file path, directory or glob pattern.

    Parquet columns are matched by log or raw name. ``csv`` fields are matched by position, after an
    optional ``header``, or against each file's own header when ``by_name`` is set. Unknown columns are
    ignored and missing ones are null, but a file without a user ID, timestamp or page column raises an error.
    """

    path: str
    file_type: str = "json"
    delimiter: str = ","
    header: bool = False
    by_name: bool = False

    def __post_init__(self) -> None:
        if self.file_type not in FILE_TYPES:
            raise ValueError(
                f"file type must be one of {FILE_TYPES}, not {self.file_type!r}"
            )

    @property
    def format_name(self) -> str:
        """The format name: ``json``, ``parquet``, or ``delimited`` for CSV with any delimiter."""
        return "delimited" if self.file_type == "csv" else self.file_type

    def parse(self, spark: SparkSession) -> DataFrame:
        """Read the files and parse them against the event schema.

        Text formats are read line by line because Spark's JSON and CSV readers silently skip empty
        lines, and every line must be accounted for.
        """
        reader = spark.read.option("recursiveFileLookup", "true")
        if self.file_type == "parquet":
            body = when(
                expr("ts IS NULL OR page IS NULL"), to_json(struct(*EVENT_COLUMNS))
            )
            events_df = read_parquet_events(reader, self.path).withColumn("body", body)
            return to_parsed_frame(
                events_df, ["file_name", "body"], EVENT_COLUMNS, expr("string(NULL)")
            )
        lines_df = reader.text(self.path).selectExpr(
            "_metadata.file_path AS file_name",
            "value AS body",
            "_metadata.file_block_start AS block",
        )
        if self.file_type == "json":
            return parse_json_lines(lines_df.drop("block"))
        if self.header or self.by_name:
            lines_df, headers_df = _split_headers(lines_df)
            if self.by_name and (
                layouts := headers_df.groupBy("header")
                .agg(F.min("file_name"))
                .collect()
            ):
                return union_all(
                    self._parse_layout(lines_df, *layout) for layout in layouts
                )
        return parse_delimited_lines(
            lines_df.select("file_name", "body"), self.delimiter
        )

    def _parse_layout(
        self, lines_df: DataFrame, header: str, first_file: str
    ) -> DataFrame:
        layout = parse_header_layout(header, self.delimiter)
        require_key_columns(layout, first_file)
        matching_df = lines_df.filter(col("header") == header).select(
            "file_name", "body"
        )
        return parse_delimited_lines(matching_df, self.delimiter, layout)


def _split_headers(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the data rows, with their file's first line as ``header``, and a DataFrame of per-file headers.

    The lines are materialized first because the generated row IDs may differ between scans.
    """
    lines_df = materialize(
        lines_df.withColumn("read_order", monotonically_increasing_id()), "lines"
    )
    first_blocks = lines_df.filter("block = 0").groupBy("file_name")
    headers_df = checkpoint(
        first_blocks.agg(
            expr("min(read_order) first"), expr("min_by(body, read_order) header")
        )
    )
    n_bytes = headers_df.selectExpr(
        f"nvl(sum(octet_length(file_name || header) + {3 * FIELD_BYTES}), 0)"
    ).first()[0]
    return (
        broadcast_or_salted_join(lines_df, headers_df, "file_name", n_bytes).filter(
            "read_order != first"
        ),
        headers_df,
    )


def restore_json_files(lines_df: DataFrame, output_dir: str) -> EventFiles:
    """Write archived lines back to JSON files unchanged so they can be re-ingested."""
    lines_df.select("body").write.text(output_dir)
    return EventFiles(output_dir, "json")


def restore_delimited_files(lines_df: DataFrame, output_dir: str) -> list[EventFiles]:
    """Write archived lines back to delimited files and return one :class:`EventFiles` per layout.

    ``*.tsv`` exports are tab-separated with no header. All others are comma-separated with a header on line 1.
    Large exports are split into chunks, and only the first chunk contains the header.
    """
    layouts = {
        "tabs": ("\t", False),
        "commas": (",", False),
        "commas_with_header": (",", True),
    }
    is_tsv = col("file_name").endswith(".tsv")
    chunk_window = Window.partitionBy("piece").orderBy(desc("is_header"), "line_no")
    layout = (
        when(is_tsv, "tabs")
        .when(first("is_header").over(chunk_window), "commas_with_header")
        .otherwise("commas")
    )
    (
        lines_df.withColumn("is_header", ~is_tsv & (col("line_no") == 1))
        .withColumn(
            "piece",
            expr(f"md5(file_name) || '-' || (line_no div {MAX_RESTORED_LINES})"),
        )
        .withColumns({"layout": layout, "place": row_number().over(chunk_window)})
        .filter("place = 1 OR NOT is_header")
        .sortWithinPartitions("layout", "piece", "place")
        .select("layout", "piece", "body")
        .write.partitionBy("layout", "piece")
        .text(output_dir)
    )
    sources = [
        EventFiles(f"{output_dir}/layout={name}", "csv", *options)
        for name, options in layouts.items()
    ]
    existing_sources = [
        source
        for source in sources
        if filesystem.exists(lines_df.sparkSession, source.path)
    ]
    return existing_sources or [EventFiles(output_dir, "csv")]
