"""Parse delivered CSV files using each file's own header.

Spark's CSV reader applies one header to all files. Deliveries differ in column names, order and
count, so each line is joined to its file's column layout instead.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import array_of, literal, sql_literals
from duecast.layers.bronze import HEADER_ALIASES, cast_or_null
from duecast.operators.frames import extend, ensure_parallelism, summarise
from duecast.operators.joins import SkewAwareLookup
from duecast.sources.folders import Folder, escape_glob
from duecast.sources.inputs import MissingInputError
from duecast.sources.scratch import materialize_as_parquet

# Spark ignores files starting with a dot or an underscore, and supports these compression codecs.
_CSV_FILE_PATTERN = re.compile(
    r"(?![._]).*\.(?i:csv)(\.(gz|bz2|deflate|lz4|snappy|zst))?"
)
# Estimated size of one broadcast row: a file name and its column positions.
_LAYOUT_BYTES = 512
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _split_csv_line(line_col: str) -> str:
    """Build SQL that splits a CSV line into fields, handling quoted fields and doubled quotes."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line_col}), r'{_CSV_FIELD_PATTERN}', 1)"
    )
    unescaped_value = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    unquoted_fields = f"""transform({raw_fields}, cell -> IF(cell LIKE '"%"', {unescaped_value}, cell))"""
    return (
        f"""IF(contains({line_col}, '"'), {unquoted_fields}, split({line_col}, ','))"""
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV file names in a folder, including compressed and empty files."""
    return list(filter(_CSV_FILE_PATTERN.fullmatch, Folder(spark, folder).glob("*")))


def create_file_names_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


@dataclass(frozen=True)
class Deliveries:
    """The header lines and data lines of a set of CSV files.

    Both DataFrames have ``file_name``, ``line_text`` and a ``line_no`` that is unique within each
    file. An empty file has an empty header with a null ``line_no``.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Deliveries":
        """Create deliveries from a table with one row per line and a 1-based ``line_no``."""
        return cls(
            lines_df.filter("line_no = 1"),
            ensure_parallelism(lines_df.filter("line_no > 1")),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
    ) -> "Deliveries":
        """Read all CSV files in a folder, or only ``file_names``. Large files are read in splits.

        The files are read once and materialized so that all downstream steps see the same lines.
        """
        file_names = list_csv_files(spark, folder) if file_names is None else file_names
        if not file_names:
            raise MissingInputError(f"there are no CSV files in {folder}")
        text_df = spark.read.text(
            [escape_glob(f"{folder}/{name}") for name in file_names]
        ).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "monotonically_increasing_id() AS line_no",
            "value AS line_text",
            "_metadata.file_block_start = 0 AS in_first_split",
        )
        text_df = materialize_as_parquet(text_df)
        first_lines_df = summarise(
            text_df.filter("in_first_split"),
            ["file_name"],
            line_no="min(line_no)",
            line_text="min_by(line_text, line_no)",
        )
        headers_df = materialize_as_parquet(
            create_file_names_df(spark, file_names).join(
                first_lines_df, "file_name", "left"
            )
        )
        header_lookup = SkewAwareLookup(
            headers_df.selectExpr("file_name", "line_no AS header"), "file_name"
        )
        lines_df = header_lookup.attach_to(text_df).filter("line_no <> header")
        return cls(
            headers_df.fillna({"line_text": ""}), lines_df.select(headers_df.columns)
        )

    def only(self, files_df: DataFrame) -> "Deliveries":
        """Filter to the files in ``files_df``, whose ``file_name`` values must be distinct."""
        file_lookup = SkewAwareLookup(
            files_df.selectExpr("file_name", "true AS chosen"), "file_name"
        )
        joined_dfs = (file_lookup.attach_to(df) for df in (self.headers, self.lines))
        return Deliveries(*(df.filter("chosen").drop("chosen") for df in joined_dfs))

    def all_lines(self) -> DataFrame:
        """Return all raw lines, including headers."""
        return self.headers.filter("line_no IS NOT NULL").unionByName(self.lines)

    def layouts(self) -> DataFrame:
        """Return each file's 0-based bronze column positions as ``places``, with -1 if missing."""
        alias_map_args = sql_literals(
            item
            for name, aliases in HEADER_ALIASES.items()
            for alias in aliases
            for item in (alias, name)
        )
        columns_expr = f"transform({_split_csv_line('line_text')}, cell -> try_element_at(map({alias_map_args}), cell))"
        positions_expr = array_of(
            f"int(array_position(columns, {literal(name)})) - 1"
            for name in HEADER_ALIASES
        )
        return extend(self.headers, columns=columns_expr).selectExpr(
            "file_name", f"{positions_expr} AS places"
        )

    def accounts(self) -> DataFrame:
        """Return ``file_name`` and the bronze columns, skipping empty lines and repeated headers."""
        layout_lookup = SkewAwareLookup(
            self.layouts(), "file_name", row_bytes=_LAYOUT_BYTES
        )
        lines_df = layout_lookup.attach_to(self.lines.filter("line_text <> ''"))
        # Check for the ID header substring first so that row counts can skip splitting data lines.
        has_id_alias = " OR ".join(
            f"contains(line_text, {literal(alias)})" for alias in HEADER_ALIASES["id"]
        )
        id_expr = f"get({_split_csv_line('line_text')}, places[0])"
        is_header = (
            f"({has_id_alias}) AND {id_expr} IN ({sql_literals(HEADER_ALIASES['id'])})"
        )
        parsed_df = extend(
            lines_df.filter(f"({is_header}) IS NOT TRUE"),
            cells=_split_csv_line("line_text"),
        )
        field_exprs = {
            name: f"get(cells, places[{i}])" for i, name in enumerate(HEADER_ALIASES)
        }
        return cast_or_null(extend(parsed_df, **field_exprs), "file_name")
