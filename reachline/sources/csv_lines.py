"""Strict, typed parsing of CSV exports with one record per line.

Spark's CSV reader accepts stray quotes, malformed dates and padded numbers, and does not report
which field is invalid. Loads must reject these, so lines are read as text and validated in SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from reachline.operators.relational import lookup_join
from reachline.session import materialize
from reachline.sources.files import create_stream_reader

MAX_ID_LENGTH = 24

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "int": r"-?\d++",
    "bigint": r"-?\d++",
    "double": r"-?\d++(\.\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` into ``file_name`` and ``raw_line`` columns."""
    return _select_lines_with_file_name(
        spark.read.option("recursiveFileLookup", True).text(folder)
    )


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but add a per-file line number, ``line_id``, that spans file splits."""
    text_df = spark.read.option("recursiveFileLookup", True).text(folder)
    position_exprs = (
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    lines_df = materialize(_select_lines_with_file_name(text_df, *position_exprs))
    running_count = "sum(count(*)) OVER (PARTITION BY file_name ORDER BY block)"
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        expr(f"{running_count} - max(place) AS shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("place + shift AS line_id", "file_name", "raw_line")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as `read_lines`."""
    return _select_lines_with_file_name(
        create_stream_reader(spark).option("recursiveFileLookup", True).text(folder)
    )


def _select_lines_with_file_name(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name", "value AS raw_line", *extra_exprs
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``raw_line`` against ``schema``, skipping empty lines and headers.

    Adds the schema's columns, ``reason`` and ``field_position``. The reason is null for a valid
    line, else 'quote', 'field_count' or 'value'; the position identifies the first invalid value.
    Fields are never trimmed, and an empty field is null whether it is quoted or not.
    """
    text_columns = {
        f"_text{i}": expr(_unquote_sql(f"get(_fields, {i})"))
        for i in range(len(schema))
    }
    typed_columns = {
        f.name: expr(_cast_sql(text_column, f))
        for text_column, f in zip(text_columns, schema)
    }
    invalid_cases_sql = " ".join(
        f"WHEN {text_column} != '' AND `{name}` IS NULL THEN {position}"
        for position, (text_column, name) in enumerate(
            zip(text_columns, typed_columns), start=1
        )
    )
    reason_sql = f"""CASE WHEN _fields IS NULL THEN 'quote'
                      WHEN size(_fields) != {len(schema)} THEN 'field_count'
                      WHEN field_position IS NOT NULL THEN 'value' END"""
    position_sql = (
        f"CASE WHEN size(_fields) != {len(schema)} THEN NULL {invalid_cases_sql} END"
    )
    return (
        _split_fields(lines_df.where(~col("raw_line").isin("", ",".join(schema.names))))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("field_position", expr(position_sql))
        .withColumn("reason", expr(reason_sql))
        .drop("_fields", *text_columns)
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``_fields``: the line's fields with quotes intact, or null if the quoting is malformed."""
    fields_sql = f"""CASE WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',')
                      WHEN raw_line RLIKE r'{_LINE_PATTERN}'
                      THEN regexp_extract_all(raw_line || ',', r'({_FIELD_PATTERN}),') END"""
    # The generator blocks predicate pushdown, which would re-evaluate the split for each field.
    return lines_df.withColumn("_fields", expr(f"explode(array({fields_sql}))"))


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted_sql}, {field})"""


def _cast_sql(text_column: str, field: StructField) -> str:
    """Build SQL that casts text to the field's type, yielding null if it is empty or invalid."""
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return f"if(length({text_column}) BETWEEN 1 AND {MAX_ID_LENGTH}, {text_column}, NULL)"
    value_sql = f"try_cast({text_column} AS {type_name})"
    if type_name == "double":
        value_sql = f"if(abs({value_sql}) < double('infinity'), {value_sql}, NULL)"
    return rf"if({text_column} RLIKE r'\A{_TYPE_PATTERNS[type_name]}\z', {value_sql}, NULL)"
