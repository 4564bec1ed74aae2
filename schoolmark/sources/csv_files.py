"""Read and write RFC 4180 CSV, the dialect that spreadsheets and dashboards expect.

Spark's defaults differ: they escape quotes with a backslash, trim whitespace on write and
cannot read multiline values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from schoolmark.session import cut_lineage

# Multiline CSV files are not splittable, so large exports are written as multiple files.
ROWS_PER_FILE = 1_000_000

STATUS_OK = "ok"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++'
# Spark's parser fails on records with more fields than this, and preallocates memory for this many.
_MAX_FIELDS = 1 << 20

# Candidate types for schema inference, narrowest first, mapped to the pattern their values must match.
# Zero-padded numbers and oversized integers remain strings, since casting them would lose information.
_TYPE_INFERENCE_PATTERNS = {
    "int": r"-?(0|[1-9][0-9]{0,8})",
    "bigint": r"-?(0|[1-9][0-9]{0,17})",
    "double": r"-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?",
    "boolean": r"true|false",
}


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, each with a header. Nulls and empty strings both become empty fields."""
    rows.write.mode(mode).options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV export, treating empty fields as null. Without a schema, infer types from all values."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return (
        reader.schema(schema).csv(path)
        if schema
        else _with_inferred_types(reader.csv(path))
    )


def validate_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Validate each CSV record, returning `record`, `record_status`, `file_name` and `record_text` (null if valid).

    The status is the first match among 'too_few_fields', 'too_many_fields', 'bad_value' (a type mismatch) and 'ok'.
    A malformed `record` retains the fields that could be parsed. Headers and empty lines are skipped.
    An unclosed quote makes the following lines part of its record, which is unavoidable in multiline CSV.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    # Use positional field names to avoid collisions with the corrupt record and metadata columns.
    indexed_fields = [
        StructField(f"field_{i}", field.dataType) for i, field in enumerate(fields)
    ]
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        maxColumns=_MAX_FIELDS,
        columnNameOfCorruptRecord="text",
    )
    parsed_df = reader.schema(
        StructType([*indexed_fields, StructField("text", StringType())])
    ).csv(path, mode="PERMISSIVE")

    text = F.btrim("text", F.lit("\n"))
    validated_df = parsed_df.select(
        F.struct(
            *(
                F.col(source.name).alias(target.name)
                for source, target in zip(indexed_fields, fields, strict=True)
            )
        ),
        _record_status(text, len(fields)),
        "_metadata.file_name",
        text,
    )
    # Spark detects malformed values only in the columns a query reads, so checkpoint before any column pruning.
    return cut_lineage(
        validated_df.toDF("record", "record_status", "file_name", "record_text")
    )


def _record_status(corrupt_text: Column, expected_field_count: int) -> Column:
    field_count = (
        F.regexp_count(
            F.regexp_replace(corrupt_text, _QUOTED_FIELD_PATTERN, ""), F.lit(",")
        )
        + 1
    )
    return (
        F.when(corrupt_text.isNull(), STATUS_OK)
        .when(field_count < expected_field_count, "too_few_fields")
        .when(field_count > expected_field_count, "too_many_fields")
        .otherwise("bad_value")
    )


def _with_inferred_types(text: DataFrame) -> DataFrame:
    """Infer and cast column types like Spark's `inferSchema`, but preserve leading zeros in codes such as '0070'."""
    indexed_df = text.toDF(*[f"field_{i}" for i in range(len(text.columns))])
    type_checks = [
        F.array(
            *[
                F.bool_and(F.col(column).rlike(rf"\A(?:{pattern})\z"))
                for pattern in _TYPE_INFERENCE_PATTERNS.values()
            ]
        )
        for column in indexed_df.columns
    ]
    dtypes = [
        next(
            (
                dtype
                for dtype, all_match in zip(
                    _TYPE_INFERENCE_PATTERNS, results, strict=True
                )
                if all_match
            ),
            "string",
        )
        for results in indexed_df.agg(*type_checks).first()
    ]
    cast_columns = [
        F.col(column).cast(dtype)
        for column, dtype in zip(indexed_df.columns, dtypes, strict=True)
    ]
    return indexed_df.select(*cast_columns).toDF(*text.columns)
