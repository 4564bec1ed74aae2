"""Parsers for spreadsheet columns that mix numbers, placeholders and free text.

Number cells are plain strings. Percent and score cells are `struct<text, kind>`, because whether 0.5 means
0.5% or 50% depends on the spreadsheet cell type. The parsers never raise:
unparseable values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from schoolmark.functions.columns import accepts_column_name
from schoolmark.functions.numeric import finite_or_null

CELL_SCHEMA = StructType(
    [StructField("text", StringType()), StructField("kind", StringType())]
)

# Values of a cell's `kind` field.
TEXT = "text"
INT = "int"
FLOAT = "float"

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Spark's cast also accepts '1d', 'NaN' and hexadecimal, so numbers are validated with this pattern instead.
# Possessive quantifiers prevent backtracking, which keeps matching linear on long free text.
_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER_PATTERN = rf"\A{_PADDING}({_DECIMAL}){_PADDING}\z"


@accepts_column_name
def read_number(text: Column) -> Column:
    """Parse a string as a finite ASCII decimal, ignoring surrounding whitespace."""
    return F.get(_parse_number_array(text), 0)


@accepts_column_name
def parse_count(text: Column) -> Column:
    """Parse a number cell and truncate it to an int, returning null on overflow."""
    return read_number(text).try_cast("int")


@accepts_column_name
def read_percent(cell: Column, trust_percent_sign: bool = False) -> Column:
    """Parse a percent cell into percentage points.

    Numeric cells are not scaled. Text cells are stripped of percent signs, and values of at most 1 are treated as
    fractions. As a result, '1%' parses as 100 unless `trust_percent_sign` is set.
    """
    text = cell["text"]
    is_text = F.coalesce(~cell["kind"].isin(INT, FLOAT), F.lit(True))
    numbers = _parse_number_array(
        F.when(is_text, F.replace(text, F.lit("%"))).otherwise(text)
    )
    may_be_fraction = is_text & ~text.contains("%") if trust_percent_sign else is_text
    return _scale_fraction(numbers, may_be_fraction)


@accepts_column_name
def read_score(cell: Column) -> Column:
    """Parse a rating history score into percentage points. Only float cells can hold fractions."""
    return _scale_fraction(_parse_number_array(cell["text"]), cell["kind"] == FLOAT)


def number_as_text(number: Column) -> Column:
    """Format a number as a string, omitting the decimals of whole numbers so a code stored as 10.0 becomes '10'."""
    integer_text = F.when(
        number == F.rint(number), number.try_cast("decimal(38,0)").cast("string")
    )
    return F.coalesce(integer_text, finite_or_null(number).cast("string"))


def make_cell(text: Column, kind: Column) -> Column:
    """Build a percent or score cell struct, or return null if `text` is null."""
    return F.when(text.isNotNull(), F.struct(text.alias("text"), kind.alias("kind")))


def _parse_number_array(text: Column) -> Column:
    """Parse a finite decimal into a single-element array, or an empty array if parsing fails.

    The array lets a lambda reuse the value without reparsing it. It also keeps parsing out of the whole-stage codegen
    method, which would exceed the JVM's method size limit on wide tables.
    """
    matches = F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 1).cast("array<double>")
    return F.filter(matches, lambda number: finite_or_null(number).isNotNull())


def _scale_fraction(numbers: Column, may_be_fraction: Column) -> Column:
    def scale(number: Column, can_scale: Column) -> Column:
        return number * F.when((number <= 1) & can_scale, 100.0).otherwise(1.0)

    return F.get(F.zip_with(numbers, F.array(may_be_fraction), scale), 0)
