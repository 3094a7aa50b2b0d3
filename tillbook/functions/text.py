"""String helpers for trimming whitespace, splitting delimited fields and normalizing text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x9, 0xE),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
    )
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return strip_white_space(text) == ""


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on every comma, even inside quotes, preserving empty fields."""
    return F.split(line, ",", -1)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fold_spelling(text: ColumnOrName) -> Column:
    """Normalize text by lowercasing it, removing accents, and collapsing and trimming whitespace."""

    # Spark has no built-in Unicode normalization. A nested UDF is serialized by value,
    # so executors do not need this package installed.
    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    unaccented = F.regexp_replace(normalize_nfd(text), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), f"[{WHITE_SPACE}]+", " "))


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the code point at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return F.concat(F.substring(text, 1, position - 1), F.substr(text, position + 1))
