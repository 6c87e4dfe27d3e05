"""JSON Lines parsing with a quarantine for lines that are not JSON objects.

Each stripped line is parsed once with a declared all-text schema, so key order does
not matter and absent keys are null. The parser runs strictly: single quotes, bare
NaN/Infinity and text after the object make a line malformed. Lines that fail are
classified as ``malformed`` (not valid JSON) or ``not_object`` (valid JSON of another
kind); only those few lines are parsed a second time for that. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerline.functions.text import is_blank, strip

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


# Marks a number that was made a string; a character for private use.
MARK = "\ue000"
NUMBER_TEXT = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# From the end of the last number: strings and other text without digits, then a whole number.
NEXT_NUMBER = r"\G((?:[^\"0-9-]|\"(?:[^\"\\]|\\.)*+\")*+)(" + NUMBER_TEXT + r")(?=\s*[,}\]])"


def text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def mark_numbers(json: Column) -> Column:
    """JSON with its numbers as marked strings, which the parser hands over as written.

    Spark's JSON reader re-prints numbers given as text (1e3 becomes 1000.0).
    """
    return F.regexp_replace(json, NEXT_NUMBER, f'$1"{MARK}$2"')


def field_text(value: Column) -> Column:
    """A parsed field's text with its marked numbers, nested ones too, as they were."""
    nested = F.regexp_replace(value, f'"{MARK}({NUMBER_TEXT})"', "$1")
    return F.when(value.startswith(MARK), F.substring(value, 2, 2**31 - 1)).when(value.contains(MARK), nested).otherwise(value)


def parse_objects(df: DataFrame, line_col: str, fields: Sequence[str]) -> DataFrame:
    """Add ``_kind`` (blank, object, malformed, not_object) and one text column per field.

    Field columns are null except on object lines.
    """
    line = strip(F.col(line_col))
    # As the only element of an array, a line can't hide text after its object.
    listed = F.concat(F.lit("["), line, F.lit("]"))
    parsed = F.from_json(mark_numbers(listed), ArrayType(text_schema(fields)), STRICT_JSON)
    # Produced by a generator so that the parse runs once per line: filters on
    # the parsed fields cannot be pushed below it and re-inline the parser.
    with_parsed = df.select("*", F.inline(F.array(F.struct(parsed.alias("_p")))))
    p = F.col("_p")
    value = F.try_parse_json(listed)
    kind = (
        F.when(is_blank(F.col(line_col)), F.lit("blank"))
        .when((F.size(p) == 1) & p[0].isNotNull() & line.startswith("{"), F.lit("object"))
        .when(value.isNull() | F.try_variant_get(value, "$[1]", "variant").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("not_object"))
    )
    out = with_parsed.withColumn("_kind", kind)
    obj = F.col("_kind") == "object"
    for f in fields:
        out = out.withColumn(f, F.when(obj, field_text(p[0].getField(f))))
    return out.drop("_p")


def nested_text(json_text: Column, keys: Sequence[str]) -> list[Column]:
    """Text of ``keys`` inside a nested object given as compact JSON text."""
    parsed = F.from_json(mark_numbers(json_text), text_schema(keys), STRICT_JSON)
    return [field_text(parsed.getField(k)) for k in keys]
