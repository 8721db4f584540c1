"""Strict parsing of CSV lines from externally produced files.

Spark's CSV reader accepts ``NaN``, padded numbers and stray quotes. This parser requires each line
to match the declared schema exactly, and keeps malformed lines intact so they can be quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from loadstone.functions.names import named
from loadstone.operators.nested import compute_once

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def parse_csv_lines(
    df: DataFrame, column: str, schema: str, alias: str = "fields"
) -> DataFrame:
    """Add each line's typed fields as a struct, or null if the line is malformed.

    A valid line has one comma-separated, optionally double-quoted field per column. Each field is
    either empty (parsed as null) or a valid value of the column's type.
    """
    struct_type = StructType.fromDDL(schema)
    line = named(column)
    is_well_formed = line.rlike(
        rf"\A{','.join(_field_pattern(field.dataType) for field in struct_type)}\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),")
    )
    raw_values = F.when(
        line.contains('"'), F.transform(quoted_fields, _unquote)
    ).otherwise(F.split(line, ","))
    split_df = compute_once(df, "_texts", F.when(is_well_formed, raw_values))

    values, is_valid = [], F.col("_texts").isNotNull()
    for index, field in enumerate(struct_type):
        raw_value = F.nullif(F.get("_texts", index), F.lit(""))
        values.append(raw_value.try_cast(field.dataType).alias(field.name))
        is_valid &= raw_value.isNull() | raw_value.try_cast(field.dataType).isNotNull()
    return split_df.withColumn(alias, F.when(is_valid, F.struct(*values))).drop(
        "_texts"
    )


def _field_pattern(data_type: DataType) -> str:
    if not isinstance(data_type, (IntegralType, FractionalType)):
        return _ANY_FIELD_PATTERN
    number_pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return f'(?:{number_pattern}|"(?:{number_pattern})?"|)'


def _unquote(text: Column) -> Column:
    unescaped = F.replace(
        F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unescaped).otherwise(text)
