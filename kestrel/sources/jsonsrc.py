"""JSON text in a column: schema inference and decoding.

Inference is one distributed aggregation over the parsed values.  The inferred schema is then
applied to the original rows with ``from_json``, so the rows keep their other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.jsonfn import is_object, only_value

CORRUPT = "_corrupt_record"


def infer_json_schema(df: DataFrame, column: str) -> T.StructType:
    """Schema of the JSON objects in ``column``, from all rows; other texts are ignored."""
    value = only_value(column)
    found = df.agg(F.schema_of_variant_agg(F.when(is_object(value), value))).first()[0]
    if not found or not found.startswith("OBJECT<") or found == "OBJECT<>":
        return T.StructType([])
    return T.StructType.fromDDL(found.replace("OBJECT<>", "STRING").replace("OBJECT<", "STRUCT<"))


def strings_at_leaves(schema: T.DataType) -> T.DataType:
    """Same shape with every primitive leaf read as text (numbers as written)."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, strings_at_leaves(f.dataType), True)
                             for f in schema.fields])
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(strings_at_leaves(schema.elementType), True)
    if isinstance(schema, T.MapType):
        return T.MapType(T.StringType(), strings_at_leaves(schema.valueType), True)
    return T.StringType()


def field_or_null(df: DataFrame, path: str, dtype: str = "string") -> Column:
    """A nested field if the schema has it, else a typed null (for absent keys)."""
    current: T.DataType = df.schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return F.lit(None).cast(dtype)
        current = current[part].dataType
    return F.col(path).cast(dtype)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files with an inferred (possibly nested) schema.

    Malformed lines are kept in a ``_corrupt_record`` column rather than failing
    the job; filter on it to set them aside.
    """
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))
