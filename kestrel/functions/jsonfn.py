"""Row-to-JSON encoders with per-call settings (nothing leaks into other calls)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_nulls_written(*cols: Column | str) -> Column:
    """JSON object of the columns in order; null fields are written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def to_json_sparse(*cols: Column | str) -> Column:
    """JSON object of the columns in order; null fields are left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_json_with_times(*cols: Column | str, time_format: str = TIME_FORMAT,
                       zone: str = "UTC") -> Column:
    """JSON with timestamps written as ``time_format`` in ``zone`` (fractions dropped)."""
    return F.to_json(F.struct(*cols), {"timestampFormat": time_format, "timeZone": zone,
                                       "ignoreNullFields": "false"})


def time_from_json(json: Column | str, field: str, time_format: str = TIME_FORMAT,
                   zone: str = "UTC") -> Column:
    """Read one timestamp field back from JSON text written by :func:`to_json_with_times`."""
    c = F.col(json) if isinstance(json, str) else json
    parsed = F.from_json(c, f"`{field}` timestamp",
                         {"timestampFormat": time_format, "timeZone": zone})
    return parsed[field]


# A number outside strings, after whatever comes before it; strings are skipped whole.  What JSON
# does not allow, such as leading zeros or a number as a field name, stays invalid.
_NUMBER = (r'\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)')


def only_value(text: Column | str) -> Column:
    """The one JSON value that makes up a text, as a variant; null for anything else.

    Parsing alone would accept a value followed by other text.  Inside an added pair of brackets
    such a text is either invalid or an array of several elements.
    """
    c = F.col(text) if isinstance(text, str) else text
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    return F.when(second.isNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_fields(text: Column | str) -> Column:
    """Names and values of the one JSON object that makes up a text; null for anything else.

    Values are text, with numbers as written.  A name that the object repeats is there as often;
    :func:`field_value` takes its last value.
    """
    # Inside added brackets, an object followed by other text is invalid or one of several elements.
    objects = F.from_json(F.concat(F.lit("["), quote_numbers(text), F.lit("]")), "array<map<string,string>>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Parsing is named once here: every further mention would parse the text again.
    single = F.filter(F.array(objects), lambda found: F.size(found) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def field_value(fields: Column, name: str, default: str | None = None) -> Column:
    """A field's value: null if the object says so, ``default`` if it has no such field."""
    values = F.map_values(F.map_filter(fields, lambda key, _: key == name))
    none = F.array().cast("array<string>")
    return F.element_at(F.concat(F.array(F.lit(default).cast("string")), F.coalesce(values, none)), -1)


def is_object(value: Column) -> Column:
    """Whether a variant is a JSON object; false for null."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def quote_numbers(text: Column | str) -> Column:
    """Turn the numbers of a valid JSON text into strings, so that ``1.50`` is read as written."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, _NUMBER, '$1"$2"')
