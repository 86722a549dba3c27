"""Strict JSON parsing for string columns.

Documents with duplicate keys parse only if the session allows them; see `session.allow_duplicate_json_keys`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_object(text: str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one standard JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel second element. The sentinel is found at that index only if the
    text is a single complete value.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_single_value = f"try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text})"
    value = f"transform(array({wrapped}), parsed -> if({is_single_value}, variant_get(parsed, '$[0]'), NULL))[0]"
    return F.when(F.expr(text).rlike(r"\A\s*\{"), F.expr(value))


def json_members(document: Column, path: str = "$") -> Column:
    """Extract the object at `path` as a map from key to variant, or null if there is no object."""
    return F.try_variant_get(document, path, "map<string, variant>")


def json_scalar(document: Column, path: str, data_type: str) -> Column:
    """Extract the 'string' or 'boolean' at `path`, or null if the value has a different JSON type."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.cast(data_type)
    )


def json_number(value: Column) -> Column:
    """Cast a variant holding a JSON number to double. Other types, such as "12" or true, return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
