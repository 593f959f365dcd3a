"""JSON values read strictly: a field has a value only if it has the right JSON type.

A typed ``from_json`` turns a missing key and an explicit ``null`` into the same null,
takes numbers and objects for text, and reads on after a complete value.  Here a text is
first parsed into a variant, which keeps the type of every value, and fields are taken
from it by type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns that are worked out once, whatever is filtered on them later.

    A filter on a projected column is moved below the projection with the whole expression
    copied into it.  It cannot pass the generator that these columns come out of.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_json(df: DataFrame, name: str, text: str = "body") -> DataFrame:
    """Add ``name``, the variant of a text that is one whole JSON value, else null.

    Of a key that an object holds twice, the last value counts.  Spark takes that as a setting
    of the session, which stays on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside an array, anything behind the value breaks the array or is a second element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    second = F.try_variant_get(F.col(name), "$[1]", "variant")
    return computed_once(df, wrapped.alias(name)).withColumn(
        name, F.when(second.isNull(), F.try_variant_get(F.col(name), "$[0]", "variant")))


def json_field(value: Column, key: str) -> Column:
    """A field of an object as a variant; null only if the key is missing."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def json_elements(value: Column) -> Column:
    """The elements of an array as variants; null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """Whether a variant is a JSON object (false, never null)."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def has_keys(value: Column, required: Iterable[str]) -> Column:
    """Whether a variant is an object with every required key; a key may hold null."""
    found = F.lit(True)
    for key in required:
        found = found & json_field(value, key).isNotNull()
    return found


def as_text(value: Column) -> Column:
    """A JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_int(value: Column) -> Column:
    """A JSON integer that fits 32 bits; null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def as_double(value: Column) -> Column:
    """A JSON number; null for any other type."""
    kind = F.schema_of_variant(value)
    number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(number, F.try_variant_get(value, "$", "double"))


def as_boolean(value: Column) -> Column:
    """A JSON true or false; null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_plain_text(value: Column) -> Column:
    """A JSON string without quotes or a number in plain decimal; null for any other type."""
    # Only doubles are written with an exponent; the pattern allows for every digit they can have.
    plain = F.call_function("format_number", as_double(value), F.lit("0." + "#" * 340))
    return (F.when(F.schema_of_variant(value) == "DOUBLE", plain)
            .otherwise(F.coalesce(as_text(value), F.when(as_double(value).isNotNull(), F.try_variant_get(value, "$", "string")))))


def json_truthy(value: Column) -> Column:
    """Truthiness of a JSON value, the way a script language reads it.

    true, a non-zero number, a non-empty string, array or object are truthy;
    false, 0, "", [], {}, null and a missing value are not.
    """
    number = as_double(value)
    falsy = (value.isNull() | F.to_json(value).isin("null", "false", '""', "[]", "{}")
             | F.coalesce(number == 0, F.lit(False)))
    return ~F.coalesce(falsy, F.lit(True))
