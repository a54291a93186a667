"""JSON inspection on the JVM through the VARIANT type.

``try_parse_json`` keeps each value's JSON type, so a missing key, an
explicit null, a number and a number written as text stay distinguishable.
``from_json`` with a fixed schema would merge those cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))$"
_INTEGER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` plus ``name``, the JSON object in column ``text`` as a VARIANT, parsed once per row.

    It is null unless the whole text is one JSON object. White space around
    it is fine, and of a repeated key the last value counts. The parser itself
    stops at the end of the first value and ignores what follows, so the text
    is parsed inside brackets: text after the object then breaks the array or
    adds to it.

    The parse is produced by a one-element ``explode``. Projections and
    filters above refer to the generator's output column, so Catalyst cannot
    substitute the parse back into each field access (a filter on a derived
    column would otherwise be pushed below the projection with one parse per
    reference).
    """
    bare = F.btrim(F.col(text), F.lit(" \t\r\n"))
    braced = bare.startswith("{") & bare.endswith("}")
    whole = F.when(braced, F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))))
    array = df.select("*", F.explode(F.array(whole)).alias("_array"))
    alone = F.when(field(F.col("_array"), "$[1]").isNull(), field(F.col("_array"), "$[0]"))
    return array.select("*", F.explode(F.array(alone)).alias(name)).drop("_array")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when the path is absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN`` or ``VOID`` for JSON null;
    SQL null when absent."""
    return F.schema_of_variant(v)


def field_kind(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``; null when the key is missing."""
    return kind(field(v, path))


def members(v: Column) -> Column:
    """The members of a JSON object as a map of VARIANTs; null for other values."""
    return F.when(is_object(kind(v)), F.try_variant_get(v, "$", "map<string,variant>"))


def is_object(kind_name: Column) -> Column:
    return kind_name.startswith("OBJECT")


def is_array(kind_name: Column) -> Column:
    return kind_name.startswith("ARRAY")


def is_number(kind_name: Column) -> Column:
    return kind_name.rlike(_NUMBER_TYPE)


def is_integer(kind_name: Column) -> Column:
    return kind_name.rlike(_INTEGER_TYPE)


def is_string(kind_name: Column) -> Column:
    return kind_name == F.lit("STRING")


def is_null(kind_name: Column) -> Column:
    return kind_name == F.lit("VOID")


def written_as_integer(text: Column, path: str) -> Column:
    """True when the JSON number at ``path`` of ``text`` is written without a
    fraction or exponent (``30``, not ``30.0`` or ``3e1``).

    VARIANT stores ``30.0`` with scale 0, so its type cannot tell the two
    apart; the token text can.
    """
    return ~F.get_json_object(text, path).rlike("[.eE]")


def number_or_null(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    return F.when(is_number(field_kind(v, path)), F.try_variant_get(v, path, "double"))


def text_or_null(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(is_string(field_kind(v, path)), F.try_variant_get(v, path, "string"))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text in document order; null for other text."""
    return F.json_object_keys(text)


def to_text(value: Column) -> Column:
    """A struct as one-line JSON text with null fields kept."""
    return F.to_json(value, {"ignoreNullFields": "false"})
