"""Reading vendor JSON through Spark's variant type.

Vendor bodies are parsed once with ``try_parse_json``; fields are read with variant paths,
which are case-sensitive (bars carry both ``T`` and ``t``). A member counts as a number only
when it is a JSON number, and as text only when it is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON numbers parse to these variant types (decimals to DECIMAL(p,s)).
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def member(v: Column, name: str) -> Column:
    """A member of a JSON object as a variant; NULL when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def kind(v: Column) -> Column:
    """The JSON type of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null) or a number type."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def number(v: Column, name: str) -> Column:
    """A member as a double when it is a JSON number, else NULL."""
    m = member(v, name)
    return F.when(is_number(m), F.try_variant_get(m, "$", "double"))


def long_number(v: Column, name: str) -> Column:
    """A member as a bigint when it is a JSON number (fractions truncate), else NULL."""
    m = member(v, name)
    d = F.try_variant_get(m, "$", "double")
    return F.when(is_number(m) & (F.abs(d) < F.lit(9.2e18)), d.try_cast("bigint"))


def text(v: Column, name: str) -> Column:
    """A member as a string when it is a JSON string, else NULL."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == F.lit("STRING"), F.try_variant_get(m, "$", "string"))


def boolean(v: Column, name: str) -> Column:
    """A member as a boolean only when it is a JSON boolean (the string "true" gives NULL)."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == F.lit("BOOLEAN"), F.try_variant_get(m, "$", "boolean"))


def raw_text(v: Column, name: str) -> Column:
    """A member's JSON value as text, strings unquoted; NULL when the member is absent."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == F.lit("STRING"), F.try_variant_get(m, "$", "string")).otherwise(
        F.to_json(m))


def first_number(v: Column, *names: str) -> Column:
    """First alias present as a JSON number; zero counts as a value."""
    return F.coalesce(*[number(v, n) for n in names])


def first_text(v: Column, *names: str) -> Column:
    return F.coalesce(*[text(v, n) for n in names])
