"""Typed access to JSON documents held as Spark VARIANT values.

Bodies are parsed once with ``try_parse_json``.  Spark's parser stops after the
first complete value, so trailing text is found separately: string literals are
masked, and a fold over the remaining brackets checks that the first top-level
value closes exactly at the end of the text.

Every getter looks at the JSON type of a value (``schema_of_variant``) before
converting it, so a number never passes as a string field and a string never
passes as a boolean unless the rules allow it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal; possessive quantifiers keep long synopses from recursing.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_JSON_SCALAR = r"^(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|0)$"
_JSON_SPACE = "[ \t\n\r]"

KIND_OBJECT = "object"
KIND_NOT_OBJECT = "not_object"
KIND_INVALID = "invalid"
KIND_EMPTY = "empty"


def parse(body: Column) -> Column:
    """The body as a VARIANT, or null when it does not start with a valid JSON value."""
    return F.try_parse_json(body)


def _single_value(body: Column) -> Column:
    """True when the text holds exactly one JSON value with only white space around it."""
    masked = F.regexp_replace(body, F.lit(_STRING_LITERAL), F.lit("0"))
    core = F.regexp_replace(masked, F.lit(f"^{_JSON_SPACE}+|{_JSON_SPACE}+$"), F.lit(""))
    brackets = F.regexp_extract_all(masked, F.lit(r"([\[\]{}])"), 1)
    init = F.struct(F.lit(0).alias("d"), F.lit(0).alias("z"))

    def step(acc: Column, c: Column) -> Column:
        d = acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)
        return F.struct(d.alias("d"), (acc["z"] + F.when(d == 0, 1).otherwise(0)).alias("z"))

    fold = F.aggregate(brackets, init, step)
    closes_once = (fold["d"] == 0) & (fold["z"] == 1) & core.rlike(r"[\]}]$")
    return F.when(F.size(brackets) == 0, core.rlike(_JSON_SCALAR)).otherwise(closes_once)


def body_kind(body: Column, parsed: Column) -> Column:
    """Classify a landed body as 'object', 'not_object', 'invalid' or 'empty'."""
    starts_object = F.regexp_replace(body, F.lit(f"^{_JSON_SPACE}+"), F.lit("")).startswith("{")
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit(KIND_EMPTY))
        .when(parsed.isNull(), F.lit(KIND_INVALID))
        .when(~_single_value(body), F.lit(KIND_INVALID))
        .when(starts_object, F.lit(KIND_OBJECT))
        .otherwise(F.lit(KIND_NOT_OBJECT))
    )


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of a scalar member ('BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'BOOLEAN', 'VOID')."""
    return F.schema_of_variant(F.variant_get(v, path, "variant")) if path != "$" else F.schema_of_variant(v)


def has_key(v: Column, path: str) -> Column:
    """True when the key is present, whatever its value, null included."""
    return F.variant_get(v, path, "variant").isNotNull()


def is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL") | (t == "FLOAT") | (t == "INT")


def as_string(v: Column, path: str = "$") -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def as_array(v: Column, path: str) -> Column:
    """The member as array<variant> when it is a JSON array, else null."""
    return F.try_variant_get(v, path, "array<variant>")


def is_object(v: Column, path: str = "$") -> Column:
    """True when the member is a JSON object."""
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def as_id(v: Column, path: str = "$") -> Column:
    """A JSON integer, or a string holding an integer after trimming; anything else is null."""
    t = json_type(v, path)
    text = F.regexp_extract(F.try_variant_get(v, path, "string"), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return (
        F.when(t == "BIGINT", F.try_variant_get(v, path, "bigint"))
        .when((t == "STRING") & (text != ""), text.try_cast("bigint"))
    )


def as_measure(v: Column, path: str) -> Column:
    """A JSON number, or a string that after trimming is a decimal number; NaN and infinities are null."""
    t = json_type(v, path)
    text = F.regexp_extract(
        F.try_variant_get(v, path, "string"),
        r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$",
        1,
    )
    value = (
        F.when(is_number_type(t), F.try_variant_get(v, path, "double"))
        .when((t == "STRING") & (text != ""), text.try_cast("double"))
    )
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


_TRUE_WORDS = ["true", "t", "yes", "y", "1"]
_FALSE_WORDS = ["false", "f", "no", "n", "0"]


def as_flag(v: Column, path: str) -> Column:
    """A JSON boolean, or one of the strings true/false/t/f/yes/no/y/n/1/0 in any case."""
    t = json_type(v, path)
    word = F.lower(F.try_variant_get(v, path, "string"))
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
        .when((t == "STRING") & word.isin(_TRUE_WORDS), F.lit(True))
        .when((t == "STRING") & word.isin(_FALSE_WORDS), F.lit(False))
    )


def as_date(v: Column, path: str) -> Column:
    """A JSON string holding a valid yyyy-MM-dd calendar date, else null."""
    s = as_string(v, path)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
