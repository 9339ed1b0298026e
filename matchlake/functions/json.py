"""JSON text helpers and the typing rules of the loads.

Values are first read as text: strings as themselves, numbers and booleans as
their literal, objects and arrays as JSON text. Text then converts to a column
type with these rules:

* integer types accept an optional minus sign and digits that fit the type;
* ``boolean`` accepts exactly ``true`` or ``false``;
* ``double`` accepts any number;
* ``string`` and ``json`` keep the text as given.

With ``empty_as_null`` an empty string is NULL before conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.schemas import spark_type

INTEGER_TEXT = r"^-?[0-9]+$"


def root_kind(body: Column) -> Column:
    """First non-blank character of a JSON text: ``[``, ``{`` or something else."""
    return F.regexp_extract(body, r"^\s*(\S)", 1)


def is_json(body: Column) -> Column:
    """True for text that is exactly one JSON value, white space around it aside.

    Spark's readers stop after the first value, so the text is read as the only element
    of an array and as the only member of an object: whatever follows the value spoils one of them.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    member = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))


def text_struct(names: list[str]) -> T.StructType:
    """A struct of string fields, one per key, for reading values as text."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_text_fields(record: Column, names: list[str], strict: bool = False) -> Column:
    """Parse a JSON object once and keep the named keys as text.

    Keys match exactly (case counts). ``strict`` makes malformed text fail the job
    instead of giving NULL fields.
    """
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(record, text_struct(names), options)


def castable(text: Column, type_name: str) -> Column:
    """True when the text converts to the type under the typing rules (NULL text is castable)."""
    t = spark_type(type_name)
    if t in ("int", "bigint"):
        ok = text.rlike(INTEGER_TEXT) & text.try_cast(t).isNotNull()
    elif t == "boolean":
        ok = text.isin("true", "false")
    elif t == "double":
        ok = text.try_cast("double").isNotNull()
    else:
        ok = F.lit(True)
    return text.isNull() | ok


def convert(text: Column, type_name: str, name: str, empty_as_null: bool = False) -> Column:
    """Convert text to a column type; a value that does not convert fails the job."""
    t = spark_type(type_name)
    value = F.nullif(text, F.lit("")) if empty_as_null else text
    if t == "string":
        return value
    if t == "boolean":
        typed = value == F.lit("true")
    else:
        typed = value.try_cast(t)
    failure = F.raise_error(
        F.concat(F.lit(f"value of {name} is not {t}: "), value)
    )
    return F.when(castable(value, type_name), typed).otherwise(failure.cast(t)).cast(t)
