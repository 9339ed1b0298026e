"""From JSON documents to typed records.

A document's root is an array (one record per element) or an object (one record).
Records stay JSON text until they are bound to a table's columns, by name or by
position, and converted with the typing rules of ``matchlake.functions.json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.json import convert, is_json, read_text_fields, root_kind


def record_array(body: Column) -> Column:
    """The records of a document as an array of JSON texts.

    An array root gives its elements, an object root a one-element array. Any other
    root, and malformed text, fail the job.
    """
    kind = root_kind(body)
    elements = F.from_json(body, "array<string>")
    records = (F.when(kind == "[", elements)
               .when((kind == "{") & F.json_object_keys(body).isNotNull(), F.array(body)))
    msg = F.concat(F.lit("document root is not a JSON array or object: "), F.substring(body, 1, 80))
    return F.when(records.isNotNull(), records).otherwise(F.raise_error(msg).cast("array<string>"))


def to_records(docs: DataFrame, body: str = "body", keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per record: the ``keep`` columns, ``pos`` (0-based) and ``record`` (JSON text)."""
    return docs.select(*keep, F.posexplode(record_array(F.col(body))).alias("pos", "record"))


def parses_as(body: Column, kinds: str = "[{") -> Column:
    """True when the text is well-formed JSON whose root is one of ``kinds`` (``[`` and/or ``{``).

    Truncated text and text after the root make it false.
    """
    return F.coalesce(root_kind(body).isin(*kinds) & is_json(body), F.lit(False))


def bind_by_name(records: DataFrame, fields: Sequence[tuple[str, str, str]], record: str = "record",
                 keep: Sequence[str] = (), empty_as_null: bool = False, strict_parse: bool = False) -> DataFrame:
    """Bind record keys to columns by name: ``fields`` are ``(json key, column, type)``.

    Unknown keys are dropped, missing keys are NULL; values convert with the typing
    rules and a value that does not convert fails the job.
    """
    parsed = records.withColumn("_fields", read_text_fields(F.col(record), [k for k, _, _ in fields], strict=strict_parse))
    cols = [convert(F.col("_fields")[k], t, c, empty_as_null).alias(c) for k, c, t in fields]
    return parsed.select(*keep, *cols)


def conform_to_schema(records: DataFrame, columns: Sequence[tuple[str, str]], record: str = "record",
                      keep: Sequence[str] = (), empty_as_null: bool = False) -> DataFrame:
    """Lenient by-name binding to a table's ``(column, type)`` list."""
    return bind_by_name(records, [(c, c, t) for c, t in columns], record, keep, empty_as_null)


def bind_by_position(records: DataFrame, columns: Sequence[tuple[str, str]], record: str = "record",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Bind a record's values to columns in document key order, ignoring key names.

    The first value goes to the first column and so on; surplus values are dropped
    and missing trailing values are NULL.
    """
    values = F.map_values(F.from_json(F.col(record), "map<string,string>"))
    cols = [convert(F.get(values, i), t, c).alias(c) for i, (c, t) in enumerate(columns)]
    return records.select(*keep, *cols)


def record_keys(record: Column) -> Column:
    """Top-level keys of a JSON object, in document order (NULL for a non-object)."""
    return F.json_object_keys(record)


def unexpected_keys(records: DataFrame, declared: Sequence[str], record: str = "record") -> DataFrame:
    """``key, n_records``: record keys the declared columns lack (exact comparison)."""
    keys = records.select(F.explode(F.array_distinct(record_keys(F.col(record)))).alias("key"))
    return (keys.where(~F.col("key").isin(list(declared)))
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_records")))


def observed_keys(docs: DataFrame, record: str = "body") -> DataFrame:
    """``key, n_docs``: every top-level key over the documents and how many hold it."""
    keys = docs.select(F.array_distinct(record_keys(F.col(record))).alias("keys"))
    return keys.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))


def value_map(record: Column) -> Column:
    """A JSON object as ``map<string, variant>``: every key with its typed value."""
    return F.from_json(record, "map<string,variant>")


def hoist_fields(docs: DataFrame, body: str = "body", alias: str = "flat", lift: str = "profile",
                 pick: tuple[str, str] = ("mmr_estimate", "estimate")) -> DataFrame:
    """Flatten each document: lift every field of ``lift`` to the top, reduce ``pick`` to one value.

    On a name clash the top-level value wins; a NULL ``lift`` object lifts nothing. The
    picked field is NULL when it is absent, NULL or lacks the inner key. Adds column
    ``alias`` as ``map<string, variant>``; each document is parsed once.
    """
    parsed = docs.withColumn("_top", value_map(F.col(body)))
    top = F.col("_top")
    inner = F.from_json(F.to_json(top[lift]), "map<string,variant>")
    outer = F.map_filter(top, lambda k, v: ~k.isin(lift, pick[0]))
    lifted = F.map_filter(F.coalesce(inner, F.create_map().cast("map<string,variant>")),
                          lambda k, v: ~F.map_contains_key(outer, k) & (k != pick[0]))
    picked_obj = F.from_json(F.to_json(top[pick[0]]), "map<string,variant>")
    picked = F.create_map(F.lit(pick[0]), picked_obj[pick[1]])
    return parsed.withColumn(alias, F.map_concat(lifted, outer, picked)).drop("_top")


def explode_values(df: DataFrame, array_col: str, key: str, value_name: str) -> DataFrame:
    """One ``(key, value)`` row per array element; empty and NULL arrays give none, repeats stay."""
    return df.select(key, F.explode(array_col).alias(value_name))


def explode_children(docs: DataFrame, field: str, element_fields: Sequence[tuple[str, str]],
                     parent_key: str = "match_id", body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """A child table from one array field of each document.

    One row per element: ``match_id`` (the element's own, else the parent's), ``pos``
    (0-based index) and the element fields bound by name. A NULL, empty or absent
    array gives no rows.
    """
    parsed = docs.withColumn("_doc", read_text_fields(F.col(body), [parent_key, field]))
    rows = parsed.select(*keep, F.col("_doc")[parent_key].alias("_parent"),
                         F.posexplode(F.from_json(F.col("_doc")[field], "array<string>")).alias("pos", "_el"))
    fields = [(parent_key, "_own_key", "string")] + [(c, c, t) for c, t in element_fields]
    bound = bind_by_name(rows, fields, record="_el", keep=[*keep, "_parent", "pos"])
    key = convert(F.coalesce(F.col("_own_key"), F.col("_parent")), "bigint", parent_key)
    return bound.select(*keep, key.alias(parent_key), F.col("pos").cast("int").alias("pos"),
                        *[c for c, _ in element_fields])


def array_size(text: Column) -> Column:
    """Number of elements of a JSON array text; 0 for NULL, empty or non-array values."""
    return F.coalesce(F.json_array_length(text), F.lit(0)).cast("int")


def membership_flag(record: Column, key: str = "is_current_team_member") -> Column:
    """True only when the key holds JSON ``true``; false, null, absent and the text "true" give false."""
    return F.coalesce(F.to_json(value_map(record)[key]) == F.lit("true"), F.lit(False))
