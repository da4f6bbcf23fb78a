"""Typed access to JSON text through Spark's VARIANT type.

``parse_json`` parses once into a VARIANT (NULL for invalid JSON); the helpers then
read fields with an exact JSON type check, so a quoted number is not taken as a
number and a number is not taken as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_json(text: Column | str) -> Column:
    """VARIANT of the text, NULL when the text is not one valid JSON value.

    Spark's parser stops after the first complete value and ignores what follows
    (``{"a":1}x`` would pass). The text is therefore parsed inside ``[`` ... ``,0]``:
    valid text gives exactly two elements, the first being its value, while trailing
    content either breaks the parse or changes the element count (a stray ``]``
    closes the array after one element). One parse serves both the check and the value.
    """
    return json_value_of(json_items(text))


def json_items(text: Column | str) -> Column:
    """The text parsed inside ``[`` ... ``,0]``, as ARRAY<VARIANT> (see ``parse_json``).

    Compute this once per row (``operators.relational.compute_once``) when its value
    is used several times, then take ``json_value_of``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(",0]")))
    return F.try_variant_get(wrapped, "$", "array<variant>")


def json_value_of(items: Column | str) -> Column:
    """The parsed value from ``json_items``, NULL when the text was not one valid JSON value."""
    i = _c(items)
    return F.when(F.size(i) == F.lit(2), F.element_at(i, 1))


def array_and_mark(text: Column | str) -> Column:
    """The text parsed inside ``[`` ... ``,[mark]]``, as ARRAY<ARRAY<VARIANT>>; the mark is ``text_mark``.

    Only single elements have to fit into a VARIANT, so an array may be much longer than its size limit.
    Text is one valid JSON array exactly if the result is that array and the mark: content after
    the array breaks the parse or keeps the mark from being the second element.
    """
    wrapped = F.concat(F.lit("["), _c(text), F.lit(",["), text_mark(text).cast("string"), F.lit("]]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, "array<array<variant>>", strict)


def text_mark(text: Column | str) -> Column:
    """A number that the text does not itself contain, short of chance: its hash."""
    return F.xxhash64(_c(text))


def marked_array(parsed: Column | str, mark: Column | str) -> Column:
    """The array from ``array_and_mark`` as ARRAY<VARIANT>, NULL when the text was not one valid JSON array."""
    p = _c(parsed)
    found = F.try_variant_get(F.get(F.get(p, F.lit(1)), F.lit(0)), "$", "bigint")
    return F.when((F.size(p) == F.lit(2)) & (found == _c(mark)), F.get(p, F.lit(0)))


def object_and_mark(text: Column | str, fields: str) -> Column:
    """Some fields of a JSON object of any size, from the text parsed inside ``[`` ... ``,{"_mark": mark}]``.

    ``fields`` is their DDL. Only what is a VARIANT there has to fit into one. See ``marked_object``.
    """
    wrapped = F.concat(F.lit("["), _c(text), F.lit(',{"_mark":'), text_mark(text).cast("string"), F.lit("}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, f"array<struct<{fields},_mark:bigint>>", strict)


def marked_object(parsed: Column | str, mark: Column | str) -> Column:
    """The object from ``object_and_mark``, NULL when the text was not one valid JSON object."""
    p = _c(parsed)
    return F.when((F.size(p) == F.lit(2)) & (F.get(p, F.lit(1))["_mark"] == _c(mark)), F.get(p, F.lit(0)))


def json_kind(v: Column | str) -> Column:
    """The JSON type name of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID.

    It is what stands before the first bracket of the schema; a regex would take longer than reading the field.
    """
    return F.substring_index(F.substring_index(F.schema_of_variant(_c(v)), "<", 1), "(", 1)


def is_object(v: Column | str) -> Column:
    return F.coalesce(json_kind(v) == F.lit("OBJECT"), F.lit(False))


def field(v: Column | str, name: str) -> Column:
    """The VARIANT value of a top-level field (NULL when missing)."""
    return F.try_variant_get(_c(v), "$." + name if name.isidentifier() else f"$['{name}']", "variant")


def string_field(v: Column | str, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    f = field(v, name)
    return F.when(json_kind(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


def integer_field(v: Column | str, name: str) -> Column:
    """The field when it is a JSON integer, else NULL."""
    f = field(v, name)
    return F.when(json_kind(f) == F.lit("BIGINT"), F.try_variant_get(f, "$", "bigint"))


def number_field(v: Column | str, name: str, numeric_strings: bool = False) -> Column:
    """The field as a double when it is a JSON number (or, optionally, a string holding one)."""
    f = field(v, name)
    kind = json_kind(f)
    as_number = F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE"), F.try_variant_get(f, "$", "double"))
    if not numeric_strings:
        return as_number
    text = F.try_variant_get(f, "$", "string")
    from_text = F.when((kind == F.lit("STRING")) & text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
                       text.try_cast("double"))
    return F.coalesce(as_number, from_text)


def has_field(v: Column | str, name: str) -> Column:
    """True when the object has the field, even if its value is JSON null."""
    return F.coalesce(F.array_contains(F.json_object_keys(F.to_json(_c(v))), F.lit(name)), F.lit(False))


def array_elements(v: Column | str) -> Column:
    """The elements of a JSON array as ARRAY<VARIANT>; NULL when it is not an array."""
    return F.try_variant_get(_c(v), "$", "array<variant>")
