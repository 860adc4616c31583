"""Column expressions for decoding JSON values with Spark's built-in parser.

A value is parsed with ``from_json`` as the first element of an array whose second
one is the text's length, so text before or after the object is noticed. What is not strict JSON of exactly one object
gives null instead of failing the job. Fields declared ``string`` keep Jackson's reading: a text value is
decoded, any other value becomes its JSON text (``7`` gives ``"7"``). Fields whose
JSON type matters (ids, ``$set`` members) are declared ``variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON as a standard parser reads it: no single quotes, no NaN/Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

END = "__end"


def utf8_text(binary: Column) -> Column:
    """Bytes as text, or null when they are not valid UTF-8."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column, ddl: str) -> Column:
    """Parse JSON text against ``ddl``; null unless it is exactly one JSON object."""
    schema = T.ArrayType(T.StructType(T.StructType.fromDDL(ddl).fields + [T.StructField(END, T.LongType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), F.length(text).cast("string"), F.lit("}]")), schema, JSON_OPTIONS)
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END] == F.length(text)), F.get(parsed, F.lit(0)))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was one JSON object."""
    return parsed.isNotNull()


def vnull(v: Column) -> Column:
    """A variant that is absent or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def vtype(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(..), BOOLEAN, OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def vtext(v: Column) -> Column:
    """A variant as text: strings as themselves, anything else as JSON text, nulls as null."""
    return F.when(~vnull(v), v.cast("string"))


def vmember(v: Column, name: str) -> Column:
    """Member ``name`` of a variant object as a variant (null if absent or not an object)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def unwrap_id(v: Column, wrappers: tuple[str, ...] = ("$oid",)) -> Column:
    """An id value as text, with extended-JSON wrappers such as ``{"$oid": h}`` unwrapped."""
    inner = [vtext(vmember(v, w)) for w in wrappers]
    return F.when(~vnull(v), F.coalesce(*inner, vtext(v)))


def is_string_or_null(v: Column) -> Column:
    """True for an absent member, a JSON null or a JSON string."""
    return vnull(v) | (vtype(v) == F.lit("STRING"))


def settled(fields: Column) -> Column:
    """Expand a struct of decoded fields into columns through a generator.

    Filters on decoded columns (``reason IS NULL``, ``kind = 'patch'``) would
    otherwise be pushed below the projection and inline every ``from_json`` into
    the filter, parsing each value again. A filter cannot move below a generator
    that produces the column it reads, so each value is parsed once per row.
    """
    return F.inline(F.array(fields))
