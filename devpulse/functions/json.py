"""Column helpers for JSON values held as Spark variants.

Spark's variant casts are looser than JSON validation needs (a string "7" casts to a number,
"false" to a boolean), so every typed read first looks at the value's JSON kind. A kind is the
head of ``schema_of_variant`` (``OBJECT``, ``ARRAY``, ``STRING``, ``BOOLEAN``, ``VOID`` for JSON
null, anything else a number) and is NULL for a missing path.

Kinds are meant to be computed once into a column (see :func:`with_kinds`) and then passed to
the helpers, which keeps expression trees small and evaluates each kind once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT = "OBJECT"
ARRAY = "ARRAY"
STRING = "STRING"
BOOLEAN = "BOOLEAN"
NULL = "VOID"
_NON_NUMBER = (OBJECT, ARRAY, STRING, BOOLEAN, NULL)


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` of a JSONPath (``$.a.b``) into a Spark type; NULL when missing."""
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """Kind head of a variant value (see module doc); NULL when the value is missing."""
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def with_kinds(df: DataFrame, kinds: Mapping[str, Column]) -> DataFrame:
    """Add one kind column per named variant expression."""
    return df.withColumns({name: kind(v) for name, v in kinds.items()})


def is_number(k: Column) -> Column:
    return k.isNotNull() & ~k.isin(*_NON_NUMBER)


def kind_name(k: Column) -> Column:
    """Readable JSON kind (object, array, string, number, boolean, null) of a kind head."""
    names = F.create_map(
        *[F.lit(x) for pair in [(OBJECT, "object"), (ARRAY, "array"), (STRING, "string"),
                                (BOOLEAN, "boolean"), (NULL, "null")] for x in pair]
    )
    return F.coalesce(F.element_at(names, k), F.when(k.isNotNull(), F.lit("number")))


def kind_of_text(line: Column) -> Column:
    """JSON kind of a trimmed line already known to hold exactly one JSON value.

    The first byte decides the kind, which avoids walking large objects.
    """
    first = F.substring(line, 1, 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def as_string(v: Column, k: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    k = kind(v) if k is None else k
    return F.when(k == STRING, vget(v, "$", "string"))


def integral(v: Column, k: Column | None = None) -> Column:
    """The value as a 64-bit integer when it is a JSON number with no fractional part."""
    k = kind(v) if k is None else k
    as_long = vget(v, "$", "bigint")
    return F.when(is_number(k) & (vget(v, "$", "double") == as_long.cast("double")), as_long)


# Kind heads of JSON integers that fit 64 bits; 2.0 is a DECIMAL, and so is an integer too big
# for 64 bits.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def integer(v: Column, k: Column | None = None) -> Column:
    """The value as a 64-bit integer when it is written as a JSON integer (not 2.0, not "2")."""
    k = kind(v) if k is None else k
    return F.when(k.isin(*_INTEGER_KINDS), vget(v, "$", "bigint"))


def lax_integer(v: Column, k: Column | None = None) -> Column:
    """An integer, an integral float or a string of decimal digits, as a 64-bit integer."""
    k = kind(v) if k is None else k
    digits = (k == STRING) & vget(v, "$", "string").rlike(r"^[0-9]+\z")
    return F.when(digits, vget(v, "$", "bigint")).otherwise(integral(v, k))


def truthy_scalar(v: Column, k: Column) -> Column:
    """Truthiness of a non-object value: false for missing, null, false, 0, "" and []."""
    return (
        F.when(k.isNull() | (k == NULL), F.lit(False))
        .when(k == BOOLEAN, vget(v, "$", "boolean"))
        .when(k == STRING, vget(v, "$", "string") != "")
        .when(k == ARRAY, F.size(vget(v, "$", "array<variant>")) > 0)
        .when(k == OBJECT, F.lit(None).cast("boolean"))
        .otherwise(vget(v, "$", "double") != 0)
    )


def truthy(v: Column, k: Column | None = None) -> Column:
    """Truthiness of a JSON value: false for missing, null, false, 0, "", [] and {}."""
    k = kind(v) if k is None else k
    return F.coalesce(
        truthy_scalar(v, k),
        F.when(k == OBJECT, F.size(vget(v, "$", "map<string,variant>")) > 0),
    )


def misshapen(v: Column, k: Column | None = None) -> Column:
    """A value that is truthy but not a JSON object (objects are never misshapen)."""
    k = kind(v) if k is None else k
    return F.when(k == OBJECT, F.lit(False)).otherwise(F.coalesce(truthy_scalar(v, k), F.lit(False)))


# ISO-8601 date or date-time accepted for event times: date, optional time with optional
# seconds and fraction, optional zone (Z or +hh:mm / +hhmm / +hh).
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)
_ZONE_SUFFIX = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def _iso_text_time(text: Column) -> Column:
    """Parse validated ISO-8601 text as a UTC instant; date-only means midnight, no zone UTC."""
    has_time = text.rlike("^.{10}[Tt ]")
    with_seconds = F.regexp_replace(
        text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2})(?=$|[Zz+-])", "$1:00"
    )
    zoned = (
        F.when(~has_time, F.concat(text, F.lit("T00:00:00+00:00")))
        .when(with_seconds.rlike(_ZONE_SUFFIX), with_seconds)
        .otherwise(F.concat(with_seconds, F.lit("+00:00")))
    )
    return F.when(text.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(F.upper(zoned)))


def event_time(v: Column, k: Column | None = None) -> Column:
    """Parse an event time: ISO-8601 text (no zone means UTC) or epoch seconds.

    Numbers whose magnitude exceeds 2e10 are read as epoch milliseconds. Returns NULL for
    anything else, including impossible calendar dates.
    """
    k = kind(v) if k is None else k
    seconds = vget(v, "$", "double")
    micros = F.when(F.abs(seconds) > 2e10, seconds * 1e3).otherwise(seconds * 1e6)
    from_number = F.when(F.abs(micros) < 9.0e18, F.timestamp_micros(F.round(micros).cast("bigint")))
    return F.when(k == STRING, _iso_text_time(vget(v, "$", "string"))).when(
        is_number(k), from_number
    )


def json_path(path: str) -> str:
    """Variant path of a dot-separated key path with optional ``[n]`` indexes.

    ``pull_request.head.ref`` -> ``$['pull_request']['head']['ref']``; ``commits[0].sha`` ->
    ``$['commits'][0]['sha']``. Keys are quoted so they match exactly.
    """
    out = "$"
    for part in path.split("."):
        name, _, rest = part.partition("[")
        if name:
            out += "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
        if rest:
            for index in ("[" + rest).split("[")[1:]:
                out += "[" + str(int(index.rstrip("]"))) + "]"
    return out
