"""Column expressions that read client messages as JSON.

A message is parsed once into a VARIANT (``try_parse_json``), which keeps the JSON type
of every value. The type decides validity the way the legacy consumer coerced values:
an integer ``ts`` may be sent as a number or as a string of digits, and a device id may be
a string or a number, whose JSON text then becomes the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where a message lies in its parsed form.
MESSAGE = "$[0]"

# VARIANT types of integral JSON numbers.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Reasons a launch message is rejected, in the order they are tested.
REASONS = ["not_json_object", "missing_ts", "bad_ts", "missing_common", "missing_mid"]

COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc"]

# The device context read in one cast: null unless ``common`` is an object; each field is
# the string's content or the JSON text of any other value, null when missing or null.
COMMON_STRUCT = "struct<" + ",".join(f"{f}:string" for f in COMMON_FIELDS) + ">"


def parse(text: Column) -> Column:
    """VARIANT of the array [message, hash of its text]; null when that is not standard JSON.

    The parser ignores what follows a whole value. Inside an array it can't: text after the
    message breaks the array or keeps the hash from being its second element. Of repeated keys
    the last one counts if the session went through ``devpulse.session.allow_repeated_keys``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_object_at(parsed: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to an empty struct succeeds only for objects and reads none of their fields,
    which is much cheaper than building the value's schema.
    """
    return F.try_variant_get(parsed, path, "struct<>").isNotNull()


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object (white space around it allowed)."""
    alone = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.coalesce(is_object_at(parsed, MESSAGE) & alone, F.lit(False))


def json_type(parsed: Column, path: str) -> Column:
    """VARIANT type name at ``path`` ('STRING', 'BIGINT', 'VOID' for null, ...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def text_at(parsed: Column, path: str) -> Column:
    """Value at ``path`` as text: string content, else its JSON text; null if absent or null."""
    return F.try_variant_get(parsed, path, "string")


def exact_number(message: Column, parsed: Column, path: str, text: Column) -> Column:
    """``text`` of the value at ``path``, as the message spells it if it is a fraction or a huge number.

    Parsing turns such numbers into their shortest form, which can be that of another number too.
    The spelling is the last one of the same value after the field's name, wherever it stands.
    """
    field = path.rsplit(".", 1)[1]
    spelled = F.regexp_extract_all(message, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    equal = F.filter(spelled, lambda number: number.try_cast("double") == text.try_cast("double"))
    # Text that starts like a number sorts before a colon; most values need no look at their type.
    reshaped = (text < ":") & json_type(parsed, path).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return F.when(reshaped, F.coalesce(F.try_element_at(equal, F.lit(-1)), text)).otherwise(text)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def event_time_millis(parsed: Column) -> Column:
    """Top-level ``ts`` as a long: an integral JSON number, or a string of ASCII digits."""
    ts_type = json_type(parsed, f"{MESSAGE}.ts")
    ts_text = text_at(parsed, f"{MESSAGE}.ts")
    return (
        F.when(ts_type.isin(INTEGER_TYPES), F.try_variant_get(parsed, f"{MESSAGE}.ts", "bigint"))
        .when((ts_type == "STRING") & ts_text.rlike(r"\A[0-9]+\z"), ts_text.try_cast("bigint"))
    )


def is_id_value(type_name: Column) -> Column:
    """True for JSON strings and numbers, the values a device id may take."""
    return _flag(
        type_name.isin("STRING", "DOUBLE", "FLOAT", *INTEGER_TYPES) | type_name.startswith("DECIMAL")
    )


def common_fields(parsed: Column) -> Column:
    """The ``common`` object's device fields as a struct of text (null if not an object)."""
    return F.try_variant_get(parsed, f"{MESSAGE}.common", COMMON_STRUCT)


def exact_common_fields(message: Column, parsed: Column, common: Column) -> list[Column]:
    """The device fields of ``common`` (see ``common_fields``) with numbers spelled as sent."""
    return [exact_number(message, parsed, f"{MESSAGE}.common.{f}", common[f]).alias(f) for f in COMMON_FIELDS]


def launch_reason(is_object: Column, parsed: Column, ts: Column, common: Column) -> Column:
    """First reason a launch message is invalid, or null when it is valid.

    ``ts`` is ``event_time_millis`` and ``common`` is ``common_fields`` of the message.
    """
    ts_type = json_type(parsed, f"{MESSAGE}.ts")
    mid_type = json_type(parsed, f"{MESSAGE}.common.mid")
    return (
        F.when(~is_object, F.lit("not_json_object"))
        .when(ts_type.isNull() | (ts_type == "VOID"), F.lit("missing_ts"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(common.isNull(), F.lit("missing_common"))
        .when(~is_id_value(mid_type), F.lit("missing_mid"))
    )


def start_text(parsed: Column) -> Column:
    """The ``start`` value as text: string content, else JSON text; null if absent or null."""
    return text_at(parsed, f"{MESSAGE}.start")


def is_launch(is_object: Column, parsed: Column) -> Column:
    """A JSON object whose ``start`` has non-empty text is a launch.

    An object ``start`` always has text, so it is recognised without rendering it.
    """
    return is_object & (is_object_at(parsed, f"{MESSAGE}.start") | _flag(F.length(start_text(parsed)) > 0))


def route(is_object: Column, parsed: Column) -> Column:
    """'launch', 'event' or 'quarantine' for one request body."""
    return (
        F.when(~is_object, F.lit("quarantine"))
        .when(is_launch(is_object, parsed), F.lit("launch"))
        .otherwise(F.lit("event"))
    )
