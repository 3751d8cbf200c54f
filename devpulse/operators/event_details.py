"""Page views, displays, actions and errors inside event messages, one row for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions import json_fields as jf

# Kind of detail, the message field that holds it, whether that is an array, and the field of its code.
KINDS = [
    ("page", "page", False, None),
    ("display", "displays", True, "display_type"),
    ("action", "actions", True, "action_id"),
    ("error", "err", False, "error_code"),
]
PAGE_ID = "_page_id"
DETAILS = "_details"


def _text(message: Column, item: Column, field: str | None) -> Column:
    if field is None:
        return F.lit(None).cast("string")
    return jf.exact_number(message, item, f"$.{field}", jf.text_at(item, f"$.{field}"))


def _detail(message: Column, item: Column, place: Column | int, kind: str, code: str | None) -> Column:
    return F.when(
        jf.is_object_at(item, "$"),
        F.struct(
            F.lit(kind).alias("kind"),
            (F.lit(1) + place).cast("int").alias("pos"),
            _text(message, item, code).alias("code"),
            _text(message, item, "item_type").alias("item_type"),
            _text(message, item, "item").alias("item"),
        ),
    )


def _each_detail(message: Column, items: Column, kind: str, code: str | None) -> Column:
    found = F.transform(items, lambda item, place: _detail(message, item, place, kind, code))
    return F.coalesce(found, F.array())


def _details(message: Column, parsed: Column) -> Column:
    """All details of a message as an array; values of another shape than expected give none."""
    found = []
    for kind, field, many, code in KINDS:
        path = f"{jf.MESSAGE}.{field}"
        if many:
            found.append(_each_detail(message, F.try_variant_get(parsed, path, "array<variant>"), kind, code))
        else:
            found.append(F.array(_detail(message, F.try_variant_get(parsed, path, "variant"), 0, kind, code)))
    return F.array_compact(F.concat(*found))


def readers(message: Column) -> dict[str, object]:
    """Columns for ``launches.parse_messages``, from which ``explode_details`` works."""

    def page_id(parsed: Column) -> Column:
        page = F.try_variant_get(parsed, f"{jf.MESSAGE}.page", "variant")
        return F.when(jf.is_object_at(page, "$"), _text(message, page, "page_id"))

    return {PAGE_ID: page_id, DETAILS: lambda parsed: _details(message, parsed)}


def explode_details(valid: DataFrame) -> DataFrame:
    """One row per detail of valid event messages, keyed by partition, offset, kind and pos."""
    rows = valid.withColumn("_detail", F.explode(DETAILS))
    return rows.select(
        "partition", "offset", "_detail.kind", "_detail.pos", "mid", "dt", F.col(PAGE_ID).alias("page_id"),
        "_detail.code", "_detail.item_type", "_detail.item",
    )
