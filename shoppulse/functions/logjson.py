"""App log JSON: parsing into a VARIANT, classification, field access and stamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ended(text) -> Column:
    """The text as the first of two array items, the second being the text's own hash; null when that is no JSON.

    The parser stops after the first value it finds. Anything left over behind
    the log shows in the second item or in their number.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), _end(text), F.lit('"]')))


def whole_log(text, ended) -> Column:
    """The log as a VARIANT from what ``parse_ended`` gives, or null when the text is not exactly one JSON value."""
    alone = (F.try_variant_get(_col(ended), "$[1]", "string") == _end(text)) & F.try_variant_get(
        _col(ended), "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(_col(ended), "$[0]", "variant"))


def parse_log(text) -> Column:
    """The log as a VARIANT, or null when the text is not exactly one JSON value.

    Over many rows, store what ``parse_ended`` gives as a column and take the log from that: it then parses once.
    """
    return whole_log(text, parse_ended(text))


def _end(text) -> Column:
    return F.xxhash64(_col(text)).cast("string")


def is_object_text(text) -> Column:
    """True when the JSON text's first non-blank character opens an object."""
    return _col(text).startswith("{") | _col(text).rlike(r"^\s*\{")


def field(v, name: str) -> Column:
    """A top-level field of a VARIANT object, as a VARIANT."""
    return F.try_variant_get(_col(v), f"$.{name}", "variant")


def json_type(v, name: str) -> Column:
    """JSON type of a top-level field ('STRING', 'BIGINT', 'OBJECT', ...), null when absent."""
    return F.schema_of_variant(field(v, name))


def json_text(v, name: str) -> Column:
    """A field as text: strings as they are, numbers and objects as their JSON text, null for absent or null."""
    return F.try_variant_get(_col(v), f"$.{name}", "string")


def json_int(v, name: str) -> Column:
    """A field as INT when it is a JSON integer in range; null otherwise (also for quoted numbers)."""
    return F.when(json_type(v, name).isin(_INTEGRAL), F.try_variant_get(_col(v), f"$.{name}", "int"))


def log_problem(text, v) -> Column:
    """Why a decoded log cannot be routed: 'bad_json', 'not_object', 'no_type', or null.

    ``text`` is the decoded log (never null here) and ``v`` its parse.
    """
    return (
        F.when(_col(v).isNull(), F.lit("bad_json"))
        .when(~is_object_text(text), F.lit("not_object"))
        .when(F.coalesce(json_type(v, "type"), F.lit("")) != "STRING", F.lit("no_type"))
    )


def stamped_json(v, ts_ms) -> Column:
    """The log object serialised with ``ts`` set to ``ts_ms`` as a JSON number.

    Every other field keeps its value and JSON type; a client ``ts`` of any
    type is replaced.
    """
    fields = F.try_variant_get(_col(v), "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), _col(ts_ms).cast("variant"))))
