"""JSON codec of the channel wire format, as Spark column expressions.

Two decoders give the same result wherever both apply:

* the *canonical* decoder recognises, by one regular expression on the text,
  a compact document with every key once in declaration order, no nulls,
  enum names, plain numbers and valid wire dates, and reads it with one
  typed ``from_json`` (see ``canonical_order``);
* the *full* decoder parses any other record once into a VARIANT
  (``try_parse_json``) and reads every field from it, so that an *absent*
  key (which takes the wire default) can be told from an explicit ``null``
  (which stays null), unknown keys are seen at every level and wrong types
  are caught before any cast.

Wire rules:

* amounts: numbers or numeric text; more than 20 integer digits is invalid,
  more than 18 decimals rounds half-up; absent means 0.
* ``state`` / ``type``: exact upper-case names or their ordinals; absent
  means ``REQUESTED`` / ``CREDIT_CARD``.
* dates: epoch milliseconds or wire text (see ``wire_dates``).
* a key given twice keeps its last value (the session must allow duplicate
  keys; see :func:`orderflow.session.configure_session`).

A number with more than 38 significant digits does not fit a variant
decimal and is held as a double; only for such values the exact digits are
read again from the text (a ``CASE`` branch, so other records never pay
for it).

Encoding writes the compact wire JSON: fields in declaration order, nulls
written, dates as wire text, amounts as plain numbers without trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.wire_dates import parse_wire_date
from orderflow.schema import (
    DEFAULT_PAYMENT_TYPE,
    DEFAULT_STATE,
    ORDER,
    ORDER_KEYS,
    PAYMENT_KEYS,
    PAYMENT_TYPES,
    STATES,
    TRACKING_KEYS,
    WIRE_DATE_PATTERN,
)

AMOUNT_TYPE = "decimal(38,18)"

# Quarantine reasons, in precedence order (the first that applies is reported).
NULL_PAYLOAD = "NULL_PAYLOAD"
MALFORMED_JSON = "MALFORMED_JSON"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
BAD_ENUM = "BAD_ENUM"
BAD_VALUE = "BAD_VALUE"
DECODE_REASONS = (NULL_PAYLOAD, MALFORMED_JSON, UNKNOWN_FIELD, BAD_ENUM, BAD_VALUE)


class _Field:
    """A decoded field: its value and the problems found while decoding it."""

    def __init__(self, value, bad_enum=None, bad_value=None, defaulted=None, unknown=None):
        false = F.lit(False)
        self.value = value
        self.bad_enum = bad_enum if bad_enum is not None else false
        self.bad_value = bad_value if bad_value is not None else false
        self.defaulted = defaulted if defaulted is not None else false
        self.unknown = unknown if unknown is not None else false


def _get(v: Column, name: str) -> Column:
    """The field ``name`` of an object variant; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _present(x: Column) -> Column:
    """True for a present, non-null JSON value."""
    return x.isNotNull() & ~F.is_variant_null(x)


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _text(x: Column) -> _Field:
    kind = _kind(x)
    nested = _present(x) & (kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return _Field(F.when(~nested, F.try_variant_get(x, "$", "string")), bad_value=nested)


def _enum(x: Column, names: tuple[str, ...], default: str) -> _Field:
    kind = _kind(x)
    text = F.try_variant_get(x, "$", "string")
    ordinal = F.try_variant_get(x, "$", "bigint")
    is_text, is_int = kind == "STRING", kind == "BIGINT"
    name_ok = is_text & text.isin(*names)
    ordinal_ok = is_int & ordinal.between(0, len(names) - 1)
    value = (
        F.when(x.isNull(), F.lit(default))
        .when(name_ok, text)
        .when(ordinal_ok, F.element_at(F.array(*[F.lit(n) for n in names]), (ordinal + 1).cast("int")))
    )
    present = _present(x)
    return _Field(
        value,
        bad_enum=present & ((is_text & ~name_ok) | (is_int & ~ordinal_ok)),
        bad_value=present & ~is_text & ~is_int,
        defaulted=x.isNull(),
    )


def _amount(x: Column, exact: Column) -> _Field:
    """``exact`` gives the amount read from the text, used only for doubles."""
    kind = _kind(x)
    value = (
        F.when(x.isNull(), F.lit(0).cast(AMOUNT_TYPE))
        .when((kind == "BIGINT") | kind.startswith("DECIMAL"), F.try_variant_get(x, "$", AMOUNT_TYPE))
        .when(kind.isin("DOUBLE", "FLOAT"), exact)
        .when(kind == "STRING", F.try_variant_get(x, "$", "string").try_cast(AMOUNT_TYPE))
    )
    return _Field(value, bad_value=_present(x) & value.isNull(), defaulted=x.isNull())


def _date(x: Column) -> _Field:
    kind = _kind(x)
    value = F.when(kind == "STRING", parse_wire_date(F.try_variant_get(x, "$", "string"))).when(
        kind == "BIGINT", F.timestamp_millis(F.try_variant_get(x, "$", "bigint"))
    )
    return _Field(value, bad_value=_present(x) & value.isNull())


def _unknown_keys(v: Column, allowed: tuple[str, ...]) -> Column:
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) > 0, F.lit(False))


def _element(e: Column, fields: dict[str, _Field], allowed: tuple[str, ...]) -> Column:
    """Decode one list element: null stays null, an object is decoded, anything
    else is a bad value."""
    is_null = F.is_variant_null(e)
    is_object = F.try_variant_get(e, "$", "map<string,variant>").isNotNull()
    ok = ~is_null & is_object

    def any_of(attr):
        flag = None
        for f in fields.values():
            flag = getattr(f, attr) if flag is None else flag | getattr(f, attr)
        return ok & flag

    value = F.when(ok, F.struct(*[f.value.alias(name) for name, f in fields.items()]))
    return F.struct(
        value.alias("value"),
        (ok & _unknown_keys(e, allowed)).alias("unknown"),
        any_of("bad_enum").alias("bad_enum"),
        ((~is_null & ~is_object) | any_of("bad_value")).alias("bad_value"),
        any_of("defaulted").alias("defaulted"),
    )


def _tracking(e: Column) -> Column:
    fields = {
        "orderId": _text(_get(e, "orderId")),
        "time": _date(_get(e, "time")),
        "state": _enum(_get(e, "state"), STATES, DEFAULT_STATE),
    }
    return _element(e, fields, TRACKING_KEYS)


def _payment(e: Column, i: Column, raw: Column) -> Column:
    exact = F.get(F.from_json(raw, f"payments array<struct<amount {AMOUNT_TYPE}>>")["payments"], i)["amount"]
    fields = {
        "orderId": _text(_get(e, "orderId")),
        "time": _date(_get(e, "time")),
        "amount": _amount(_get(e, "amount"), exact),
        "type": _enum(_get(e, "type"), PAYMENT_TYPES, DEFAULT_PAYMENT_TYPE),
    }
    return _element(e, fields, PAYMENT_KEYS)


def _list(x: Column, decode) -> Column:
    """Decode a list field to ``struct(items, not_list)``; items are element structs."""
    arr = F.try_variant_get(x, "$", "array<variant>")
    return F.struct(
        F.transform(arr, decode).alias("items"),
        (_present(x) & arr.isNull()).alias("not_list"),
    )


def parse_listed(raw: Column) -> Column:
    """Parse a text as the first element of a list that an end mark closes.

    Spark's parser ignores what follows a complete value; inside a list,
    anything after the value is an error or one more element.
    """
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"end"]')))


def only_value(listed: Column) -> Column:
    """The value of :func:`parse_listed`; null unless it is the text's only one."""
    alone = F.try_variant_get(listed, "$[1]", "string").eqNullSafe("end") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def decode_lists(v: Column, raw: Column) -> Column:
    """Step 1 of decoding: the element structs of both lists (kept apart so the
    list work is done once even though step 2 reads it several times)."""
    return F.struct(
        _list(_get(v, "trackings"), _tracking).alias("trackings"),
        _list(_get(v, "payments"), lambda e, i: _payment(e, i, raw)).alias("payments"),
    )


def decode_order(v: Column, raw: Column, lists: Column) -> Column:
    """Step 2 of decoding: the typed order plus every problem flag.

    Returns ``struct(order, null_payload, malformed, unknown, bad_enum,
    bad_value, defaulted, reason, canonical)`` where ``reason`` is the first
    quarantine reason that applies, or null for a decodable record, and
    ``canonical`` tells records read by the canonical fast path.
    """
    null_payload = raw.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    malformed = ~null_payload & ~is_object

    exact = F.from_json(raw, f"amount {AMOUNT_TYPE}")["amount"]
    top = {
        "id": _text(_get(v, "id")),
        "amount": _amount(_get(v, "amount"), exact),
        "orderDate": _date(_get(v, "orderDate")),
    }
    t, p = lists["trackings"], lists["payments"]

    def any_item(lst, attr):
        return F.coalesce(F.exists(lst["items"], lambda r: r[attr]), F.lit(False))

    unknown = _unknown_keys(v, ORDER_KEYS) | any_item(t, "unknown") | any_item(p, "unknown")
    bad_enum = any_item(t, "bad_enum") | any_item(p, "bad_enum")
    bad_value = (
        top["id"].bad_value
        | top["amount"].bad_value
        | top["orderDate"].bad_value
        | t["not_list"]
        | p["not_list"]
        | any_item(t, "bad_value")
        | any_item(p, "bad_value")
    )
    defaulted = top["amount"].defaulted | any_item(t, "defaulted") | any_item(p, "defaulted")
    ok = is_object & ~null_payload
    unknown, bad_enum, bad_value, defaulted = (ok & c for c in (unknown, bad_enum, bad_value, defaulted))
    reason = (
        F.when(null_payload, F.lit(NULL_PAYLOAD))
        .when(malformed, F.lit(MALFORMED_JSON))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad_enum, F.lit(BAD_ENUM))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    order = F.struct(
        top["id"].value.alias("id"),
        top["amount"].value.alias("amount"),
        top["orderDate"].value.alias("orderDate"),
        F.transform(t["items"], lambda r: r["value"]).alias("trackings"),
        F.transform(p["items"], lambda r: r["value"]).alias("payments"),
    )
    return F.struct(
        F.when(ok, order).alias("order"),
        null_payload.alias("null_payload"),
        malformed.alias("malformed"),
        unknown.alias("unknown"),
        bad_enum.alias("bad_enum"),
        bad_value.alias("bad_value"),
        defaulted.alias("defaulted"),
        reason.alias("reason"),
        F.lit(False).alias("canonical"),
    )


def with_exact_names(raw: Column) -> Column:
    """The text with states and payment types that differ from a known name
    only in case or surrounding spaces replaced by that name.

    A quoted word before a colon is always a key in valid JSON: inside a
    string its quotes would be escaped.
    """
    for field, names in (("state", STATES), ("type", PAYMENT_TYPES)):
        for name in names:
            raw = F.regexp_replace(raw, rf'(?<!\\)("{field}"\s*:\s*)" *(?i:{name}) *"', f'$1"{name}"')
    return raw


def duplicate_keys(raw: Column) -> Column:
    """True when the top-level object or any list element object repeats a key.

    Reads the raw text (the variant has already kept the last value), so it
    is only used by feed audits.
    """

    def repeats(text):
        keys = F.json_object_keys(text)
        return F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))

    lists = F.from_json(raw, "trackings array<string>, payments array<string>")
    return (
        repeats(raw)
        | F.coalesce(F.exists(lists["trackings"], repeats), F.lit(False))
        | F.coalesce(F.exists(lists["payments"], repeats), F.lit(False))
    )


def _plain_numbers(value: Column, kind: str) -> Column:
    """``value`` with its amounts as variants, which JSON writes without trailing zeros.

    ``kind`` is its type with ``{}`` for that of amounts.  Amounts in whole cents
    go through a short decimal: stripping the zeros of a long one takes a
    division per digit.
    """
    cents = value.try_cast(kind.format("decimal(18,2)"))
    in_cents = cents.cast(kind.format(AMOUNT_TYPE)) == value
    return F.when(in_cents, cents.cast(kind.format("variant"))).otherwise(value.cast(kind.format("variant")))


def encode_order(id_: Column, amount: Column, order_date: Column, trackings: Column, payments: Column) -> Column:
    """Compact wire JSON of an order (nulls written, dates as wire text).

    History entries and payments hold the fields of ``schema.TRACKING`` and
    ``schema.PAYMENT`` in that order.
    """
    doc = F.struct(
        id_.alias("id"),
        _plain_numbers(amount, "{}").alias("amount"),
        order_date.alias("orderDate"),
        trackings.alias("trackings"),
        _plain_numbers(payments, "array<struct<orderId:string,time:timestamp,amount:{},type:string>>").alias("payments"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false", "timestampFormat": WIRE_DATE_PATTERN})


# The canonical decoder: compact JSON as the channel writers
# emit it, every key present once in declaration order, strings without
# escapes or control characters, plain numbers with at most 20 integer
# digits and 18 decimals, enum names, dates in the wire pattern that exist in
# the calendar with hours from 01 to 12.  Such a text is a valid document whose
# typed reading needs no default, ordinal, rounding or rolled-over date, so one
# typed ``from_json`` decodes it, dates included.
_STR = r'"[^"\\\x00-\x1f]*"'
_NUM = r"-?(?:0|[1-9][0-9]{0,19})(?:\.[0-9]{1,18})?"
_FOURTHS = "0[48]|[2468][048]|[13579][26]"
_LEAP_YEAR = f"(?:[0-9]{{2}}(?:{_FOURTHS})|(?:{_FOURTHS})00)"
_DATE = (
    r'"(?:(?:(?:0[1-9]|1[0-9]|2[0-8])-(?:0[1-9]|1[0-2])|(?:29|30)-(?:0[13-9]|1[0-2])|31-(?:0[13578]|1[02]))'
    r"-(?!0000)[0-9]{4}|29-02-" + _LEAP_YEAR + r') (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]"'
)
_STATE = '"(?:' + "|".join(STATES) + ')"'
_TYPE = '"(?:' + "|".join(PAYMENT_TYPES) + ')"'
_TRACKING = r'\{"orderId":' + _STR + r',"time":' + _DATE + r',"state":' + _STATE + r"\}"
_PAYMENT = (
    r'\{"orderId":' + _STR + r',"time":' + _DATE + r',"amount":' + _NUM + r',"type":' + _TYPE + r"\}"
)
CANONICAL_TEXT = (
    r'^\{"id":' + _STR + r',"amount":' + _NUM + r',"orderDate":' + _DATE
    + r',"trackings":\[(?:' + _TRACKING + r"(?:," + _TRACKING + r")*+)?\]"
    + r',"payments":\[(?:' + _PAYMENT + r"(?:," + _PAYMENT + r")*+)?\]\}\z"
)


def canonical_order(raw: Column) -> Column:
    """The typed order of a canonical text; null for any other text.

    Presence, non-null values, enum names and valid dates are guaranteed by
    the text pattern.
    """
    return F.when(raw.rlike(CANONICAL_TEXT), F.from_json(raw, ORDER, {"timestampFormat": WIRE_DATE_PATTERN}))


def decoded_canonical(order: Column) -> Column:
    """The decoded struct of a canonical document (no problems, no reason)."""
    false = F.lit(False)
    return F.struct(
        order.alias("order"),
        false.alias("null_payload"),
        false.alias("malformed"),
        false.alias("unknown"),
        false.alias("bad_enum"),
        false.alias("bad_value"),
        false.alias("defaulted"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(True).alias("canonical"),
    )
