"""A plain-Python decoder of the wire format, written independently of the
Spark code, used as a brute-force check on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

STATES = ["REQUESTED", "VALIDATED", "LOW_FRAUD", "APPROVED", "CONFIRMED",
          "SHIPMENT_PREPARED", "SHIPMENT_DISPATCHED", "SHIPMENT_DELIVERED", "COMPLETED"]
TYPES = ["CREDIT_CARD", "PIX", "CRYPTO"]
ORDER_KEYS = {"id", "amount", "orderDate", "trackings", "payments"}
TRACKING_KEYS = {"orderId", "time", "state"}
PAYMENT_KEYS = {"orderId", "time", "amount", "type"}
DATE = re.compile(r"^(\d{1,4})-(\d{1,4})-(\d{1,4}) (\d{1,4}):(\d{1,4}):(\d{1,4})")
ABSENT = object()
UTC = dt.timezone.utc
WIDE = Context(prec=200)


class Problems:
    def __init__(self):
        self.unknown = self.bad_enum = self.bad_value = self.defaulted = self.duplicate = False


def load(text, problems):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            problems.duplicate = True
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    decoder = json.JSONDecoder(object_pairs_hook=pairs, parse_float=Decimal, parse_int=int, parse_constant=no_constants)
    value, _ = decoder.raw_decode(text.lstrip())
    return value


def parse_date_text(text):
    m = DATE.match(text)
    if not m:
        return None
    d, mo, y, h, mi, s = (int(x) for x in m.groups())
    if y < 1:
        return None
    months = (mo - 1)
    year, month = y + months // 12, months % 12 + 1
    base = dt.datetime(year, month, 1, tzinfo=UTC)
    hour = 0 if h == 12 else h
    return base + dt.timedelta(days=d - 1, hours=hour, minutes=mi, seconds=s)


def text_field(x, p):
    if x is ABSENT or x is None:
        return None
    if isinstance(x, (dict, list)):
        p.bad_value = True
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def enum_field(x, names, default, p):
    if x is ABSENT:
        p.defaulted = True
        return default
    if x is None:
        return None
    if isinstance(x, bool):
        p.bad_value = True
        return None
    if isinstance(x, str):
        if x in names:
            return x
        p.bad_enum = True
        return None
    if isinstance(x, int):
        if 0 <= x < len(names):
            return names[x]
        p.bad_enum = True
        return None
    p.bad_value = True
    return None


def amount_field(x, p):
    if x is ABSENT:
        p.defaulted = True
        return Decimal(0)
    if x is None:
        return None
    if isinstance(x, bool) or isinstance(x, (dict, list)):
        p.bad_value = True
        return None
    try:
        value = Decimal(x.strip()) if isinstance(x, str) else Decimal(x)
    except InvalidOperation:
        p.bad_value = True
        return None
    if not value.is_finite():
        p.bad_value = True
        return None
    value = value.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP, context=WIDE)
    if abs(value) >= Decimal(10) ** 20:  # more than 20 integer digits
        p.bad_value = True
        return None
    return value


def date_field(x, p):
    if x is ABSENT or x is None:
        return None
    if isinstance(x, str):
        value = parse_date_text(x)
    elif isinstance(x, int) and not isinstance(x, bool):
        value = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=x)
    else:
        value = None
    if value is None:
        p.bad_value = True
    return value


def element(e, keys, decode_fields, p):
    if e is None:
        return None
    if not isinstance(e, dict):
        p.bad_value = True
        return None
    if set(e) - keys:
        p.unknown = True
    return decode_fields(e)


def list_field(x, keys, decode_fields, p):
    if x is ABSENT or x is None:
        return None
    if not isinstance(x, list):
        p.bad_value = True
        return None
    return [element(e, keys, decode_fields, p) for e in x]


def decode(text):
    """(order tuple or None, reason or None, Problems)."""
    p = Problems()
    if text is None:
        return None, "NULL_PAYLOAD", p
    try:
        doc = load(text, p)
    except (ValueError, RecursionError):
        return None, "MALFORMED_JSON", p
    if doc is None:
        return None, "NULL_PAYLOAD", p
    if not isinstance(doc, dict):
        return None, "MALFORMED_JSON", p
    if set(doc) - ORDER_KEYS:
        p.unknown = True

    def tracking(e):
        return (text_field(e.get("orderId", ABSENT), p), date_field(e.get("time", ABSENT), p),
                enum_field(e.get("state", ABSENT), STATES, "REQUESTED", p))

    def payment(e):
        return (text_field(e.get("orderId", ABSENT), p), date_field(e.get("time", ABSENT), p),
                amount_field(e.get("amount", ABSENT), p), enum_field(e.get("type", ABSENT), TYPES, "CREDIT_CARD", p))

    order = (
        text_field(doc.get("id", ABSENT), p),
        amount_field(doc.get("amount", ABSENT), p),
        date_field(doc.get("orderDate", ABSENT), p),
        list_field(doc.get("trackings", ABSENT), TRACKING_KEYS, tracking, p),
        list_field(doc.get("payments", ABSENT), PAYMENT_KEYS, payment, p),
    )
    for flag, reason in ((p.unknown, "UNKNOWN_FIELD"), (p.bad_enum, "BAD_ENUM"), (p.bad_value, "BAD_VALUE")):
        if flag:
            return order, reason, p
    return order, None, p


def lifecycle_reason(order):
    """(stage, reason) of the first failing check, or None when it completes."""
    _, _, _, trackings, payments = order
    if trackings is None or len(trackings) == 0 or trackings[0] is None:
        return "validate", "MISSING_TRACKINGS"
    if trackings[0][2] != "REQUESTED":
        return "validate", "NOT_REQUESTED"
    if payments is None:
        return "payment", "MISSING_PAYMENTS"
    if len(payments) == 0:
        return "payment", "NO_PAYMENTS"
    return None


def audit(key, text):
    """Sorted problem codes of one record."""
    order, reason, p = decode(text)
    if reason in ("NULL_PAYLOAD", "MALFORMED_JSON"):
        return [reason]
    codes = set()
    if p.unknown:
        codes.add("UNKNOWN_FIELD")
    if p.bad_enum:
        codes.add("BAD_ENUM")
    if p.bad_value:
        codes.add("BAD_VALUE")
    if p.duplicate:
        codes.add("DUPLICATE_FIELD")
    if p.defaulted:
        codes.add("DEFAULTED")
    if order[0] is None:
        codes.add("NULL_ID")
    if key != order[0]:
        codes.add("KEY_MISMATCH")
    trackings, payments = order[3], order[4]
    if trackings is None or len(trackings) == 0 or trackings[0] is None:
        codes.add("MISSING_TRACKINGS")
    elif trackings[0][2] != "REQUESTED":
        codes.add("NOT_REQUESTED")
    if payments is None:
        codes.add("MISSING_PAYMENTS")
    elif len(payments) == 0:
        codes.add("NO_PAYMENTS")
    return sorted(codes)
