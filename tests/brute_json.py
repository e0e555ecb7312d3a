"""A plain-Python reading of response bodies, used as the expected result
for the Spark scans. Numbers keep their exact text."""

from __future__ import annotations

import json

INT64 = (-(2**63), 2**63 - 1)


class Num:
    def __init__(self, text: str, integer: bool):
        self.text, self.integer = text, integer


def load(body: str):
    """The parsed document, or a sentinel when the body is not valid JSON."""
    try:
        return json.loads(
            body,
            parse_int=lambda s: Num(s, True),
            parse_float=lambda s: Num(s, False),
            parse_constant=lambda s: Num(s, False),
        )
    except ValueError:
        return INVALID


INVALID = object()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return v.text
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_integer(v):
    if isinstance(v, Num) and v.integer and INT64[0] <= int(v.text) <= INT64[1]:
        return int(v.text)
    return None


def bad_integer(v) -> bool:
    return v is not None and as_integer(v) is None


def records(body: str):
    """Record dicts of a body, ``None`` standing for an all-NULL record."""
    doc = load(body)
    if doc is INVALID or not isinstance(doc, (list, dict)):
        return [None]
    if isinstance(doc, dict):
        return [doc]
    return [d for d in doc if isinstance(d, dict)]


def malformed(body: str) -> bool:
    """Not an object or an array as a whole."""
    return not isinstance(load(body), (dict, list))


def scan(payloads, fields, integer_fields, strict=False):
    out = []
    for pid, body in payloads:
        if strict and malformed(body):
            continue
        for rec in records(body):
            rec = rec or {}
            if strict and any(bad_integer(rec.get(f)) for f in integer_fields):
                continue
            row = [pid]
            for f in fields:
                v = rec.get(f)
                row.append(as_integer(v) if f in integer_fields else as_text(v))
            out.append(tuple(row))
    return out


def kind(body):
    if body is None:
        return "no_body"
    doc = load(body)
    if doc is INVALID:
        return "not_json"
    if not isinstance(doc, list):
        return "error_object"
    return "records" if doc else "empty_array"


def n_records(body):
    if body is None:
        return None
    doc = load(body)
    return len(doc) if isinstance(doc, list) else None
