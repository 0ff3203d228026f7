"""A small pure-Python model of the record contract, used to check the Spark operator."""

from __future__ import annotations

import json
import re

FIELDS = [("regulation_id", "s", 1), ("title", "s", 3), ("category", "s", 3), ("text", "s", 20)]




def _pairs(items):
    return dict(items)  # last duplicate key wins


def _reject_constants(token):
    raise ValueError(token)


def decode(payload: bytes | None):
    """('ok', value) or ('invalid_json', None)."""
    if payload is None:
        return "invalid_json", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_json", None
    if text.strip(" \t\n\r") == "":
        return "invalid_json", None
    try:
        value = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constants)
    except (ValueError, RecursionError):
        return "invalid_json", None
    return "ok", value


def _year(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")) or not v.is_integer():
            return None
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


def errors(payload: bytes | None) -> list[tuple[str | None, str]]:
    status, value = decode(payload)
    if status != "ok":
        return [(None, "invalid_json")]
    if not isinstance(value, dict):
        return [(None, "not_object")]
    out = []
    for name, _, minimum in FIELDS:
        if name not in value:
            out.append((name, "missing"))
        elif not isinstance(value[name], str):
            out.append((name, "type"))
        elif len(value[name]) < minimum:
            out.append((name, "min_length"))
    if "effective_year" not in value:
        out.append(("effective_year", "missing"))
    else:
        y = _year(value["effective_year"])
        if y is None:
            out.append(("effective_year", "type"))
        elif not 2020 <= y <= 2035:
            out.append(("effective_year", "range"))
    if "status" not in value:
        out.append(("status", "missing"))
    elif not isinstance(value["status"], str):
        out.append(("status", "type"))
    elif value["status"] not in ("active", "inactive"):
        out.append(("status", "allowed_values"))
    return out


def reason(errs) -> str:
    return "; ".join(c if f is None else f"{f}:{c}" for f, c in errs)
