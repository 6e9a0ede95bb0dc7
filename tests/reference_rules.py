"""Plain-Python statements of the contract rules, used to check the Spark jobs row by row.

They are deliberately written from the rules' wording, without sharing code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}
FLOAT_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
ABSENT = object()


class Bad(Exception):
    pass


def no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def loads(text):
    return json.loads(text, object_pairs_hook=no_dups)


def as_long(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        if -2**63 <= v < 2**63:
            return v
        raise Bad
    if isinstance(v, float):
        if v == int(v) and abs(v) < 9.2e18:
            return int(v)
        raise Bad
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip())
        if -2**63 <= n < 2**63:
            return n
    raise Bad


def as_double(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and FLOAT_TEXT.match(v):
        return float(v.strip())
    raise Bad


def as_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and v in (0, 1):
        return bool(v)
    if isinstance(v, str) and v.lower() in TRUE | FALSE:
        return v.lower() in TRUE
    raise Bad


def as_string(v):
    if isinstance(v, str):
        return v
    raise Bad


def as_date(v):
    if isinstance(v, str) and ISO_DATE.match(v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            pass
    raise Bad


def as_long_list(v):
    if isinstance(v, list) and all(x is not None for x in v):
        return [as_long(x) for x in v]
    raise Bad


MOVIE = {
    "adult": as_bool, "backdrop_path": as_string, "genre_ids": as_long_list, "id": as_long,
    "original_language": as_string, "original_title": as_string, "overview": as_string,
    "popularity": as_double, "poster_path": as_string, "release_date": as_date, "title": as_string,
    "video": as_bool, "vote_average": as_double, "vote_count": as_long,
}


def movie(record):
    """(typed dict, sorted failing fields) of one record text."""
    try:
        obj = loads(record)
    except ValueError:
        return None, [""]
    if not isinstance(obj, dict):
        return None, [""]
    out, bad = {}, []
    for name, rule in MOVIE.items():
        v = obj.get(name, ABSENT)
        if v is ABSENT or v is None:
            if name == "id":
                bad.append(name)
            out[name] = None
            continue
        try:
            out[name] = rule(v)
        except Bad:
            bad.append(name)
    return (None if bad else out), sorted(bad)


PRICES = {"MFR_CurrentPrice", "ListPrice"}
LISTING_FIELDS = [
    "CoListAgentDirectPhone", "CoListAgentFullName", "CoListOfficeName", "ListAgentDirectPhone",
    "MFR_CurrentPrice", "ListAgentEmail", "ListAgentFullName", "ListOfficeName", "ListPrice",
    "PostalCode", "CountyOrParish", "UnparsedAddress", "City",
]
EDGE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def county(v):
    if v is ABSENT:
        return True, None
    if not isinstance(v, str):
        return False, None
    if v == "":
        return True, ""
    s = EDGE.sub("", v)
    return (True, s) if s in ("Seminole", "Orange") else (False, None)


def listing(record):
    try:
        obj = loads(record)
    except ValueError:
        return None, [""]
    if not isinstance(obj, dict):
        return None, [""]
    out, bad = {}, []
    for name in LISTING_FIELDS:
        v = obj.get(name, ABSENT)
        if name == "CountyOrParish":
            ok, value = county(v)
            out[name] = value
            if not ok:
                bad.append(name)
            continue
        if v is ABSENT or v is None:
            out[name] = None
            continue
        try:
            out[name] = as_double(v) if name in PRICES else as_string(v)
        except Bad:
            bad.append(name)
    return (None if bad else out), sorted(bad)


ISO_TS = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def minute(ts):
    if not isinstance(ts, str):
        return None
    m = ISO_TS.match(ts)
    if not m:
        return None
    try:
        dt.datetime.strptime(f"{m.group(1)} {m.group(2)}:{m.group(3)}{m.group(4) and m.group(4)[:3] or ':00'}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return f"{m.group(1)}T{m.group(2)}:{m.group(3)}"


def log_entry(data: bytes):
    """The alert row fields of one message, or None when it does not parse."""
    try:
        text = bytes(data).decode("utf-8")
        entry = loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(entry, dict):
        return None
    if any(k not in entry for k in ("insertId", "severity", "timestamp")):
        return None
    if minute(entry["timestamp"]) is None:
        return None
    proto = entry.get("protoPayload", ABSENT)
    if proto is not ABSENT and not isinstance(proto, dict):
        return None
    tp = entry.get("textPayload")
    status = proto.get("status", ABSENT) if isinstance(proto, dict) else ABSENT
    if (tp is None or tp == "") and status is None:
        return None
    return {"message_id": entry["insertId"], "severity": entry["severity"], "payload": payload(entry), "minute": minute(entry["timestamp"])}


def payload(entry):
    tp = entry.get("textPayload")
    if isinstance(tp, str) and tp:
        return tp
    proto = entry.get("protoPayload", ABSENT)
    status = proto.get("status") if isinstance(proto, dict) else None
    msg = status.get("message") if isinstance(status, dict) else None
    if isinstance(msg, str) and msg:
        return msg
    jp = entry.get("jsonPayload")
    if isinstance(jp, dict) and jp:
        return jp
    if proto is not ABSENT:
        return proto
    return {}
