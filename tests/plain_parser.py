"""A plain line-by-line parser of export lines, the brute-force check of
the Spark loaders."""

from __future__ import annotations

import re

import pandas as pd

FIELDS = {"users": 3, "books": 8, "ratings": 3}
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def split_line(line: str) -> list:
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return []
    n = len(line)
    fields = []
    i = 0
    while True:
        value, end = _field_at(line, i, n)
        fields.append(value)
        if end >= n:
            return fields
        i = end + 1


def _field_at(line: str, i: int, n: int):
    if i < n and line[i] == '"':
        j = i + 1
        closed = False
        while j < n:
            c = line[j]
            if c == "\\" and j + 1 < n:
                j += 2
                continue
            if c == '"':
                closed = True
                j += 1
                break
            j += 1
        if closed and (j == n or line[j] == ";"):
            return line[i + 1:j - 1].replace('\\"', '"'), j
    k = line.find(";", i)
    k = n if k < 0 else k
    raw = line[i:k]
    return (None if raw == "NULL" else raw), k


def _present(v) -> bool:
    return v is not None and v != ""


def classify(feed: str, line: str):
    """(reason, typed values) of one data line; reason None when valid."""
    f = split_line(line)
    if len(f) != FIELDS[feed]:
        return "field_count", None
    if feed == "users":
        age = f[2]
        ok_age = age is None or (INTEGER.fullmatch(age) is not None and -2**31 <= int(age) < 2**31)
        if not (_present(f[0]) and ok_age):
            return "bad_value", None
        return None, (f[0], f[1], None if age is None else int(age))
    if feed == "books":
        return (None, tuple(f)) if _present(f[0]) else ("bad_value", None)
    if not (_present(f[0]) and _present(f[1]) and f[2] is not None and DECIMAL.fullmatch(f[2])):
        return "bad_value", None
    return None, (f[0], f[1], float(f[2]))


def first_copies(lines: pd.DataFrame) -> pd.DataFrame:
    first = lines.groupby("file_name")["landed_at"].transform("min")
    return lines[lines["landed_at"] == first]


def is_data(row) -> bool:
    text = row.line[:-1] if row.line.endswith("\r") else row.line
    return row.line_no != 1 and text != ""
