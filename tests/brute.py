"""Plain-Python versions of the catalogue rules, used as test oracles."""

import datetime
import json
import os
import re
import unicodedata
from decimal import Decimal, InvalidOperation

import pandas as pd

from reelstar.sources.feed import CATALOG_FIELDS, NA_TOKENS

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def scanned_feed(tables_dir):
    pdf = pd.read_parquet(os.path.join(tables_dir, "title_feed.parquet")).sort_values("row_pos")
    pdf = pdf.reset_index(drop=True)
    for c in CATALOG_FIELDS:
        pdf[c] = pdf[c].map(lambda v: None if v is None or v in NA_TOKENS else v)
    return pdf


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return datetime.datetime.strptime(t, "%Y-%m-%d").date()
        m = re.fullmatch(r"([A-Z][a-z]+) ([0-9]{1,2}), ([0-9]{4})", t)
        if m and m.group(1) in MONTHS:
            return datetime.date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2)))
    except ValueError:
        return None
    return None


def parse_year(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def split(v):
    return None if v is None else v.split(", ")


def items(v, null_item=None):
    return [null_item] if v is None else v.split(", ")


def members(values, null_item=None):
    seen = {}
    for v in values:
        for it in items(v, null_item):
            if it not in seen:
                seen[it] = len(seen) + 1
    return seen


def first_name(n):
    return n.split(" ")[0]


def last_name(n):
    return "".join(n.split(" ")[1:])


FOLD = {"ß": "ss", "ø": "o", "Ø": "O", "æ": "ae", "Æ": "AE", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}


def fold(n):
    for a, b in FOLD.items():
        n = n.replace(a, b)
    return "".join(ch for ch in unicodedata.normalize("NFKD", n) if not unicodedata.category(ch).startswith("M"))


def request_key(n):
    return fold(n).replace(" ", "+")


def json_label(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
        v = doc["data"]["FGNL"]["gender"]
    except (ValueError, KeyError, TypeError):
        return None
    return v if isinstance(v, str) else None


def latest_answers(tables_dir):
    r = pd.read_parquet(os.path.join(tables_dir, "label_responses.parquet"))
    r = r.sort_values(["lookup_key", "fetched_at", "response_id"])
    return r.groupby("lookup_key", sort=False).tail(1).set_index("lookup_key")


def fallback_labels(tables_dir):
    a = latest_answers(tables_dir)
    return {k: (json_label(row.body) if row.status == 200 and json_label(row.body) is not None else " ")
            for k, row in a.iterrows()}
