"""A plain-Python statement of the upload rules, used to check the Spark ingest."""

from __future__ import annotations

import csv
import math
import re

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
TITLES = {
    "DRG Code": "drg_code", "Medical Definition": "definition", "Total Discharges": "discharges",
    "Provider Name": "provider", "Provider State": "state", "Hospital Referral Region": "region",
    "Medical Classification": "classification", "Average Covered Charges": "charges",
    "Average Total Payments": "payments", "Reimbursement Rate": "rate",
}
REQUIRED = [t for t in TITLES if t not in ("Reimbursement Rate", "Medical Classification")]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def number(v):
    if v is None:
        return None
    t = v.strip()
    return float(t) if NUMBER.match(t) else None


def whole(v):
    d = number(v)
    if d is None or math.isinf(d) or d != math.floor(d):
        return None
    return int(d)


def conform(upload_id, header, rows, lookup):
    """rows: (row number, fields aligned with header).  Returns (rows, missing, rate_derived)."""
    missing = sorted(t for t in REQUIRED if t not in header)
    if missing:
        return [], missing, False
    pos = {t: header.index(t) for t in TITLES if t in header}
    out = []
    for no, fields in rows:
        def get(t):
            v = fields[pos[t]] if t in pos else None
            return None if v is None or v in NULL_TOKENS else v
        rec = {"upload_id": upload_id, "row": no}
        for t, c in TITLES.items():
            rec[c] = get(t)
        rec["discharges"] = whole(rec["discharges"])
        for c in ("charges", "payments", "rate"):
            rec[c] = number(rec[c])
        rec["extras"] = {t: (None if v in NULL_TOKENS else v) for t, v in zip(header, fields)
                         if t is not None and t not in TITLES}
        out.append(rec)
    derive = "Reimbursement Rate" not in header or any(r["rate"] is None for r in out)
    for r in out:
        if derive:
            r["rate"] = None if not r["charges"] or r["payments"] is None else r["payments"] / r["charges"]
        if "Medical Classification" not in header:
            r["classification"] = lookup.get(r["definition"], "Other")
    return out, missing, derive


def ingest_text_file(upload_id, lines, lookup):
    """lines: (line_no, text) of one file.  Returns (rows, bad, missing, rate_derived)."""
    clean = [(n, re.sub("\r$", "", t)) for n, t in sorted(lines)]
    clean = [(n, t) for n, t in clean if t != ""]
    if not clean:
        return None
    (hn, htext), data = clean[0], clean[1:]
    htext = htext[1:] if htext.startswith("\ufeff") else htext
    sep = "\t" if "\t" in htext else ","
    header = next(csv.reader([htext], delimiter=sep))
    parsed = [(n, next(csv.reader([t], delimiter=sep)), t) for n, t in data]
    missing = sorted(t for t in REQUIRED if t not in header)
    if missing:
        return [], [], missing, False
    good = [(n, f) for n, f, _ in parsed if len(f) == len(header)]
    bad = [(n, t) for n, f, t in parsed if len(f) != len(header)]
    rows, missing, derive = conform(upload_id, header, good, lookup)
    return rows, bad, missing, derive
