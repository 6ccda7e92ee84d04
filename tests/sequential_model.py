"""A row-by-row model of payment admission, written independently of the Spark
plan: requests are replayed one at a time in arrival order against an
in-memory ledger, as the service handles them."""

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

SPACE = r"[\s   -     　﻿]"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def unique(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def parse_body(text):
    if text is None:
        return {}
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def trim(s):
    return re.sub(rf"^{SPACE}+|{SPACE}+$", "", s)


def integer(v):
    t = as_text(v)
    if t is None:
        return None
    t = trim(t)
    return int(t) if re.fullmatch(r"-?[0-9]+", t) else None


def number(v):
    t = as_text(v)
    if t is None:
        return None
    t = trim(t)
    return float(t) if DECIMAL.fullmatch(t) else None


def real_date(v):
    t = as_text(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def hire_at(emp):
    if emp["start_date"] is not None:
        return dt.datetime.combine(emp["start_date"], dt.time())
    ca = emp["created_at"]
    return ca.replace(tzinfo=None) if ca is not None else None


def admit_requests(folder, as_of):
    """(reason, reference) by (seq, position in its batch or None), in arrival order."""
    reqs = sorted(unique(load(folder, "api_requests"), "seq"), key=lambda r: r["seq"])
    ledger = unique(load(folder, "payments"), "id")
    employees = {e["id"]: e for e in load(folder, "employees")}
    salaries = {(p["employee_id"], p["date"].strftime("%Y-%m")) for p in ledger
                if (p["type"] or "salary") == "salary"}
    top = {}
    for p in ledger:
        parts = (p["reference"] or "").split("-")
        if p["reference"] and p["reference"].startswith("PAY-") and len(parts) >= 2:
            n = int(parts[2]) if len(parts) == 3 and re.fullmatch(r"[0-9]+", parts[2]) else 0
            top[parts[1]] = max(top.get(parts[1], 0), n)
    def reject(r, b, listed):
        """Why a request's shared fields, or any listed employee of a batch, fail."""
        if b is None or not (number(b.get("amountCFA")) or 0) > 0 \
                or not (number(b.get("amountUSD")) or 0) > 0 or not real_date(b.get("date")):
            return "invalid_input"
        if not listed and not integer(b.get("employeeId")):
            return "invalid_input"
        for e in listed or [b.get("employeeId")]:
            emp = employees.get(integer(e))
            if emp is None or emp["company_id"] is None or emp["company_id"] != r["company_id"]:
                return "employee_not_found"
        return None

    def admit(b, emp_id):
        date = real_date(b["date"])
        hired = hire_at(employees[emp_id])
        if hired is not None and dt.datetime.combine(date, dt.time()) < hired:
            return "before_hire_date", None
        typ = as_text(b.get("type")) or "salary"
        month = date.strftime("%Y-%m")
        if typ == "salary" and (emp_id, month) in salaries:
            return "duplicate_salary", None
        status = "pending" if date > as_of else (as_text(b.get("status")) or "paid")
        if typ not in ("salary", "bonus", "overtime", "custom") or \
                status not in ("paid", "pending", "processing"):
            return "constraint_violation", None
        if typ == "salary":
            salaries.add((emp_id, month))
        year = str(date.year)
        top[year] = top.get(year, 0) + 1
        return None, f"PAY-{year}-{top[year]:03d}"

    out = {}
    for r in reqs:
        if r["method"] != "POST" or r["path"] not in ("/api/payments", "/api/payments/batch"):
            continue
        b = parse_body(r["body"])
        if r["path"] == "/api/payments":
            reason = reject(r, b, [])
            out[r["seq"], None] = (reason, None) if reason else admit(b, integer(b["employeeId"]))
            continue
        listed = b.get("employeeIds") if b is not None else None
        if not isinstance(listed, list):
            continue
        refused = listed and reject(r, b, listed)
        for i, e in enumerate(listed):
            out[r["seq"], i] = ("batch_rejected", None) if refused else admit(b, integer(e))
    return out


def patch_payments(reqs, ledger, employees, as_of):
    """(reason, merged values) of each payment update by seq, and the ledger after all of them."""
    ledger = {p["id"]: dict(p, type=p["type"] or "salary") for p in unique(ledger, "id")}
    employees = {e["id"]: e for e in employees}
    out = {}
    for r in sorted(unique(reqs, "seq"), key=lambda r: r["seq"]):
        target = re.fullmatch(r"/api/payments/([0-9]+)", r["path"])
        if r["method"] == "PUT" and target:
            out[r["seq"]] = _patch(r, ledger, employees, int(target[1]), as_of)
    return out, ledger


def _patch(r, ledger, employees, payment_id, as_of):
    b = parse_body(r["body"])
    if b is None:
        return "invalid_input", None
    old = ledger.get(payment_id)
    emp = employees.get(old["employee_id"]) if old else None
    if emp is None or emp["company_id"] is None or emp["company_id"] != r["company_id"]:
        return "payment_not_found", None
    new, bad = dict(old), False
    for field, column in (("amountCFA", "amount_cfa"), ("amountUSD", "amount_usd")):
        text = as_text(b.get(field))
        if text in (None, "") or number(text) == 0:
            continue
        value = decimal.Decimal(trim(text)) if number(text) is not None else None
        if column == "amount_cfa":
            new[column] = None if value is None else int(value)
            bad = bad or value is None or abs(value) >= 2 ** 63
        else:
            new[column] = None if value is None else value.quantize(decimal.Decimal("0.01"), "ROUND_HALF_UP")
            bad = bad or value is None or abs(new[column]) >= 10 ** 10
    status, kind, date = (as_text(b.get(f)) for f in ("status", "type", "date"))
    if date:
        new["date"] = real_date(date)
        hired = hire_at(emp)
        if new["date"] and hired and dt.datetime.combine(new["date"], dt.time()) < hired:
            return "before_hire_date", None
        new["status"] = "pending" if new["date"] and new["date"] > as_of else status or "paid"
        bad = bad or new["date"] is None
    elif status is not None:
        new["status"] = status
    new["type"] = kind or new["type"]
    if new["type"] == "salary" and new["date"] and any(
            p["id"] != payment_id and p["employee_id"] == old["employee_id"] and p["type"] == "salary"
            and p["date"].strftime("%Y-%m") == new["date"].strftime("%Y-%m") for p in ledger.values()):
        return "duplicate_salary", None
    if bad or new["status"] not in ("paid", "pending", "processing") \
            or new["type"] not in ("salary", "bonus", "overtime", "custom"):
        return "constraint_violation", None
    ledger[payment_id] = new
    return None, tuple(new[c] for c in ("amount_cfa", "amount_usd", "date", "status", "type", "reference"))
