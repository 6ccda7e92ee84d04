"""Checks of logged requests against a loop over the log, on ordinary and on odd tables."""

import re
from collections import Counter, defaultdict

import pytest

from payweave.plans import admission, master_data
from payweave.sources.requests import parse_requests
from payweave.sources.tables import requests
from tests.sequential_model import (SPACE, admit_requests, as_text, integer, load, number, parse_body,
                                    real_date, unique)


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def _log(source, *routes):
    """(request, parsed body, path target) of the routes, in order of arrival."""
    for r in sorted(unique(load(source, "api_requests"), "seq"), key=lambda r: r["seq"]):
        for route in routes:
            method, path = route.split(" ")
            found = re.fullmatch(path.replace("{id}", "([0-9]+)").replace("{key}", "(.+)"), r["path"])
            if r["method"] == method and found:
                yield r, parse_body(r["body"]), found.groups()


def _blank(value):
    return value is None or re.fullmatch(rf"{SPACE}*", as_text(value)) is not None


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _with_valid(errors):
    return {seq: (found, not found) for seq, found in errors.items()}


def test_payment_input(spark, source):
    errors = {}
    for r, b, _ in _log(source, "POST /api/payments"):
        errors[r["seq"]] = ["invalid_json"] if b is None else [
            e for e, bad in (("employee_id_required", not integer(b.get("employeeId"))),
                             ("amount_cfa_invalid", not (number(b.get("amountCFA")) or 0) > 0),
                             ("amount_usd_invalid", not (number(b.get("amountUSD")) or 0) > 0),
                             ("date_invalid", real_date(b.get("date")) is None)) if bad]
    assert _rows(admission.validate_payment_requests(spark, source)) == _with_valid(errors)


def test_company_and_user_input(spark, source):
    errors = {r["seq"]: ["invalid_json"] if b is None else ["name_required"] * _blank(b.get("name"))
              for r, b, _ in _log(source, "POST /api/companies", "PUT /api/companies/{id}")}
    assert _rows(master_data.validate_company_requests(spark, source)) == _with_valid(errors)
    errors = {}
    for r, b, _ in _log(source, "POST /api/auth/register", "PUT /api/auth/profile"):
        if b is None:
            errors[r["seq"]] = ["invalid_json"]
            continue
        email = as_text(b.get("email"))
        part = rf"(?:(?!{SPACE})[^@])+"
        errors[r["seq"]] = [e for e, bad in (
            ("first_name_required", _blank(b.get("firstName"))),
            ("last_name_required", _blank(b.get("lastName"))), ("email_required", _blank(email)),
            ("email_invalid", not _blank(email) and not re.fullmatch(rf"{part}@{part}\.{part}", email)))
            if bad]
    assert _rows(master_data.validate_user_requests(spark, source)) == _with_valid(errors)


def test_setting_input(spark, source):
    want = {}
    for r, b, key in _log(source, "PUT /api/settings/{key}"):
        key = "usd_to_xof" if key[0] == "exchange-rate" else key[0]
        value = b and b.get("value")
        errors = ["invalid_json"] if b is None else [e for e, bad in (
            ("key_required", _blank(key)), ("key_too_long", len(key) > 255),
            ("value_required", value is None),
            ("rate_invalid", key == "usd_to_xof" and not (number(value) or 0) > 0)) if bad]
        want[r["seq"]] = (key, errors, not errors)
    assert _rows(master_data.validate_setting_requests(spark, source)) == want


def test_ownership_and_salary_conflicts(spark, source):
    companies = {e["id"]: e["company_id"] for e in load(source, "employees")}
    held = defaultdict(list)
    for p in unique(load(source, "payments"), "id"):
        if (p["type"] or "salary") == "salary":
            held[p["employee_id"], p["date"].strftime("%Y-%m")].append(p["id"])
    owned, conflicts = {}, {}
    for r, b, _ in _log(source, "POST /api/payments"):
        employee = integer((b or {}).get("employeeId"))
        if employee:
            owned[r["seq"]] = (employee, companies.get(employee) is not None
                               and companies[employee] == r["company_id"])
        date = real_date((b or {}).get("date"))
        ids = held.get((employee, date and date.strftime("%Y-%m")))
        if ids and as_text(b.get("type")) in (None, "salary"):
            conflicts[r["seq"]] = (employee, date.strftime("%Y-%m"), min(ids), len(ids))
    assert _rows(admission.check_ownership(spark, source)) == owned
    assert _rows(admission.salary_conflicts(spark, source)) == conflicts


def test_email_conflicts(spark, source):
    users = defaultdict(list)
    for u in load(source, "users"):
        users[u["email"]].append(u["id"])
    want = {}
    for r, b, _ in _log(source, "POST /api/auth/register", "PUT /api/auth/profile"):
        email = as_text((b or {}).get("email"))
        others = [u for u in users.get(email, []) if r["method"] == "POST" or u != r["user_id"]]
        if others:
            want[r["seq"]] = (email, min(others))
    assert _rows(master_data.email_conflicts(spark, source)) == want


def test_batch_summary(spark, source):
    total, created = Counter(), Counter()
    for (seq, position), (reason, _) in admit_requests(source, admission.AS_OF).items():
        if position is not None:
            total[seq] += 1
            created[seq] += reason is None
    want = {r["seq"]: (total[r["seq"]], created[r["seq"]], total[r["seq"]] - created[r["seq"]],
                       created[r["seq"]] > 0) for r, _, _ in _log(source, "POST /api/payments/batch")}
    assert _rows(admission.batch_summary(spark, source)) == want


def test_deleted_employees(spark, source):
    companies = {e["id"]: e["company_id"] for e in load(source, "employees")}
    payments = Counter(p["employee_id"] for p in unique(load(source, "payments"), "id"))
    want = {}
    for r, _, (employee,) in _log(source, "DELETE /api/employees/{id}"):
        employee = int(employee)
        gone = companies.get(employee) is not None and companies[employee] == r["company_id"]
        want[r["seq"]] = (employee, gone, None if gone else "employee_not_found",
                          payments[employee] if gone else 0)
        if gone:
            del companies[employee]
    assert _rows(master_data.delete_employees(spark, source)) == want


def test_whole_numbers_keep_their_digits(spark, source):
    log = requests(spark, source).limit(1).selectExpr(
        "seq", "received_at", "user_id", "company_id", "'POST' AS method", "'/api/payments' AS path",
        "query", "'{\"amountCFA\": 9007199254740993, \"amountUSD\": 12.50}' AS body")
    row = parse_requests(log).first()
    assert (row["amount_cfa"], row["amount_usd"]) == ("9007199254740993", "12.5")
