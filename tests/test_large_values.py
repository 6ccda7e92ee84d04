"""Values at the edge of their types: kept exactly or refused, never altered. All rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from payweave.functions import cents_half_up, js_number_text
from payweave.operators import admission, master_data, quality, reports
from payweave.schemas import API_REQUESTS, EMPLOYEES, PAYMENTS
from payweave.sources.requests import is_json_object, route_of

NOW = dt.datetime(2026, 5, 1)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def request(seq, method, path, body):
    return {"seq": seq, "received_at": NOW, "user_id": 1, "company_id": 1, "method": method,
            "path": path, "body": json.dumps(body)}


def column(spark, values, kind, make):
    rows = spark.createDataFrame(list(enumerate(values)), f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(make(F.col("v"))).collect()]


def test_large_conversions_are_not_clamped(spark):
    assert column(spark, [1e20, 1e17, 2.675, 0.125, -0.125], "double", cents_half_up) \
        == [1e20, 1e17, 2.68, 0.13, -0.12]


def test_numbers_in_shortest_decimal_form(spark):
    values = ["238.0", "0.0005", "12345678.5", "1e20", "1e3", "0.1", "-7.25", "word"]
    assert column(spark, values, "string", js_number_text) \
        == ["238", "0.0005", "12345678.5", "100000000000000000000", "1000", "0.1", "-7.25", "word"]


def test_text_after_an_object_is_not_an_object(spark):
    values = ['{"a": 1}', '{"a": 1} x', '{"a": 1}, {}', "[1]", "{", ""]
    assert column(spark, values, "string", is_json_object) == [True] + [False] * 5


def test_long_settings_keys_stay_whole(spark):
    path = "/api/settings/" + "k" * (1 << 21)
    assert len(column(spark, [path], "string", lambda p: route_of(F.lit("GET"), p)[1])[0]) == 1 << 21


def test_last_month_and_long_counters(spark):
    payments = table(spark, PAYMENTS, *[
        {"id": i, "date": dt.date(9999, 12, 31), "reference": f"PAY-9999-{n}"}
        for i, n in enumerate(["007", "9" * 20, "9" * 50])])
    assert reports.filter_months(payments, ["9999-12"]).count() == 3
    assert [tuple(r) for r in quality.max_references(payments).collect()] == [("9999", 7)]


def test_amounts_beyond_the_ledger_are_refused(spark):
    employees = table(spark, EMPLOYEES, {"id": 5, "company_id": 1, "created_at": dt.datetime(2020, 1, 1)})
    body = {"employeeId": 5, "amountCFA": 1000, "amountUSD": 2, "date": "2026-05-01", "type": "bonus"}
    log = table(spark, API_REQUESTS,
                request(1, "POST", "/api/payments", body | {"amountUSD": 1e11}),
                request(2, "POST", "/api/payments", body | {"amountCFA": 1e20}),
                request(3, "POST", "/api/payments", body))
    found = admission.admit_payment_requests(log, table(spark, PAYMENTS), employees, NOW.date())
    assert {r.seq: r.reason for r in found.collect()} \
        == {1: "constraint_violation", 2: "constraint_violation", 3: None}


def test_replaced_employees_keep_zero_and_absent_salaries_apart(spark):
    employees = table(spark, EMPLOYEES, *[
        {"id": i, "company_id": 1, "name": "Old", "salary_cfa": 9, "created_at": NOW} for i in (1, 2)])
    body = {"name": "New", "position": "Cook", "contract": "CDI"}
    log = table(spark, API_REQUESTS, request(1, "PUT", "/api/employees/1", body),
                request(2, "PUT", "/api/employees/2", body | {"salaryCFA": 0, "salaryUSD": 12.5}))
    found = master_data.replaced_employees(
        employees, master_data.update_employees(log, employees), NOW).orderBy("id").collect()
    assert [(r.name, r.salary_cfa) for r in found] == [("New", None), ("New", 0)]


def test_every_settings_key_can_be_deleted(spark):
    settings = spark.createDataFrame([("exchange-rate", "1")], "key string, value string")
    log = table(spark, API_REQUESTS, request(1, "DELETE", "/api/settings/exchange-rate", None))
    assert [r.deleted for r in master_data.delete_settings(log, settings).collect()] == [True]
