import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from payweave import schemas
from payweave.operators import master_data as ops
from payweave.plans import master_data as jobs
from tests.compare import assert_same

CASES = [
    (jobs.provision_companies, jobs.PROVISION_COMPANIES_SQL),
    (jobs.delete_companies, jobs.DELETE_COMPANIES_SQL),
    (jobs.delete_settings, jobs.DELETE_SETTINGS_SQL),
    (jobs.get_settings, jobs.GET_SETTINGS_SQL),
    (jobs.lookup_employees, jobs.LOOKUP_EMPLOYEES_SQL),
    (jobs.lookup_users, jobs.LOOKUP_USERS_SQL),
    (jobs.company_of_users, jobs.COMPANY_OF_USERS_SQL),
    (jobs.check_membership, jobs.CHECK_MEMBERSHIP_SQL),
    (jobs.lookup_payments, jobs.LOOKUP_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


REQUESTS = "seq bigint, received_at timestamp, user_id bigint, company_id bigint, method string, " \
           "path string, query string, body string"
T = dt.datetime(2025, 1, 20, 10)


def _reqs(spark, rows):
    return spark.createDataFrame([(i + 1, T, u, c, m, p, None, b)
                                  for i, (u, c, m, p, b) in enumerate(rows)], REQUESTS)


def test_employee_validation_and_blank_spaces(spark):
    # Names made of no-break and ideographic spaces are blank (made-up requests).
    reqs = _reqs(spark, [
        (1, 1, "POST", "/api/employees", '{"name": "\\u00a0\\u3000", "position": "x", "contract": "CDI"}'),
        (1, 1, "POST", "/api/employees", '{"name": "A", "position": "x", "contract": "cdi"}'),
        (1, 1, "POST", "/api/employees", '{"name": "A", "position": "x", "contract": "CDI", '
                                         '"email": "", "salaryCFA": 0, "startDate": "2024-01-02"}'),
        (1, 1, "POST", "/api/employees", '{"name": "A", '),
    ])
    out = {r["seq"]: r for r in ops.create_employees(reqs).collect()}
    assert out[1]["reason"] == "invalid_input"
    assert out[2]["reason"] == "constraint_violation"
    assert out[3]["reason"] is None and out[3]["email"] is None and out[3]["salary_cfa"] is None
    assert out[3]["start_date"] == dt.date(2024, 1, 2)
    assert out[4]["reason"] == "invalid_input"
    v = {r["seq"]: r["errors"] for r in ops.validate_employee_requests(reqs).collect()}
    assert v[1] == ["name_required"] and v[4] == ["invalid_json"]


def test_user_email_rules(spark):
    users = spark.createDataFrame([(1, "A", "B", "a@x.io", None, None)],
                                  "id bigint, first_name string, last_name string, email string, "
                                  "phone string, company_id bigint")
    # Made-up registrations.
    reqs = _reqs(spark, [
        (9, None, "POST", "/api/auth/register", '{"firstName": "C", "lastName": "D", "email": "a@x.io"}'),
        (9, None, "POST", "/api/auth/register", '{"firstName": "C", "lastName": "D", "email": "c@x.io"}'),
        (9, None, "POST", "/api/auth/register", '{"firstName": "C", "lastName": "D", "email": "c@x.io"}'),
        (9, None, "POST", "/api/auth/register", '{"firstName": "C", "lastName": "D", "email": "c@@x.io"}'),
        (9, None, "POST", "/api/auth/register", '{"firstName": "C", "lastName": "D", "email": "A@x.io", '
                                                '"companyName": "Co"}'),
    ])
    out = {r["seq"]: (r["reason"], r["creates_company"])
           for r in ops.register_users(reqs, users).collect()}
    assert out == {1: ("email_taken", False), 2: (None, False), 3: ("email_taken", False),
                   4: ("invalid_input", False), 5: (None, True)}


def test_settings_write_text_and_last_wins(spark):
    settings = spark.createDataFrame([("usd_to_xof", "600", None), ("a", "1", None)],
                                     "key string, value string, updated_at timestamp")
    reqs = _reqs(spark, [
        (1, 1, "PUT", "/api/settings/exchange-rate", '{"value": 612.0}'),
        (1, 1, "PUT", "/api/settings/exchange-rate", '{"value": -5}'),
        (1, 1, "PUT", "/api/settings/b", '{"value": "15.0"}'),
        (1, 1, "PUT", "/api/settings/b", '{"value": null}'),
        (1, 1, "PUT", "/api/settings/a", '{"value": 1e3}'),
    ])
    out = ops.upsert_outcomes(reqs)
    reasons = {r["seq"]: r["reason"] for r in out.collect()}
    assert reasons == {1: None, 2: "invalid_rate", 3: None, 4: "invalid_input", 5: None}
    table = {r["key"]: r["value"] for r in ops.upsert_settings(settings, out, T).collect()}
    assert table == {"usd_to_xof": "612", "a": "1000", "b": "15.0"}


def test_delete_companies_laws(spark, sf):
    out = jobs.delete_companies(spark, sf, [1, 2])
    assert out.where(F.col("company_id").isin(1, 2)).count() == 0
    users = spark.read.parquet(f"{sf}/users.parquet").count()
    assert out.where("kind = 'user'").count() == users


@pytest.fixture
def company_tables(spark, tmp_path):
    """A folder with two users, one company and made-up requests, and a place for results."""
    old = dt.datetime(2024, 1, 1)
    tables = {
        "users": [(1, "A", "B", "a@x.io", None, 7, old, old), (2, "C", "D", "c@x.io", None, None, old, old)],
        "companies": [(7, "Seven", "Road 1", None, None, old, old)],
        "employees": [(4, 7, "E", None, None, "p", "CDI", None, None, None, old, old)],
        "app_settings": [("exchange-rate", "1", old), ("kept", "2", old)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    register = '{"firstName": "N", "lastName": "M", "email": "%s", "companyName": "%s"}'
    _reqs(spark, [
        (2, None, "POST", "/api/companies", '{"name": "New", "address": ""}'),
        (2, None, "POST", "/api/companies", '{"name": "Again"}'),
        (1, 7, "PUT", "/api/companies/7", '{"name": "First"}'),
        (1, 7, "PUT", "/api/companies/7", '{"name": "Last", "phone": "12"}'),
        (None, None, "POST", "/api/auth/register", register % ("n@x.io", "")),
        (None, None, "POST", "/api/auth/register", register % ("m@x.io", "Firm")),
        (None, None, "POST", "/api/auth/register", register % ("m@x.io", "Other")),
        (1, 7, "DELETE", "/api/settings/exchange-rate", None),
    ]).write.parquet(f"{tmp_path}/in/api_requests.parquet")
    return f"{tmp_path}/in", f"{tmp_path}/out"


def _rows(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_created_companies_are_written_with_their_owner(spark, company_tables):
    source, out = company_tables
    assert jobs.run_create_companies(spark, source, out, T) == {"created": 1}
    new = spark.read.parquet(f"{out}/companies").where("id = 8").first()
    assert (new.name, new.address, new.created_at) == ("New", None, T)
    assert _rows(spark, f"{out}/users", "id", "company_id") == [(1, 7), (2, 8)]


def test_last_company_replacement_is_written(spark, company_tables):
    source, out = company_tables
    assert jobs.run_update_companies(spark, source, out, T) == {"replaced": 1}
    row = spark.read.parquet(f"{out}/companies").first()
    assert (row.id, row.name, row.address, row.phone, row.updated_at) == (7, "Last", None, "12", T)


def test_registered_users_join_the_company_they_name(spark, company_tables):
    source, out = company_tables
    assert jobs.run_register_users(spark, source, out, T) == {"users_created": 2,
                                                              "companies_created": 1}
    users = {r.email: (r.id, r.company_id) for r in spark.read.parquet(f"{out}/users").collect()}
    assert users == {"a@x.io": (1, 7), "c@x.io": (2, None), "n@x.io": (3, None), "m@x.io": (4, 8)}
    assert _rows(spark, f"{out}/companies", "id", "name") == [(7, "Seven"), (8, "Firm")]


def test_deleted_settings_and_companies_are_gone_from_the_written_tables(spark, company_tables):
    source, out = company_tables
    assert jobs.run_delete_settings(spark, source, f"{out}/s") == {"deleted": 1}
    assert _rows(spark, f"{out}/s/settings", "key", "value") == [("kept", "2")]
    jobs.run_delete_companies(spark, source, f"{out}/c", [7])
    assert spark.read.parquet(f"{out}/c/companies").count() == 0
    assert _rows(spark, f"{out}/c/employees", "id", "company_id") == [(4, None)]
    users = spark.read.parquet(f"{out}/c/users")
    assert users.count() == 2 and users.where("company_id IS NOT NULL").count() == 0


def test_request_numbers_are_in_shortest_form_and_text_is_as_sent(spark):
    from payweave.sources.requests import parse_requests
    reqs = _reqs(spark, [(1, 1, "POST", "/api/payments", '{"amountCFA": 238.0, "amountUSD": "238.0", '
                                                         '"employeeId": 12345678.5, "type": 0.0005}')])
    row = parse_requests(reqs).first()
    assert (row.amount_cfa, row.amount_usd, row.employee_id, row.type) == \
        ("238", "238.0", "12345678.5", "0.0005")


def test_profile_changes_equal_a_replay_one_by_one(spark, tmp_path):
    # Made-up users and requests; two users share an email from the start.
    rng = random.Random(5)
    old = dt.datetime(2024, 1, 1)
    held = {i: f"e{min(i, 6)}@x.io" for i in range(1, 8)}
    wanted = [(rng.randint(1, 8), f"e{rng.randint(1, 9)}@x.io") for _ in range(150)]
    spark.createDataFrame([(i, "A", "B", e, "1", None, old, old) for i, e in held.items()],
                          schemas.USERS).write.parquet(f"{tmp_path}/users.parquet")
    _reqs(spark, [(u, None, "PUT", "/api/auth/profile",
                   '{"firstName": "C", "lastName": "D", "email": "%s", "phone": ""}' % e)
                  for u, e in wanted]).write.parquet(f"{tmp_path}/api_requests.parquet")
    want, changed = {}, set()
    for seq, (user, email) in enumerate(wanted, 1):
        if user not in held:
            want[seq] = "user_not_found"
        elif any(e == email and u != user for u, e in held.items()):
            want[seq] = "email_taken"
        else:
            want[seq], held[user] = None, email
            changed.add(user)
    jobs.run_update_profiles(spark, str(tmp_path), f"{tmp_path}/out", T)
    got = spark.read.parquet(f"{tmp_path}/out/outcomes").collect()
    assert {r.seq: r.reason for r in got} == want
    users = spark.read.parquet(f"{tmp_path}/out/users").collect()
    assert {u.id: u.email for u in users} == held
    assert {u.id for u in users if u.phone is None and u.updated_at == T} == changed
