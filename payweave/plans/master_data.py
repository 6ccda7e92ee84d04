"""Master-data jobs: employees, companies, users and settings from the request
log, and the lookups resolving callers, tenants and path ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators import master_data as ops
from payweave.operators.admission import assign_ids
from payweave.plans.defaults import NOW
from payweave.session import apply_defaults
from payweave.sources.tables import ledger, read_table, requests, write_table


def _t(spark, source, name):
    return read_table(spark, source, name)


def _with_new_rows(table: DataFrame, rows: DataFrame, now) -> DataFrame:
    """``table`` and the new ``rows``, created at ``now``; columns they lack are null."""
    ts = F.lit(now).cast("timestamp")
    rows = rows.withColumn("created_at", ts).withColumn("updated_at", ts)
    return table.unionByName(rows.select(*[c for c in table.columns if c in rows.columns]),
                             allowMissingColumns=True)


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def validate_employee_requests(spark: SparkSession, source: str) -> DataFrame:
    """Blank required fields of employee requests."""
    return ops.validate_employee_requests(requests(spark, source))


def validate_company_requests(spark: SparkSession, source: str) -> DataFrame:
    """Company requests that do not name the company."""
    return ops.validate_company_requests(requests(spark, source))


def validate_user_requests(spark: SparkSession, source: str) -> DataFrame:
    """Names and email rules of registration and profile requests."""
    return ops.validate_user_requests(requests(spark, source))


def validate_setting_requests(spark: SparkSession, source: str) -> DataFrame:
    """Key, value and exchange-rate rules of settings writes."""
    return ops.validate_setting_requests(requests(spark, source))


def create_employees(spark: SparkSession, source: str) -> DataFrame:
    """Outcome and normalised values of each employee creation request."""
    return ops.create_employees(requests(spark, source)).drop("user_id")


def run_create_employees(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Provision companies for callers without one, then append the accepted
    employees (with new ids) to ``target/employees``; companies and users go
    to ``target/companies`` and ``target/users``."""
    reqs = requests(spark, source)
    users, companies = _t(spark, source, "users"), _t(spark, source, "companies")
    employees = _t(spark, source, "employees")
    ts = F.lit(now).cast("timestamp")
    new_co = assign_ids(ops.provision_companies(reqs, users), companies, ["first_seq"])
    write_table(new_co, f"{target}/provisioned")
    new_co = spark.read.parquet(f"{target}/provisioned")
    write_table(companies.unionByName(new_co.select(
        "id", F.col("company_name").alias("name"), F.lit(None).cast("string").alias("address"),
        F.col("company_email").alias("email"), F.lit(None).cast("string").alias("phone"),
        ts.alias("created_at"), ts.alias("updated_at"))), f"{target}/companies")
    moved = new_co.select(F.col("user_id").alias("id"), F.col("id").alias("_new_company"))
    write_table(users.join(moved, "id", "left").withColumn(
        "company_id", F.coalesce("_new_company", "company_id")).drop("_new_company"),
        f"{target}/users")
    made = ops.create_employees(reqs)
    accepted = made.where(F.col("reason").isNull()).join(
        new_co.select("user_id", F.col("id").alias("_co"), "first_seq"), "user_id", "left")
    accepted = accepted.withColumn("company_id", F.when(
        F.col("_co").isNotNull() & (F.col("seq") >= F.col("first_seq")), F.col("_co"))
        .otherwise(F.col("company_id")))
    rows = assign_ids(accepted, employees, ["seq"])
    write_table(employees.unionByName(rows.select(
        "id", "company_id", "name", "email", "phone", "position", "contract", "salary_cfa",
        "salary_usd", "start_date", ts.alias("created_at"), ts.alias("updated_at"))),
        f"{target}/employees")
    return {"companies_created": new_co.count(), "employees_created": rows.count()}


def provision_companies(spark: SparkSession, source: str) -> DataFrame:
    """New companies for callers without one who add a valid employee."""
    return ops.provision_companies(requests(spark, source), _t(spark, source, "users"))


PROVISION_COMPANIES_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, body FROM api_requests
           WHERE method = 'POST' AND path = '/api/employees' AND json_valid(body)
             AND json_type(body) = 'OBJECT'
             AND NOT regexp_full_match(coalesce(body->>'name', ''), '[\\s\\pZ\\x{feff}]*')
             AND NOT regexp_full_match(coalesce(body->>'position', ''), '[\\s\\pZ\\x{feff}]*')
             AND NOT regexp_full_match(coalesce(body->>'contract', ''), '[\\s\\pZ\\x{feff}]*')),
f AS (SELECT user_id, min(seq) AS first_seq FROM r GROUP BY 1)
SELECT f.user_id, f.first_seq, 'Entreprise de ' || u.first_name || ' ' || u.last_name AS company_name,
       u.email AS company_email
FROM f JOIN users u ON u.id = f.user_id WHERE u.company_id IS NULL
"""


def update_employees(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each full employee replacement."""
    return ops.update_employees(requests(spark, source), _t(spark, source, "employees")) \
        .select("seq", "employee_id", "reason")


def run_update_employees(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write the employees table with the winning replacements applied."""
    employees = _t(spark, source, "employees")
    out = ops.update_employees(requests(spark, source), employees)
    write_table(out, f"{target}/outcomes")
    out = spark.read.parquet(f"{target}/outcomes")
    write_table(ops.replaced_employees(employees, out, now), f"{target}/employees")
    return {"replaced": out.where("reason IS NULL").count()}


def delete_employees(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each employee deletion with the payments removed."""
    return ops.delete_employees(requests(spark, source), _t(spark, source, "employees"),
                                ledger(spark, source, ["id", "employee_id"]))


def run_delete_employees(spark: SparkSession, source: str, target: str) -> dict:
    """Write employees without the deleted ones and payments without theirs."""
    out = ops.delete_employees(requests(spark, source), _t(spark, source, "employees"),
                               ledger(spark, source, ["id", "employee_id"]))
    write_table(out, f"{target}/outcomes")
    gone = spark.read.parquet(f"{target}/outcomes").where("deleted") \
        .select(F.col("employee_id").alias("id"))
    write_table(_t(spark, source, "employees").join(gone, "id", "left_anti"),
                f"{target}/employees")
    write_table(ledger(spark, source).join(gone.withColumnRenamed("id", "employee_id"),
                                           "employee_id", "left_anti"),
                f"{target}/payments", partition_by=["payment_month"])
    return {"deleted": gone.count()}


def create_companies(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each company creation request."""
    return ops.create_companies(requests(spark, source), _t(spark, source, "users"))


def run_create_companies(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write one outcome per request, the companies with the new ones, and the users,
    whose callers now belong to the company they created."""
    users, companies = _t(spark, source, "users"), _t(spark, source, "companies")
    out = _written(create_companies(spark, source), f"{target}/outcomes")
    made = assign_ids(out.where("reason IS NULL"), companies, ["seq"])
    write_table(_with_new_rows(companies, made, now), f"{target}/companies")
    owners = made.select(F.col("user_id").alias("id"), F.col("id").alias("_new_company"))
    write_table(users.join(owners, "id", "left").withColumn(
        "company_id", F.coalesce("_new_company", "company_id")).select(*users.columns),
        f"{target}/users")
    return {"created": made.count()}


def update_companies(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each company replacement by a member."""
    return ops.update_companies(requests(spark, source), _t(spark, source, "users"),
                                _t(spark, source, "companies")).select("seq", "company_id",
                                                                       "reason")


def run_update_companies(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write one outcome per request and the companies with the winning replacements."""
    companies = _t(spark, source, "companies")
    out = _written(ops.update_companies(requests(spark, source), _t(spark, source, "users"),
                                        companies), f"{target}/outcomes")
    write_table(ops.replaced_companies(companies, out, now), f"{target}/companies")
    return {"replaced": out.where("reason IS NULL").count()}


# Companies removed by the default deletion run.
DELETED_COMPANIES = (2, 5, 999999)


def delete_companies(spark: SparkSession, source: str,
                     company_ids=DELETED_COMPANIES) -> DataFrame:
    """Remaining companies, users and employees after removing companies."""
    companies, users, employees = ops.delete_companies(
        _t(spark, source, "companies"), _t(spark, source, "users"),
        _t(spark, source, "employees"), list(company_ids))
    return (companies.select(F.lit("company").alias("kind"), "id",
                             F.col("id").alias("company_id"))
            .unionByName(users.select(F.lit("user").alias("kind"), "id", "company_id"))
            .unionByName(employees.select(F.lit("employee").alias("kind"), "id", "company_id")))


DELETE_COMPANIES_SQL = f"""
SELECT 'company' AS kind, id, id AS company_id FROM companies WHERE id NOT IN {DELETED_COMPANIES}
UNION ALL SELECT 'user', id, CASE WHEN company_id IN {DELETED_COMPANIES} THEN NULL ELSE company_id END FROM users
UNION ALL SELECT 'employee', id, CASE WHEN company_id IN {DELETED_COMPANIES} THEN NULL ELSE company_id END FROM employees
"""


def run_delete_companies(spark: SparkSession, source: str, target: str,
                         company_ids=DELETED_COMPANIES) -> None:
    """Write companies, users and employees as they are after removing companies."""
    names = ("companies", "users", "employees")
    for name, table in zip(names, ops.delete_companies(*[_t(spark, source, n) for n in names],
                                                       list(company_ids))):
        write_table(table, f"{target}/{name}")


def register_users(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each user registration."""
    return ops.register_users(requests(spark, source), _t(spark, source, "users")) \
        .select("seq", "email", "reason", "creates_company")


def run_register_users(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write one outcome per registration, and users and companies with the new ones."""
    users, companies = _t(spark, source, "users"), _t(spark, source, "companies")
    out = _written(ops.register_users(requests(spark, source), users), f"{target}/outcomes")
    made = assign_ids(out.where("creates_company"), companies, ["seq"])
    write_table(_with_new_rows(companies, made.select(
        "id", F.col("company_name").alias("name"),
        F.nullif("company_address", F.lit("")).alias("address")), now), f"{target}/companies")
    people = assign_ids(out.where("reason IS NULL"), users, ["seq"]) \
        .join(made.select("seq", F.col("id").alias("company_id")), "seq", "left")
    write_table(_with_new_rows(users, people, now), f"{target}/users")
    return {"users_created": people.count(), "companies_created": made.count()}


def update_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each profile replacement."""
    return ops.update_profiles(requests(spark, source), _t(spark, source, "users")) \
        .select("seq", "user_id", "reason")


def run_update_profiles(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write one outcome per profile replacement and the users with their new profiles."""
    users = _t(spark, source, "users")
    out = _written(ops.update_profiles(requests(spark, source), users), f"{target}/outcomes")
    write_table(ops.replaced_profiles(users, out, now), f"{target}/users")
    return {"accepted": out.where("reason IS NULL").count()}


def email_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Registration and profile requests whose email belongs to another user."""
    return ops.email_conflicts(requests(spark, source), _t(spark, source, "users"))


def upsert_settings(spark: SparkSession, source: str) -> DataFrame:
    """The settings table after the logged writes."""
    apply_defaults(spark)
    out = ops.upsert_outcomes(requests(spark, source))
    return ops.upsert_settings(_t(spark, source, "app_settings"), out, NOW).select("key", "value")


def run_upsert_settings(spark: SparkSession, source: str, target: str, now=NOW) -> dict:
    """Write one outcome per settings write and the new settings table."""
    out = ops.upsert_outcomes(requests(spark, source))
    write_table(out, f"{target}/outcomes")
    out = spark.read.parquet(f"{target}/outcomes")
    write_table(ops.upsert_settings(_t(spark, source, "app_settings"), out, now),
                f"{target}/settings")
    return {"written": out.where("reason IS NULL").count()}


def delete_settings(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of each settings deletion."""
    return ops.delete_settings(requests(spark, source), _t(spark, source, "app_settings"))


def run_delete_settings(spark: SparkSession, source: str, target: str) -> dict:
    """Write one outcome per deletion and the settings table without the deleted keys."""
    out = _written(delete_settings(spark, source), f"{target}/outcomes")
    write_table(_t(spark, source, "app_settings").join(out.where("deleted"), "key", "left_anti"),
                f"{target}/settings")
    return {"deleted": out.where("deleted").count()}


DELETE_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, substr(path, 15) AS key FROM api_requests
           WHERE method = 'DELETE' AND path LIKE '/api/settings/_%'),
f AS (SELECT r.key, min(seq) AS first FROM r JOIN app_settings s ON s.key = r.key GROUP BY 1)
SELECT r.seq, r.key, coalesce(r.seq = f.first, false) AS deleted,
       CASE WHEN coalesce(r.seq = f.first, false) THEN NULL ELSE 'not_found' END AS reason
FROM r LEFT JOIN f ON f.key = r.key
"""


def get_settings(spark: SparkSession, source: str) -> DataFrame:
    """Settings read by key, and full listings."""
    return ops.get_settings(requests(spark, source), _t(spark, source, "app_settings"))


GET_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, path FROM api_requests WHERE method = 'GET' AND path LIKE '/api/settings%'),
k AS (SELECT seq, CASE WHEN path = '/api/settings/exchange-rate' THEN 'usd_to_xof' ELSE substr(path, 15) END AS key
      FROM r WHERE path LIKE '/api/settings/_%')
SELECT k.seq, k.key, s.value, s.key IS NOT NULL AS found FROM k LEFT JOIN app_settings s ON s.key = k.key
UNION ALL
SELECT r.seq, s.key, s.value, true FROM r, app_settings s WHERE r.path = '/api/settings'
"""


def lookup_employees(spark: SparkSession, source: str) -> DataFrame:
    """Employees named in request paths, within the caller's company."""
    return ops.lookup_employees(requests(spark, source), _t(spark, source, "employees"))


LOOKUP_EMPLOYEES_SQL = """
WITH r AS (SELECT DISTINCT seq, company_id, CAST(split_part(path, '/', 4) AS BIGINT) AS employee_id
           FROM api_requests WHERE regexp_full_match(path, '/api/employees/[0-9]+'))
SELECT r.seq, r.employee_id, coalesce(e.company_id = r.company_id, false) AS found,
       CASE WHEN e.company_id = r.company_id THEN e.name END AS name,
       CASE WHEN e.company_id = r.company_id THEN e.position END AS position
FROM r LEFT JOIN employees e ON e.id = r.employee_id
"""


def lookup_users(spark: SparkSession, source: str) -> DataFrame:
    """Each request's caller with profile and current tenant."""
    return ops.lookup_users(requests(spark, source), _t(spark, source, "users"))


LOOKUP_USERS_SQL = """
SELECT r.seq, r.user_id, u.id IS NOT NULL AS found, u.first_name, u.last_name, u.email,
       u.company_id, u.id IS NOT NULL AND r.company_id IS DISTINCT FROM u.company_id AS tenant_mismatch
FROM (SELECT DISTINCT seq, user_id, company_id FROM api_requests) r LEFT JOIN users u ON u.id = r.user_id
"""


def company_of_users(spark: SparkSession, source: str) -> DataFrame:
    """Each user's company, for users whose company exists."""
    return ops.company_of_users(_t(spark, source, "users"), _t(spark, source, "companies"))


COMPANY_OF_USERS_SQL = """
SELECT u.id AS user_id, c.id AS company_id, c.name AS company_name, c.email AS company_email
FROM users u JOIN companies c ON c.id = u.company_id
"""


def check_membership(spark: SparkSession, source: str) -> DataFrame:
    """Whether each caller may act on the company its request names."""
    return ops.check_membership(requests(spark, source), _t(spark, source, "users"),
                                _t(spark, source, "companies"))


CHECK_MEMBERSHIP_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, CAST(split_part(path, '/', 4) AS BIGINT) AS company_id
           FROM api_requests WHERE regexp_full_match(path, '/api/companies/[0-9]+'))
SELECT r.seq, r.company_id,
       CASE WHEN u.company_id IS NULL OR u.company_id <> r.company_id THEN 'access_denied'
            WHEN c.id IS NULL THEN 'company_not_found' ELSE 'ok' END AS outcome
FROM r LEFT JOIN users u ON u.id = r.user_id LEFT JOIN companies c ON c.id = r.company_id
"""


def lookup_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments named in request paths, within the caller's company."""
    return ops.lookup_payments(requests(spark, source),
                               ledger(spark, source, ["id", "employee_id", "date", "status",
                                                      "reference"]),
                               _t(spark, source, "employees"))


LOOKUP_PAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, company_id, CAST(split_part(path, '/', 4) AS BIGINT) AS payment_id
           FROM api_requests WHERE regexp_full_match(path, '/api/payments/[0-9]+')),
j AS (SELECT r.*, e.company_id = r.company_id AND e.company_id IS NOT NULL AS ok, e.name, e.start_date,
             e.created_at AS eca, p.date, p.status, p.reference
      FROM r LEFT JOIN (SELECT DISTINCT id, employee_id, date, status, reference FROM payments) p
             ON p.id = r.payment_id
      LEFT JOIN employees e ON e.id = p.employee_id)
SELECT seq, payment_id, coalesce(ok, false) AS found,
       CASE WHEN ok THEN name END AS employee_name, CASE WHEN ok THEN start_date END AS start_date,
       CASE WHEN ok THEN eca END AS employee_created_at, CASE WHEN ok THEN date END AS date,
       CASE WHEN ok THEN status END AS status, CASE WHEN ok THEN reference END AS reference
FROM j
"""
