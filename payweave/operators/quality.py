"""Ledger quality: month keys, migration, duplicate salaries and their repair,
schema constraint, key and reference checks, and the ledger change merge.

Duplicate-salary groups are found by aggregation (which combines map-side,
so one employee with very many salaries in a month stays cheap) and joined
back to the rows; no window runs over a whole (employee, month) group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweave.functions import month_key, with_month_keys_cols
from payweave.schemas import CONTRACTS, LEDGER_COLUMNS, PAYMENT_STATUSES, PAYMENT_TYPES


def is_salary(type_col: Column) -> Column:
    """Salary, with a null type counting as salary."""
    return F.coalesce(type_col, F.lit("salary")) == "salary"


def with_month_keys(payments: DataFrame) -> DataFrame:
    """Recompute ``payment_month`` from date and ``salary_month`` for salaries."""
    pm, sm = with_month_keys_cols(F.col("date"), F.col("type"))
    return payments.withColumn("payment_month", pm).withColumn("salary_month", sm)


def migrate_payments(legacy: DataFrame) -> DataFrame:
    """Idempotent backfill: null or missing type becomes salary; month keys recomputed."""
    df = legacy
    if "type" not in df.columns:
        df = df.withColumn("type", F.lit(None).cast("string"))
    df = df.withColumn("type", F.coalesce("type", F.lit("salary")))
    return with_month_keys(df)


def salary_groups(payments: DataFrame) -> DataFrame:
    """(employee_id, month, count) of salaries per employee and month.

    The ledger must hold each payment once (see ``sources.tables.ledger``);
    the count is then the number of distinct salary ids.
    """
    return (payments.where(is_salary(F.col("type")))
            .groupBy("employee_id", month_key(F.col("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def duplicate_salaries(payments: DataFrame) -> DataFrame:
    """Employee and month pairs holding more than one salary."""
    return salary_groups(payments).where(F.col("count") > 1)


def duplicate_salary_count(payments: DataFrame) -> DataFrame:
    """One row: the number of duplicate groups and the salary ids inside them."""
    return (duplicate_salaries(payments)
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_in_groups")))


def _repair(payments: DataFrame, keeper: Column) -> DataFrame:
    """Demote every salary of a duplicate group except its keeper to custom.

    ``keeper`` is an aggregate over the group giving the id that stays a
    salary (null: none stays). Adds ``demoted`` and recomputes month keys.
    """
    salary = is_salary(F.col("type"))
    month = month_key(F.col("date"))
    groups = (payments.where(salary)
              .groupBy("employee_id", month.alias("_month"))
              .agg(F.count(F.lit(1)).alias("_n"), keeper.alias("_keeper"))
              .where(F.col("_n") > 1))
    # Only salaries are looked up; all other rows would meet under one null month.
    tagged = payments.where(salary).withColumn("_month", month) \
        .join(groups, ["employee_id", "_month"], "left")
    demoted = F.col("_n").isNotNull() & (F.col("_keeper").isNull()
                                         | (F.col("id") != F.col("_keeper")))
    out = (tagged.withColumn("demoted", F.coalesce(demoted, F.lit(False)))
           .withColumn("type", F.when(F.col("demoted"), F.lit("custom")).otherwise(F.col("type")))
           .drop("_month", "_n", "_keeper")
           .unionByName(payments.where(~salary).withColumn("demoted", F.lit(False))))
    return with_month_keys(out)


def repair_salaries_latest(payments: DataFrame) -> DataFrame:
    """Keep per employee and month the latest ``created_at``, then the highest id;
    rows without ``created_at`` never keep."""
    latest = F.max(F.when(F.col("created_at").isNotNull(),
                          F.struct(F.col("created_at"), F.col("id"))))
    return _repair(payments, latest.getField("id"))


def repair_salaries_max_id(payments: DataFrame) -> DataFrame:
    """Keep per employee and month only the highest id."""
    return _repair(payments, F.max("id"))


def max_references(payments: DataFrame) -> DataFrame:
    """Per year text of ``PAY-<year>-<n>`` references, the highest all-digit n (0 if none).

    A counter beyond the bigint range can't be continued and doesn't count.
    """
    parts = F.split(F.col("reference"), "-")
    n = F.when((F.size(parts) == 3) & parts[2].rlike(r"^[0-9]+\z"),
               parts[2].try_cast("bigint"))
    return (payments.where(F.col("reference").startswith("PAY-") & (F.size(parts) >= 2))
            .groupBy(parts[1].alias("year"))
            .agg(F.coalesce(F.max(n), F.lit(0).cast("bigint")).alias("max_n")))


def hire_moment(employees: DataFrame) -> Column:
    """Start date at midnight, else the employee's ``created_at`` with its time of day."""
    return F.coalesce(F.col("start_date").cast("timestamp"), F.col("created_at"))


def payments_before_hire(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Payments dated before their employee's hire moment."""
    emp = employees.select(F.col("id").alias("employee_id"), hire_moment(employees).alias("hire_at"))
    return (payments.join(emp, "employee_id", "inner")
            .where(F.col("date").cast("timestamp") < F.col("hire_at"))
            .select("id", "employee_id", "date", "hire_at"))


# Schema rules of the payroll tables: not-null columns, enumerations and
# maximum lengths in characters.
NOT_NULL = {
    "companies": ["name"],
    "users": ["first_name", "last_name", "email"],
    "employees": ["name", "position", "contract"],
    "payments": ["employee_id", "amount_cfa", "amount_usd", "date", "status", "reference"],
    "app_settings": [],
}
ENUMS = {
    "employees": {"contract": (CONTRACTS, False)},
    "payments": {"status": (PAYMENT_STATUSES, False), "type": (PAYMENT_TYPES, True)},
}
MAX_LENGTH = {
    "companies": {"name": 255, "email": 255, "address": 255, "phone": 50},
    "users": {"first_name": 100, "last_name": 100, "email": 255, "phone": 50},
    "employees": {"name": 255, "email": 255, "position": 100, "phone": 50},
    "payments": {"reference": 50},
    "app_settings": {"key": 100},
}
ROW_KEY = {"app_settings": "key"}


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_id, rule) for each schema rule a stored row breaks."""
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, (allowed, null_ok) in ENUMS.get(table, {}).items():
        bad = ~F.col(c).isin(allowed)
        if not null_ok:
            bad = F.col(c).isNotNull() & bad
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f"enum:{c}")))
    for c, limit in MAX_LENGTH.get(table, {}).items():
        checks.append(F.when(F.length(c) > limit, F.lit(f"length:{c}")))
    key = ROW_KEY.get(table, "id")
    return (df.select(F.col(key).cast("string").alias("row_id"),
                      F.explode(F.array_compact(F.array(*checks))).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_id", "rule")
            .distinct())


def check_table_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Constraint violations of every given payroll table, unioned."""
    out = None
    for name, df in tables.items():
        part = constraint_violations(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def unique_keys(table: str) -> dict[str, Column]:
    """The keys of a table as text; a key with a null in it is null and exempt."""
    if table == "app_settings":
        return {"key": F.col("key")}
    keys = {"id": F.col("id").cast("string")}
    if table == "users":
        keys["email"] = F.col("email")
    if table == "payments":
        keys["reference"] = F.col("reference")
        keys["employee_id|month"] = F.when(is_salary(F.col("type")), F.concat(
            F.col("employee_id").cast("string"), F.lit("|"), month_key(F.col("date"))))
    return keys


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary and unique key values occurring in more than one distinct row.

    Tables are de-duplicated on every column first, so exact copies count once. Each row then
    gives all its keys at once, and one aggregation counts those of all tables.
    """
    out = None
    for name, df in tables.items():
        keys = F.array(*[F.struct(F.lit(key).alias("key_name"), value.alias("key_value"))
                         for key, value in unique_keys(name).items()])
        part = df.distinct().select(F.lit(name).alias("table_name"), F.inline(keys))
        out = part if out is None else out.unionByName(part)
    return (out.where(F.col("key_value").isNotNull()).groupBy("table_name", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def dangling_references(child: DataFrame, child_table: str, column: str,
                        parent: DataFrame) -> DataFrame:
    """Rows whose non-null reference matches no parent id.

    The distinct referenced values are found first (a small aggregate), so
    the anti join never sees a hot key; only the dangling values are joined
    back to the child rows.
    """
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    missing = refs.join(parent.select(F.col("id").alias("value")), "value", "left_anti")
    return (child.select(F.col("id").alias("row_id"), F.col(column).alias("value"))
            .join(missing, "value", "left_semi")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("column"),
                    "row_id", "value")
            .distinct())


def check_foreign_keys(companies: DataFrame, users: DataFrame, employees: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """Company and employee references that point nowhere."""
    return (dangling_references(users, "users", "company_id", companies)
            .unionByName(dangling_references(employees, "employees", "company_id", companies))
            .unionByName(dangling_references(payments, "payments", "employee_id", employees)))


def ledger_rules() -> list:
    """Admission rules of a raw ledger row: (broken condition, rule name)."""
    return [
        (F.col("amount_cfa").isNull(), "not_null:amount_cfa"),
        (F.col("amount_usd").isNull(), "not_null:amount_usd"),
        (~F.coalesce(F.col("status").isin(PAYMENT_STATUSES), F.lit(False)), "enum:status"),
        (~F.coalesce(F.col("type").isin(PAYMENT_TYPES), F.lit(False)), "enum:type"),
        (F.coalesce(F.length("reference") > 50, F.lit(False)), "length:reference"),
    ]


def clean_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean ledger, quarantine) of a raw payment export.

    Exact copies count once; null types become salary and month keys are
    recomputed. A row is quarantined with the names of the rules it breaks,
    and two differing rows sharing an id both go there as ``duplicate_id``.
    """
    rows = migrate_payments(raw.distinct())
    ids = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))
    checked = (rows.join(ids, "id", "left")
               .withColumn("failed_rules", F.array_compact(F.array(
                   F.when(F.col("_copies") > 1, F.lit("duplicate_id")),
                   *[F.when(cond, F.lit(name)) for cond, name in ledger_rules()])))
               .drop("_copies"))
    clean = checked.where(F.size("failed_rules") == 0).select(*LEDGER_COLUMNS)
    quarantine = checked.where(F.size("failed_rules") > 0)
    return clean, quarantine


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per payment, the change with the highest change_id, whatever its commit time."""
    value_cols = ["op", "change_id", "committed_at", "employee_id", "amount_cfa", "amount_usd",
                  "date", "status", "reference", "type"]
    return (changes.groupBy("payment_id")
            .agg(F.max_by(F.struct(*value_cols), F.col("change_id")).alias("c"))
            .select("payment_id", *[F.col("c").getField(c).alias(c) for c in value_cols]))


MERGED_COLUMNS = ["id", "employee_id", "amount_cfa", "amount_usd", "date", "status",
                  "reference", "type"]


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger after its change log: the last change per payment wins, deletes remove."""
    last = latest_changes(changes).withColumnRenamed("payment_id", "id")
    value_cols = MERGED_COLUMNS[1:]
    snap = snapshot.select(*MERGED_COLUMNS)
    merged = snap.join(last.select("id", "op", *[F.col(c).alias(f"_c_{c}") for c in value_cols]),
                       "id", "full")
    changed = F.col("op").isNotNull()
    out = merged.where(~changed | (F.col("op") != "delete")).select(
        "id", *[F.when(changed, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c)
                for c in value_cols])
    return out.withColumn("type", F.coalesce("type", F.lit("salary")))


def load_inserts(changes: DataFrame, now) -> DataFrame:
    """Inserted payments of the change log in ledger form, with the schema's defaults."""
    inserts = latest_changes(changes.where(F.col("op") == "insert"))
    ts = F.lit(now).cast("timestamp")
    out = inserts.select(
        F.col("payment_id").alias("id"), "employee_id", "amount_cfa", "amount_usd", "date",
        F.coalesce("status", F.lit("paid")).alias("status"), "reference",
        F.coalesce("type", F.lit("salary")).alias("type"))
    out = with_month_keys(out)
    return out.withColumn("created_at", ts).withColumn("updated_at", ts).select(*LEDGER_COLUMNS)
