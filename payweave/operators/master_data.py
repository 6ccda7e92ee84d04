"""Upkeep of employees, companies, users and settings from the request log,
and the lookups that resolve callers, tenants and path ids.

Every change operator returns one outcome per request (``reason`` null on
success) and, where a table changes, a function builds the new table. When
several requests compete for one key (an email, a company, a setting), the
rule is decided by aggregation per key, never by a window over a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.functions import (blank, number_or_null, reason_chain, strict_date,
                                strict_int)
from payweave.schemas import CONTRACTS, USD
from payweave.session import stored
from payweave.sources.requests import body, of_route, routed, sent_text

_SPACE_OR_AT = r"[^\s\p{Z}\x{FEFF}@]"
# x@y.z with no white space and no second @ anywhere.
EMAIL_PATTERN = rf"^{_SPACE_OR_AT}+@{_SPACE_OR_AT}+\.{_SPACE_OR_AT}+\z"


def _longer(c: Column, limit: int) -> Column:
    return F.coalesce(F.length(c) > limit, F.lit(False))


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _errors(first_only: Column, checks: list[tuple[Column, str]]) -> Column:
    """``[invalid_json]`` when the body did not parse, else every failed check."""
    return F.when(~first_only, F.array(F.lit("invalid_json"))).otherwise(
        F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])))


# ---------------------------------------------------------------- validation

EMPLOYEE_ROUTES = ["POST /api/employees", "PUT /api/employees/{id}"]
COMPANY_ROUTES = ["POST /api/companies", "PUT /api/companies/{id}"]
USER_ROUTES = ["POST /api/auth/register", "PUT /api/auth/profile"]
SETTING_ROUTES = ["PUT /api/settings/{key}", "PUT /api/settings/exchange-rate"]
RATE_KEY = "usd_to_xof"


def validate_employee_requests(api_requests: DataFrame) -> DataFrame:
    """Blank name, position or contract of employee create and update requests."""
    r = of_route(api_requests, *EMPLOYEE_ROUTES)
    errors = _errors(F.col("body_ok"), [(blank(body("name")), "name_required"),
                                        (blank(body("position")), "position_required"),
                                        (blank(body("contract")), "contract_required")])
    return r.select("seq", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def validate_company_requests(api_requests: DataFrame) -> DataFrame:
    """Company create and update requests must name the company."""
    r = of_route(api_requests, *COMPANY_ROUTES)
    errors = _errors(F.col("body_ok"), [(blank(body("name")), "name_required")])
    return r.select("seq", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def email_invalid(c: Column) -> Column:
    return ~blank(c) & ~F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def validate_user_requests(api_requests: DataFrame) -> DataFrame:
    """Names and email of registration and profile requests."""
    r = of_route(api_requests, *USER_ROUTES)
    errors = _errors(F.col("body_ok"), [(blank(body("firstName")), "first_name_required"),
                                        (blank(body("lastName")), "last_name_required"),
                                        (blank(body("email")), "email_required"),
                                        (email_invalid(body("email")), "email_invalid")])
    return r.select("seq", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def setting_key() -> Column:
    """The settings key a request names: the path's key, or usd_to_xof for the rate route."""
    return F.when(F.col("route").endswith("/exchange-rate"), F.lit(RATE_KEY)) \
        .otherwise(F.col("target"))


def _positive_finite(c: Column) -> Column:
    n = number_or_null(c)
    return F.coalesce((n > 0) & (n < F.lit(float("inf"))), F.lit(False))


def validate_setting_requests(api_requests: DataFrame) -> DataFrame:
    """Key present and short enough, value present, exchange rate a positive number."""
    r = of_route(api_requests, *SETTING_ROUTES).withColumn("key", setting_key())
    value = body("value")
    errors = _errors(F.col("body_ok"), [
        (blank(F.col("key")), "key_required"),
        (_longer(F.col("key"), 255), "key_too_long"),
        (value.isNull(), "value_required"),
        ((F.col("key") == RATE_KEY) & ~_positive_finite(value), "rate_invalid")])
    return r.select("seq", "key", errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


# ---------------------------------------------------------------- employees

def employee_fields(keep_zero: bool = False) -> list[Column]:
    """Normalised employee fields: empty optional text becomes null.

    A salary of zero becomes null too, unless ``keep_zero``.
    """
    start = body("startDate")
    cfa, usd = (number_or_null(body(c)) for c in ("salaryCFA", "salaryUSD"))
    if not keep_zero:
        cfa, usd = F.when(cfa != 0, cfa), F.when(usd != 0, usd)
    return [
        body("name").alias("name"), body("position").alias("position"),
        body("contract").alias("contract"),
        _empty_to_null(body("email")).alias("email"),
        _empty_to_null(body("phone")).alias("phone"),
        strict_date(_empty_to_null(start)).alias("start_date"),
        F.when(start.isNotNull() & (start != "") & strict_date(start).isNull(), F.lit(True))
        .otherwise(F.lit(False)).alias("_bad_start"),
        cfa.try_cast("bigint").alias("salary_cfa"),
        usd.try_cast(USD).alias("salary_usd"),
    ]


def _employee_rules() -> list[tuple[Column, str]]:
    invalid = ~F.col("body_ok") | blank(F.col("name")) | blank(F.col("position")) \
        | blank(F.col("contract"))
    constraint = (~F.col("contract").isin(CONTRACTS) | _longer(F.col("name"), 255)
                  | _longer(F.col("email"), 255) | _longer(F.col("position"), 100)
                  | _longer(F.col("phone"), 50) | F.col("_bad_start"))
    return [(invalid, "invalid_input"), (F.coalesce(constraint, F.lit(True)),
                                         "constraint_violation")]


EMPLOYEE_OUT = ["company_id", "name", "position", "contract", "email", "phone", "start_date",
                "salary_cfa", "salary_usd"]


def create_employees(api_requests: DataFrame) -> DataFrame:
    """Outcome and normalised values of each employee creation request."""
    r = of_route(api_requests, "POST /api/employees").select(
        "seq", "user_id", "company_id", "body_ok", *employee_fields())
    df = r.withColumn("reason", reason_chain(*_employee_rules()))
    ok = F.col("reason").isNull()
    return df.select("seq", "user_id", "reason",
                     *[F.when(ok, F.col(c)).alias(c) for c in EMPLOYEE_OUT])


def provision_companies(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """A new company for each caller without one who adds a non-blank employee:
    named after the user, with the user's email, from the first such request."""
    r = of_route(api_requests, "POST /api/employees").where(
        F.col("body_ok") & ~blank(body("name")) & ~blank(body("position"))
        & ~blank(body("contract")))
    firsts = r.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    u = users.where(F.col("company_id").isNull()).select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email")
    return firsts.join(u, "user_id", "inner").select(
        "user_id", "first_seq",
        F.concat(F.lit("Entreprise de "), F.col("first_name"), F.lit(" "),
                 F.col("last_name")).alias("company_name"),
        F.col("email").alias("company_email"))


def update_employees(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Outcome of each full employee replacement; the last valid request per employee wins."""
    r = of_route(api_requests, "PUT /api/employees/{id}").select(
        "seq", "company_id", strict_int(F.col("target")).alias("employee_id"), "body_ok",
        *employee_fields(keep_zero=True))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_owner"))
    df = r.join(emp, "employee_id", "left").withColumn("reason", reason_chain(
        *_employee_rules(),
        (~F.coalesce(F.col("_owner") == F.col("company_id"), F.lit(False)),
         "employee_not_found")))
    last = df.where(F.col("reason").isNull()).groupBy("employee_id") \
        .agg(F.max("seq").alias("_last"))
    df = df.join(last, "employee_id", "left")
    reason = F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_last")),
                    F.lit("superseded")).otherwise(F.col("reason"))
    return df.select("seq", "employee_id", reason.alias("reason"),
                     *[F.col(c) for c in EMPLOYEE_OUT[1:]])


def replaced_employees(employees: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Employees with the winning replacements applied and ``updated_at`` refreshed."""
    win = outcomes.where(F.col("reason").isNull()).select(
        F.col("employee_id").alias("id"), *[F.col(c).alias(f"_n_{c}") for c in EMPLOYEE_OUT[1:]],
        F.lit(True).alias("_hit"))
    df = employees.join(win, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for c in EMPLOYEE_OUT[1:]:
        df = df.withColumn(c, F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)))
    return df.withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp"))
                         .otherwise(F.col("updated_at"))).select(*employees.columns)


def delete_employees(api_requests: DataFrame, employees: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Outcome of each employee deletion and the number of payments removed with it."""
    r = of_route(api_requests, "DELETE /api/employees/{id}").select(
        "seq", "company_id", strict_int(F.col("target")).alias("employee_id"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_owner"))
    df = r.join(emp, "employee_id", "left").withColumn(
        "_owned", F.coalesce(F.col("_owner") == F.col("company_id"), F.lit(False)))
    first = df.where("_owned").groupBy("employee_id").agg(F.min("seq").alias("_first"))
    counts = payments.groupBy("employee_id").agg(F.count_distinct("id").alias("_n"))
    df = df.join(first, "employee_id", "left").join(counts, "employee_id", "left")
    deleted = F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))
    return df.select("seq", "employee_id", deleted.alias("deleted"),
                     F.when(~deleted, F.lit("employee_not_found")).alias("reason"),
                     F.when(deleted, F.coalesce(F.col("_n"), F.lit(0)))
                     .otherwise(F.lit(0)).cast("bigint").alias("removed_payments"))


# ---------------------------------------------------------------- companies

COMPANY_OUT = ["name", "address", "email", "phone"]


def _company_fields() -> list[Column]:
    return [body("name").alias("name"), _empty_to_null(body("address")).alias("address"),
            _empty_to_null(body("email")).alias("email"),
            _empty_to_null(body("phone")).alias("phone")]


def _company_constraint() -> Column:
    return (_longer(F.col("name"), 255) | _longer(F.col("address"), 255)
            | _longer(F.col("email"), 255) | _longer(F.col("phone"), 50))


def create_companies(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each company creation: the caller must have no company yet."""
    r = of_route(api_requests, "POST /api/companies").select(
        "seq", "user_id", "body_ok", *_company_fields())
    u = users.select(F.col("id").alias("user_id"), F.col("company_id").alias("_has"))
    df = r.join(u, "user_id", "left").withColumn("reason", reason_chain(
        (~F.col("body_ok") | blank(F.col("name")), "invalid_input"),
        (_company_constraint(), "constraint_violation"),
        (F.col("_has").isNotNull(), "already_has_company")))
    first = df.where(F.col("reason").isNull()).groupBy("user_id") \
        .agg(F.min("seq").alias("_first"))
    df = df.join(first, "user_id", "left")
    reason = F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_first")),
                    F.lit("already_has_company")).otherwise(F.col("reason"))
    ok = reason.isNull()
    return df.select("seq", "user_id", reason.alias("reason"),
                     *[F.when(ok, F.col(c)).alias(c) for c in COMPANY_OUT])


def update_companies(api_requests: DataFrame, users: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """Outcome of each company replacement by a member; the last valid one wins."""
    r = of_route(api_requests, "PUT /api/companies/{id}").select(
        "seq", "user_id", strict_int(F.col("target")).alias("company_id"), "body_ok",
        *_company_fields())
    u = users.select(F.col("id").alias("user_id"), F.col("company_id").alias("_member_of"))
    c = companies.select(F.col("id").alias("company_id"), F.lit(True).alias("_exists"))
    df = (r.join(u, "user_id", "left").join(c, "company_id", "left")
          .withColumn("reason", reason_chain(
              (~F.col("body_ok") | blank(F.col("name")), "invalid_input"),
              (~F.coalesce(F.col("_member_of") == F.col("company_id"), F.lit(False)),
               "access_denied"),
              (F.col("_exists").isNull(), "company_not_found"),
              (_company_constraint(), "constraint_violation"))))
    last = df.where(F.col("reason").isNull()).groupBy("company_id") \
        .agg(F.max("seq").alias("_last"))
    df = df.join(last, "company_id", "left")
    reason = F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_last")),
                    F.lit("superseded")).otherwise(F.col("reason"))
    return df.select("seq", "company_id", reason.alias("reason"), *COMPANY_OUT)


def replaced_companies(companies: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Companies with the winning replacements applied and ``updated_at`` refreshed."""
    win = outcomes.where(F.col("reason").isNull()).select(
        F.col("company_id").alias("id"), *[F.col(c).alias(f"_n_{c}") for c in COMPANY_OUT],
        F.lit(True).alias("_hit"))
    df = companies.join(win, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for c in COMPANY_OUT:
        df = df.withColumn(c, F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)))
    return df.withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp"))
                         .otherwise(F.col("updated_at"))).select(*companies.columns)


def delete_companies(companies: DataFrame, users: DataFrame, employees: DataFrame,
                     company_ids: list[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(companies, users, employees) without the given companies; their users and
    employees keep their rows with ``company_id`` set to null."""
    ids = [int(i) for i in company_ids]
    gone = F.col("company_id").isin(ids)
    return (companies.where(~F.col("id").isin(ids)),
            users.withColumn("company_id", F.when(gone, F.lit(None)).otherwise(F.col("company_id"))
                             .cast("bigint")),
            employees.withColumn("company_id",
                                 F.when(gone, F.lit(None)).otherwise(F.col("company_id"))
                                 .cast("bigint")))


# ---------------------------------------------------------------- users

def _user_fields() -> list[Column]:
    return [body("firstName").alias("first_name"), body("lastName").alias("last_name"),
            body("email").alias("email"), body("phone").alias("phone")]


def _user_invalid() -> Column:
    return (~F.col("body_ok") | blank(F.col("first_name")) | blank(F.col("last_name"))
            | blank(F.col("email")) | email_invalid(F.col("email")))


def _user_constraint() -> Column:
    return (_longer(F.col("first_name"), 100) | _longer(F.col("last_name"), 100)
            | _longer(F.col("email"), 255) | _longer(F.col("phone"), 50))


def register_users(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each registration; an email is taken by a stored user or by an
    earlier accepted registration (case-sensitive)."""
    r = of_route(api_requests, "POST /api/auth/register").select(
        "seq", "body_ok", *_user_fields(), body("companyName").alias("company_name"),
        body("companyAddress").alias("company_address"))
    held = users.select("email").distinct().withColumn("_held", F.lit(True))
    df = r.join(held, "email", "left").withColumn("_pre", reason_chain(
        (_user_invalid(), "invalid_input"), (_user_constraint(), "constraint_violation")))
    first = df.where(F.col("_pre").isNull() & F.col("_held").isNull()) \
        .groupBy("email").agg(F.min("seq").alias("_first"))
    df = df.join(first, "email", "left")
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(
        F.col("_held").isNotNull() | (F.col("seq") != F.col("_first")), F.lit("email_taken"))
    return df.select("seq", "email", reason.alias("reason"),
                     (reason.isNull() & ~blank(F.col("company_name"))).alias("creates_company"),
                     "first_name", "last_name", "phone", "company_name", "company_address")


def update_profiles(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each profile replacement of the caller, applied in arrival order.

    An email is taken while another user holds it, and free once that user changed to
    another one.
    """
    r = of_route(api_requests, "PUT /api/auth/profile").select(
        "seq", "user_id", "body_ok", *_user_fields())
    known = users.select(F.col("id").alias("user_id"), F.col("email").alias("first_email"),
                         F.lit(True).alias("_known"))
    df = r.join(known, "user_id", "left").withColumn("_pre", reason_chain(
        (_user_invalid(), "invalid_input"),
        (F.col("_known").isNull(), "user_not_found"),
        (_user_constraint(), "constraint_violation")))
    taken = _taken_emails(df.where(F.col("_pre").isNull())
                          .select("seq", "user_id", "email", "first_email"), users)
    reason = F.coalesce("_pre", F.when(F.col("taken"), F.lit("email_taken")))
    return df.join(taken.select("seq", "taken"), "seq", "left").select(
        "seq", "user_id", reason.alias("reason"), "first_name", "last_name", "email",
        _empty_to_null(F.col("phone")).alias("phone"))


def _taken_emails(changes: DataFrame, users: DataFrame) -> DataFrame:
    """``changes(seq, user_id, email, first_email)`` with ``taken``: another user holds the email.

    Whether a change is accepted depends on earlier ones only. All count as accepted at
    first and are judged again until nothing changes; the earliest ones are right after
    each pass, so the passes end. The holders of an email are a running sum of those who
    took it and those who gave it up.
    """
    def before(key, *order):
        return Window.partitionBy(key).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, -1)

    state = stored(changes.withColumn("taken", F.lit(False)), "profile-changes")
    at_first = users.join(state.select("email").distinct(), "email", "left_semi") \
        .groupBy("email").agg(F.count("*").alias("holders"))
    while True:
        accepted = F.when(~F.col("taken"), F.col("email"))
        held = F.coalesce(F.last(accepted, ignorenulls=True).over(before("user_id", "seq")),
                          "first_email")
        state = state.withColumn("held", held)
        moves = state.where("not taken").select("seq", F.lit(True).alias("is_move"), F.inline(F.array(
            F.struct(F.col("email").alias("email"), F.lit(1).alias("holders")),
            F.struct(F.col("held").alias("email"), F.lit(-1).alias("holders")))))
        events = state.withColumn("is_move", F.lit(False)) \
            .unionByName(moves, allowMissingColumns=True) \
            .unionByName(at_first.withColumn("is_move", F.lit(True)), allowMissingColumns=True)
        others = F.coalesce(F.sum("holders").over(before("email", "seq", "is_move")), F.lit(0)) \
            - F.col("held").eqNullSafe(F.col("email")).cast("int")
        judged = stored(events.withColumn("now_taken", others > 0).where("not is_move").select(
            "seq", "user_id", "email", "first_email", F.col("now_taken").alias("taken"),
            (F.col("now_taken") != F.col("taken")).alias("changed")), "profile-changes")
        state = judged.drop("changed")
        if judged.where("changed").isEmpty():
            return state


def replaced_profiles(users: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Users with their last accepted profile and ``updated_at`` refreshed."""
    fields = ["first_name", "last_name", "email", "phone"]
    last = outcomes.where(F.col("reason").isNull()).groupBy(F.col("user_id").alias("id")) \
        .agg(F.max_by(F.struct(*fields), "seq").alias("_new"))
    hit = F.col("_new").isNotNull()
    new = {c: F.when(hit, F.col("_new").getField(c)).otherwise(F.col(c)) for c in fields}
    new["updated_at"] = F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))
    return users.join(last, "id", "left").withColumns(new).select(*users.columns)


def email_conflicts(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Registration and profile requests whose email belongs to another user."""
    r = of_route(api_requests, *USER_ROUTES).where(F.col("body_ok")).select(
        "seq", "route", "user_id", body("email").alias("email")).where(F.col("email").isNotNull())
    holders = users.select(F.col("email"), F.col("id").alias("_other"))
    profile = F.col("route") == "PUT /api/auth/profile"
    return (r.join(holders, "email", "inner")
            .where(~profile | (F.col("_other") != F.col("user_id")))
            .groupBy("seq", "email").agg(F.min("_other").alias("other_user_id")))


# ---------------------------------------------------------------- settings

def upsert_outcomes(api_requests: DataFrame) -> DataFrame:
    """Outcome of each settings write, with the text it would store."""
    r = of_route(api_requests, *SETTING_ROUTES).withColumn("key", setting_key())
    value = body("value")
    reason = reason_chain(
        (~F.col("body_ok") | blank(F.col("key")) | value.isNull(), "invalid_input"),
        (_longer(F.col("key"), 100), "constraint_violation"),
        ((F.col("key") == RATE_KEY) & ~_positive_finite(value), "invalid_rate"))
    return r.select("seq", "key", reason.alias("reason"),
                    F.when(reason.isNull(), sent_text("value")).alias("value"))


def upsert_settings(settings: DataFrame, outcomes: DataFrame, now=None) -> DataFrame:
    """The settings table after the valid writes: the highest seq per key wins."""
    writes = (outcomes.where(F.col("reason").isNull()).groupBy("key")
              .agg(F.max_by("value", "seq").alias("_new")))
    df = settings.join(writes, "key", "full")
    hit = F.col("_new").isNotNull()
    return df.select("key", F.when(hit, F.col("_new")).otherwise(F.col("value")).alias("value"),
                     F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at"))
                     .alias("updated_at"))


def delete_settings(api_requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Outcome of each settings deletion: the first request for an existing key deletes it."""
    r = of_route(api_requests, "DELETE /api/settings/{key}", "DELETE /api/settings/exchange-rate") \
        .select("seq", F.coalesce("target", F.lit("exchange-rate")).alias("key"))
    exists = settings.select("key", F.lit(True).alias("_exists"))
    df = r.join(exists, "key", "left")
    first = df.where(F.col("_exists").isNotNull()).groupBy("key").agg(F.min("seq").alias("_f"))
    deleted = F.coalesce(F.col("seq") == F.col("_f"), F.lit(False))
    return df.join(first, "key", "left").select(
        "seq", "key", deleted.alias("deleted"),
        F.when(~deleted, F.lit("not_found")).alias("reason"))


def get_settings(api_requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings read by key, and full listings.

    A listing returns every setting; the settings table is a small global
    table of configuration keys, so it is broadcast to the listing requests.
    """
    keyed = of_route(api_requests, "GET /api/settings/{key}", "GET /api/settings/exchange-rate") \
        .select("seq", setting_key().alias("key"))
    stored = settings.select("key", "value", F.lit(True).alias("_found"))
    one = keyed.join(stored, "key", "left").select(
        "seq", "key", "value", F.coalesce(F.col("_found"), F.lit(False)).alias("found"))
    lists = of_route(api_requests, "GET /api/settings").select("seq", F.lit(1).alias("_k"))
    every = lists.join(F.broadcast(stored.withColumn("_k", F.lit(1))), "_k", "inner") \
        .select("seq", "key", "value", F.col("_found").alias("found"))
    return one.unionByName(every)


# ---------------------------------------------------------------- lookups

def lookup_employees(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees named in request paths, within the caller's company."""
    r = routed_paths(api_requests, r"^/api/employees/[0-9]+\z").select(
        "seq", "company_id", strict_int(F.col("target")).alias("employee_id"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_c"),
                           "name", "position")
    df = r.join(emp, "employee_id", "left")
    found = F.coalesce(F.col("_c") == F.col("company_id"), F.lit(False))
    return df.select("seq", "employee_id", found.alias("found"),
                     F.when(found, F.col("name")).alias("name"),
                     F.when(found, F.col("position")).alias("position"))


def routed_paths(api_requests: DataFrame, pattern: str) -> DataFrame:
    """Routed requests whose path matches ``pattern``, any method."""
    return routed(api_requests).where(F.col("path").rlike(pattern))


def lookup_users(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each request's caller with profile and current tenant."""
    u = users.select(F.col("id").alias("user_id"), "first_name", "last_name", "email",
                     F.col("company_id").alias("_uc"), F.lit(True).alias("_found"))
    df = api_requests.select("seq", "user_id", "company_id").join(u, "user_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return df.select("seq", "user_id", found.alias("found"), "first_name", "last_name", "email",
                     F.col("_uc").alias("company_id"),
                     (found & ~F.col("company_id").eqNullSafe(F.col("_uc")))
                     .alias("tenant_mismatch"))


def company_of_users(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Each user's company, for users whose company exists."""
    c = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                         F.col("email").alias("company_email"))
    return users.where(F.col("company_id").isNotNull()).select(
        F.col("id").alias("user_id"), "company_id").join(c, "company_id", "inner") \
        .select("user_id", "company_id", "company_name", "company_email")


def check_membership(api_requests: DataFrame, users: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """access_denied, company_not_found or ok for requests naming a company."""
    r = routed_paths(api_requests, r"^/api/companies/[0-9]+\z").select(
        "seq", "user_id", strict_int(F.col("target")).alias("company_id"))
    u = users.select(F.col("id").alias("user_id"), F.col("company_id").alias("_member_of"))
    c = companies.select(F.col("id").alias("company_id"), F.lit(True).alias("_exists"))
    df = r.join(u, "user_id", "left").join(c, "company_id", "left")
    outcome = (F.when(~F.coalesce(F.col("_member_of") == F.col("company_id"), F.lit(False)),
                      F.lit("access_denied"))
               .when(F.col("_exists").isNull(), F.lit("company_not_found"))
               .otherwise(F.lit("ok")))
    return df.select("seq", "company_id", outcome.alias("outcome"))



def lookup_payments(api_requests: DataFrame, ledger: DataFrame,
                    employees: DataFrame) -> DataFrame:
    """Payments named in request paths, within the caller's company, with the
    employee's name and hire dates."""
    r = routed_paths(api_requests, r"^/api/payments/[0-9]+\z").select(
        "seq", "company_id", strict_int(F.col("target")).alias("payment_id"))
    emp = employees.select(F.col("id").alias("employee_id"), F.col("company_id").alias("_c"),
                           F.col("name").alias("employee_name"), "start_date",
                           F.col("created_at").alias("employee_created_at"))
    pays = ledger.select(F.col("id").alias("payment_id"), "employee_id", "date", "status",
                         "reference").join(emp, "employee_id", "inner")
    df = r.join(pays, "payment_id", "left")
    found = F.coalesce(F.col("_c") == F.col("company_id"), F.lit(False))
    return df.select("seq", "payment_id", found.alias("found"),
                     *[F.when(found, F.col(c)).alias(c) for c in
                       ("employee_name", "start_date", "employee_created_at", "date", "status",
                        "reference")])
