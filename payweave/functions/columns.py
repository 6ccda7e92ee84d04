"""Column expressions for the payroll rules.

They reproduce the service's input semantics with built-in functions so that
every operator stays inside whole-stage code generation:

* a value is *blank* when it is null or only white space, Unicode spaces and
  the byte-order mark included (Spark's ``trim`` strips only spaces);
* dates are real calendar dates written ``yyyy-MM-dd``;
* numbers in request text are decimal numbers, exponent allowed;
* money is rounded half up to cents on doubles, as ``Math.round(x*100)/100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for "every company" in scoped reports; a None company matches nothing.
ALL_COMPANIES = "ALL"

_SPACE = r"[\s\p{Z}\x{FEFF}]"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def blank(c: Column) -> Column:
    """Null, empty, or white space only (Unicode spaces and U+FEFF included)."""
    return c.isNull() | c.rlike(rf"^{_SPACE}*\z")


def non_blank(c: Column) -> Column:
    return ~blank(c)


def trim_js(c: Column) -> Column:
    """Strip leading and trailing white space as JavaScript's ``trim`` does."""
    return F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+\z", "")


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number, exponent allowed."""
    return c.rlike(_DECIMAL)


def number_or_null(c: Column) -> Column:
    """The number written in the text (trimmed), as a double; null if it is not one."""
    t = trim_js(c)
    return F.when(is_decimal_text(t), t.try_cast("double"))


def exact_amount(c: Column, stored_as) -> Column:
    """The decimal number written in the text as the ledger stores it, without a detour through
    doubles; null if it is not a number or does not fit the type."""
    t = trim_js(c)
    # Cents round half up; whole francs drop what follows the point.
    wide = t if stored_as != "bigint" else t.try_cast("decimal(38,6)")
    return F.when(is_decimal_text(t), wide.try_cast(stored_as))


def strict_int(c: Column) -> Column:
    """The integer written in the text, as bigint; null unless it is all digits."""
    t = trim_js(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def strict_date(c: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``; null otherwise."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def month_key(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")


def with_month_keys_cols(date_col: Column, type_col: Column) -> tuple[Column, Column]:
    """(payment_month, salary_month): salary_month only when the type is salary or null."""
    pm = month_key(date_col)
    return pm, F.when(F.coalesce(type_col, F.lit("salary")) == "salary", pm)


def cents_half_up(x: Column) -> Column:
    """Round a double half up to two decimals: floor(x * 100 + 0.5) / 100.

    Doubles from 2**53 up are whole already and may not fit the integer that floor gives.
    """
    cents = x * 100 + 0.5
    return F.when(F.abs(cents) < 2.0 ** 53, F.floor(cents).cast("double")).otherwise(cents) / 100


def like_contains(c: Column, term: str) -> Column:
    """``c LIKE '%term%'`` where ``%`` and ``_`` in the term stay wildcards and
    every other character, backslash included, is literal."""
    escaped = term.replace("\\", "\\\\")
    return c.like(f"%{escaped}%")


def company_scope(company_col: Column, company_id) -> Column:
    """Rows of one company; ALL_COMPANIES keeps everything, None keeps nothing."""
    if company_id == ALL_COMPANIES:
        return F.lit(True)
    if company_id is None:
        return F.lit(False)
    return company_col == F.lit(int(company_id))


def reason_chain(*rules: tuple[Column, str]) -> Column:
    """The first reason whose condition holds, or null."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def js_number_text(c: Column) -> Column:
    """Text of a number as JavaScript's ``String(n)`` writes it for ordinary values:
    integral values without a fraction, others in shortest decimal form."""
    d = c.try_cast("double")
    whole = (F.abs(d) >= 2.0 ** 53) | (d == F.floor(d))
    plain = F.rtrim(d.cast("string").try_cast("decimal(38,22)").cast("string"), F.lit("0"))
    # Whole numbers stay as they are written: a double could not hold all their digits.
    return F.when(d.isNull() | c.rlike(r"^-?[0-9]+\z"), c) \
        .when(whole & (F.abs(d) < 1e21), d.cast("decimal(38,0)").cast("string")) \
        .when(~whole & (F.abs(d) >= 1e-6), plain).otherwise(d.cast("string"))


def currency_code_error(code: Column) -> Column:
    """First failure of a currency code: 'length' (not 3 characters) or
    'letters' (not only A-Z); null when it is a valid code."""
    return (F.when(F.length(code) != 3, F.lit("length"))
            .when(~code.rlike(r"^[A-Z]{3}\z"), F.lit("letters")))
