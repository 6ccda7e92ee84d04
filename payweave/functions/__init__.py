"""Column expressions shared by the operators; all are built-in Spark functions."""

from payweave.functions.columns import (
    ALL_COMPANIES, blank, cents_half_up, company_scope, currency_code_error,
    exact_amount, is_decimal_text, js_number_text, like_contains, month_key, non_blank, number_or_null,
    reason_chain, strict_date, strict_int, trim_js, with_month_keys_cols,
)
