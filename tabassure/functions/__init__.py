"""Column expressions shared by the operators: guarded maths, seeded hashing,
scalar features."""

from tabassure.functions.guarded import (
    adjusted_skew,
    money_sum,
    money_total,
    money_units,
    money_value,
    nan_to_null,
    null_safe_key,
    safe_corr,
    safe_div,
    seeded_uniform,
)

__all__ = ["adjusted_skew", "money_sum", "money_total", "money_units", "money_value", "nan_to_null", "null_safe_key", "safe_corr",
           "safe_div", "seeded_uniform"]
