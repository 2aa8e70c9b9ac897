"""Column expressions: signs, text segments, rates, dates and money text."""

from paygl.functions.columns import (
    AMOUNT,
    RATE,
    amount,
    blank_to_null,
    credit_positive,
    debit_positive,
    distribution_sign,
    fixed_text,
    minimal_number_text,
    month_index,
    month_start,
    prefix,
    rate,
    round_money,
    sum_money_where,
    zero_filled_amount,
)

__all__ = [
    "AMOUNT", "RATE", "amount", "blank_to_null", "credit_positive", "debit_positive",
    "distribution_sign", "fixed_text", "minimal_number_text", "month_index", "month_start",
    "prefix", "rate", "round_money", "sum_money_where", "zero_filled_amount",
]
