"""Scalar rules: dates, codes, names and rates, as built-in Spark expressions."""

from casoflow.functions.codes import DEPARTMENT_WIDTH, MUNICIPALITY_WIDTH, is_digit_code, normalize_code
from casoflow.functions.dates import month_label, parse_feed_date, trim_blanks, utc_date
from casoflow.functions.names import fold_name
from casoflow.functions.rates import count_where, guarded_rate, percent_rate

__all__ = [
    "DEPARTMENT_WIDTH",
    "MUNICIPALITY_WIDTH",
    "count_where",
    "fold_name",
    "guarded_rate",
    "is_digit_code",
    "month_label",
    "normalize_code",
    "parse_feed_date",
    "percent_rate",
    "trim_blanks",
    "utc_date",
]
