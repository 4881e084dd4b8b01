"""The code rule: give a DIVIPOLA department or municipality code one spelling.

Codes arrive as `5`, `05`, ` 05 ` or `5.0` for the same department. The rule
trims the text; a whole number, optionally with a zero fraction, becomes its
digits without leading zeros, left-padded with zeros to the code width (2 for
departments, 5 for municipalities). Longer numbers are never cut, so the city
code `13001` stays `13001` at width 2. Other text is only trimmed, and text
that is empty after trimming is NULL. The rule is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casoflow.functions.dates import trim_blanks

DEPARTMENT_WIDTH = 2
MUNICIPALITY_WIDTH = 5

# Digits of a whole number without its leading zeros (one zero is kept for 0),
# allowing a fraction made only of zeros.
_WHOLE_NUMBER = r"^0*(\d+?)(?:\.0+)?\z"


def normalize_code(c: Column | str, width: int) -> Column:
    """Apply the code rule at the given width; returns a STRING column."""
    raw = F.col(c) if isinstance(c, str) else c
    t = trim_blanks(raw.cast("string"))
    digits = F.regexp_extract(t, _WHOLE_NUMBER, 1)
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(digits != "", padded).when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_digit_code(c: Column) -> Column:
    """True when a normalized code is made only of digits."""
    return c.rlike(r"^\d+\z")
