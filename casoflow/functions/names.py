"""Name folding, used to match municipality names and category labels.

Folding trims, upper-cases, maps the accented capitals the feed uses to plain
letters and collapses inner runs of blanks to one space, so that
`El Peñón ` and `EL PENON` fold to the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casoflow.functions.dates import trim_blanks

# Accented capitals and the plain letters they fold to, in matching order.
ACCENTED = "ÁÉÍÓÚÜÑ"
PLAIN = "AEIOUUN"


def fold_name(c: Column | str) -> Column:
    """Fold a name: trim, upper-case, strip accents, collapse inner blanks."""
    raw = F.col(c) if isinstance(c, str) else c
    upper = F.upper(trim_blanks(raw.cast("string")))
    return F.regexp_replace(F.translate(upper, ACCENTED, PLAIN), r"[ \t]+", " ")
