"""Money delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def parse_amount(col: Column | str) -> Column:
    """Trim, delete every '.', read ',' as the decimal point, as decimal(18,2); unreadable is null.

    ' 12.345 ' -> 12345.00, '-700 ' -> -700.00, '1234,5' -> 1234.50.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.translate(text, ",.", ".").try_cast(AMOUNT_TYPE)
