"""The product-group workbook, stored as one row per spreadsheet data row.

Only the first sheet (``WG``) carries the product groups; later sheets hold
history and must be ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SHEET = "WG"


def read_first_sheet(product_groups: DataFrame, sheet: str = FIRST_SHEET) -> DataFrame:
    """Rows of the first sheet exactly as typed: row_no, WG_CODE, WG_NAME."""
    return product_groups.where(F.col("sheet") == sheet).select("row_no", "WG_CODE", "WG_NAME")
