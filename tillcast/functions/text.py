"""Normalisation of store and SKU codes typed by people or exported by systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode dash characters that are rewritten to an ASCII hyphen-minus:
# hyphen, non-breaking hyphen, figure dash, en dash, em dash, horizontal bar,
# minus sign, small em dash, small hyphen-minus, fullwidth hyphen-minus.
UNICODE_DASHES = "‐‑‒–—―−﹘﹣－"

# White space removed from both ends of a code.
TRIM_CHARS = " \t\n\r\f\u000b"


def normalize_code(c: Column | str) -> Column:
    """Trim, upper-case and replace Unicode dashes with '-'; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    dashed = F.translate(col, UNICODE_DASHES, "-" * len(UNICODE_DASHES))
    return F.upper(F.btrim(dashed, F.lit(TRIM_CHARS)))
