"""Standardisation of free-text country values to ISO codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidforge.functions.values import col_of

# Country texts accepted as they stand: ISO codes that map to themselves, and full names with their code.
ISO_CODES = ["IL", "CN", "HU", "US", "TR", "TW", "KP", "MX", "AF", "IN", "SV", "HK", "KR", "IT", "TH", "VN"]
COUNTRY_NAMES = {
    "India": "IN",
    "Israel": "IL",
    "China": "CN",
    "Afghanistan": "AF",
    "El Salvador": "SV",
    "Hong Kong": "HK",
}


def country_iso(c) -> Column:
    """ISO code of a country text by exact match; anything else gives NULL."""
    v = col_of(c)
    mapping = {**{code: code for code in ISO_CODES}, **COUNTRY_NAMES}
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for text, code in mapping.items():
        expr = expr.when(v == F.lit(text), F.lit(code))
    return expr
