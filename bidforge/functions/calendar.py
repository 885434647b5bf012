"""Calendar columns of a timestamp, with sentinels for a missing date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.functions.values import col_of

UNKNOWN_MONTH = "0-0"


def year_month_padded(c):
    """``yyyy-MM`` of a timestamp, ``0-0`` when it is NULL."""
    return F.coalesce(F.date_format(col_of(c), "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def add_calendar_columns(df: DataFrame, prefix: str, ts_col: str, parts=("year", "month", "day", "Ym", "year_month")) -> DataFrame:
    """Add ``<prefix>_year/_month/_day`` (0 when NULL), ``_Ym`` (``2021-07``) and ``_year_month`` (``2021-7``)."""
    ts = F.col(ts_col)
    exprs = {
        "year": F.coalesce(F.year(ts), F.lit(0)),
        "month": F.coalesce(F.month(ts), F.lit(0)),
        "day": F.coalesce(F.dayofmonth(ts), F.lit(0)),
        "Ym": year_month_padded(ts),
        "year_month": F.coalesce(F.date_format(ts, "yyyy-M"), F.lit(UNKNOWN_MONTH)),
    }
    return df.withColumns({f"{prefix}_{p}": exprs[p] for p in parts})
