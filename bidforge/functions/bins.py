"""Binning of numeric features into labelled intervals and price buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidforge.functions.values import col_of

# Bin edges of the project, part and drawing features.
PARTS_PER_PROJECT_EDGES = [1, 4, 11, 20]
TOTAL_QUANTITY_EDGES = [0, 1, 10, 30, 100, 200]
PART_QUANTITY_EDGES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100, 500]
SIZE_COUNT_EDGES = [0] + [2 ** i for i in range(10)]
VOLUME_EDGES = [0] + [2 ** i for i in range(25)]

# The 37 unit-price edges used to bucket part prices: fixed steps up to 900, then every 100 to 2000.
PRICE_EDGES = [1, 1.5, 2.5, 4, 6, 10, 15, 20, 30, 50, 65, 80, 100, 125, 150, 200, 250, 300, 350, 400,
               450, 500, 600, 700, 800, 900] + list(range(1000, 2001, 100))


def _edge_text(e) -> str:
    return str(int(e)) if float(e).is_integer() else str(e)


def bin_label(c, edges) -> Column:
    """Label a value by sorted ``edges``: ``<e1``, ``[lo-hi)`` or ``>=en``; NULL or NaN gives NULL."""
    edges = sorted(edges)
    v = col_of(c).cast("double")
    expr = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
    expr = expr.when(v < edges[0], F.lit(f"<{_edge_text(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(v < hi, F.lit(f"[{_edge_text(lo)}-{_edge_text(hi)})"))
    return expr.otherwise(F.lit(f">={_edge_text(edges[-1])}"))


def price_bucket(c) -> Column:
    """Number of price edges at or below the price (0 to 37); the -1 sentinel gives 0."""
    v = col_of(c)
    total = F.lit(0)
    for e in PRICE_EDGES:
        total = total + F.when(v >= F.lit(float(e)), 1).otherwise(0)
    return total.cast("int")
