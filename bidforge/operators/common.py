"""Small plan helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.plans.workspace import materialize, work_dir


def measured(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, so that Spark plans its join by the size of the files.

    Up to ``spark.sql.autoBroadcastJoinThreshold`` bytes Spark broadcasts the
    table, beyond it the join stays distributed.  The table is computed once,
    however many tasks of the join read it.
    """
    return materialize(df, work_dir(df.sparkSession, "join_side"))


def product(df: DataFrame, side: DataFrame) -> DataFrame:
    """Every row of ``df`` with every row of ``side``.

    Each row of ``df`` grows into as many as ``side`` has, so ``df`` is spread over
    all shuffle partitions first, however few bytes it holds.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks).crossJoin(measured(side))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        out = out.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])
