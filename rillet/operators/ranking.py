"""Ranking within groups: the single best row, or the top k.

The best row per group is a plain aggregate (``min_by`` over a struct of the sort keys), so
Spark combines it on the map side and never sorts a group. Top k ranks inside each group
with a window; use it on aggregated input (one row per key and group), where groups are
small. Ties are broken by the later sort keys, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_key(order: Sequence[tuple[str, bool]]) -> Column:
    # min_by picks the smallest struct; a descending key is negated.
    return F.struct(*[(-F.col(c) if desc else F.col(c)).alias(f"k{i}")
                      for i, (c, desc) in enumerate(order)])


def best_per_group(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                   columns: Sequence[str]) -> DataFrame:
    """One row per group: ``columns`` of the first row by ``order``, a list of
    ``(column, descending)``. Descending keys must be numeric; text keys compare in
    code-point order."""
    pick = F.min_by(F.struct(*[F.col(c) for c in columns]), _sort_key(order))
    return df.groupBy(*group).agg(pick.alias("_best")).select(*group, "_best.*")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows numbered from 1 within each group by ``order``; only ranks up to ``k`` are kept
    (all when ``k`` is None)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)
