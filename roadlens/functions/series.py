"""Neighbour lookups over per-key time series that stay balanced under skew.

A plain ``lag(...).over(Window.partitionBy(key).orderBy(ts))`` sends every row
of a key to one task, so one vehicle that reports a third of all readings
becomes one enormous task. ``with_neighbours`` instead windows over
``(key, time bucket)`` and carries each bucket's boundary row in from the
neighbouring non-empty bucket. The boundary rows come from a per-(key, bucket)
summary built by a partial aggregate over the input rows, so the feed itself
is shuffled once and only the small summary is windowed per key. The result is
identical to the plain window for any bucket size; the bucket only bounds the
largest task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 900


def time_bucket(ts, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp (or date) for ``seconds``-wide buckets."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")


def with_neighbours(df: DataFrame, key: list[str], order: list[str], cols: list[str],
                    direction: str = "prev", bucket: str | None = None,
                    prefix: str | None = None, boundary_source: DataFrame | None = None,
                    boundary_order: list[str] | None = None, null_keys: bool = True) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the previous (or next) row of the key.

    ``order`` lists column names giving a total ascending order inside a key.
    ``bucket`` names a long column that never decreases along ``order``
    (e.g. ``time_bucket(ts)``); without it a plain per-key window is used.
    ``boundary_source`` (default ``df``) and ``boundary_order`` (default
    ``order``) say where each bucket's last (first) row is taken from; a
    caller that deduplicates ``df`` passes its pre-dedup rows with an order
    that ends in the dedup tie-breakers, so the summary picks the kept copy.
    NULL keys form one group, as in SQL window partitions. If the caller has
    dropped them, ``null_keys=False`` joins the summary by plain equality, which
    keeps the rows where the windows have put them instead of shuffling again.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    shift = F.lag if direction == "prev" else F.lead
    if bucket is None:
        w = Window.partitionBy(*key).orderBy(*order)
        return df.withColumns({f"{prefix}{c}": shift(c).over(w) for c in cols})

    w = Window.partitionBy(*key, bucket).orderBy(*order)
    edge = "_nb_edge"
    out = df.withColumns({
        **{f"{prefix}{c}": shift(c).over(w) for c in cols},
        edge: shift(F.lit(1)).over(w).isNull(),
    })

    # Boundary row of every (key, bucket): the last one for 'prev', the first for 'next'.
    src = boundary_source if boundary_source is not None else df
    pick = F.max_by if direction == "prev" else F.min_by
    summary = src.groupBy(*key, bucket).agg(
        pick(F.struct(*cols), F.struct(*(boundary_order or order))).alias("_nb_boundary"))
    ws = Window.partitionBy(*key).orderBy(bucket)
    summary = summary.select(
        *[F.col(k).alias(f"_nb_k_{i}") for i, k in enumerate(key)],
        F.col(bucket).alias("_nb_bucket"),
        shift("_nb_boundary").over(ws).alias("_nb_carry"),
    )
    same = Column.eqNullSafe if null_keys else Column.__eq__
    cond = reduce(lambda a, b: a & b,
                  [same(out[k], summary[f"_nb_k_{i}"]) for i, k in enumerate(key)]
                  + [out[bucket] == summary["_nb_bucket"]])
    joined = out.join(summary, cond, "left")
    fixed = {f"{prefix}{c}": F.when(F.col(edge), F.col("_nb_carry")[c]).otherwise(F.col(f"{prefix}{c}"))
             for c in cols}
    drop = [edge, "_nb_carry", "_nb_bucket", *[f"_nb_k_{i}" for i in range(len(key))]]
    return joined.withColumns(fixed).drop(*drop)
