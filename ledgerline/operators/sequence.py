"""Consecutive pairs in very long ordered sequences.

Finding a value's predecessor normally needs a window over the whole
group, which puts one group in one sorted task. For sequences that can be
arbitrarily long (a topic partition's offsets) the values are cut into
fixed-width blocks: predecessors inside a block come from a window over
that block only, and the first value of each block takes the last value
of the nearest earlier non-empty block from a small table of block
summaries. No task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    block: int = 1 << 20,
) -> DataFrame:
    """Each distinct ``value`` with its predecessor within ``group``.

    Returns ``group..., previous, value``; the first value of each group has
    no row. ``value`` must be an integer column.
    """
    group = list(group)
    vals = df.select(*group, value).where(F.col(value).isNotNull()).distinct()
    vals = vals.withColumn("_block", F.floor(F.col(value) / F.lit(block)).cast("long"))
    inner_w = Window.partitionBy(*group, "_block").orderBy(value)
    inner = vals.withColumn("previous", F.lag(value).over(inner_w))
    summary = vals.groupBy(*group, "_block").agg(
        F.min(value).alias("_first"), F.max(value).alias("_last")
    )
    summary_w = Window.partitionBy(*group).orderBy("_block")
    carried = summary.withColumn("_carry", F.lag("_last").over(summary_w)).select(
        *group, "_block", F.col("_first").alias(value), "_carry"
    )
    within = inner.where(F.col("previous").isNotNull()).select(*group, "previous", value)
    across = carried.where(F.col("_carry").isNotNull()).select(
        *group, F.col("_carry").alias("previous"), value
    )
    return within.unionByName(across)


def totals_before(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: str,
    sums: Mapping[str, str],
    latest: Mapping[str, str] | None = None,
    grain: int = 3600 * 1_000_000,
) -> DataFrame:
    """For every row, totals over the rows of its key with a strictly earlier time.

    ``sums`` and ``latest`` map result columns to the columns they add up or
    take the greatest value of; both are NULL without an earlier value. Rows
    of one key and one ``grain`` of time share a running window, and the
    grains before it come from one summary row each, so a key with a large
    share of all rows is split by time.
    """
    totals = {name: (F.sum, column) for name, column in sums.items()}
    totals |= {name: (F.max, column) for name, column in (latest or {}).items()}
    cut = df.withColumn("_grain", F.call_function("div", F.col(time_micros), F.lit(grain)))
    inside = Window.partitionBy(*keys, "_grain").orderBy(time_micros).rangeBetween(Window.unboundedPreceding, -1)
    near = cut.select("*", *[total(column).over(inside).alias(f"_near_{name}") for name, (total, column) in totals.items()])
    per_grain = cut.groupBy(*keys, "_grain").agg(*[total(column).alias(name) for name, (total, column) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_grain").rowsBetween(Window.unboundedPreceding, -1)
    far = per_grain.select(
        *[F.col(k).alias(f"_far_key_{i}") for i, k in enumerate([*keys, "_grain"])],
        *[total(name).over(earlier).alias(f"_far_{name}") for name, (total, _) in totals.items()],
    )
    same = F.lit(True)
    for i, k in enumerate([*keys, "_grain"]):
        same = same & near[k].eqNullSafe(far[f"_far_key_{i}"])

    def combined(name: str) -> Column:
        a, b = F.col(f"_near_{name}"), F.col(f"_far_{name}")
        return F.coalesce(a + b, a, b) if name in sums else F.greatest(a, b)

    return near.join(far, same).select(*[near[c] for c in df.columns], *[combined(name).alias(name) for name in totals])


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: str,
    span: int,
    grain: int,
    value: str | None = None,
) -> DataFrame:
    """For every row, totals over the rows of its key with time in ``(t - span, t]``.

    Adds ``_win_rows`` (rows in the window, the row itself and rows at the
    same instant included) and, with ``value``, ``_win_values`` (non-NULL
    values) and ``_win_sum`` (their sum, NULL when there are none; NaN and
    infinities carried as a plain sum carries them).

    A sliding range frame would re-aggregate the whole frame for every row,
    which is quadratic for a busy key. Here time is cut into sub-buckets of
    ``grain`` microseconds (``span`` must be a multiple of ``grain``) and the
    window splits into three exact parts, none of which subtracts:

    - the row's own sub-bucket up to ``t``: a running total over that
      sub-bucket;
    - the full sub-buckets in between: a frame of at most ``span / grain``
      rows over one aggregated row per (key, sub-bucket);
    - the tail of the sub-bucket where the window starts: each row is also
      emitted shifted forward by ``span`` as a marker, and the markers later
      than ``t`` in the row's own sub-bucket are exactly the rows of the start
      sub-bucket inside the window; a running total in descending time
      order sums them.

    Every window partition holds one sub-bucket of one key, so a key with a
    large share of all rows is split by time.
    """
    if span % grain:
        raise ValueError("span must be a whole number of grains")
    keys = list(keys)
    k = span // grain
    has_value = value is not None
    v = F.col(value) if has_value else F.lit(None).cast("double")
    base = df.withColumn("_j", F.floor(F.col(time_micros) / F.lit(grain)).cast("long"))
    # Each row once as itself and once as a marker shifted forward by the span,
    # generated from a single scan.
    copies = F.array(
        F.struct(F.lit(1).alias("_kind"), F.col(time_micros).alias("_tt"), F.col("_j").alias("_jj"),
                 F.lit(None).cast("double").alias("_mv")),
        F.struct(F.lit(0).alias("_kind"), (F.col(time_micros) + F.lit(span)).alias("_tt"),
                 (F.col("_j") + F.lit(k)).alias("_jj"), v.cast("double").alias("_mv")),
    )
    union = (
        base.withColumn("_c", F.explode(copies))
        .select("*", "_c.*")
        .drop("_c", time_micros, "_j")
        .withColumnRenamed("_tt", time_micros)
        .withColumnRenamed("_jj", "_j")
    )
    data = F.col("_kind") == 1
    part = [*keys, "_j"]
    own = Window.partitionBy(*part).orderBy(time_micros).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*part).orderBy(F.col(time_micros).desc()).rangeBetween(Window.unboundedPreceding, -1)
    marker = F.col("_kind") == 0
    cols = [
        F.count(F.when(data, F.lit(1))).over(own).alias("_own_rows"),
        F.count(F.when(marker, F.lit(1))).over(later).alias("_start_rows"),
    ]
    if has_value:
        cols += [
            F.count(F.when(data, v)).over(own).alias("_own_values"),
            F.sum(F.when(data, v)).over(own).alias("_own_sum"),
            F.count(F.when(marker, F.col("_mv"))).over(later).alias("_start_values"),
            F.sum(F.when(marker, F.col("_mv"))).over(later).alias("_start_sum"),
        ]
    parts = union.select("*", *cols).where(data).drop("_mv", "_kind")

    per_grain = base.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_g_rows"),
        *([F.count(v).alias("_g_values"), F.sum(v).alias("_g_sum")] if has_value else []),
    )
    between = Window.partitionBy(*keys).orderBy("_j").rangeBetween(-(k - 1), -1) if k > 1 else None
    if between is None:
        middle = per_grain.select(*part, F.lit(0).cast("long").alias("_mid_rows"),
                                  *([F.lit(0).cast("long").alias("_mid_values"), F.lit(None).cast("double").alias("_mid_sum")] if has_value else []))
    else:
        middle = per_grain.select(
            *part,
            F.coalesce(F.sum("_g_rows").over(between), F.lit(0)).cast("long").alias("_mid_rows"),
            *(
                [
                    F.coalesce(F.sum("_g_values").over(between), F.lit(0)).cast("long").alias("_mid_values"),
                    F.sum("_g_sum").over(between).alias("_mid_sum"),
                ]
                if has_value
                else []
            ),
        )
    m = middle.select(*[F.col(c).alias(f"_m_{c}") for c in part], *[c for c in middle.columns if c.startswith("_mid")])
    cond = None
    for c in part:
        term = parts[c].eqNullSafe(m[f"_m_{c}"])
        cond = term if cond is None else cond & term
    joined = parts.join(m, cond).drop(*[f"_m_{c}" for c in part])
    out = joined.withColumn("_win_rows", (F.col("_own_rows") + F.col("_start_rows") + F.col("_mid_rows")).cast("long"))
    if has_value:
        values = F.col("_own_values") + F.col("_start_values") + F.col("_mid_values")
        total = (
            F.coalesce(F.col("_own_sum"), F.lit(0.0))
            + F.coalesce(F.col("_mid_sum"), F.lit(0.0))
            + F.coalesce(F.col("_start_sum"), F.lit(0.0))
        )
        out = out.withColumn("_win_values", values.cast("long")).withColumn(
            "_win_sum", F.when(values > 0, total)
        )
    helper = [c for c in out.columns if c.startswith(("_own_", "_start_", "_mid_"))] + ["_j"]
    return out.drop(*helper)
