"""History windows over per-entity event sequences that survive hot entities.

Every feature in this library looks only at *earlier* games of the same team
or player. The obvious plan, ``Window.partitionBy(entity)``, sends all rows of
one entity to one task; a team that plays in a fifth of all games then makes
one task sort a tenth of the table. These operators split each entity's
history into time buckets (by default calendar months of the game date) and
partition windows by (entity, bucket):

* bounded frames (the previous ``n`` rows, ``lag``) get a *halo*: the last
  ``reach`` rows before each bucket are copied into it, found through a small
  table of per-bucket tails, and dropped again after the window runs;
* unbounded running aggregates (mean of all earlier games, game counters)
  add a per-bucket offset computed from per-bucket partial aggregates.

The results equal those of the single-partition window; only the largest
task shrinks from "one entity" to "one entity-month".
"""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "__bucket"
HALO = "__halo"
ENTITY = "__entity"
# Buckets of undated rows start here, above every date.
UNDATED = 1 << 60


def time_bucket(period: Column, key: str = "gameid") -> Column:
    """``period`` of dated rows; rows without one sort last, split by ranges of their whole-number ``key``."""
    undated = F.lit(UNDATED) + F.coalesce(F.shiftright(F.col(key).cast("long"), 10), F.lit(UNDATED))
    return F.coalesce(period.cast("long"), undated)


def month_bucket(date_col: str = "date", key: str = "gameid") -> Column:
    """yyyyMM of the date; rows without a date follow in buckets of their own."""
    d = F.col(date_col)
    return time_bucket(F.year(d) * 100 + F.month(d), key)


def time_order(date_col: str = "date", tiebreak: Sequence[str] = ("gameid",)) -> list[Column]:
    """Chronological order: date ascending with missing dates last, then the tiebreak keys."""
    return [F.col(date_col).asc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]


def _reverse(order: Sequence[Column], date_col: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(date_col).desc_nulls_first()] + [F.col(t).desc_nulls_first() for t in tiebreak]


def _as_list(x: str | Iterable[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _bucketed(df: DataFrame, entity: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """``df`` with the columns that name each row's entity and bucket, and the names of these columns.

    A struct equals another one with the same nulls, so windows and joins on it share one shuffle.
    """
    keys = {**({ENTITY: F.struct(*entity)} if entity else {}), BUCKET: bucket}
    return df.withColumns(keys), list(keys)


def _with_offsets(ranked: DataFrame, keys: list[str], offsets: DataFrame) -> DataFrame:
    """``ranked`` with the row of ``offsets`` that has the same ``keys``."""
    renamed = offsets.withColumnsRenamed({k: f"{k}_of" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k) == F.col(f"{k}_of")
    return ranked.join(renamed, same, "left").drop(*[f"{k}_of" for k in keys])


def _copied_rows(base: DataFrame, keys: list[str], order: Sequence[Column], last_first: Sequence[Column], reach: int) -> DataFrame:
    """For each bucket, copies of its entity's last ``reach`` rows before it.

    Which buckets need how many rows of which earlier one follows from the
    buckets' sizes alone, so the rows themselves are ranked and shuffled once.
    """
    in_order = Window.partitionBy(*keys[:-1]).orderBy(BUCKET)
    sizes = base.groupBy(*keys).agg(F.least(F.count(F.lit(1)), F.lit(reach)).alias("__n"))
    ends = sizes.withColumn("__end", F.sum("__n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    later = F.collect_list(F.struct(F.col(BUCKET).alias("bucket"), (F.col("__end") - F.col("__n")).alias("start"))).over(in_order.rowsBetween(1, reach))
    needs = ends.withColumn("__later", later).select(*[F.col(k).alias(f"{k}_of") for k in keys], "__n", "__end", F.explode("__later").alias("__to"))
    # Rows between the two buckets count first.
    needs = needs.withColumn("__most", reach - (F.col("__to.start") - F.col("__end"))).filter("__most > 0")
    ranked = base.withColumn("__k", F.row_number().over(Window.partitionBy(*keys).orderBy(*last_first))).filter(F.col("__k") <= reach)
    # Rows that tie keep the order that they have in the windows.
    ranked = ranked.withColumn("__at", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = F.col("__at") > F.col("__n") - F.col("__most")
    for k in keys:
        same &= F.col(k) == F.col(f"{k}_of")
    return ranked.join(needs, same).withColumn(BUCKET, F.col("__to.bucket")).select(*[F.col(f"`{c}`") for c in base.columns])


def _period_offsets(rows: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Per entity and bucket, how many rows of each ``period`` lie in earlier buckets."""
    counts = rows.groupBy(*keys, period).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys[:-1], period).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return offsets.groupBy(*keys).agg(F.collect_list(F.struct(F.col(period).alias("period"), F.col("__off").alias("off"))).alias("__periods"))


def with_history_windows(
    df: DataFrame,
    entity: str | Iterable[str],
    build: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    date_col: str = "date",
    tiebreak: Sequence[str] = ("gameid",),
    bucket: Column | None = None,
    reads: Sequence[str] | None = None,
    means: dict[str, str] | None = None,
    number: tuple[str, str] | None = None,
) -> DataFrame:
    """Add columns computed by ``build(w)`` over bounded look-back frames.

    ``w`` is ordered chronologically within the entity; ``build`` must only use
    frames reaching at most ``reach`` rows back (for example
    ``w.rowsBetween(-reach, -1)`` or ``F.lag(c, k)`` with ``k <= reach``).
    ``reads`` names the columns that ``build`` uses, if not all: copied rows carry no others.

    ``means`` adds the columns of :func:`with_running_means`, and ``number``, a
    pair (output, period), each row's number within its entity and period, as
    :func:`with_running_number` would; here neither costs another shuffle.

    Whole rows are shuffled once, together with the copied ones. The search for
    the last rows of each bucket reads the input on its own and shuffles only
    those, so an input that is costly to compute is better written before.
    """
    ent = _as_list(entity)
    order = time_order(date_col, tiebreak)
    bucket = month_bucket(date_col, tiebreak[0]) if bucket is None else bucket
    base, keys = _bucketed(df, ent, bucket)
    rows = base.withColumn(HALO, F.lit(False))
    if reach > 0:
        needed = base.columns if reads is None else list(dict.fromkeys([*keys, *ent, date_col, *tiebreak, *reads]))
        halo = _copied_rows(base.select(*[F.col(f"`{c}`") for c in needed]), keys, order, _reverse(order, date_col, tiebreak), reach)
        rows = rows.unionByName(halo.withColumn(HALO, F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(*order)
    own = lambda value: F.when(~F.col(HALO), value)
    if number:
        so_far = Window.partitionBy(*keys, number[1]).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        # Dealt by bucket alone, rows lie right for this window and for the others.
        rows = rows.repartition(*keys).withColumn("__rn", F.count(own(F.lit(1))).over(so_far))
    sums = _running_sums(w, means, own) if means else {}
    out = rows.withColumns({**build(w), **sums}).filter(~F.col(HALO))
    if means:
        out = _add_means(_with_offsets(out, keys, _sum_offsets(base, keys, means)), means)
    if number:
        here = F.filter("__periods", lambda p: p["period"].eqNullSafe(F.col(number[1])))[0]["off"]
        out = _with_offsets(out, keys, _period_offsets(base, keys, number[1])).withColumn(number[0], (here + F.col("__rn")).cast("int"))
    return out.drop(*keys, HALO, *sums, "__rn", "__periods")


def _running_sums(w: WindowSpec, columns: dict[str, str], own: Callable[[Column], Column] = lambda value: value) -> dict[str, Column]:
    """Sum and count of each source column over the bucket's earlier rows."""
    before, srcs = w.rowsBetween(Window.unboundedPreceding, -1), sorted(set(columns.values()))
    return {
        **{f"__ws_{s}": F.sum(own(F.col(s).cast("double"))).over(before) for s in srcs},
        **{f"__wc_{s}": F.count(own(F.col(s))).over(before) for s in srcs},
    }


def _sum_offsets(rows: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Sum and count of each source column over all earlier buckets of the entity."""
    srcs = sorted(set(columns.values()))
    parts = rows.groupBy(*keys).agg(
        *[F.sum(F.col(s).cast("double")).alias(f"__ps_{s}") for s in srcs],
        *[F.count(F.col(s)).alias(f"__pc_{s}") for s in srcs],
    )
    before = Window.partitionBy(*keys[:-1]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        *keys,
        *[F.coalesce(F.sum(f"__ps_{s}").over(before), F.lit(0.0)).alias(f"__os_{s}") for s in srcs],
        *[F.coalesce(F.sum(f"__pc_{s}").over(before), F.lit(0)).alias(f"__oc_{s}") for s in srcs],
    )


def _add_means(joined: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The means, from the sums and counts within the bucket and before it."""
    exprs = {}
    for out, s in columns.items():
        total = F.col(f"__os_{s}") + F.coalesce(F.col(f"__ws_{s}"), F.lit(0.0))
        n = F.col(f"__oc_{s}") + F.col(f"__wc_{s}")
        exprs[out] = F.when(n > 0, total / n)
    return joined.withColumns(exprs).drop(*[f"__o{kind}_{s}" for kind in "sc" for s in set(columns.values())])


def with_running_means(
    df: DataFrame,
    entity: str | Iterable[str],
    columns: dict[str, str],
    date_col: str = "date",
    tiebreak: Sequence[str] = ("gameid",),
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out = mean of all earlier non-null values of src`` per entity.

    Within-bucket running sums and counts come from one window pass; bucket
    totals are prefix-summed over buckets in a small table and joined back as
    offsets, so no task holds a whole entity.
    """
    ent = _as_list(entity)
    order = time_order(date_col, tiebreak)
    bucket = month_bucket(date_col, tiebreak[0]) if bucket is None else bucket
    rows, keys = _bucketed(df, ent, bucket)
    sums = _running_sums(Window.partitionBy(*keys).orderBy(*order), columns)
    joined = _with_offsets(rows.withColumns(sums), keys, _sum_offsets(rows, keys, columns))
    return _add_means(joined, columns).drop(*keys, *sums)


def with_running_number(
    df: DataFrame,
    entity: str | Iterable[str],
    out: str,
    date_col: str = "date",
    tiebreak: Sequence[str] = ("gameid",),
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based chronological row number per entity, bucket by bucket."""
    ent = _as_list(entity)
    order = time_order(date_col, tiebreak)
    bucket = month_bucket(date_col, tiebreak[0]) if bucket is None else bucket
    rows, keys = _bucketed(df, ent, bucket)
    ranked = rows.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys[:-1]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    res = _with_offsets(ranked, keys, offsets).withColumn(out, (F.col("__off") + F.col("__rn")).cast("int"))
    return res.drop(*keys, "__off", "__rn")


def rolling_columns(
    w: WindowSpec, stats: Sequence[str], windows: Sequence[int], suffix_order: str = "by_window", upto: int = -1
) -> dict[str, Column]:
    """Mean (needs 1 value) and sample std (needs 2) of the previous n rows, current row excluded.

    With ``upto=0`` the current row is the last of the n.

    ``suffix_order='by_window'`` yields mean_3, std_3, mean_5, std_5 per stat;
    ``'by_kind'`` yields all means then all stds per stat.
    """
    cols: dict[str, Column] = {}
    for s in stats:
        x = F.col(s).cast("double")
        if suffix_order == "by_window":
            for n in windows:
                frame = w.rowsBetween(upto + 1 - n, upto)
                cols[f"{s}_roll_mean_{n}"] = F.avg(x).over(frame)
                cols[f"{s}_roll_std_{n}"] = F.stddev_samp(x).over(frame)
        else:
            for n in windows:
                cols[f"{s}_roll_mean_{n}"] = F.avg(x).over(w.rowsBetween(upto + 1 - n, upto))
            for n in windows:
                cols[f"{s}_roll_std_{n}"] = F.stddev_samp(x).over(w.rowsBetween(upto + 1 - n, upto))
    return cols
