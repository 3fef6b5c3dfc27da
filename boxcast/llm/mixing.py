"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time. Its integral sets how
many words the mix takes from the source; inverting the cumulative demand
gives every document (and every repeat of it) the moment at which training
reaches it. Documents are then range-sorted by that position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxcast.llm.scratch import written
from boxcast.llm.text import n_words
from boxcast.sources.tables import load


@dataclass(frozen=True)
class Schedule:
    """A weight that moves in a straight line from ``start`` to ``end`` of training."""

    start: float
    end: float

    @property
    def integral(self) -> float:
        return (self.start + self.end) / 2

    @property
    def slope(self) -> float:
        return (self.end - self.start) / (self.start + self.end)


# Sources take these in turn: weight 5 rising, weight 2 steady, weight 1 falling.
SCHEDULES = (Schedule(3, 7), Schedule(2, 2), Schedule(1.5, 0.5))
#: A source's documents are ordered in so many hashed slices, so that no task sorts a whole source.
SLICES = 4096


def share_out(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Targets that share ``sum(sizes)`` by weight, none above ``most`` times its size; excess goes to the others."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _moment(share: Column, slope: Column) -> Column:
    """When a linear schedule has spent ``share`` of its integral, from 0 to 1."""
    rest = 1 - slope
    return F.when(share <= 0, 0.0).otherwise(2 * share / (rest + F.sqrt(rest * rest + 4 * slope * share)))


def plan_mix(
    documents: DataFrame, size: Column, key: str = "doc_id", source: str = "source", schedules: tuple[Schedule, ...] = SCHEDULES, most: float = 3.0
) -> DataFrame:
    """``documents`` with struct column ``mix``: size, source_size, target and positions.

    Sources take the schedules in turn, in code point order, null last, and
    share the corpus size by weight, none above ``most`` times its own size.
    ``positions`` holds one training moment (0 to 1) for each time the mix
    takes the document: a source is passed through in an order drawn by
    hash, again and again until its target is met, so the words taken differ
    from it by half a document at most. Reruns give the same plan. Empty
    documents are taken without adding words, a source of them has target 0;
    repeated rows take turns of their own. A column that is called ``mix``
    already is replaced. Only one row per source reaches the driver.
    """
    name = F.when(F.col(source).isNull(), "n").otherwise(F.concat(F.lit("s"), F.col(source)))
    order = F.xxhash64(F.col(key).cast("string"), F.lit("mix"))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "mix"]).alias("document"),
        size.cast("long").alias("size"),
        name.alias("name"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 20), F.lit(SLICES)).alias("slice"),
    )
    slices = written(rows.groupBy("name", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    sources = sorted((r["name"] == "n", r["name"], r["size"]) for r in slices.groupBy("name").agg(F.sum("slice_size").alias("size")).collect())
    used = [schedules[i % len(schedules)] for i in range(len(sources))]
    targets = share_out([s for *_, s in sources], [u.integral for u in used], most)
    wanted = documents.sparkSession.createDataFrame(
        [(n, s, t, u.slope) for (_, n, s), t, u in zip(sources, targets, used, strict=True)],
        "name string, source_size long, target double, slope double",
    )
    before = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0))).drop("slice_size").join(wanted, "name")

    so_far = Window.partitionBy("name", "slice").orderBy("order", "size", F.xxhash64("document")).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(offsets, ["name", "slice"]).withColumn("middle", F.col("before") + F.sum("size").over(so_far) - F.col("size") / 2)
    demand = F.transform(F.sequence(F.lit(0), F.lit(int(most))), lambda lap: lap * F.col("source_size") + F.col("middle"))
    met = F.filter(demand, lambda x: x < F.col("target"))
    positions = F.transform(met, lambda x: _moment(x / F.col("target"), F.col("slope")))
    return placed.select(
        *[F.col("document")[c].alias(c) for c in documents.columns if c != "mix"],
        F.struct("size", "source_size", "target", positions.alias("positions")).alias("mix"),
    )


def in_training_order(planned: DataFrame) -> DataFrame:
    """The documents that a plan takes, once for each position, range-sorted by it."""
    columns = [F.col(f"`{c}`") for c in planned.columns if c != "mix"]
    taken = planned.select(*columns, F.explode("mix.positions").alias("mix"))
    return taken.repartitionByRange("mix").sortWithinPartitions("mix").select(columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in the order in which training first reaches it; documents not taken last."""
    documents = load(spark, folder, "documents")
    planned = plan_mix(documents.select("doc_id", "source", n_words(F.col("text")).alias("words")), F.col("words"))
    never = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) / 2**20
    first = F.coalesce(F.get("mix.positions", F.lit(0)), never)
    return (
        planned.select(
            "doc_id",
            "mix.size",
            "mix.source_size",
            "mix.target",
            (F.col("mix.size") * F.size("mix.positions")).alias("taken"),
            F.col("mix.positions").alias("positions"),
            first.alias("first"),
        )
        .repartitionByRange("first")
        .sortWithinPartitions("first")
        .drop("first")
    )
