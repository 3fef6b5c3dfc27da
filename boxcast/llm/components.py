"""Connected components of a link table, found by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxcast.llm.scratch import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of the links (columns a, b), the smallest node it is connected to: columns node, root.

    Each round ties every node to the smallest one around it, first for larger
    and then for smaller neighbours, until only stars are left. Repeated and
    reversed links and links of a node to itself do no harm. Links and nodes
    stay in Spark; each round's table is written, so no lineage builds up.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    nodes = pairs.filter("node = near").select("node").distinct()
    stars, before = written(pairs.filter("node > near").distinct(), "links"), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).head()) != before:
        before = now
        around = stars.union(stars.select("near", "node"))
        low = around.groupBy("node").agg(F.min("near").alias("low"))
        larger = around.join(low, "node").filter("near > node").select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct()
        low = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(low, "node").filter("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        stars = written(smaller.union(low).distinct(), "links")
    roots = stars.select("near").distinct().select("near", "near")
    return stars.union(roots).union(nodes.join(stars, "node", "left_anti").join(roots.toDF("node", "root"), "node", "left_anti").select("node", "node")).toDF("node", "root")
