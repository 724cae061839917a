"""Connected components by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Every round takes the smallest label among a node's neighbours and the
    node that its own label names, so long chains shrink by halves. Labels are
    written to the shared checkpoint folder after each round. Nodes without
    links do not appear; links with a null end are ignored.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    both = cut_lineage(
        ends.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .unionByName(ends.select(F.col(b).alias("node"), F.col(a).alias("other")))
        .distinct()
    )
    labels = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        # A label is never above its node, so the named node's label is never above the present one.
        named = labels.select("node", F.col("component").alias("other"), F.col("component").alias("old"))
        new = cut_lineage(
            both.withColumn("old", F.lit(None).cast(labels.schema["component"].dataType)).unionByName(named)
            .join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node").agg(F.max("old").alias("old"), F.min("component").alias("component"))
        )
        labels = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return labels
