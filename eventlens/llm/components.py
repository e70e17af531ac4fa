"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: ``node``, ``component``.

    ``edges`` has two long columns ``a`` and ``b``. Each pass lets every node join the
    node with the least hash within two steps, itself included, and contracts the graph to
    the chosen nodes. Stars collapse at once, and as hashes are drawn anew in every pass,
    any graph, long chains included, shrinks by a constant share each time. Nodes with
    very many neighbours are summed up before the shuffle. A table without edges
    gives no rows. Null ends are ignored.
    """
    spark = edges.sparkSession
    edges = stage(edges.where("a <> b").select("a", "b").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = stage(nodes.select("node", F.col("node").alias("root")), "roots")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        around = edges.select(F.inline(F.array(*(
            F.struct(F.col(x).alias("node"), F.col(y).alias("next")) for x, y in ("ab", "ba", "aa", "bb")))))
        draw = F.struct(F.xxhash64(F.lit(turn), "next").alias("h"), F.col("next").alias("n"))
        near = around.groupBy("node").agg(F.min(draw).alias("m")).withColumnRenamed("node", "next")
        chosen = around.join(near, "next").groupBy("node").agg(F.min("m").alias("m")).select("node", F.col("m.n").alias("to"))
        chosen = stage(chosen, "chosen")
        left, right = chosen.toDF("a", "to_a"), chosen.toDF("b", "to_b")
        edges = stage(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b").select(
                F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        joined = stage(
            joined.join(chosen.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")),
            "roots")
    least = joined.groupBy("root").agg(F.min("node").alias("component"))
    return joined.join(least, "root").select("node", "component")
