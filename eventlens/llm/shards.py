"""Assignment of documents to weighted shards in a tree of regions, racks and shards.

Every shard draws an exponential waiting time from the document's key, with a mean of one
over its weight. A rack's draw is the least of its shards' draws, a region's the least of
its racks', so each level is chosen in proportion to the weight below it. A document
descends to the region, then the rack, then the shard with the least draw. When a weight
grows or a shard joins, only draws below that branch change: documents move into the
changed shard and nowhere else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.tables import table_path

Tree = dict[str, dict[str, dict[int, float]]]
"""Region name -> rack name -> shard number -> weight."""

EIGHT: Tree = {
    "east": {"e1": {0: 1.0, 1: 1.0}, "e2": {2: 1.0, 3: 1.0}},
    "west": {"w1": {4: 1.0, 5: 1.0}, "w2": {6: 1.0, 7: 1.0}},
}
NINE: Tree = EIGHT | {"west": EIGHT["west"] | {"w2": {6: 1.0, 7: 1.0, 8: 1.0}}}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key descends to. A null key counts as a key of its own."""

    def wait(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / weight

    def least(draws: list[Column]) -> Column:
        return F.least(*draws) if len(draws) > 1 else draws[0]

    def descend(node: dict | float, shard: int | None = None) -> tuple[Column, Column]:
        """The node's draw and the shard chosen below it."""
        if not isinstance(node, dict):
            return wait(shard, node), F.lit(shard)
        below = [descend(child, name) for name, child in node.items() if child]
        draw = least([d for d, _ in below])
        return draw, reduce(lambda other, b: F.when(b[0] == draw, b[1]).otherwise(other), reversed(below[:-1]), below[-1][1])

    return descend(tree)[1].cast("int")


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` to a table; slots number each shard's rows from 0 without gaps.

    Rows are numbered inside groups of about 2,500 rows of one shard, and the sizes of
    the groups before it in the shard are added, so no task sorts a whole shard. Repeated
    rows are dealt over the groups as well. Rows with a null key all belong to one shard.
    Columns already named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    ordered = docs.withColumn("shard", shard_of(F.col(key), tree)).withColumn("_order", F.monotonically_increasing_id())
    docs = stage(ordered, "shards")
    groups = max(1, docs.count() // 20_000)
    docs = docs.withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(groups)))
    sizes = docs.groupBy("shard", "_part").count()
    before = "coalesce(sum(count) over (partition by shard order by _part rows between unbounded preceding and 1 preceding), 0)"
    sizes = sizes.selectExpr("shard", "_part", f"{before} as _before")
    spread = docs.selectExpr("*", "row_number() over (partition by shard, _part order by _order) - 1 as _row")
    out = spread.join(sizes, ["shard", "_part"])
    return out.withColumn("slot", (F.col("_row") + F.col("_before")).cast("long")).drop("_part", "_order", "_row", "_before")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard once a ninth has joined."""
    docs = spark.read.parquet(table_path(root, "documents"))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
    )
    return assign_shards(sized, EIGHT).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), NINE).alias("grown_shard"))
