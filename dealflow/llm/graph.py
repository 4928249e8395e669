"""Connected components of a large link table, without gathering the links anywhere.

Each task first reduces its own links to one pointer per node.  A node that only points is set aside:
its component is that of its target.  What remains are links between targets, a much smaller graph,
which is reduced in the same way, on fewer tasks each time, until one task can settle the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.skew import attach
from dealflow.session import checkpoint_root

#: Most links that one task contracts after the first pass.
TASK_LINKS = 250_000


class DisjointSets:
    """Sets of numbers, each led by its smallest."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.above.get(root, root)) != root:
            root = up
        while (up := self.above.get(x, x)) != root:
            self.above[x], x = root, up
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.above[max(a, b)] = min(a, b)

    def pointers(self) -> tuple[list[int], list[int]]:
        """Every number that does not lead its set, and its leader."""
        nodes = list(self.above)
        return nodes, [self.find(x) for x in nodes]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one partition as one pointer per node, and one row without a pointer per target."""
    sets = DisjointSets()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sets.join(a, b)
    nodes, leaders = sets.pointers()
    targets = list(set(leaders))
    yield pa.RecordBatch.from_arrays([pa.array(nodes + targets, pa.int64()), pa.array(leaders + [None] * len(targets), pa.int64())], ["node", "parent"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of long node numbers.  Loops, repeated links and either order are fine;
    rows with nulls are ignored.  The result is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    left = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    aside, rest = [], None
    while rest is None or rest > TASK_LINKS:
        # A node has at most one target from each task.
        nodes = (
            left.mapInArrow(_contract, "node long, parent long")
            .groupBy("node")
            .agg(F.collect_set("parent").alias("parents"), F.max(F.col("parent").isNull()).alias("target"))
            .where(F.size("parents") > 0)
            .select("*", F.array_min("parents").alias("parent"))
            .checkpoint()
        )
        aside.append(nodes.where("not target").select(F.col("node").alias("child"), "parent"))
        tied = F.when(F.col("target"), F.array_append("parents", F.col("node"))).otherwise(F.col("parents"))
        left = nodes.select(F.explode(tied).alias("child"), "parent").where("child > parent").distinct().checkpoint()
        # Links spread thinly over many tasks would hardly contract.
        rest = left.count()
        left = left.coalesce(max(1, -(-rest // TASK_LINKS)))
    known = left.mapInArrow(_contract, "node long, parent long").where("parent is not null").select(F.col("node").alias("child"), "parent").checkpoint()
    # One task's links hold at most as many pointers, so these can be broadcast; later tables have no such bound.
    further = known.select(F.col("child").alias("parent"), F.col("parent").alias("further"))
    moved = aside.pop().join(F.broadcast(further), "parent", "left")
    known = known.unionByName(moved.select("child", F.coalesce("further", "parent").alias("parent")))
    while aside:
        further = known.select(F.col("child").cast("string").alias("key"), F.col("parent").alias("further"))
        moved = attach(aside.pop().withColumn("key", F.col("parent").cast("string")), further, "key")
        known = known.unionByName(moved.select("child", F.coalesce("further", "parent").alias("parent")))
    known = known.checkpoint()
    roots = known.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return known.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
