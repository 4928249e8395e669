"""A Merkle manifest of a dataset: one root digest, and for every record a proof that leads to it.

Records are leaves.  Those of one group (a language, say) form a tree in the order of their ids, and the
groups' roots form one more tree.  Records are dealt into aligned blocks, whose subtrees are hashed
within a task.  Above them the blocks swap roots round by round, as in a butterfly network: blocks
whose numbers differ in one digit (in base ``FANOUT``) meet, and each of them hashes their common
parent.  After the last round every block knows the root and all digests beside its own way up, so
nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.llm.skew import attach
from dealflow.operators.ranking import number_rows
from dealflow.session import work_folder

#: Nodes that share a parent.
FANOUT = 8
#: Levels hashed within a block, which so holds FANOUT ** BLOCK_LEVELS records.
BLOCK_LEVELS = 3
_DIGEST = 64


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text, or ``-`` when null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    """For each level but the highest the digests of every run of siblings as one text, and the highest node."""
    levels, nodes = [], leaves
    for _ in range(height):
        levels.append(["".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [_digest(run) for run in levels[-1]]
    return [*levels, nodes]


def _height(nodes: int) -> int:
    """Levels between ``nodes`` nodes and their root."""
    height = 0
    while FANOUT**height < nodes:
        height += 1
    return height


def _block_root(block: pa.Table, most_levels: int) -> pa.Table:
    block = block.sort_by("at")
    top = _levels(block["leaf"].to_pylist(), min(most_levels, _height(block["records"][0].as_py())))[-1]
    return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "records": block["records"][:1], "node": top})


def _prove(block: pa.Table, above: pa.Table, most_levels: int) -> pa.Table:
    """Proof digests of a block's leaves, and the root that each received leaf leads to."""
    block = block.sort_by("at")
    leaves, received = block["leaf"].to_pylist(), block["received"].to_pylist()
    *levels, _ = _levels(leaves, min(most_levels, _height(block["records"][0].as_py())))
    higher = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
    # Digests beside the way up from each node, first those of the highest level within the block.
    beside = ["".join(before + after for before, after in higher)]
    for runs in reversed(levels):
        beside = [run[:i] + run[i + _DIGEST :] + beside[at] for at, run in enumerate(runs) for i in range(0, len(run), _DIGEST)]
    folded = []
    for number, node in enumerate(received):
        node = leaves[number] if node is None else node
        for runs in levels:
            number, place = divmod(number, FANOUT)
            run, place = runs[number], place * _DIGEST
            node = _digest(run[:place] + node + run[place + _DIGEST :])
        for before, after in higher:
            node = _digest(before + node + after)
        folded.append(node)
    out = {"id": block["id"], "leaf": block["leaf"], "proof_sha256": [_digest(b) for b in beside], "folded_root": folded}
    return pa.table(out | {c: pa.repeat(above[c][0], len(leaves)) for c in ("subroot", "root")})


def exchange_roots(nodes: DataFrame, rounds: int) -> DataFrame:
    """Every node's ``root`` and ``path``, the digests before and after it on each level, lowest first.

    ``nodes`` has one row per node: its ``tree``, its number ``at`` from 0, the number of nodes ``of`` that
    tree, and its digest ``node``.  In each round a parent is hashed once for every node below it.  The
    last subtree of a tree can have fewer nodes than the others; its last one then answers for those missing.
    """
    state = nodes.select("tree", "at", "of", "node", F.expr("CAST(array() AS array<struct<before: string, after: string>>)").alias("path"))
    for level in range(rounds):
        width = FANOUT**level
        missing = F.expr(f"CASE WHEN at = of - 1 AND of > {width} AND at % {width} < {width - 1} THEN sequence(at + 1, at - at % {width} + {width - 1}) ELSE CAST(array() AS array<bigint>) END")
        member = F.explode(F.concat(F.array("at"), missing)).alias("member")
        met = (
            state.select("*", member)
            .select("*", F.expr(f"CASE WHEN of > {width} THEN member DIV {width * FANOUT} * {width} + member % {width} ELSE at END").alias("meeting"))
            .groupBy("tree", "of", "meeting")
            .agg(F.array_sort(F.collect_list(F.struct("member", "at", "node", "path"))).alias("group"))
        )
        run = F.array_join(F.col("group.node"), "").alias("run")
        each = met.select("tree", "of", run, F.posexplode("group").alias("place", "own")).where("own.member = own.at")
        before = F.expr(f"substring(run, 1, place * {_DIGEST})").alias("before")
        after = F.expr(f"substring(run, (place + 1) * {_DIGEST} + 1)").alias("after")
        met_others = F.col("of") > width
        state = each.select(
            "tree",
            F.col("own.at").alias("at"),
            "of",
            F.when(met_others, F.sha2("run", 256)).otherwise(F.col("own.node")).alias("node"),
            F.when(met_others, F.array_append("own.path", F.struct(before, after))).otherwise(F.col("own.path")).alias("path"),
        )
    return state.select("tree", "at", F.col("node").alias("root"), "path")


def _numbered(leaves: DataFrame, folder: str, block: int) -> DataFrame:
    """Leaves with their number ``at`` in their tree, the tree's size ``records`` and their ``block``."""
    spark = leaves.sparkSession
    place = [F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")]
    leaves.orderBy("tree", "id", "leaf", "copy").drop("copy").select("*", *place).write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted")
    # A tree's stretch of one sorted partition is one row here.
    stretches = rows.groupBy("tree", "_task").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = stretches.select("tree", "_task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("records"))
    at = F.col("_row") + F.col("shift")
    return rows.join(shifts, ["tree", "_task"]).select("tree", "id", "leaf", "received", "records", at.alias("at"), F.expr(f"(_row + shift) DIV {block}").alias("block"))


def prove_records(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_col: str = "lang",
    id_col: str = "doc_id",
    received: Mapping[str, Column] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per record: the id, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``received`` gives the fields that arrived changed, as expressions over ``docs``; ``folded_root`` is what
    a record leads to as received, and ``verified`` tells whether that is the root.  A group's leaves ascend
    by id, null ids first and rows that share an id by their digest.  Null groups come first, others in byte
    order.  ``proof_sha256`` digests all digests beside the way to the root, and the empty text in a table
    of one row.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    spark, changes, block = docs.sparkSession, dict(received or {}), FANOUT**block_levels
    folder = work_folder(spark, "manifest")
    leaf = record_digest([F.col(f) for f in fields])
    arrived = record_digest([changes.get(f, F.col(f)) for f in fields]) if changes else leaf
    # Groups sort as their names do, with null before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    hashed = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"), F.nullif(arrived, leaf).alias("received"), F.monotonically_increasing_id().alias("copy"))
    hashed.write.parquet(f"{folder}/leaves")
    _numbered(spark.read.parquet(f"{folder}/leaves"), folder, block).write.parquet(f"{folder}/numbered")
    leaves = spark.read.parquet(f"{folder}/numbered")

    blocks = leaves.groupBy("tree", "block").applyInArrow(lambda rows: _block_root(rows, block_levels), "tree string, block long, records long, node string")
    nodes = blocks.select("tree", F.col("block").alias("at"), F.expr(f"(records + {block - 1}) DIV {block}").alias("of"), "node")
    largest = leaves.agg(F.max("block")).first()[0]
    known = exchange_roots(nodes, _height(0 if largest is None else largest + 1)).checkpoint()

    subroots = number_rows(known.where("at = 0").select(F.col("tree").alias("key"), F.col("root").alias("node")), ["key"], "at", 0)
    groups = subroots.count()
    tops = exchange_roots(subroots.select(F.lit("").alias("tree"), "at", F.lit(groups).cast("long").alias("of"), "node"), _height(groups))
    named = subroots.select("key", "at").join(tops.select("at", F.col("root").alias("top"), F.col("path").alias("further")), "at").drop("at")
    above = attach(known.withColumnRenamed("tree", "key"), named, "key").select(
        F.col("key").alias("tree"), F.col("at").alias("block"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "further").alias("path")
    )
    id_type = leaves.schema["id"].dataType.simpleString()
    proofs = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda rows, above: _prove(rows, above, block_levels), f"id {id_type}, leaf string, proof_sha256 string, folded_root string, subroot string, root string"
    )
    return proofs.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
