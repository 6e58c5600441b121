"""The tree of all shared beginnings of conversations.

Every distinct sequence of first turns is a node, from the root without turns
down to whole conversations. Training on the tree instead of the conversations
saves reading a shared beginning more than once.

A turn is known by 128 bits of hash over its role and text and by its length.
Turns stand in columns by position, ``WIDTH`` to a row, and one SQL ROLLUP over
these columns counts the conversations of every prefix. A longer conversation
continues in further rows, each keyed by the node that the rows before it lead to.

That key is a running combination of a conversation's turns, so all rows of all
conversations are grouped at once, however long one is. Sums over a whole
subtree need no walk through the tree either: each node belongs to its smallest
conversation, so a subtree's sum is that of its members' own nodes.

Rows: turns go by ``turn``, null first, then role and text; a repeated row is a
turn of its own. A null role or text is empty. Rows without a conversation id
belong to no conversation. Without conversations there are no nodes. Further
columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar.session import ship_package
from dealstar.sources.staging import materialize

#: Turns side by side in one row.
WIDTH = 8


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _xor(x: Column, y: Column) -> Column:
    """Combine two path keys; the root's changes nothing."""
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def _step(place: Column, turn: Column) -> Column:
    """What a turn at its place adds to the path key."""
    return F.struct(
        F.xxhash64(place, turn["a"], turn["b"]).alias("a"), F.xxhash64(turn["b"], turn["a"], place).alias("b")
    )


def running(
    rows: DataFrame, group: str, order: list[Column], sums: dict[str, tuple[Callable, str, Callable]]
) -> DataFrame:
    """Running totals along ``order`` within each group, the row itself included.

    ``sums`` names each total by its aggregate, the column and how two totals join.
    Ranges of rows are summed on their own and then in sequence, so that a
    group may be larger than any task.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = materialize(
        ranged.withColumn("range_no", F.spark_partition_id()).withColumn("row_no", F.monotonically_increasing_id()),
        "ranges",
    )
    here = Window.partitionBy(group, "range_no").orderBy("row_no")
    before = Window.partitionBy(group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "range_no").agg(*[f(c).alias(f"{n}_all") for n, (f, c, _) in sums.items()])
    earlier = totals.select(group, "range_no", *[f(f"{n}_all").over(before).alias(f"{n}_before") for n, (f, _, _) in sums.items()])
    within = ranged.select("*", *[f(c).over(here).alias(n) for n, (f, c, _) in sums.items()])
    joined = within.join(earlier, [group, "range_no"])
    full = {n: F.coalesce(join(F.col(f"{n}_before"), F.col(n)), n) for n, (_, _, join) in sums.items()}
    return joined.withColumns(full).drop("range_no", "row_no", *[f"{n}_before" for n in sums])


def place_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, id)``: each conversation's turns from 1 on, without their texts."""
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    known = turns.repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
    turn = F.struct(
        F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.length("text").alias("chars")
    )
    # the texts' own order is kept as a number, so that they need not be carried on
    known = materialize(known.select("conv_id", F.monotonically_increasing_id().alias("at"), turn.alias("id")), "turns")
    counted = running(
        known.withColumn("one", F.lit(1).cast("long")), "conv_id", [F.col("at")], {"place": (F.sum, "one", lambda x, y: x + y)}
    )
    return counted.select("conv_id", "place", "id")


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns with the path key of the turns before them; every
    conversation has a first row, even without turns."""
    steps = turns.select("conv_id", "place", "id", _step(F.col("place"), F.col("id")).alias("step"))
    steps = steps.select("conv_id", "place", "id", "step.a", "step.b")
    xor = (lambda x, y: x.bitwiseXOR(y))
    paths = running(
        steps, "conv_id", [F.col("place")], {"path_a": (F.bit_xor, "a", xor), "path_b": (F.bit_xor, "b", xor)}
    )
    placed = paths.select(
        "conv_id",
        F.expr(f"(place - 1) div {WIDTH}").alias("block"),
        ((F.col("place") - 1) % WIDTH).alias("slot"),
        "id",
        _xor(F.struct(F.col("path_a").alias("a"), F.col("path_b").alias("b")), F.struct("a", "b")).alias("before"),
    )
    none = [F.lit(None).cast(placed.schema[c].dataType).alias(c) for c in ("slot", "id")]
    first = conversations.select("conv_id", F.lit(0).cast("long").alias("block"), *none, _root().alias("before"))
    slots = [F.max(F.when(F.col("slot") == k, F.col("id"))).alias(f"t{k + 1}") for k in range(WIDTH)]
    start = F.coalesce(F.max(F.when(F.col("slot") == 0, F.col("before"))), _root())
    return placed.unionByName(first).groupBy("conv_id", "block").agg(start.alias("before"), *slots)


def _by_prefix(blocks: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` over the conversations of every node: ``node, parent, depth, chars`` and them."""
    turns = [f"t{k + 1}" for k in range(WIDTH)]
    rolled = blocks.withColumn("start", F.struct("block", "before")).rollup("start", *turns)
    rolled = rolled.agg(F.grouping_id().alias("level"), *totals)
    rolled = rolled.withColumn("used", WIDTH - F.bit_count("level")).where("used >= 0")
    ids = F.array(*turns)
    last = F.when(F.col("used") > 0, F.get(ids, F.col("used") - 1))
    # a conversation that has ended takes no part in deeper levels, and a later
    # row's start is the last node of the row before
    rolled = rolled.withColumn("last", last).where("last is not null or used = 0 and start.block = 0")
    place = F.col("start.block") * WIDTH

    def path(shortened: int) -> Column:
        steps = [
            F.when(F.col("used") - shortened > k, _step(place + k + 1, F.col(t))).otherwise(_root())
            for k, t in enumerate(turns)
        ]
        return reduce(_xor, steps, F.col("start.before"))

    names = [c for c in rolled.columns if c not in {"start", *turns, "level", "used", "last"}]
    return rolled.select(
        path(0).alias("node"),
        F.when(place + F.col("used") > 0, path(1)).alias("parent"),
        (place + F.col("used")).cast("long").alias("depth"),
        F.coalesce(F.col("last.chars"), F.lit(0)).cast("long").alias("chars"),
        *names,
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and the node at which every conversation ends.

    ``turns`` has ``conv_id, place, id`` as ``place_turns`` returns them, places
    from 1 on without gaps; ``conversations`` has every ``conv_id`` once.
    Nodes have ``node`` (their key), ``conv_id`` (the smallest conversation that
    begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree) and ``saved_chars``: what the
    subtree's turns would repeat if each conversation were read by itself.
    The second frame has ``conv_id, node``.
    """
    blocks = materialize(_blocks(turns, conversations), "blocks")
    counted = materialize(
        _by_prefix(blocks, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "prefixes"
    )
    children = counted.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = counted.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("repeated", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = materialize(
        running(nodes, "conv_id", [F.col("depth")], {"down_to": (F.sum, "repeated", lambda x, y: x + y)}), "nodes"
    )
    own = nodes.groupBy("conv_id").agg(
        F.sum("repeated").alias("own_repeated"), F.max((F.col("n_children") == 0).cast("long")).alias("own_leaf")
    )
    sums = _by_prefix(
        blocks.join(own, "conv_id", "left"),
        F.coalesce(F.sum("own_repeated"), F.lit(0)).alias("of_members"),
        F.coalesce(F.sum("own_leaf"), F.lit(0)).alias("n_leaves"),
    ).select("node", "of_members", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # the smallest conversation's nodes above this one lie outside the subtree
    saved = F.col("of_members") - F.col("down_to") + F.col("repeated")
    tree = nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_chars")
    )
    steps = turns.select("conv_id", _step(F.col("place"), F.col("id")).alias("step"))
    paths = steps.groupBy("conv_id").agg(F.struct(F.bit_xor("step.a").alias("a"), F.bit_xor("step.b").alias("b")).alias("node"))
    ends = conversations.select("conv_id").join(paths, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node"))
    return tree, ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != key:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(str(conv).encode())
            else:
                state.update(b",%d" % conv)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, state.hexdigest())))], schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ascending, comma-joined ids of the
    conversations that end at each node.

    A digest is taken in sequence by nature. Each task streams its nodes' sorted
    ids through it, so memory doesn't grow with the conversations of a node.
    """
    ship_package(ends.sparkSession)
    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    found = rows.mapInArrow(_digests, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")
