"""The tree of shared conversation beginnings against one built turn by turn."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from dealstar.llm.conversation_tree import end_digests, place_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, place int, id string, node int"


def brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv, held in turns.items():
        path = tuple(t[2:] for t in sorted(held))
        for n in range(len(path) + 1):
            members[path[:n]].append(conv)
            if n:
                children[path[: n - 1]].add(path[:n])
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = sorted(c for c in convs if len(turns[c]) == len(path))
        out.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
            sum(not children[p] for p in below), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def found(rows):
    turns = place_turns(rows)
    tree, ends = prefix_tree(turns, rows.select("conv_id").where("conv_id is not null").distinct())
    none = hashlib.sha256(b"").hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return [tuple(r) for r in tree.join(end_digests(ends), "node", "left").select(*columns, F.coalesce("ends_sha256", F.lit(none))).collect()]


def test_tree_of_odd_conversations(spark):
    """Made-up chat turns: shared beginnings, copies, null parts, tied turns and a long chat."""
    extra = (7, "x", 1)  # columns whose names the tree uses itself
    rows = [(c, t, "user" if t % 2 else "bot", f"line {t}" if t < c else f"own {c}") for c in range(1, 6) for t in range(5)]
    rows += [(10, t, "user", "again and again") for t in range(30)] + [(11, t, "user", "again and again") for t in range(27)]
    rows += [(12, t, "user", "again and again") for t in range(30)]
    rows += [(20, None, None, "héllo"), (20, None, "user", None), (20, 3, None, None), (21, None, None, "héllo")]
    rows += [(22, 1, "a", "tie"), (22, 1, "b", "tie"), (22, 1, "a", "tie"), (None, 1, "user", "nobody's"), (23, 0, "b", "a" * 100_000)]
    rows = [(*r, *extra) for r in rows]
    got = found(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_no_conversations_no_nodes(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_conversation_without_turns_counts_at_the_root(spark):
    turns = place_turns(spark.createDataFrame([(1, 0, "user", "hi", 0, "", 0)], SCHEMA))
    tree, ends = prefix_tree(turns, spark.createDataFrame([(1,), (2,)], "conv_id long"))
    root, first = tree.orderBy("depth").collect()
    assert (root.conv_id, root.n_convs, root.n_leaves, first.n_convs) == (1, 2, 1, 1)
    assert {r.conv_id for r in ends.where("node.a = 0 and node.b = 0").collect()} == {2}
