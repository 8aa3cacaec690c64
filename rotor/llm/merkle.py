"""A dataset's Merkle trees: one root for all rows, and for each row the proof of its place.

A row's leaf is the SHA-256 of its fields. The leaves of a group, in order, are hashed
16 at a time, level by level, until one node remains. The groups' nodes form one more tree.

256 consecutive nodes are a block, which keeps each level as one string of hexadecimal
digits. Substrings of 1,024 digits hash to the parents; what stands in such a substring to
the left and the right of a node are its siblings. The blocks' own nodes are the leaves of
the next round, so a round shrinks the table 256 times, and siblings come back down by a
join on blocks. A large group is many blocks and no task holds more than some of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotor.functions.numbering import numbered

RUN = 16
BLOCK = RUN * RUN
DIGITS = 64


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(*fields: str | Column) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its text, or `-` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(node: str | Column, left: str = "left", right: str = "right") -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    node = F.col(node) if isinstance(node, str) else node
    return F.aggregate(F.arrays_zip(left, right), node, lambda n, s: digest(F.concat(s[left], n, s[right])))


def proof(left: str = "left", right: str = "right") -> Column:
    """All siblings of a path in one text, from the leaf up, left to right."""
    return F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), "")


def _with(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, however often later expressions use them."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _cut(text: str | Column, begin: Column | int, digits: Column | int) -> Column:
    """A substring, from position 0."""
    as_column = lambda x: x.cast("int") if isinstance(x, Column) else F.lit(x)
    return F.substring(text, as_column(begin) + 1, as_column(digits))


def _siblings(level: Column, at: Column) -> tuple[Column, Column]:
    """What stands beside the node number `at` of a run."""
    return _cut(level, 0, at * DIGITS), _cut(level, (at + 1) * DIGITS, RUN * DIGITS)


def _paths(nodes: DataFrame, largest: int, grouped: bool) -> DataFrame:
    """From `group`, `at` (place in it), `size` (of the group), `node` and `kept`: the same
    without size, with subroot, root, and the siblings `left` and `right` of each level."""
    items = F.sort_array(F.collect_list(F.struct("at", "node", "kept")))
    blocks = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.first("size").alias("size"), items.alias("items"))
    blocks = _with(blocks, level=F.array_join(F.transform("items", lambda x: x["node"]), ""))
    numbers = F.sequence(F.lit(0), F.floor((F.size("items") - 1) / RUN).cast("int"))
    blocks = _with(blocks, runs=F.transform(numbers, lambda i: _cut("level", i * RUN * DIGITS, RUN * DIGITS)))
    blocks = _with(blocks, parents=F.array_join(F.transform("runs", digest), ""))
    top = F.when(F.col("size") == 1, F.col("level")).when(F.col("size") <= RUN, F.col("parents")).otherwise(digest(F.col("parents")))

    above = (F.ceil(F.col("size") / BLOCK)).alias("size")
    tops = blocks.select("group", F.col("block").alias("at"), above, top.alias("node"), F.lit(0).alias("kept")).checkpoint()
    if largest > BLOCK:
        tops = _paths(tops, -(-largest // BLOCK), grouped)
    elif grouped:
        roots = numbered(tops.select(F.lit(0).alias("group"), "node", F.col("group").alias("kept")), ["kept"], name="at", size="size")
        count = tops.count()
        tops = _paths(roots, count, False).select(F.col("kept").alias("group"), F.lit(0).alias("at"), F.col("node").alias("subroot"), "root", "left", "right")
    else:
        none = F.array().cast("array<string>")
        tops = tops.select("group", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), none.alias("left"), none.alias("right"))
    tops = tops.select("group", F.col("at").alias("block"), "subroot", "root", F.col("left").alias("left_above"), F.col("right").alias("right_above"))

    def path(item: Column, i: Column) -> Column:
        run = F.floor(i / RUN).cast("int")
        left, right = zip(_siblings(F.get("runs", run), i % RUN), _siblings(F.col("parents"), run))
        levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= RUN, 1).otherwise(2)
        siblings = [F.concat(F.slice(F.array(*own), F.lit(1), levels), F.col(above)) for own, above in ((left, "left_above"), (right, "right_above"))]
        return F.struct(item["at"].alias("at"), item["node"].alias("node"), item["kept"].alias("kept"), siblings[0].alias("left"), siblings[1].alias("right"))

    return blocks.join(tops, ["group", "block"]).select("group", "subroot", "root", F.inline(F.transform("items", path)))


def proofs(leaves: DataFrame, group: str, order: str, node: str = "leaf") -> DataFrame:
    """Every row with the `subroot` of its group, the `root` of the dataset, and its
    siblings `left` and `right` of each level, from its leaf up.

    Leaves ascend by `order` within a group, and groups by their name; nulls come first,
    and a null name is a group of its own. Rows of equal order ascend by their leaf, so
    repeated rows change nothing about the root. A lone leaf is its group's subroot."""
    kept = F.struct(*leaves.columns)
    rows = leaves.select(F.struct(group).alias("group"), F.col(order).alias("order"), F.col(node).alias("node"), kept.alias("kept"))
    placed = numbered(rows, ["order", "node"], within=["group"], name="at", size="size")
    largest = placed.agg(F.max("size")).first()[0] or 1
    return _paths(placed.drop("order"), largest, True).select("kept.*", "subroot", "root", "left", "right")
