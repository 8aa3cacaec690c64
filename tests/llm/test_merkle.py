"""Trees, proofs and roots against plain hashing of lists."""

import hashlib

from pyspark.sql import functions as F

from rotor.llm.merkle import digest, folded, leaf, proof, proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The last node, and each leaf's siblings."""
    paths, place = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            paths[i] += "".join(run[:at % 16] + run[at % 16 + 1:])
            place[i] = at // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted((r[2], trees[g][0], root, sha(p + a)) for g, a in zip(names, above) for r, p in zip(sorted(groups[g]), trees[g][1]))


def found(spark, rows, parts=7):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(parts)
    got = proofs(df.select("*", leaf("doc_id", "source", "text").alias("leaf")), "source", "doc_id")
    return got.withColumn("proof", digest(proof()))


def same(spark, rows):
    got = found(spark, rows).select("leaf", "subroot", "root", "proof", folded("leaf").alias("again")).collect()
    assert all(r.again == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)


def test_trees_of_all_shapes(spark):
    sizes = {None: 17, "": 1, "a": 16, "b": 256, "é": 257, "hot": 5000, "Z": 2, "\U0001F600": 3, "�": 1}
    rows = [(i * 7 % 10007, g, None if i % 9 == 0 else f"text {i} ünd" * (i % 3)) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "x"), (3, "Z", "twice"), (3, "Z", "twice")]
    same(spark, rows)
    same(spark, [(i, f"source {i}", "x") for i in range(300)])  # more groups than a block


def test_lone_leaf_and_empty_table(spark):
    same(spark, [(1, "only", "text")])
    assert found(spark, []).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    got = found(spark, [(i, "s", "text") for i in range(40)])
    other = leaf("doc_id", "source", F.lit("other"))
    assert got.where(folded(other) == F.col("root")).count() == 0
