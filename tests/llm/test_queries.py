"""What the jobs over a data folder return, recomputed plainly from small made-up tables."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from rotor.llm import queries

TEXTS = ["Some Plain words, none of them special.", "", None, "Ünder NINE öther things\n\tand more!", "a b c d e f g h i j k l"]
ITEMS = [(10, "C D E F G H I J K L M"), (9, "plain WORDS none"), (2, ""), (11, "nine")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts, items and vectors invented for these tests."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, TEXTS[i % 5] if i % 7 else f"{TEXTS[i % 5]} {i}", ["en", None, "de"][i % 3], ["web", "books", None][i % 7 % 3], i) for i in range(60)]
    draw = np.random.default_rng(2)
    vectors = [(i, (draw.normal(size=64) / 8).tolist()) for i in range(90)] + [(90, None), (91, [1.0] * 63)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path, docs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_passages(spark, folder):
    path, docs = folder
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    expected = {}
    for doc_id, text, *_ in docs:
        mine, hit, items = words(text), set(), set()
        for item_id, item in ITEMS:
            item = words(item)
            size = min(10, len(item))
            spans = [item[i:i + size] for i in range(len(item) - size + 1)] if size else []
            for i in range(len(mine)):
                if mine[i:i + size] in spans:
                    hit |= set(range(i, i + size))
                    items.add(str(item_id))
        expected[doc_id] = (len(mine), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    found = queries.benchmark_passages(spark, path)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert sum(r[4] for r in expected.values()) > 20


def test_vector_clusters(spark, folder):
    found = queries.vector_clusters(spark, folder[0]).toPandas()
    assert sorted(found.vec_id) == list(range(90)) and set(found.cluster) <= set(range(16))
    assert (found.groupby("cluster").distance.transform("sum") == found.cluster_inertia).all()
    assert (found.inertia == found.distance.sum()).all()
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) for r in spark.read.parquet(f"{folder[0]}/embeddings.parquet").where("vec_id < 90").collect()}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: sha(f"1:{i}"))[:16]]
    nearest = lambda v: min(range(16), key=lambda c: (int(((v - centroids[c]) ** 2).sum()), c))
    for _ in range(3):
        of = {i: nearest(v) for i, v in vectors.items()}
        means = [[v for i, v in vectors.items() if of[i] == c] for c in range(16)]
        centroids = [sum(m) // len(m) if m else c for m, c in zip(means, centroids)]
    for r in found.itertuples():
        assert r.cluster == nearest(vectors[r.vec_id]) and r.distance == ((vectors[r.vec_id] - centroids[r.cluster]) ** 2).sum()
        assert r.centroid_sha256 == sha(",".join(map(str, centroids[r.cluster])))


def test_dataset_manifest(spark, folder):
    path, docs = folder
    leaf = lambda d, text: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d[0], d[3], d[2], d[4], text)))

    def climb(nodes, at):
        """The root, and the siblings that the node at a place meets on its way."""
        path = []
        while len(nodes) > 1:
            run = nodes[at // 16 * 16:][:16]
            path.append((run[:at % 16], run[at % 16 + 1:]))
            nodes, at = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], at // 16
        return nodes[0], path

    groups = {g: [d for d in docs if d[3] == g] for g in (None, "books", "web")}
    subroots = [climb([leaf(d, d[1]) for d in group], 0)[0] for group in groups.values()]
    expected = {}
    for number, group in enumerate(groups.values()):
        for at, doc in enumerate(group):
            path_up = climb([leaf(d, d[1]) for d in group], at)[1] + climb(subroots, number)[1]
            changed = zlib.crc32(str(doc[0]).encode()) % 5 == 0 and doc[1] is not None
            node = leaf(doc, re.sub("[A-Z]", lambda x: x[0].lower(), doc[1]) if changed else doc[1])
            for left, right in path_up:
                node = sha("".join([*left, node, *right]))
            root = climb(subroots, 0)[0]
            proof = sha("".join("".join(left + right) for left, right in path_up))
            expected[doc[0]] = (leaf(doc, doc[1]), subroots[number], root, proof, node, node == root)
    found = queries.dataset_manifest(spark, path)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert {r[5] for r in expected.values()} == {True, False}
