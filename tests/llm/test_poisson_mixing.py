"""Source mixing: copies follow the target weights, and a rerun draws the same ones."""

from collections import Counter

import pytest

from rotor.llm.poisson_mixing import mixed_sources, repetition_rates

SCHEMA = "doc_id long, source string, text string"


def invented_documents(spark):
    """A large source, a small one and one without a name, made up for the test."""
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 500
    return spark.createDataFrame([(i, s, "x" * 99) for i, s in enumerate(sources)], SCHEMA)


def test_copies_follow_the_weights(spark):
    docs = invented_documents(spark)
    weights = spark.createDataFrame([("web", 1.0), ("books", 2.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    rates = {row.source: row.rate for row in repetition_rates(docs, weights).collect()}
    assert rates == pytest.approx({"web": 2000 / 6000, "books": 4000 / 1500, None: 2000 / 500})
    rows = mixed_sources(docs, weights).collect()
    copies = Counter(row.source for row in rows)
    for source, expected in (("web", 2000), ("books", 4000), (None, 2000)):
        assert abs(copies[source] - expected) < 5 * expected**0.5
    # copies of a document are numbered from 1, and their counts spread as the distribution does
    most = Counter(row.doc_id for row in rows)
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    assert all(row.copy <= most[row.doc_id] for row in rows)
    books = [most[i] for i in range(6000, 7500)]
    mean = sum(books) / len(books)
    assert sum((n - mean) ** 2 for n in books) / len(books) == pytest.approx(mean, rel=0.2)


def test_reruns_agree_and_spread_sources(spark):
    docs = invented_documents(spark)
    first, again = mixed_sources(docs).collect(), mixed_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.copy) for r in first) == sorted((r.doc_id, r.copy) for r in again)
    assert {(r.doc_id, r.copy) for r in mixed_sources(docs, seed=8).collect()} != {(r.doc_id, r.copy) for r in first}
    half = len(first) // 2
    share = [sum(r.source == "web" for r in part) / len(part) for part in (first[:half], first[half:])]
    assert share[0] == pytest.approx(share[1], abs=0.05)


def test_large_rates_and_odd_rows(spark):
    rows = [(1, "tiny", "a"), (2, "large", "b" * 50_000), (None, "large", None), (1, "tiny", "a"), (3, "none", "")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'old' AS copy")
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 9.0)], "source string, weight double")
    got = Counter((row.doc_id, row.source) for row in mixed_sources(docs, weights).collect())
    # the tiny source holds 4 of some 50,000 bytes: each of its two rows is repeated about 1,250 times
    assert got[1, "tiny"] % 2 == 0 and abs(got[1, "tiny"] / 2 - 1250) < 200
    assert not got[3, "none"]


def test_nothing_to_mix(spark):
    assert mixed_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    nothing = spark.createDataFrame([("web", 0.0)], "source string, weight double")
    assert mixed_sources(invented_documents(spark), nothing).collect() == []
