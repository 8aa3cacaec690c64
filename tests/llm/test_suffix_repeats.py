"""Repeated passages against a search of every window."""

import random

import pytest

from rotor.llm.suffix_repeats import without_repeats


def brute_force(rows, length):
    """Per row, the bytes left: a window goes if it starts earlier in (id, start)."""
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], (doc_id, i))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] != (doc_id, i):
                gone.update(range(i, i + length))
        spans = sum(i in gone and i - 1 not in gone for i in range(len(data)))
        out.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone), len(gone), spans))
    return out


def invented_rows(seed, length):
    """Texts made up for the test: shared passages of near the window's length, runs, odd rows."""
    pick = random.Random(seed)
    word = lambda n: "".join(pick.choice("abcdeé ") for _ in range(n))
    passages = [word(pick.randint(length - 3, 3 * length)) for _ in range(6)] + ["ab" * length, "x" * (2 * length)]
    rows = []
    for i in range(60):
        text = "".join(pick.choice([word(pick.randint(0, 2 * length)), pick.choice(passages)]) for _ in range(pick.randint(0, 6)))
        rows.append((i * 7 % 61, text))
    return [*rows, (100, None), (101, ""), (102, rows[3][1]), (103, rows[3][1]), (None, passages[0] + "end")]


@pytest.mark.parametrize("length", [20, 100])
def test_matches_brute_force(spark, length):
    rows = invented_rows(length, length)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in without_repeats(df, length).collect()}
    for doc_id, kept, removed, spans in brute_force(rows, length):
        assert got[doc_id] == (kept, removed, spans), doc_id


def test_repeated_rows_and_clashing_columns(spark):
    text = "the same long sentence over and over again, twice in the table"
    df = spark.createDataFrame([(1, text, "a", 5), (1, text, "b", 6), (2, text, "c", 7)], "doc_id int, text string, part string, n_bytes int")
    rows = sorted(without_repeats(df, 20).collect(), key=lambda r: r.part)
    assert [r.part for r in rows] == ["a", "b", "c"]
    assert [r.n_removed for r in rows] == [0, 0, len(text)]
    assert [r.n_bytes for r in rows] == [len(text)] * 3


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
