"""Shared passages against a search of every span in every text."""

import random
import re

from rotor.llm.winnowing import shared_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, items):
    spans = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            spans.setdefault(tuple(found[i:i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        found, hit, held = words(text), set(), set()
        for size in {len(s) for s in spans}:
            for i in range(len(found) - size + 1):
                if (span := tuple(found[i:i + size])) in spans:
                    hit.update(range(i, i + size))
                    held |= spans[span]
        out.append((doc, len(found), sorted(hit), sorted(str(i) for i in held if i is not None)))
    return out


def passages(spark, docs, items):
    rows, sets = shared_passages(docs, items)
    items_of = {r.item_set: r["items"] for r in sets.collect()}
    return [(r.doc_id, r.n_words, [i for a, b in r.passages or [] for i in range(a, b)], items_of.get(r.item_set, [])) for r in rows.collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def test_every_shared_span_is_found(spark):
    draw = random.Random(5)
    plain = [f"{a}{b}" for a in "abcdeé中" for b in "xyz01"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choice([w, w.upper()]) for w in draw.choices(plain, k=n))
    # invented items: long ones, short ones, copies, without words, without an id
    items = [(i, text(draw.choice([3, 9, 10, 11, 40]))) for i in range(60)]
    items += [(100, items[0][1]), (101, items[0][1]), (102, None), (103, "..."), (None, text(30)), (104, items[4][1] + " " + text(12))]
    docs = []
    for i in range(300):
        parts = [text(draw.randrange(0, 60))]
        for _ in range(draw.randrange(3)):
            found = words(draw.choice(items)[1])
            at = draw.randrange(max(1, len(found)))
            parts += [" ".join(found[at:at + draw.choice([9, 10, 14, 60])]), text(draw.randrange(0, 9))]
        docs.append((i, "-".join(parts)))
    docs += [(7, docs[8][1]), (7, docs[8][1]), (None, items[0][1]), (900, None), (901, ""), (902, "?!"), (903, text(300_000) + " " + items[0][1])]
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string").repartition(5)
    found = passages(spark, df, spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, row long"))
    assert in_order(found) == in_order(expected(docs, items))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{n} long, text string") for n in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert passages(spark, docs, items) == []
    assert passages(spark, docs, some.withColumnRenamed("doc_id", "item_id")) == []
    assert passages(spark, some, items) == [(1, 3, [], [])]
