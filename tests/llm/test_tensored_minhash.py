"""Near duplicates against a comparison of all pairs."""

import random
import re

from rotor.llm import tensored_minhash
from rotor.llm.components import components
from rotor.llm.tensored_minhash import _compared, _in_blocks, near_duplicates


def shingles(text, words):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    found = [bytes(w).translate(bytes(range(256)).lower()) for w in found]
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def invented_rows():
    """Texts made up for the test: originals, copies with a few words changed, odd rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    rows = []
    for family in range(25):
        base = [pick.choice(vocabulary) for _ in range(pick.randint(60, 300))]
        for copy in range(pick.randint(1, 8)):
            text = list(base)
            for _ in range(pick.randint(0, len(base) // 60) if copy else 0):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            rows.append((len(rows) * 13 % 997 + 1, " ".join(text)))
    return [*rows, (2000, None), (2001, " \n"), (2002, "One Two"), (2003, "one\ttwo"), (2004, "one"), (2005, "")]


def test_matches_all_pairs(spark):
    rows = invented_rows()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_edits_near_their_original_only(spark):
    """Edits made up for the test, each with other words changed, of an original of middle id."""
    pick = random.Random(8)
    base = [f"word{i}" for i in range(300)]
    rows = [(150, " ".join(base))]
    for i in [*range(150), *range(151, 301)]:
        text = list(base)
        for at in pick.sample(range(5, 295, 5), 7):
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert sum(r.component_id == 0 for r in got) >= 299  # two near texts meet with probability 0.998 or more


def test_blocks_compare_all_members(spark, monkeypatch):
    """A chain of sets, each near the next only, whose members lie in different blocks.
    A third of them is one group already, linked at its ends."""
    monkeypatch.setattr(tensored_minhash, "BLOCK", 20)
    sets = [(i * 37 % 101, list(range(i * 5, i * 5 + 50))) for i in range(100)] + [(200, [1, 2, 3]), (201, [1, 2, 3, 9000])]
    group = {i: sets[0][0] if at < 33 else i for at, (i, _) in enumerate(sets)}
    members = spark.createDataFrame([(7, i, len(s), group[i]) for i, s in sets], "hub long, doc_id long, size long, label long")
    links = _compared(members, spark.createDataFrame(sets, "id long, shingles array<long>"), 80, 4).select("a", "b")
    known = spark.createDataFrame(list(group.items()), "a long, b long")
    got = {r.id: r.component_id for r in components(links.union(known)).collect()}
    assert got == {i: 0 for i, _ in sets[:100]}


def test_large_groups_meet_strays_only(spark):
    """The sets that travel grow with the documents, not with a group's square."""
    for count in (1000, 3000, 30_000):
        rows = [(7, i, 100, 0 if i < count else i) for i in range(count + 10)]
        placed = _in_blocks(spark.createDataFrame(rows, "hub long, doc_id long, size long, label long"))
        assert placed.count() <= 1.2 * count + 20


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_path(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5), (None, 3)], "a long, b long")
    got = {r.id: r.component_id for r in components(pairs).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 80, 80: 80}


def test_components_take_few_shuffles(spark):
    """Each shuffle leaves files for every part, which outweigh the data of small graphs."""
    context = spark.sparkContext
    context.setJobGroup("links", "links of two steps")
    try:
        found = components(spark.createDataFrame([(i, i // 50) for i in range(1, 2000)], "a long, b long"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("links") for s in tracker.getJobInfo(job).stageIds}
    assert 0 < len(stages) <= 20
    assert {r.component_id for r in found.collect()} == {0}
