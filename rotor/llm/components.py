"""Connected components of a graph given as pairs of ids.

Every id has a home part, which keeps the smallest id that it is known to reach. In each
round a part joins the links it got, sends each id what it reaches, and asks the home of
that smaller id what it reaches in turn. A part asks once for all ids that reach the same
one. So a group of any size is spread over all parts, and no part receives it whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rotor.llm.arrays import groups, part_of_id, parted, shuffle_parts, unpacked

LINK = {"id": np.int64, "low": np.int64}
QUESTION = {"asked": np.int64, "asker": np.int64}
# Rounds between checkpoints; a path of two links is settled, and known to be, after three.
ROUNDS = 3
MESSAGE = "part int, id binary, low binary, asked binary, asker binary, news long"


def reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of these links in order, and the smallest id that each reaches over them."""
    ids, at = np.unique(np.append(a, b), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if (high == low).all():
            return ids, ids[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _messages(links: dict[str, np.ndarray], questions: dict[str, np.ndarray], parts: int):
    """What a part sends after joining its links and looking up what it was asked. `news`
    counts what was not known before."""
    a, b, asked, asker = links["id"], links["low"], questions["asked"], questions["asker"]
    ids, low = reached(np.append(a, asked), np.append(b, asked))
    answer = low[np.searchsorted(ids, asked)]
    news = answer != asked
    home = part_of_id(ids, parts)
    to = np.append(home, asker[news])
    sent = {"id": np.append(ids, asked[news]), "low": np.append(low, answer[news])}
    further = ids != low
    order = np.lexsort((home[further], low[further]))
    next_asked, next_asker = low[further][order], home[further][order]
    once = groups(next_asked, next_asker)
    next_questions = {"asked": next_asked[once], "asker": next_asker[once]}
    count = int(news.sum() + (low[np.searchsorted(ids, a)] != b).sum())
    for columns, part in ((sent, to), (next_questions, part_of_id(next_questions["asked"], parts))):
        rows = parted(part, parts, columns)
        if rows.num_rows:
            empty = pa.array([b""] * rows.num_rows, pa.binary())
            given = [rows.column(n) if n in columns else empty for n in (LINK | QUESTION)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *given, pa.array([count] + [0] * (rows.num_rows - 1), pa.int64())], ["part", *LINK, *QUESTION, "news"])
            count = 0


def _first(batches, parts: int):
    for batch in batches:
        links = {name: batch.column(at).to_numpy() for at, name in enumerate(LINK)}
        yield from _messages(links, {name: np.zeros(0, np.int64) for name in QUESTION}, parts)


def _round(batches, parts: int):
    got = unpacked(batches, LINK | QUESTION)
    yield from _messages({n: got[n] for n in LINK}, {n: got[n] for n in QUESTION}, parts)


def _known(batches):
    got = unpacked(batches, LINK)
    ids, first = np.unique(got["id"], return_index=True)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(got["low"][first])], ["id", "component_id"])


def components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`id` and `component_id`, the smallest id reachable, of every id in `pairs`.

    Pairs of equal or null ids link nothing; ids that occur in no other pair are
    left out. Rounds end when one brings nothing new; their number grows with the
    logarithm of the longest path. Every third round is written to the checkpoint
    folder, so a lost executor costs three rounds at most."""
    parts = shuffle_parts(pairs)
    links = pairs.select(F.greatest(a, b).cast("long").alias("id"), F.least(a, b).cast("long").alias("low")).where(f"{a} != {b}")
    dealt = lambda sent: sent.repartitionById(parts, "part")
    got = dealt(links.mapInArrow(lambda x: _first(x, parts), MESSAGE))
    while True:
        for _ in range(ROUNDS - 1):
            got = dealt(got.mapInArrow(lambda x: _round(x, parts), MESSAGE))
        news = Observation()
        got = dealt(got.mapInArrow(lambda x: _round(x, parts), MESSAGE).observe(news, F.sum("news").alias("n"))).checkpoint()
        if not news.get["n"]:
            return got.mapInArrow(_known, "id long, component_id long")
