"""The word-pair model against a plain computation, and language identification held out."""

import math
import random
from collections import Counter

import numpy as np

from rotor.llm import kneser_ney, string_kernel

PICK = random.Random(11)


def invented_texts(count):
    words = ["w%d" % i for i in range(60)]
    return [" ".join(PICK.choice(words[:PICK.randint(2, 60)]) for _ in range(PICK.randint(0, 30))) for _ in range(count)]


def plain_scores(training, texts):
    """Interpolated modified Kneser-Ney over pairs, straight from its definition."""
    split = lambda text: [*(text or "").lower().split(), 0]
    pairs = Counter(p for t in training for p in zip([1, *split(t)], split(t)))
    kinds = Counter(b for _, b in pairs)
    of = lambda counts: kneser_ney.discounts(*(sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)))
    d, e = of(pairs), of(kinds)
    spare = sum(e[min(n, 3)] for n in kinds.values())
    out = []
    for text in texts:
        total = 0.0
        for a, b in zip([1, *split(text)], split(text)):
            alone = (max(kinds[b] - e[min(kinds[b], 3)], 0) + spare / (len(kinds) + 1)) / len(pairs)
            after = {w: n for (v, w), n in pairs.items() if v == a}
            seen = sum(after.values())
            p = alone if not seen else (max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) + sum(d[min(n, 3)] for n in after.values()) * alone) / seen
            total += math.log10(p)
        out.append(total)
    return out


def test_word_pairs_match_the_definition(spark):
    training, texts = invented_texts(80) + ["the the " * 300], [*invented_texts(20), "unknown w1 W2", "", None]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in training], "text string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = kneser_ney.scored(rows, model).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in got], plain_scores(training, texts), atol=1e-9)
    counts = Counter(w for t in training for w in [*t.lower().split(), 0])
    n, kinds = sum(counts.values()), len(counts)
    for r, text in zip(got, texts):
        words = [*(text or "").lower().split(), 0]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert abs(r.base_score - sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in words)) < 1e-9


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.score for r in kneser_ney.scored(rows, kneser_ney.train(none)).collect()] == [0.0, 0.0]
    assert {r.lang_pred for r in string_kernel.identified(rows, string_kernel.train(none)).collect()} == {"und"}


def test_languages_held_out(spark):
    """Two made-up languages of different syllables."""
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "zt"]}
    text = lambda lang: " ".join("".join(PICK.choices(syllables[lang], k=3)) for _ in range(PICK.randint(2, 80)))
    rows = [(i, lang, text(lang)) for i in range(400) for lang in [PICK.choice(["aa", "bb"])]]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = string_kernel.train(df.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "aa", "12 !"), (902, None, "kato " * 100_000)], df.schema)
    got = {r.doc_id: r for r in string_kernel.identified(df.where("doc_id >= 200").union(odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, lang, _ in rows if i >= 200) >= 196
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_of_long_texts():
    """Megabytes of two made-up languages that differ in how often they use each letter."""
    draw = np.random.default_rng(4)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8)
    odds = {"aa": np.linspace(1, 9, 27), "bb": np.linspace(9, 1, 27)}
    text = lambda lang, size: draw.choice(letters, size, p=odds[lang] / odds[lang].sum())

    def joined(texts):
        return np.concatenate(texts), np.cumsum([0, *map(len, texts)])

    langs = np.array(["aa", "bb"] * 100)
    model = string_kernel.fit(string_kernel.presences(*joined([text(lang, 1500) for lang in langs])), langs)
    best, share = model.predict(*joined([text("aa", 3_000_000), text("bb", 900), text("bb", 3_000_000), text("aa", 0), text("aa", 900)]))
    assert [model.languages[i] for i in best[[0, 1, 2, 4]]] == ["aa", "bb", "bb", "aa"]
    assert (share[[0, 2]] > 0.9).all()


def test_fit_takes_every_piece_of_its_texts(spark):
    """A made-up long text whose start, middle and end hold different letters."""
    text = "a" * 9000 + "b" * 9000 + "c" * 9000
    rows = spark.createDataFrame([(1, "xx", text), (2, "yy", ""), (3, None, "no language"), (None, "xx", "no id")], "doc_id long, lang string, text string")
    got = string_kernel.training_pieces(rows, 100).collect()
    assert sorted(r.lang for r in got) == ["xx"] * 7 + ["yy"]
    seen = np.unpackbits(np.array([list(r.runs) for r in got if r.lang == "xx"], np.uint8), axis=1).any(0)
    whole = string_kernel.presences(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0]
    assert whole.sum() >= 9 and (seen == (whole > 0)).sum() >= len(seen) - 6  # runs across two pieces belong to neither
