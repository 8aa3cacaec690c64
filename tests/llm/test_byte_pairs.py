"""Byte-pair encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
import regex
import tiktoken

from rotor.llm.byte_pairs import SPLIT_PATTERN, decoded, encoded, rank_file, round_trip_digests, vocabulary


@pytest.fixture(scope="module")
def plain():
    entries = [line.split() for line in rank_file().splitlines() if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def invented_texts():
    """Texts made up for the test: words, unknown words, marks and many scripts."""
    pick = random.Random(5)
    pieces = ["the ", "tokens", " qzxvkj", "don't", "  ", "\n\n", "\t", "1234", "!?…", "日本語", " ẞtraße", "🙂🙃", "\u0000", "aaaaaaaa", "<|endoftext|>"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 50))) for _ in range(150)]
    return [*texts, texts[0], "", None, "z" * 20_000, "many words " * 20_000]


def test_ids_match_the_library_and_decode_to_the_text(spark, plain):
    texts = invented_texts()
    # the extra column has the name of the result, which replaces it
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decoded(encoded(docs, rank_file()), rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_digests(spark, plain):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = round_trip_digests(docs, rank_file()).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.array(plain.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_memory_of_encoding_is_a_few_times_the_text():
    # words made up for the test, most of which are no tokens
    pick = random.Random(6)
    syllables = ["ka", "zu", "rim", "bo", "lex", "ti", "qua", "von"]
    known = ["".join(pick.choices(syllables, k=5)) for _ in range(40_000)]
    texts = [" ".join(pick.choices(known, k=300)) for _ in range(1000)]
    words, split = vocabulary(rank_file()), regex.compile(SPLIT_PATTERN)
    words.encode(texts[:1], split)
    tracemalloc.start()
    words.encode(texts, split)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 12 * sum(map(len, texts))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encoded(docs, rank_file()).collect() == []
    assert round_trip_digests(docs, rank_file()).collect() == []
