"""Token ids: exact round trips through the range coder and through files."""

import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rotor.llm.id_coder import BLOCK, packed, unpacked_ids
from rotor.llm.token_files import TOGETHER, _Encoder, chunk_starts, read_token_files, token_file_checksums, tokenizer_file, write_token_files
from rotor.session import work_root


@pytest.mark.parametrize("ids", [
    [], [0], [5] * 3000, [*range(BLOCK)] * 3, [1, 2, 3, 1, 2, 4] * 700 + [99_999], np.random.default_rng(1).integers(0, 1 << 24, 5000),
    np.random.default_rng(2).zipf(1.3, 40_000) % 50_000,
])
def test_coder_round_trip(ids):
    ids = np.array(ids, np.int32)
    assert unpacked_ids(packed(ids)).tolist() == ids.tolist()


def test_repetition_is_cheap_and_damage_is_found():
    pick = np.random.default_rng(3)
    strip = packed(np.tile(pick.integers(0, 50_000, 50), 200).astype(np.int32))
    assert len(strip) < 10_000 * 2 / 5
    damaged = bytearray(strip)
    damaged[-40] ^= 4
    with pytest.raises(ValueError):
        unpacked_ids(bytes(damaged))


def invented_rows():
    """Texts made up for the test, with white space and marks of many kinds."""
    pick = random.Random(4)
    pieces = ["word", " ", "  ", "\n", "\t ", " ", "　 ", " ", "é", "日本 語", "'s", "don't ", "12 345", "!?", "\x1f ", "\x7f ", " <|endoftext|>", "🙂 ", "\u0085 ", "̀ "]
    rows = [(i * 37 % 211, "".join(pick.choices(pieces, k=pick.randint(0, 60)))) for i in range(200)]
    return [*rows, (500, None), (501, ""), (502, "long text, " * 30_000), (503, rows[0][1]), (503, "same id"), (None, "no id"), (600, "<|endoftext|>"), (601, "a <|endo"), (602, "ftext|> b<|endoftext|><|endoftext|>\n <|endoftext|> c")]


def test_files_hold_what_the_tokenizer_gives(spark):
    rows = invented_rows()
    folder = f"{work_root(spark)}/ids-{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), folder, tokenizer_file(), end_id=0)
    plain = Tokenizer.from_str(tokenizer_file())
    expected = sorted((i is not None, i or 0, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows)
    got = read_token_files(spark, folder).orderBy("start").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in got) == expected
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    place = 0
    sums = {r.start: r for r in token_file_checksums(spark, folder).collect()}
    for r in got:
        assert (r.start, r.n_tokens) == (place, len(r.ids))
        assert sums[place].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        place += r.n_tokens


def test_new_words_are_merged_together():
    encoder, plain = _Encoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())
    # words made up for the test
    chunks = [f" {a}{b}é{c}" for a in ("kal", "Zü", "日本") for b in range(20) for c in ("", "no", "!?", "\t\x7f")]
    merge, calls = encoder.merge, []
    encoder.merge = lambda text: calls.append(text) or merge(text)
    got = encoder.all([*chunks, chunks[0]])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in got] == [plain.encode(c).ids for c in [*chunks, chunks[0]]]
    words = sum(len(encoder.split(c)) for c in [*chunks, chunks[0]])
    assert len(calls) == -(-words // TOGETHER)
    assert encoder.all([]) == [] and encoder.all(chunks) == got[:-1] and len(calls) == -(-words // TOGETHER)


def test_chunks_end_behind_accented_letters():
    data = np.frombuffer("né à là\u00a0 x\u2029 y".encode(), np.uint8)
    # not behind a no-break space or a paragraph separator
    assert chunk_starts(data, np.array([0, len(data)]), None).tolist() == [0, 3, 6]


def test_empty_table(spark):
    folder = f"{work_root(spark)}/ids-{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file())
    assert read_token_files(spark, folder).collect() == []
