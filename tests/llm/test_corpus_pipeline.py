"""The corpus pipeline: each stage's decision on small tables, and a whole run."""

import random

import pytest

import corpus_pipeline as pipeline
from rotor.llm.byte_pairs import decoded, rank_file


def invented_documents(spark, data_root, texts):
    """Texts made up for the test, as a table with the columns of the documents."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    values = {"source": "web", "lang": "en"}
    rows = [tuple(i if f.name == "doc_id" else t if f.name == "text" else len(t or "") if f.name == "n_chars" else values.get(f.name) for f in schema) for i, t in texts]
    return spark.createDataFrame(rows, schema)


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(10**6)}" for _ in range(count))


def test_one_of_near_copies_stays(spark, data_root):
    text = words(1, 200)
    docs = invented_documents(spark, data_root, [(5, text), (3, text + " end"), (9, words(2, 200)), (10, None), (11, "")])
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [3, 9, 10, 11]


def test_repeated_passages_are_cut_where_they_stand_again(spark, data_root):
    passage = words(3, 60)
    first, second = f"{words(4, 50)} {passage}", f"é{passage}é {words(5, 50)}"
    docs = invented_documents(spark, data_root, [(1, first), (2, second), (3, passage), (4, None), (5, "")])
    got = {row.doc_id: row for row in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got.keys() == {1, 2, 4, 5}
    assert got[1].text == first and got[2].text == second.replace(passage, "")
    assert got[2].n_chars == len(got[2].text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokens = pipeline.run(spark, data_dir)
    rows = decoded(tokens, rank_file()).collect()
    known = {row.doc_id for row in docs.select("doc_id").collect()}
    assert rows and {row.doc_id for row in rows} <= known
    assert all(row.n_tokens == len(row.ids) for row in rows)
    assert all(bytes(row.decoded).decode() is not None for row in rows)
