"""Language identification by a string kernel.

Two texts are alike as far as the same byte runs of 2 to 4 occur in them (a blended
spectrum of presences, over the geometric mean of their numbers). A Nyström map sends
a text to its likeness with a set of landmark texts, and kernel ridge regression there
tells each language from all others. A batch is scored by matrix products.

A long text has nearly all runs somewhere, so texts are learned and scored in pieces of
a few kilobytes that cover all of them; in scores, a piece's evidence counts by its
length. The fit takes whole texts of about `sample` pieces in all, as many of each
language as of any other where there are enough; scoring covers all rows. Texts that are
null or hold no letter are `und`, with score 0, and so are all if nothing was learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotor.llm.arrays import LOWER, hash_limit, text_bytes, translated

LENGTHS = (2, 3, 4)
WIDTH = 1 << 13
ROWS = 256
PIECE = 4096


def pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each text start, with the end last, and the first piece of
    each text. Pieces of a text are of about equal length, at most `PIECE` bytes; an
    empty text is one piece."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PIECE))
    firsts = np.cumsum(counts) - counts
    number = np.arange(counts.sum()) - np.repeat(firsts, counts)
    starts = np.repeat(offsets[:-1], counts) + number * np.repeat(sizes, counts) // np.repeat(counts, counts)
    return np.append(starts, offsets[-1]), firsts


def presences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: 1 where some run of the text falls, after hashing."""
    out = np.zeros((len(offsets) - 1, WIDTH), np.float32)
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for piece in range(begin, end, 1 << 18):
            code = translated(data[piece:min(end, piece + (1 << 18) + LENGTHS[-1] - 1)], LOWER).astype(np.uint32)
            run = code
            for length in range(2, LENGTHS[-1] + 1):
                if len(run) < 2:
                    break
                run = (run[:-1] << np.uint32(8)) | code[length - 1:]
                if length in LENGTHS:
                    out[row, (run * np.uint32(2654435761) + np.uint32(length * 40503)) >> np.uint32(32 - 13)] = 1
    return out


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmarks and, for each language, a weight for each of them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the best language's number and its share of all languages' evidence."""
        edges, firsts = pieces(offsets)
        evidence = np.zeros((len(edges) - 1, len(self.languages)))
        for begin in range(0, len(evidence), ROWS):
            rows = presences(data, edges[begin:begin + ROWS + 1])
            evidence[begin:begin + ROWS] = (_scaled(rows) @ self.landmarks) @ self.weights
        sizes = np.maximum(np.diff(edges), 1)[:, None]
        evidence = np.add.reduceat(evidence * sizes, firsts) / np.add.reduceat(sizes, firsts)
        best = evidence.argmax(1)
        share = np.exp(5 * (evidence - evidence.max(1, keepdims=True)))
        return best, 1 / share.sum(1)


def fit(rows: np.ndarray, languages: np.ndarray, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """The model of pieces given as rows of presences, and the language of each."""
    names = sorted(set(languages.tolist()))
    order = np.random.default_rng(0).permutation(len(rows))
    chosen = _scaled(rows[order[:landmarks]].astype(np.float32))
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    usable = values > 1e-6 * values.max(initial=1e-9)
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    alike = [_scaled(rows[begin:begin + ROWS].astype(np.float32)) @ chosen.T for begin in range(0, len(rows), ROWS)]
    mapped = np.concatenate(alike) @ whiten
    targets = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(rows) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(names, np.ascontiguousarray(chosen.T, np.float32), (whiten @ solved).astype(np.float32))


def training_pieces(docs: DataFrame, sample: int) -> DataFrame:
    """`lang` and packed `runs` of every piece of the texts that the fit takes."""
    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", "text")
    size = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / PIECE))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.sum(size).alias("n")).collect()}  # one row per language
    limits = [F.lit(x) for lang, n in sizes.items() for x in (lang, hash_limit(min(1.0, sample / len(sizes) / n)))]
    chosen = known.where(F.xxhash64("doc_id") <= F.create_map(*limits)[F.col("lang")]) if limits else known

    def packed(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            edges, firsts = pieces(offsets)
            langs = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(np.append(firsts, len(edges) - 1)))))
            for begin in range(0, len(langs), ROWS):
                rows = np.packbits(presences(data, edges[begin:begin + ROWS + 1]).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([langs.slice(begin, ROWS), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "runs"])

    return chosen.select("lang", "text").mapInArrow(packed, "lang string, runs binary")


def train(docs: DataFrame, sample: int = 4000) -> LanguageModel | None:
    """Fit on `text` and non-null `lang`; None if there are no such rows."""
    found = training_pieces(docs, sample).toArrow()
    if not found.num_rows:
        return None
    bits = np.frombuffer(text_bytes(found["runs"])[0].tobytes(), np.uint8).reshape(found.num_rows, -1)
    return fit(np.unpackbits(bits, axis=1), np.array(found["lang"].to_pylist()))


def identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """All columns of `docs`, and `lang_pred` and `score` (0 to 1), which replace
    columns of these names."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def rows(batches):
        names = pa.array(model.languages)
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
            for begin in range(0, batch.num_rows, ROWS):
                best, share = model.predict(data, offsets[begin:begin + ROWS + 1])
                part = batch.slice(begin, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(pa.array(best)), pa.array(share.astype(float))], [*part.schema.names, "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(rows, schema)
    return found.withColumns({"score": F.when(letters, F.col("score")).otherwise(0.0), "lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und")})
