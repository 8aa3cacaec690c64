"""Quality scores learned from trusted texts and unlabelled web text.

Only positives are trusted. What they are to be told from is a mixture of good and
bad text, so the risk on negatives is estimated as that on unlabelled text less the
positives' share of it, and never let below zero (non-negative unbiased risk). The
class prior is the share of good texts among labelled ones.

Features are the shapes of a text (how often each run of three character classes
occurs) and how much it repeats itself, over its whole length. The model is fitted on
a sample of at most about `sample` texts of either kind; scoring covers every row.

Null texts score like empty ones. With no trusted text every score is the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotor.llm.arrays import drawn, row_slices, text_bytes, translated, word_hashes

# Classes of bytes: other letters, capitals, digits, spaces, line ends, sentence marks, other marks, symbols.
CLASSES = ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".,", "'\"-;:?()", "!#$%&*+/<=>@[\\]^_`{|}~")
CLASS_OF = bytes(next((i for i, c in enumerate(CLASSES) if b < 128 and chr(b) in c), 0) for b in range(256))
SHAPES = len(CLASSES) ** 3
EXTRA = 4
SAMPLE = 12_000


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: frequencies of shapes on a log scale, then length and repetition."""
    rows = len(offsets) - 1
    sizes = np.diff(offsets)
    out = np.zeros((rows, SHAPES + EXTRA), np.float32)
    kinds = translated(data, CLASS_OF).astype(np.int32)
    for row in range(rows):
        own = kinds[offsets[row]:offsets[row + 1]]
        if len(own) > 2:
            counts = np.bincount(own[:-2] * 64 + own[1:-1] * 8 + own[2:], minlength=SHAPES)
            out[row, :SHAPES] = np.log1p(counts * (1000 / len(own)))
    words, places = word_hashes(data, offsets)
    counts = np.diff(places)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(places[:-1], places[1:])])
    again = np.append(0, np.cumsum(np.append(words[1:] == words[:-1], False)[:len(words)]))
    last = np.maximum(places[1:] - 1, places[:-1])  # a text's last word has no next one in it
    some = np.maximum(counts, 1)
    out[:, SHAPES] = np.log1p(sizes)
    out[:, SHAPES + 1] = 5 * distinct / some
    out[:, SHAPES + 2] = 5 * (again[last] - again[places[:-1]]) / some
    out[:, SHAPES + 3] = np.log1p(sizes / some)
    return out


@dataclass
class QualityModel:
    """A linear model over `features`, with the prior it was fitted for."""

    prior: float
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        return _logistic(((values - self.centre) * self.scale) @ self.weights + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(values: np.ndarray, good: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of the logistic loss by Adam on the whole sample:
    trusted texts where `good` is true, unlabelled ones elsewhere. Changes `values`, so that
    the sample is held once."""
    width, mixed = SHAPES + EXTRA, ~good
    if good.all() or mixed.all() or not 0 < prior < 1:
        bias = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else 30.0 * (2 * prior - 1)
        return QualityModel(prior, np.zeros(width), np.zeros(width), np.zeros(width), bias)
    centre = np.array([column[mixed].mean(dtype=float) for column in values.T], np.float32)
    scale = np.array([1 / (column[mixed].std(dtype=float) + 0.1) for column in values.T], np.float32)
    values -= centre
    values *= scale
    weights, bias = np.zeros(width, np.float32), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        of_all = values @ weights + bias
        of_good, of_mixed = of_all[good], of_all[mixed]
        p_good, p_mixed = _logistic(of_good), _logistic(of_mixed)
        negative_risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        on_good, on_mixed = -prior * p_good / len(p_good), p_mixed / len(p_mixed)
        if negative_risk < 0:  # overfitted: step back until the estimate is possible again
            on_good, on_mixed = -on_good, -on_mixed
        else:
            on_good = on_good - prior * (1 - p_good) / len(p_good)
        on_all = np.empty(len(values), np.float32)
        on_all[good], on_all[mixed] = on_good, on_mixed
        slope = np.append(on_all @ values + decay * weights, on_good.sum() + on_mixed.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights = (weights - move[:-1]).astype(np.float32)
        bias -= float(move[-1])
    return QualityModel(prior, centre, scale, weights, bias)


def _per_text(batches, text: str, result: str, value):
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        for begin, end in row_slices(offsets):
            part = batch.slice(begin, end - begin)
            found = value(features(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, result])


def _sampled(ids: DataFrame, sample: int) -> DataFrame:
    """About `sample` ids at most, always the same ones."""
    return ids.where(drawn("doc_id", sample / max(sample, ids.count())))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on `labels` (doc_id, quality) and on `docs`, which count as unlabelled whether
    or not they have a label."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    ids = docs.where("doc_id is not null").select("doc_id")
    good = _sampled(known.where("quality = 1").select("doc_id"), sample).withColumn("good", F.lit(True))
    rest = _sampled(ids, sample).withColumn("good", F.lit(False))
    # twice the sample bounds what is broadcast and what the fit collects
    chosen = docs.select("doc_id", "text").join(F.broadcast(good.union(rest)), "doc_id").select("good", "text")
    as_bytes = lambda values: pa.array([row.tobytes() for row in values], pa.binary())
    rows = chosen.mapInArrow(lambda x: _per_text(x, "text", "features", as_bytes), "good boolean, text string, features binary").select("good", "features").toArrow()
    good, values = rows["good"].to_numpy().astype(bool), np.empty((rows.num_rows, SHAPES + EXTRA), np.float32)
    for at, row in enumerate(rows["features"]):
        values[at] = np.frombuffer(row.as_buffer(), np.float32)
    del rows
    return fit(values, good, prior)


def scored(docs: DataFrame, model: QualityModel, result: str = "score") -> DataFrame:
    """All columns of `docs` and the probability that each text is good. A column of
    the result's name is replaced."""
    docs = docs.drop(result)
    schema = T.StructType([*docs.schema, T.StructField(result, T.DoubleType())])
    return docs.mapInArrow(lambda x: _per_text(x, "text", result, lambda v: pa.array(model.scores(v).astype(float))), schema)
