"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams.

Texts are lower-cased, everything that is not a letter becomes one blank, and
runs of one to three characters are hashed to a fixed number of features.
Document frequencies come from all labelled texts.  The weights are trained
with follow-the-regularised-leader (per-coordinate rates, L1 and L2 penalties)
on a bounded sample, and a temperature fitted on held-back sample rows turns
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.byte_bpe import LETTER, character_classes
from fleetscope.llm.common import arrow_rows, text_slices

FEATURES = 1 << 15
UNKNOWN = "und"
BLOCK = 1 << 20
# Texts that training sends to a Python worker at once.
TRAIN_ROWS = 500
# Odd multipliers that mix the characters of an n-gram.
MIX = [np.uint32(m) for m in (2654435761, 2246822519, 3266489917)]


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray  # per feature
    weights: np.ndarray  # feature x language
    temperature: float


def gram_counts(text: str | None, classes: np.ndarray) -> np.ndarray | None:
    """How often each feature occurs in the whole text; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = classes[codes] == LETTER
    if not letter.any():
        return None
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes = np.concatenate(([32], np.where(letter, codes, 32)[kept], [32])).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for first in range(0, len(codes), BLOCK):
        part = codes[first : first + BLOCK + 2]
        grams = np.zeros(len(part), np.uint32)
        for size, mix in enumerate(MIX):
            grams = (grams[: len(part) - size] ^ part[size:]) * mix
            grams ^= grams >> np.uint32(15)
            counts += np.bincount(grams[:BLOCK] >> np.uint32(17), minlength=FEATURES)
    return counts


def tf_idf(index: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[index]
    return values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after FTRL-proximal passes over ``rows`` (features, values, class)."""
    pull, square = np.zeros((2, FEATURES, languages))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            index, values, truth = rows[i]
            z, n = pull[index], square[index]
            weights = solve(z, n)
            error = softmax(values @ weights)
            error[truth] -= 1
            slope = values[:, None] * error
            grown = n + slope * slope
            pull[index] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            square[index] = grown
    return solve(pull, square)


def fit_temperature(scores: np.ndarray, truths: np.ndarray) -> float:
    """The temperature under which held-back rows are most likely."""
    choices = np.geomspace(0.02, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(truths)), truths] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_per_language: int = 1000, epochs: int = 3, rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3,
) -> Model:
    """Fit a model on rows with a language and at least one letter.

    Document frequencies cover all of ``labelled``.  At most
    ``sample_per_language`` rows of each language, chosen by a hash of id and
    text, fit the weights; four fifths of them train and the rest set the
    temperature.  Rows equal in both count once in the sample, and rows without
    id are drawn by their text.  The sample's features are all that reaches the
    driver.
    """
    spark = labelled.sparkSession
    classes = spark.sparkContext.broadcast(character_classes())
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
        F.xxhash64(F.lit(11), F.col(id_col), F.col(text_col)).alias("draw"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for part in text_slices(batches, 0):
            for text in part.column(0).to_pylist():
                if (counts := gram_counts(text, classes.value)) is not None:
                    total += counts > 0
                    texts += 1
        index = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(index, -1)), pa.array(np.append(total[index], texts))], ["feature", "texts"])

    with arrow_rows(spark, TRAIN_ROWS):
        seen = rows.select("text").mapInArrow(frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect()
    known = dict(map(tuple, seen))
    total = known.pop(-1, 0)
    documents = np.zeros(FEATURES)
    documents[list(known)] = list(known.values())
    idf = np.log((1 + total) / (1 + documents)) + 1

    sizes = dict(map(tuple, rows.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()))
    languages = sorted(sizes)
    if not total:
        return Model([], idf, np.zeros((FEATURES, 0)), 1.0)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / sizes[lang]))))
    # A little more than needed is drawn, since the sizes are estimates; the
    # lowest draws of each language stay.
    likely = rows.where(F.pmod("draw", F.lit(1 << 40)) < F.element_at(share, F.col("lang")) * 1.2 * (1 << 40)).dropDuplicates(["lang", "draw"])
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = likely.withColumn("place", order).where(F.col("place") <= sample_per_language).drop("place")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            found = [gram_counts(t, classes.value) for t in part.column(1).to_pylist()]
            index = [None if c is None else np.flatnonzero(c) for c in found]
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(2), pa.array([None if i is None else i.astype(np.uint16).tobytes() for i in index], pa.binary()),
                pa.array([None if i is None else c[i].astype(np.uint32).tobytes() for i, c in zip(index, found)], pa.binary()),
            ], ["lang", "draw", "index", "counts"])

    with arrow_rows(spark, TRAIN_ROWS):
        sample = drawn.mapInArrow(features, "lang string, draw long, index binary, counts binary").where("index IS NOT NULL").collect()
    order = {lang: i for i, lang in enumerate(languages)}
    ready = []
    for lang, _, index, counts in sorted(sample, key=lambda r: (r.draw, r.lang)):
        index = np.frombuffer(index, np.uint16).astype(np.int64)
        ready.append((index, tf_idf(index, np.frombuffer(counts, np.uint32), idf), order[lang]))
    held = ready[::5] if len(ready) >= 50 else ready
    fitted = [r for i, r in enumerate(ready) if i % 5] if len(ready) >= 50 else ready
    weights = fit_weights(fitted, len(languages), epochs, rate, l1, l2)
    scores = np.array([values @ weights[index] for index, values, _ in held])
    return Model(languages, idf, weights, fit_temperature(scores, np.array([r[2] for r in held])))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the calibrated probability of ``lang_pred``.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model has seen no language.  Repeated rows stay repeated; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(model), character_classes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (languages, idf, weights, temperature), classes = shared.value
        for part in text_slices(batches, 1):
            names, scores = [], []
            for text in part.column(1).to_pylist():
                counts = gram_counts(text, classes) if languages else None
                if counts is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                index = np.flatnonzero(counts)
                odds = softmax(tf_idf(index, counts[index], idf) @ weights[index] / temperature)
                names.append(languages[int(odds.argmax())])
                scores.append(float(odds.max()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, lang_pred string, score double")
