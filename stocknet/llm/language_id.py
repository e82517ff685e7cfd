"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
trigrams, and a language the sum of its training texts. A text's language is
the prototype with the largest cosine. Training is one sum per language, so a
new language needs no retraining of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Training texts per language, about; a language with fewer gives all of them.
TRAINING_TEXTS = 1_000
#: Characters whose trigrams are counted together.
_BLOCK_CHARS = 100_000
#: Distinct trigrams whose vectors are held at a time, however long the text.
_BLOCK_TRIGRAMS = 8_192


def _letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """A fixed pseudo-random vector of +1 and -1 for every code point; code 0 stands for a word's edge."""
    lanes = np.arange(dimensions, dtype=np.uint64) + np.uint64(1)
    x = (codes.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ lanes * np.uint64(
        0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(63)).astype(np.float32) * 2 - 1)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of ``texts`` (three rows of code points) and each text's counts of them."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    used = np.zeros(0x110000, dtype=bool)
    used[codes] = True
    letters = np.array([0, *(c for c in np.flatnonzero(used).tolist() if chr(c).isalpha())], dtype=np.int64)
    index = np.zeros(0x110000, dtype=np.int64)
    index[letters] = np.arange(len(letters))
    place = index[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    # One edge before, between and after words; every text ends with one.
    keep = (place > 0) | np.append(True, place[:-1] > 0)
    place, owner = np.append(0, place[keep]), np.append(0, owner[keep])
    middle = np.flatnonzero(place[1:-1] > 0) + 1
    n = len(letters)
    distinct, column = np.unique((place[middle - 1] * n + place[middle]) * n + place[middle + 1], return_inverse=True)
    counts = np.bincount(owner[middle] * len(distinct) + column, minlength=len(texts) * len(distinct))
    return (np.stack((letters[distinct // (n * n)], letters[distinct // n % n], letters[distinct % n])),
            counts.reshape(len(texts), len(distinct)))


def text_vectors(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """A row per text: the sum of its trigrams' vectors, all zero without letters."""
    letters, counts = _trigrams(texts)
    used, place = np.unique(letters, return_inverse=True)
    place, vectors = place.reshape(3, -1), _letter_vectors(used, dimensions)
    total = np.zeros((len(texts), dimensions), dtype=np.float32)
    for at in range(0, place.shape[1], _BLOCK_TRIGRAMS):
        first, second, third = place[:, at:at + _BLOCK_TRIGRAMS]
        bound = np.roll(vectors[first], 2, axis=1) * np.roll(vectors[second], 1, axis=1) * vectors[third]
        total += counts[:, at:at + _BLOCK_TRIGRAMS].astype(np.float32) @ bound
    return total


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@dataclass(frozen=True)
class LanguageProfiles:
    """Unit prototypes by language; a text's score is the cosine with the nearest."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best, score = [np.zeros(0, dtype=int)], [np.zeros(0)]
        for block in _blocks(texts):
            vectors = text_vectors(block, self.prototypes.shape[1])
            length = np.linalg.norm(vectors, axis=1)
            if not self.languages:
                cosine = np.zeros((len(block), 1))
            else:
                cosine = vectors @ self.prototypes.T / np.maximum(length, 1e-9)[:, None]
            known = (length > 0) & bool(self.languages)
            best.append(np.where(known, cosine.argmax(axis=1), len(self.languages)))
            score.append(np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0))
        return pd.DataFrame({"lang_pred": names[np.concatenate(best)], "score": np.concatenate(score).astype(float)})


def train_profiles(docs: DataFrame, per_language: int = TRAINING_TEXTS, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Profiles of the languages in ``docs`` (doc_id, text, lang), from about ``per_language`` texts each.

    Rows with a null text or lang teach nothing. Texts are chosen by a hash of
    doc_id and weigh the same whatever their length; executors sum them. The
    driver gathers one vector for each language.
    """
    docs = docs.where("lang IS NOT NULL")
    # Stored, so that Spark knows its size and does not shuffle texts to meet it.
    share = stored(docs.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share")), "language-shares")
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("profile")), F.lit(1_000_000)) / 1e6
    chosen = docs.where("text IS NOT NULL").select("doc_id", "lang", "text").join(share, "lang").where(draw < F.col("share")).select("lang", "text")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            at = 0
            for block in _blocks(batch["text"]):
                vectors = text_vectors(block, dimensions)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                for name, vector in zip(batch["lang"].iloc[at:at + len(block)], vectors):
                    totals[name] = totals.get(name, 0) + vector
                at += len(block)
        for name, total in totals.items():
            yield pd.DataFrame({"lang": [name], "vector": [total.astype(float)]})

    sums = chosen.mapInPandas(summed, "lang string, vector array<double>")
    # One number per language and dimension reaches the driver, however many tasks there were.
    total = (sums.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("vector")).collect())
    rows = sorted((r["lang"], np.array(r["vector"])) for r in total if np.any(r["vector"]))
    prototypes = np.array([v / np.linalg.norm(v) for _, v in rows], dtype=np.float32).reshape(-1, dimensions)
    return LanguageProfiles([name for name, _ in rows], prototypes)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` of each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learnt. Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield profiles.predict(batch)

    # So that a filter on the result does not predict a second time.
    found = docs.withColumn("__language", predict.asNondeterministic()("text"))
    return found.withColumns({"lang_pred": F.col("__language.lang_pred"),
                              "lang_score": F.col("__language.score")}).drop("__language")
