"""Toxicity scores from a small convolutional text classifier, trained with numpy.

Words are hashed into a table of embeddings; a word too rare to have one shares
that of its stem, so inflected forms count alike. Filters of several widths slide
over the text, each keeps its strongest response, and a logistic layer weighs
those, so one insult counts the same in a short and in a very long text. The
decision threshold is calibrated for each language. The language is read off
the words themselves, so a score depends on nothing but the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts per class that training may use, each as a whole: bounds what the driver gathers.
TRAINING_TEXTS = 1_500
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 6
EPOCHS, BATCH, STEP = 12, 64, 0.01
#: Training texts that must hold a word or stem for it to get an embedding of its own.
MIN_TEXTS = 5
#: Letters of the stems that stand in for rare words, the longer first.
STEMS = (7, 5)
#: Labelled texts of a language that weigh as much as all languages together when its threshold is set.
PRIOR_TEXTS = 50
_WORDS = re.compile(r"\w+")
_BLOCK_CHARS = 200_000


def word_forms(word: str) -> list[int]:
    """Hashes of a word and of its stems, from the most to the least specific."""
    return [crc32(word.encode("utf-8", "replace")), *(crc32(f"{word[:n]}-".encode("utf-8", "replace")) for n in STEMS)]


def text_forms(text: str | None) -> np.ndarray:
    """Forms of every word of a text, one word per row."""
    forms = [word_forms(w) for w in _WORDS.findall((text or "").lower())]
    return np.array(forms, dtype=np.uint32).reshape(-1, 1 + len(STEMS))


class _Rows(dict):
    """Embedding row of each word seen so far; 0 for words without one."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.known = {h: i + 1 for i, h in enumerate(hashes.tolist())}

    def __missing__(self, word: str) -> int:
        row = next((self.known[form] for form in word_forms(word) if form in self.known), 0)
        if len(self) >= 200_000:
            self.clear()
        self[word] = row
        return row


def _join(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of texts behind each other, with empty rows between them, and where each text starts."""
    gap = np.zeros(max(WIDTHS), dtype=np.int64)
    parts = [x for text in texts for x in (text, gap)]
    ends = np.cumsum([len(text) + len(gap) for text in texts])
    return np.concatenate(parts), np.append(0, ends[:-1])


@dataclass
class ToxicityModel:
    hashes: np.ndarray
    embeddings: np.ndarray  # row 0: words without an embedding
    filters: dict[int, np.ndarray]  # by width: (width, dimensions, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    languages: np.ndarray  # log-likelihood of each row by language
    thresholds: np.ndarray
    _tables: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": {}}

    def _pooled(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each text."""
        out = []
        for width, filters in self.filters.items():
            if width not in self._tables:
                self._tables[width] = [self.embeddings @ f for f in filters]
            n = len(rows) - width + 1
            response = sum(table[rows[j:n + j]] for j, table in enumerate(self._tables[width]))
            out.append(np.maximum.reduceat(response, starts, axis=0))
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of toxicity above the threshold of each text's language."""
        rows, starts = _join(texts)
        language = np.add.reduceat(self.languages[rows], starts, axis=0).argmax(axis=1)
        return self._pooled(rows, starts) @ self.weights + self.offset - self.thresholds[language]

    def score(self, texts: pd.Series) -> np.ndarray:
        if "rows" not in self._tables:
            self._tables["rows"] = _Rows(self.hashes)
        row = self._tables["rows"].__getitem__
        scores, block, size = [np.zeros(0)], [], 0
        for text in texts:
            words = _WORDS.findall((text or "").lower())
            block.append(np.fromiter(map(row, words), dtype=np.int64, count=len(words)))
            size += len(text or "")
            if size >= _BLOCK_CHARS:
                scores.append(self.margins(block))
                block, size = [], 0
        if block:
            scores.append(self.margins(block))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, langs: list[str | None], seed: int = 5) -> ToxicityModel:
    """Train on texts given as ``text_forms``; a quarter of them only sets the thresholds."""
    random = np.random.default_rng(seed)
    toxic = toxic.astype(float)
    order = random.permutation(len(texts))
    train = order[len(order) // 4:]
    held, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *(np.unique(texts[i]) for i in train)]),
                             return_counts=True)
    hashes = held[counts >= MIN_TEXTS]
    rows = []
    for text in texts:
        at = np.searchsorted(hashes, text)
        found = np.append(hashes, 0)[at] == text
        rows.append(np.where(found.any(axis=1), np.take_along_axis(at, found.argmax(axis=1)[:, None], 1)[:, 0] + 1, 0))
    # How much more often toxic texts hold a word is where its embedding starts.
    held_by = np.ones((len(hashes) + 1, 2))
    for i in train:
        held_by[np.unique(rows[i]), int(toxic[i])] += 1
    share = held_by / (np.bincount(toxic[train].astype(int), minlength=2) + 2)
    embeddings = random.normal(0, 0.1, (len(hashes) + 1, DIMENSIONS))
    embeddings[:, 0] = np.log(share[:, 1] / share[:, 0])
    embeddings[0] = 0
    names = sorted({x for x in langs if x is not None}) or [""]
    by_language = np.ones((len(hashes) + 1, len(names)))
    for i in train:
        if langs[i] is not None:
            by_language[:, names.index(langs[i])] += np.bincount(rows[i], minlength=len(hashes) + 1) > 0
    by_language[0] = 1
    languages = np.log(by_language / by_language.sum(axis=0))
    languages[0] = 0
    filters = {w: random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
    for f in filters.values():
        f[:, 0] = np.abs(f[:, 0]) + 0.3
    model = ToxicityModel(hashes, embeddings, filters, np.full(len(WIDTHS) * FILTERS, -0.5),
                          np.full(len(WIDTHS) * FILTERS, 0.1), -1.0, languages, np.zeros(len(names)))
    _descend(model, rows, toxic, train, random)
    model.embeddings, model.languages = model.embeddings.astype(np.float32), model.languages.astype(np.float32)
    model.filters = {w: f.astype(np.float32) for w, f in model.filters.items()}
    _calibrate(model, rows, toxic, langs, order[:len(order) // 4], names)
    return model


def _descend(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, train: np.ndarray, random) -> None:
    """Adam on the logistic loss; only the windows that gave the maxima get a gradient."""
    values = {"e": model.embeddings, "b": model.bias, "v": model.weights, "c": np.array([model.offset]),
              **{w: f for w, f in model.filters.items()}}
    first, second = ({k: np.zeros_like(x) for k, x in values.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS if len(train) else 0):
        for at in range(0, len(train), BATCH):
            batch = random.permutation(train)[:BATCH] if at == 0 else train[at:at + BATCH]
            ids, starts = _join([rows[i] for i in batch])
            ends = np.append(starts[1:], len(ids))
            best, pooled = {}, []
            for width, f in model.filters.items():
                n = len(ids) - width + 1
                response = sum((model.embeddings @ f[j])[ids[j:n + j]] for j in range(width))
                top = np.array([a + response[a:min(b, n)].argmax(axis=0) for a, b in zip(starts, ends)])
                best[width] = top
                pooled.append(np.take_along_axis(response, top, axis=0))
            raw = np.concatenate(pooled, axis=1) + model.bias
            hidden = np.maximum(raw, 0)
            error = 1 / (1 + np.exp(-(hidden @ values["v"] + values["c"]))) - toxic[batch]
            error /= len(batch)
            back = error[:, None] * values["v"] * (raw > 0)
            grads = {"v": hidden.T @ error + 1e-4 * values["v"], "c": np.array([error.sum()]), "b": back.sum(axis=0),
                     "e": 1e-5 * values["e"]}
            for k, (width, f) in enumerate(model.filters.items()):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                grads[width] = np.empty_like(f)
                for j in range(width):
                    words = ids[best[width] + j]
                    grads[width][j] = np.einsum("tfd,tf->df", model.embeddings[words], part)
                    np.add.at(grads["e"], words, part[:, :, None] * f[j].T)
            grads["e"][0] = 0
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                values[k] -= STEP * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        train = random.permutation(train)
    model.offset = float(values["c"][0])


def _calibrate(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, langs: list[str | None],
               held: np.ndarray, names: list[str]) -> None:
    """Thresholds with the fewest errors, each language's own texts weighed against all texts."""
    if not len(held):
        return
    margin = np.concatenate([model.margins([rows[i] for i in held[at:at + BATCH]]) for at in range(0, len(held), BATCH)])
    cuts = np.unique(np.append(0.0, (np.sort(margin)[1:] + np.sort(margin)[:-1]) / 2))
    truth = toxic[held] > 0
    wrong = (margin[:, None] >= cuts) != truth[:, None]
    weight = np.where(truth, 0.5 / max(1, truth.sum()), 0.5 / max(1, (~truth).sum()))
    overall = weight @ wrong
    own = np.array([langs[i] for i in held], dtype=object)
    for k, name in enumerate(names):
        mine = own == name
        loss = PRIOR_TEXTS * overall + mine.sum() * ((weight * mine) @ wrong) / max(1e-9, weight[mine].sum())
        least = np.flatnonzero(loss <= loss.min() + 1e-12)
        model.thresholds[k] = cuts[least[len(least) // 2]]


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from at most ``per_class`` toxic and as many other labelled texts, chosen by a hash of doc_id.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic. Null
    labels teach nothing; of labels that contradict each other, toxic holds.
    Without labelled texts every score is below one half.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * per_class short rows at most

    @F.pandas_udf("array<int>")
    def forms(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_forms(t).ravel().view(np.int32) for t in batch], dtype=object)

    rows = (docs.select("doc_id", "text", "lang").join(sample, "doc_id").where("text IS NOT NULL")
            .dropDuplicates(["doc_id"]).select("doc_id", "toxic", "lang", forms("text").alias("forms")).toPandas()
            .sort_values("doc_id"))
    texts = [np.asarray(x, dtype=np.int32).view(np.uint32).reshape(-1, 1 + len(STEMS)) for x in rows["forms"]]
    return fit(texts, rows["toxic"].to_numpy(dtype=float),
               [x if isinstance(x, str) else None for x in rows["lang"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``: 0 to 1 for each whole text, from one half on counted as toxic.

    Null and empty texts get the score of a text without known words. A column
    of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch), dtype=float)

    return docs.withColumn("toxicity", score("text"))
