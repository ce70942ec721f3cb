"""Language of texts, word by word: a linear-chain conditional random field.

A word speaks for a language by its begin and end, by the three-letter runs
in it and by itself, as an entry of the lexicon that the labelled texts give.
Learned transitions tie neighbouring words together, and the
forward-backward algorithm weighs both, so a text that changes language gets
the right labels on both sides.  A text's language is that of most words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.steps import in_sample
from keyshelf.llm.words import LETTERS, word_bounds, word_numbers

# Labelled texts that a model is fitted on, about this many, spread over the whole table.
TRAINING_TEXTS = 2_000
CHAIN = 64  # words labelled together
_BITS = 16
_PIECE = 16
_SLICE = 1 << 22  # bytes labelled at a time

_TABLE = LETTERS.copy()
_TABLE[48:58] = 0  # digits are no part of words


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # from language, to language


def _features(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every byte (of the run around it) with the word begins, and three more features of every word."""
    starts, ends = word_bounds(raw, _TABLE)
    values = np.zeros(len(raw) + 4, dtype=np.uint64)
    values[2:-2] = _TABLE[np.frombuffer(raw, dtype=np.uint8)]
    top = np.uint64(64 - _BITS)
    odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
    runs = (values[1:-3] * odd[0] + values[2:-2] * odd[1] + values[3:-1] * odd[2]) >> top
    runs = np.where(values[2:-2] > 0, runs, np.uint64(1 << _BITS)).astype(np.int64)  # the last feature weighs nothing
    at, end = starts + 2, ends + 1
    first = (values[at] * odd[2] + values[np.minimum(at + 1, end)] * odd[0] + values[np.minimum(at + 2, end)] * odd[1]) >> top
    last = (values[end] * odd[1] + values[np.maximum(end - 1, at)] * odd[2] + values[np.maximum(end - 2, at)] * odd[0]) >> top
    return runs, np.stack([first, last, word_numbers(raw, _TABLE) >> top]).astype(np.int64)


def _emissions(raw: bytes, weights: np.ndarray) -> np.ndarray:
    """Score of every word for every language."""
    starts, _ = word_bounds(raw, _TABLE)
    if not len(starts):
        return np.zeros((0, weights.shape[1]), dtype=np.float32)
    runs, own = _features(raw)
    return np.add.reduceat(weights[runs], starts, axis=0) + weights[own].sum(axis=0)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label for every word of many chains, and the expected number of transitions.

    ``scores`` is chain x word x label; words from a chain's length on are ignored.
    """
    n, size, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, size):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(size - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        inside = lengths > t + 1
        now = ahead @ step.T
        backward[:, t] = np.where(inside[:, None], now / now.sum(axis=1, keepdims=True), 1)
        total = np.maximum((forward[:, t] * now).sum(axis=1), 1e-30)
        expected += ((forward[:, t] * (inside / total)[:, None]).T @ ahead) * step
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


def _chains(scores: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts of ``words`` words each, laid out as chains; with lengths and each word's place."""
    n_chains = -(-words // CHAIN)
    first = np.repeat((np.cumsum(n_chains) - n_chains) * CHAIN - (np.cumsum(words) - words), words)
    places = np.arange(len(scores)) + first
    laid = np.zeros((int(n_chains.sum()) * CHAIN, scores.shape[1]), dtype=np.float32)
    laid[places] = scores
    lengths = np.bincount(places // CHAIN, minlength=int(n_chains.sum()))
    return laid.reshape(-1, CHAIN, scores.shape[1]), lengths, places


def fit(texts: list[str], languages: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 1e-3) -> Model:
    """A model of labelled texts, by gradient ascent on the likelihood of their labels.

    Pieces of different texts are strung together, so that the transitions
    see changes of language.
    """
    names = sorted(set(languages))
    pieces = []
    for text, language in zip(texts, languages):
        raw = text.encode()
        words = [raw[a:b] for a, b in zip(*(x.tolist() for x in word_bounds(raw, _TABLE)))]
        pieces += [(words[i:i + _PIECE], names.index(language)) for i in range(0, len(words), _PIECE)]
    np.random.default_rng(7).shuffle(pieces := np.array([*pieces, None], dtype=object)[:-1])
    places: dict[bytes, int] = {}
    tokens = np.array([places.setdefault(w, len(places)) for words, _ in pieces for w in words], dtype=np.int64)
    labels = np.repeat([label for _, label in pieces], [len(words) for words, _ in pieces]).astype(np.int64)
    weights = np.zeros(((1 << _BITS) + 1, len(names)), dtype=np.float32)
    transitions = np.zeros((len(names), len(names)))
    if not len(tokens):
        return Model(names, weights, transitions)

    raw = b" ".join(places)
    runs, own = _features(raw)
    word_of = np.repeat(np.arange(len(places)), np.diff(np.append(word_bounds(raw, _TABLE)[0], len(raw))))
    truth = np.eye(len(names))[labels]
    seen = np.zeros_like(transitions)
    inner = np.arange(1, len(labels)) % CHAIN > 0
    np.add.at(seen, (labels[:-1][inner], labels[1:][inner]), 1)
    squares, step_squares = np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)
    for _ in range(rounds):
        laid, lengths, at = _chains(_emissions(raw, weights)[tokens], np.array([len(tokens)]))
        likely, expected = forward_backward(laid, lengths, transitions)
        off = truth - likely.reshape(-1, len(names))[at]
        slope = np.empty(weights.shape)
        for k in range(len(names)):
            by_word = np.bincount(tokens, off[:, k], len(places))
            slope[:, k] = np.bincount(runs, by_word[word_of], len(weights)) + sum(np.bincount(x, by_word, len(weights)) for x in own)
        slope = slope / len(tokens) - decay * weights / len(names)
        slope[-1] = 0
        squares += slope ** 2
        weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
        step_slope = (seen - expected) / len(tokens)
        step_squares += step_slope ** 2
        transitions += rate * step_slope / np.sqrt(step_squares)
    return Model(names, weights, transitions)


def train(labelled: DataFrame, size: int = TRAINING_TEXTS) -> Model:
    """A model fitted on about ``size`` different rows of ``labelled`` (``text``, ``lang``).

    Every language gives about the same number, or all it has, so rare ones
    are learned, too.  Rows with a null do not count.
    """
    labelled = labelled.select("text", "lang").dropna()
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return fit([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, size / len(counts) / n)])
    rows = labelled.where(in_sample("text", shares[F.col("lang")])).distinct().toPandas().sort_values(["text", "lang"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def label_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``certainty`` and ``n_switches``.

    ``score`` is the share of the text's words that speak for ``lang_pred``,
    by probability; ``certainty`` is how surely its words belong to any one
    language, which stays high where languages are mixed; ``n_switches``
    counts changes of language between neighbouring words.  A null text, one
    without a letter, and every text under a model without languages is
    ``und``, with score 0.  Repeated rows stay, an empty table gives none, and
    columns of these names in ``docs`` are replaced.
    """

    def labelled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lettered in batches:
            raws = [t.encode() if ok and model.languages else b"" for t, ok in zip(texts, lettered)]
            parts, some, size = [], [], 0
            for i, raw in enumerate(raws):
                some.append(_emissions(raw, model.weights))
                size += len(raw)
                if size > _SLICE or i == len(raws) - 1:
                    parts += _summed_up(some, model)
                    some, size = [], 0
            yield pd.DataFrame(parts, columns=["lang_pred", "score", "certainty", "n_switches"])

    found = F.pandas_udf(labelled, "lang_pred string, score double, certainty double, n_switches int")
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("*").alias("row"), found(text, text.rlike(r"\p{L}")).alias("found")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score", "certainty", "n_switches")], "found.*")


def _summed_up(emissions: list[np.ndarray], model: Model) -> list[tuple[str, float, float, int]]:
    """Language, score and changes of each text."""
    words = np.array([len(e) for e in emissions])
    if not words.sum():
        return [("und", 0.0, 0.0, 0)] * len(words)
    laid, lengths, at = _chains(np.concatenate(emissions), words)
    likely = forward_backward(laid, lengths, model.transitions)[0].reshape(-1, len(model.languages))[at]
    best = likely.argmax(axis=1)
    changes = np.concatenate([[0], (best[1:] != best[:-1]).cumsum()])
    ends = words.cumsum()
    found = []
    for start, end in zip((ends - words).tolist(), ends.tolist()):
        if start == end:
            found.append(("und", 0.0, 0.0, 0))
            continue
        mean = likely[start:end].mean(axis=0)
        top = int(mean.argmax())
        found.append((model.languages[top], float(min(1.0, mean[top])), float(likely[start:end].max(axis=1).mean()), int(changes[end - 1] - changes[start])))
    return found


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return label_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
