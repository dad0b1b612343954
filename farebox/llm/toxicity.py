"""Toxic spans and document scores by a linear-chain conditional random field.

Words of toxic training documents that are far more common there than in
clean ones are labelled toxic, directly or by a shared beginning, which also
covers inflected forms. A two-state chain learns to tag them from the word and
its beginnings. Forward-backward marginals give the offending spans, and their
sum, peak and share give the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table
from farebox.session import ship_package

#: Labelled rows of each class that the model is fitted on, at most.
TRAIN_ROWS = 2500
#: Lengths of word beginnings; least toxic documents of a telling feature, and how much more common it is there.
BEGINNINGS = (4, 5, 6, 7)
SUPPORT, TIMES = 3, 12.0
ROUNDS, RATE, DECAY = 40, 0.3, 1e-4
#: Words whose weight a task remembers.
REMEMBERED_WORDS = 500_000
EDGES = ".,;:!?\"'()[]{}#$%&*|<>-_"


def features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings."""
    word = word.lower().strip(EDGES)
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


class Weights(dict):
    """Emission weight of each word, computed when first seen."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return value


class Chains:
    """Several sequences laid out by place, longest first, so that all advance together."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranked = lengths[self.order]
        longest = int(ranked[0]) if len(ranked) else 0
        self.active = np.searchsorted(-ranked, -np.arange(longest), "left")
        self.starts = np.concatenate(([0], np.cumsum(self.active)))
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        #: Where each token of the sequences, one after another, lies.
        self.place = self.starts[within] + np.repeat(rank, lengths)

    def odds(self, emission: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the second state. ``move``: factors from state to state."""
        toxic = np.exp(np.clip(emission, -30, 30))
        ahead, behind = toxic.copy(), np.ones(len(toxic))
        starts, active = self.starts.tolist(), self.active.tolist()
        (stay, enter), (leave, remain) = move.tolist()
        for t in range(1, len(active)):
            before = ahead[starts[t - 1]:starts[t - 1] + active[t]]
            ahead[starts[t]:starts[t + 1]] *= (enter + before * remain) / (stay + before * leave)
        for t in range(len(active) - 1, 0, -1):
            after = toxic[starts[t]:starts[t + 1]] * behind[starts[t]:starts[t + 1]]
            behind[starts[t - 1]:starts[t - 1] + active[t]] = (leave + remain * after) / (stay + enter * after)
        return ahead, behind


def telling_features(documents: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features in enough toxic documents and at least ``TIMES`` as common there as in clean ones."""
    counts = (Counter(), Counter())
    for words, label in zip(documents, toxic):
        counts[label].update({f for w in set(words) for f in features(w)})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    return {f for f, n in counts[1].items() if n >= SUPPORT
            and n / n_toxic >= TIMES * (counts[0][f] + 0.5) / n_clean}


def summary(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: expected toxic words, their peak, and their share."""
    ends = np.cumsum(lengths)
    total = np.concatenate(([0.0], np.cumsum(marginals)))
    sums = total[ends] - total[ends - lengths]
    peaks = np.zeros(len(lengths))
    full = lengths > 0
    if full.any():
        peaks[full] = np.maximum.reduceat(marginals, (ends - lengths)[full])
    return np.stack([np.log1p(sums), peaks, np.sqrt(sums / np.maximum(lengths, 1)), np.ones(len(lengths))], axis=1)


class ToxicityModel:
    """Word weights, transitions between the clean and toxic state, and the document calibration.

    ``shares``: how many documents each one stands for, where a class was sampled.
    """

    def __init__(self, documents: list[str], toxic: np.ndarray, shares: np.ndarray | None = None):
        split = [text.split() for text in documents]
        toxic = np.asarray(toxic, np.int64)
        shares = np.ones(len(toxic)) if shares is None else shares * (len(shares) / max(1.0, shares.sum()))
        self.move, self.weights, self.bias, self.scale = np.ones((2, 2)), {}, -4.0, np.array([0.0, 0.0, 0.0, -2.0])
        if 0 < toxic.sum() < len(toxic):
            held = np.arange(len(split)) % 4 == 0
            self.fit_chain([w for w, h in zip(split, held) if not h], toxic[~held], shares[~held])
            # Calibrated on documents that the chain has not seen.
            self.fit_scale(self.summaries([w for w, h in zip(split, held) if h]), toxic[held], shares[held])

    def fit_chain(self, documents: list[list[str]], toxic: np.ndarray, shares: np.ndarray) -> None:
        telling = telling_features(documents, toxic)
        words = {w: i for i, w in enumerate(dict.fromkeys(w for d in documents for w in d))}
        names: dict[str, int] = {}
        pairs = [(i, names.setdefault(f, len(names))) for w, i in words.items() for f in features(w) if f in telling]
        of_word, of_feature = np.array(pairs, np.int64).reshape(-1, 2).T
        marked = np.zeros(len(words))
        marked[of_word] = 1
        lengths = np.array([len(d) for d in documents])
        chains = Chains(lengths)
        tokens, labels = np.empty(lengths.sum(), np.int64), np.empty(lengths.sum())
        flat = np.fromiter((words[w] for d in documents for w in d), np.int64, lengths.sum())
        tokens[chains.place], labels[chains.place] = flat, marked[flat] * np.repeat(toxic, lengths)
        share = np.empty(lengths.sum())
        share[chains.place] = np.repeat(shares, lengths)
        # Pairs of neighbours within a sequence.
        left = np.concatenate([np.arange(a, a + n) for a, n in zip(chains.starts[:-2], chains.active[1:])] or [[]]).astype(int)
        right = np.arange(chains.active[0] if len(chains.active) else 0, len(tokens))
        seen = np.array([[share[left][(labels[left] == i) & (labels[right] == j)].sum() for j in (0, 1)] for i in (0, 1)])
        weights, bias, moves = np.zeros(len(names)), -4.0, np.zeros((2, 2))
        squares = [np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
        for _ in range(ROUNDS):
            emission = (np.bincount(of_word, weights[of_feature], len(words)) + bias)[tokens]
            factors = np.exp(moves)
            ahead, behind = chains.odds(emission, factors)
            odds = ahead * behind
            missing = share * (labels - odds / (1 + odds))
            joint = np.empty((2, 2, len(left)))
            after = np.exp(np.clip(emission[right], -30, 30)) * behind[right]
            for i in (0, 1):
                for j in (0, 1):
                    joint[i, j] = factors[i, j] * (ahead[left] if i else 1) * (after if j else 1)
            joint *= share[left] / joint.sum(axis=(0, 1))
            steps = [np.bincount(of_feature, np.bincount(tokens, missing, len(words))[of_word], len(names)) - DECAY * weights,
                     missing.sum(), seen - joint.sum(axis=2)]
            for k, step in enumerate(steps):
                squares[k] = squares[k] + step * step
            weights = weights + 3 * RATE * steps[0] / np.sqrt(squares[0])
            bias += RATE * steps[1] / np.sqrt(squares[1])
            moves = moves + RATE * steps[2] / np.sqrt(squares[2])
        self.weights = {f: float(weights[i]) for f, i in names.items()}
        self.bias, self.move = float(bias), np.exp(moves)

    def fit_scale(self, x: np.ndarray, toxic: np.ndarray, shares: np.ndarray) -> None:
        """Logistic regression by Newton's method with a small penalty."""
        self.scale = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30)))
            slope = x.T @ (shares * (toxic - p)) - 0.1 * self.scale
            self.scale += np.linalg.solve((x * (shares * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)

    def marginals(self, documents: list[list[str]], weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every word to be toxic, and the lengths of the documents."""
        lengths = np.array([len(d) for d in documents], np.int64)
        chains = Chains(lengths)
        emission = np.empty(lengths.sum())
        emission[chains.place] = np.fromiter((weights[w] for d in documents for w in d), float, lengths.sum())
        ahead, behind = chains.odds(emission, self.move)
        odds = (ahead * behind)[chains.place]
        return odds / (1 + odds), lengths

    def summaries(self, documents: list[list[str]]) -> np.ndarray:
        return summary(*self.marginals(documents, Weights(self.weights, self.bias)))

    def score(self, texts: list[str], weights: Weights) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Score of each text, and the character ranges of its toxic words."""
        chances, lengths = self.marginals([t.split() for t in texts], weights)
        scores = 1 / (1 + np.exp(-np.clip(summary(chances, lengths) @ self.scale, -30, 30)))
        spans: list[list[tuple[int, int]]] = []
        for text, end, n in zip(texts, np.cumsum(lengths), lengths):
            found = set(np.flatnonzero(chances[end - n:end] >= 0.5).tolist())
            spans.append([m.span() for i, m in enumerate(re.finditer(r"\S+", text)) if i in found] if found else [])
        return scores, spans


def fit(labelled: DataFrame) -> ToxicityModel:
    """A model from rows with key, text and toxic (0 or 1): at most ``TRAIN_ROWS`` of each class, by hash.

    Sampled rows are weighted by their class, so scores follow the share of toxic rows among all.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    hashed = labelled.select(F.xxhash64("key").alias("at"), "toxic", F.coalesce("text", F.lit("")).alias("text"))
    rows = []
    for label in (0, 1):
        if label in sizes:
            # The last hash first, so that only the texts of the sample move.
            one = hashed.filter(F.col("toxic") == label)
            last = one.select("at").orderBy("at").limit(TRAIN_ROWS).agg(F.max("at")).first()[0]
            rows += one.filter(F.col("at") <= last).orderBy("at").limit(TRAIN_ROWS).collect()
    rows.sort(key=lambda r: r["at"])
    return ToxicityModel([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64),
                         np.array([sizes[r["toxic"]] / min(sizes[r["toxic"]], TRAIN_ROWS) for r in rows]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and spans of toxic words for every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = Weights(model.weights, model.bias)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                scores, spans = model.score(part["text"].tolist(), weights)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "score": scores,
                                    "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        rows, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Every fifth document by its id's checksum is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = docs.join(labels, "doc_id").select(F.col("doc_id").alias("key"), "text", "toxic")
    return score_texts(docs, fit(sample)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").cast("long").alias("n_toxic_words"))
