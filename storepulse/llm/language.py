"""Language identification with a bidirectional gated recurrent network over bytes.

The network is written and trained in NumPy. It reads windows of bytes in both directions, gives
every byte position a probability per language, and a document's probabilities are the mean over all
its positions. Training uses backpropagation through time on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm import words as w

UNKNOWN = "und"


class Direction:
    """One gated recurrent layer. States are kept as (units, windows); ``table`` holds the input part
    of update gate, reset gate and candidate for every byte."""

    def __init__(self, units: int, rng: np.random.Generator):
        self.units = units
        self.weights = [rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
                        rng.normal(0, units ** -0.5, (3 * units, units)).astype(np.float32)]

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state and what backpropagation needs of this step."""
        table, inner = self.weights
        u = self.units
        given, own = table.take(symbols, axis=0, mode="clip").T, inner @ state
        gates = np.tanh(0.5 * (given[:2 * u] + own[:2 * u]))
        gates += 1
        gates *= 0.5
        update, reset = gates[:u], gates[u:]
        candidate = reset * own[2 * u:]
        candidate += given[2 * u:]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state, update, reset, candidate, own[2 * u:]

    def states(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """States after each row of ``windows`` (positions, windows)."""
        state = np.zeros((self.units, windows.shape[1]), dtype=np.float32)
        for symbols in windows.astype(np.intp):
            state = self.step(symbols, state)[0]
            yield state

    def gradients(self, windows: np.ndarray, steps: list[tuple[np.ndarray, ...]],
                  wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``wanted`` is the loss gradient of every state."""
        table, inner = self.weights
        by_input, by_state = np.zeros_like(table), np.zeros_like(inner)
        carried = np.zeros_like(wanted[0])
        for t in range(len(windows) - 1, -1, -1):
            _, update, reset, candidate, own = steps[t]
            before = steps[t - 1][0] if t else np.zeros_like(carried)
            d_state = wanted[t] + carried
            d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
            d_gates = np.concatenate((d_state * (before - candidate) * update * (1 - update),
                                      d_candidate * own * reset * (1 - reset)))
            d_own = np.concatenate((d_gates, d_candidate * reset))
            np.add.at(by_input, windows[t], np.concatenate((d_gates, d_candidate)).T)
            by_state += d_own @ before.T
            carried = d_state * update + inner.T @ d_own
        return [by_input, by_state]


@dataclass
class Network:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: list[np.ndarray]

    @classmethod
    def new(cls, languages: list[str], units: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        n = len(languages)
        return cls(languages, Direction(units, rng), Direction(units, rng),
                   [rng.normal(0, 0.3, (n, 2 * units)).astype(np.float32), np.zeros((n, 1), dtype=np.float32)])

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (positions, languages, windows) of byte windows (positions, windows)."""
        weights, bias = self.output
        u = self.forward.units
        scores = np.empty((len(windows), len(self.languages), windows.shape[1]), dtype=np.float32)
        for t, state in enumerate(self.forward.states(windows)):
            np.matmul(weights[:, :u], state, out=scores[t])
        for t, state in enumerate(self.backward.states(windows[::-1])):
            scores[-1 - t] += weights[:, u:] @ state
        scores += bias
        return _softmax(scores)

    def learn(self, windows: np.ndarray, language: np.ndarray, known: np.ndarray) -> tuple[list, float]:
        """Gradients of all weights, and the mean loss over positions that are ``known``."""
        weights, bias = self.output
        u = self.forward.units
        runs = []
        for layer, symbols in ((self.forward, windows), (self.backward, windows[::-1])):
            state, steps = np.zeros((u, windows.shape[1]), dtype=np.float32), []
            for row in symbols:
                steps.append(layer.step(row, state))
                state = steps[-1][0]
            runs.append(steps)
        states = np.concatenate((np.stack([s[0] for s in runs[0]]), np.stack([s[0] for s in runs[1]])[::-1]), axis=1)
        chance = _softmax(weights @ states + bias)
        each = np.arange(windows.shape[1])
        loss = -(np.log(chance[:, language, each] + 1e-9) * known).sum() / known.sum()
        chance[:, language, each] -= 1
        chance *= (known / known.sum())[:, None]
        d_states = weights.T @ chance
        return [*self.forward.gradients(windows, runs[0], d_states[:, :u]),
                *self.backward.gradients(windows[::-1], runs[1], d_states[::-1, u:]),
                np.einsum("tln,tun->lu", chance, states, optimize=True), chance.sum(axis=(0, 2))[:, None]], float(loss)

    def weights(self) -> list[np.ndarray]:
        return [*self.forward.weights, *self.backward.weights, *self.output]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def cut_windows(data: np.ndarray, text_at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as byte windows (width, windows) padded with zeros, each window's length and text."""
    sizes = np.diff(text_at)
    per_text = -(-sizes // width)
    text = np.repeat(np.arange(len(sizes)), per_text)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * width
    lengths = np.minimum(sizes[text] - offset, width)
    at = text_at[:-1][text] + offset + np.arange(width)[:, None]
    windows = data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.zeros((width, 0), dtype=np.uint8)
    windows[np.arange(width)[:, None] >= lengths] = 0
    return windows, lengths, text


def train(texts: list[str], labels: list[str], units: int = 8, width: int = 64, steps: int = 400, batch: int = 256,
          rate: float = 0.02, seed: int = 3) -> Network:
    """Fit a network to labelled texts with Adam."""
    languages = sorted(set(labels))
    network = Network.new(languages, units, seed)
    if len(languages) < 2:
        return network
    data, at = w.buffers(pa.array(texts))
    windows, lengths, text = cut_windows(data, at, width)
    language = np.searchsorted(languages, labels)[text]
    rng = np.random.default_rng(seed)
    means = [(np.zeros_like(x), np.zeros_like(x)) for x in network.weights()]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(text), batch)
        known = (np.arange(width)[:, None] < lengths[pick]).astype(np.float32)
        slopes, _ = network.learn(windows[:, pick], language[pick], known)
        size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for x, slope, (first, second) in zip(network.weights(), slopes, means, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            x -= size * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return network


def predict(network: Network, texts: pa.Array, width: int = 128) -> np.ndarray:
    """Mean language probabilities (texts, languages) over all byte positions of every text."""
    data, at = w.buffers(texts)
    windows, lengths, text = cut_windows(data, at, width)
    out = np.zeros((len(at) - 1, len(network.languages)))
    if windows.shape[1]:
        chance = network.label(windows)
        chance *= (np.arange(width)[:, None] < lengths)[:, None]
        for i, column in enumerate(chance.sum(axis=0)):
            out[:, i] = np.bincount(text, weights=column, minlength=len(out))
    return out / np.maximum(np.diff(at), 1)[:, None]


def has_letters(text: str) -> Column:
    """Whether a text has a letter of any script; not so for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def training_sample(docs: DataFrame, may_train: Column, text: str = "text", language: str = "lang",
                    per_language: int = 1500, snippet: int = 256, seed: int = 9) -> tuple[list[str], list[str]]:
    """About ``per_language`` snippets of labelled texts for each language, drawn by hash over all rows."""
    labelled = docs.where(may_train & F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return [], []
    share = F.element_at(F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, per_language / n))), F.col(language))
    draw = F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.pmod(F.xxhash64(text, F.lit(seed + 1)), F.greatest(F.length(text) - snippet, F.lit(1))) + 1
    rows = (labelled.where(draw < share)
            .select(F.substring(F.col(text), place.cast("int"), F.lit(snippet)).alias("text"), F.col(language).alias("lang"))
            .limit(2 * per_language * len(counts)).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]))
    return rows.column("text").to_pylist(), rows.column("lang").to_pylist()


def identify_languages(docs: DataFrame, may_train: Column, text: str = "text", language: str = "lang",
                       **sample) -> DataFrame:
    """Every row with ``lang_pred`` and ``score``, its probability; these replace columns of the same name.

    Only rows that ``may_train`` selects are learned from, and predictions see nothing but the text.
    Null texts, texts without a letter, and all texts if no labelled row exists are ``und`` with
    score 0."""
    texts, labels = training_sample(docs, may_train, text, language, **sample)
    kept = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "score")))
    lettered = has_letters(text)
    if not texts:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = train(texts, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, text, limit=1 << 20):
            chance = predict(network, part.column(text))
            best = chance.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(network.languages).take(pa.array(best)),
                 pa.array(np.clip(chance[np.arange(len(best)), best], 0, 1))],
                names=[*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    found = kept.mapInArrow(run, schema)
    return found.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(lettered, F.col("score")).otherwise(0.0)})
