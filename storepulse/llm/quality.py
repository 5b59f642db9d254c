"""Rule-based quality filtering of documents as a short-circuit cascade.

Every text gets a few base measures in one vectorised pass. The filtering rules then run as a
cascade: each rule sees only the texts that all earlier rules let through. The order is found on a
bounded sample, where every rule's cost per text and the share of texts it rejects are measured;
rules with the most rejections per second go first. A verdict is the conjunction of all rules, so it
does not depend on the order, only the time taken does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm import words as w

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_LINE_VALUES[10] = 0


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive positions ``at``."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[at[1:]] - total[at[:-1]]


def _duplicate_lines(words: w.Words) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line of the text."""
    n_texts, data = len(words.text_at) - 1, words.data
    out = np.zeros(n_texts, dtype=np.int64)
    if not len(data):
        return out
    head = np.zeros(len(data) + 1, dtype=bool)
    head[words.text_at] = True
    head[1:] |= data == 10
    starts = np.flatnonzero(head[:-1])
    has_word = np.add.reduceat(words.is_word, starts, dtype=np.int64) > 0
    text = np.searchsorted(words.text_at, starts, side="right") - 1
    keys = w.within_text(w.segment_hashes(data, starts, _LINE_VALUES), text)[has_word]
    text = text[has_word]
    again = w.member(keys, w.repeated_values(keys))
    _, first = np.unique(keys[again], return_index=True)
    out += np.bincount(text[again], minlength=n_texts)
    return out - np.bincount(text[again][first], minlength=n_texts)


def _repeated_words(words: w.Words, width: int = 3) -> np.ndarray:
    """Per text, the words inside a window of ``width`` words that the text holds twice or more."""
    at = w.window_starts(words, width)
    text = words.text_of_word()
    keys = w.within_text(w.windows(words.hashes(), width)[at], text[at])
    hits = at[w.member(keys, w.repeated_values(keys))]
    covered = np.zeros(len(words.starts), dtype=bool)
    for step in range(width):
        covered[hits + step] = True
    return _per_text(covered, words.word_at)


def measure(words: w.Words) -> dict[str, np.ndarray]:
    """The base measures of every text."""
    data = words.data
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_text(words.is_word & ((data & 0xC0) != 0x80), words.text_at),
        "n_symbols": _per_text(_SYMBOL[data], words.text_at),
        "n_dup_lines": _duplicate_lines(words),
        "n_repeat_words": _repeated_words(words),
    }


@dataclass(frozen=True)
class Texts:
    """The texts that are still in the cascade, with their base measures."""

    words: w.Words
    measures: dict[str, np.ndarray]

    def keep(self, mask: np.ndarray) -> Texts:
        if mask.all():
            return self
        return Texts(self.words.keep(mask), {name: values[mask] for name, values in self.measures.items()})


@dataclass(frozen=True)
class Rule:
    """``passes`` returns a mask of the texts that the rule lets through."""

    name: str
    passes: Callable[[Texts], np.ndarray]


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True


def few_symbols(texts: Texts, per_word: float = 0.1) -> np.ndarray:
    m = texts.measures
    return m["n_symbols"] <= per_word * m["n_words"]


def usual_word_length(texts: Texts, shortest: float = 3, longest: float = 10) -> np.ndarray:
    m = texts.measures
    return (m["word_chars"] >= shortest * m["n_words"]) & (m["word_chars"] <= longest * m["n_words"])


def few_duplicate_lines(texts: Texts, share: float = 0.4) -> np.ndarray:
    words = texts.words
    return texts.measures["n_dup_lines"] <= share * (1 + _per_text(words.data == 10, words.text_at))


def mostly_worded(texts: Texts, share: float = 0.7) -> np.ndarray:
    """At least this share of the words hold a letter (any non-ASCII character counts as one)."""
    words = texts.words
    if not len(words.starts):
        return np.ones(len(words.counts), dtype=bool)
    lettered = np.logical_or.reduceat(_LETTER[words.data], words.starts)
    return _per_text(lettered, words.word_at) >= share * words.counts


def no_dominant_word(texts: Texts, share: float = 0.3) -> np.ndarray:
    """No single word makes up more than this share of the text."""
    words = texts.words
    text = words.text_of_word()
    _, first, times = np.unique(w.within_text(words.hashes(), text), return_index=True, return_counts=True)
    most = np.zeros(len(words.counts), dtype=np.int64)
    np.maximum.at(most, text[first], times)
    return most <= np.maximum(share * words.counts, 1)


RULES = (Rule("no_dominant_word", no_dominant_word), Rule("mostly_worded", mostly_worded),
         Rule("few_duplicate_lines", few_duplicate_lines), Rule("usual_word_length", usual_word_length),
         Rule("few_symbols", few_symbols))


def base_failed(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Too short to judge, or mostly made of repeated word triples."""
    n = measures["n_words"]
    return (n < 50) | (100 * measures["n_repeat_words"] > 50 * n)


def cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """The texts that pass every rule; a rule is not run on texts that an earlier one rejected."""
    alive = np.arange(len(texts.words.counts))
    verdict = np.zeros(len(alive), dtype=bool)
    for rule in rules:
        if not len(alive):
            return verdict
        passed = rule.passes(texts)
        alive, texts = alive[passed], texts.keep(passed)
    verdict[alive] = True
    return verdict


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_texts: int = 2000,
                seed: int = 7) -> list[Rule]:
    """Sort the rules by rejections per second, measured on about ``sample_texts`` texts.

    Each task times all rules on its part of the sample; only one row per rule reaches the driver.
    Without rows to measure, the given order stays."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words = w.scan(part.column(0))
            texts = Texts(words, measure(words))
            texts = texts.keep(~base_failed(texts.measures))
            seconds, rejected = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(int((~rule.passes(texts)).sum()))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "seconds": seconds,
                                              "rejected": pa.array(rejected, pa.int64())})

    share = min(1.0, sample_texts / max(docs.count(), 1))
    sample = docs.select(F.col(text).alias("text")).sample(share, seed)
    found = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in
             sample.mapInArrow(profile, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda r: -found.get(r.name, 0.0))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: key, the base measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words, so they fail the base check. Repeated rows and null keys
    are judged row by row; other columns are ignored."""
    ordered = order_rules(docs, rules, text)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words = w.scan(part.column("text"))
            measures = measure(words)
            failed = base_failed(measures)
            kept = np.zeros(len(failed), dtype=bool)
            kept[~failed] = cascade(Texts(words, measures).keep(~failed), ordered)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(measures[name]) for name in MEASURES), pa.array(failed), pa.array(kept)],
                names=["key", *MEASURES, "base_failed", "kept"])

    schema = f"key {kind}, {', '.join(f'{name} long' for name in MEASURES)}, base_failed boolean, kept boolean"
    return source.mapInArrow(judge, schema).withColumnRenamed("key", key)
