"""Toxic spans and document toxicity from a linear-chain conditional random field.

Labels exist per document only, so the tokens that carry a toxic label are found first: words
and word beginnings that occur in several toxic training texts and (almost) never in clean
ones. A chain over the words of a sentence then learns those token labels from the word and
its beginnings, so unseen endings of a known stem are recognised. The marginals of the chain
give the offending spans. A document's score combines its strongest marginal, its expected
number of toxic words and its number of spans, weighted on the training texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.common import mix, text_chunks
from tessera.llm.crf import SCORE_LIMIT, ChainModel, fit_chain, forward_backward

TOKEN = re.compile(r"\w+|[.!?\n]")
BREAKS = frozenset(".!?\n")
FEATURE_BITS = 18
SILENT = 1
UNSEEN_EVERY = 5
PREFIXES = (4, 5, 6)
CACHE_WORDS = 300_000
PIECE_WORDS = 200


@dataclass
class ToxicityModel:
    """The chain over words, and the weights that turn its marginals into a document score."""

    chain: ChainModel
    blend: np.ndarray

    def score(self, strongest: np.ndarray, expected: np.ndarray, spans: list[list[dict]]) -> np.ndarray:
        """Document score from the strongest marginal, the sum of the marginals and the spans."""
        return 1 / (1 + np.exp(-np.clip(evidence(strongest, expected, spans) @ self.blend, -SCORE_LIMIT, SCORE_LIMIT)))


def evidence(strongest: np.ndarray, expected: np.ndarray, spans: list[list[dict]]) -> np.ndarray:
    """Bias, log-odds of the strongest marginal, the logarithm of the expected count, and whether spans repeat.

    One offending span may be a chance likeness; a second one rarely is.
    """
    odds = np.log((strongest + 1e-4) / (1 - strongest + 1e-4))
    return np.stack((np.ones(len(odds)), odds, np.log(expected + 0.1), np.array([len(s) > 1 for s in spans], float)), 1)


def word_parts(word: str) -> list[str]:
    """The word in lower case and its beginnings, marked by kind; always the same number."""
    low = word.lower()
    return [f"={low}", *(f"{n}{low[:n]}" if len(low) > n else "" for n in PREFIXES)]


def word_features(word: str) -> list[int]:
    """Hashed feature ids of a word; feature 0 is the bias, feature 1 stands for a missing part."""
    size = (1 << FEATURE_BITS) - 2
    return [0, *(zlib.crc32(p.encode("utf-8", "surrogatepass")) % size + 2 if p else SILENT for p in word_parts(word))]


def without_near_copies(sample: list[tuple[str, int]], signatures: int = 4) -> list[tuple[str, int]]:
    """Leave out texts that share a minimum hash of their word triples with an earlier text.

    Copies of one toxic text would otherwise make each of its rare words look toxic.
    """
    kept, seen = [], set()
    for text, label in sample:
        words = text.split()
        hashes = [zlib.crc32(" ".join(words[i : i + 3]).encode("utf-8", "surrogatepass"))
                  for i in range(max(1, len(words) - 2))]
        turned = mix(np.array(hashes, np.uint64)[:, None] + np.arange(signatures, dtype=np.uint64) * np.uint64(1 << 32))
        marks = {(label, k, int(v)) for k, v in enumerate(turned.min(0))}
        if seen.isdisjoint(marks):
            kept.append((text, label))
        seen |= marks
    return kept


def is_toxic_part(toxic: int, clean: int, base: float, odds: float, surprise: float) -> bool:
    """Whether a part found in so many toxic and clean texts marks toxicity beyond chance.

    ``base`` is the share of toxic texts. The part must be ``odds`` times as common in toxic
    texts, and a split this uneven must have a likelihood ratio of e to the ``surprise``.
    """
    both = toxic + clean
    if not 0 < base < 1 or toxic * (1 - base) <= odds * clean * base:
        return False
    gain = toxic * log(toxic / (both * base)) + (clean * log(clean / (both * (1 - base))) if clean else 0)
    return gain >= surprise


def sentences(text: str) -> list[list[str]]:
    """The words of each sentence; long sentences are cut into pieces."""
    found: list[list[str]] = [[]]
    for word in TOKEN.findall(text):
        if word in BREAKS or len(found[-1]) >= PIECE_WORDS:
            found.append([])
        if word not in BREAKS:
            found[-1].append(word)
    return [words for words in found if words]


def training_sentences(text: str, marked: set[str], other_words: int) -> Iterator[list[str]]:
    """All sentences with a marked word, and others, chosen by their hash, up to ``other_words`` words."""
    others = []
    for words in sentences(text):
        if any(not marked.isdisjoint(word_parts(w)) for w in words):
            yield words
        else:
            others.append(words)
    for words in sorted(others, key=lambda ws: zlib.crc32(" ".join(ws).encode("utf-8", "surrogatepass"))):
        if other_words <= 0:
            break
        yield words[:other_words]
        other_words -= len(words)


def fit_toxicity(sample: list[tuple[str, int]], odds: float = 20.0, surprise: float = 12.0,
                 other_words: int = 200) -> ToxicityModel:
    """Learn from (text, toxic 0/1) pairs; without both labels every text scores low.

    The chain learns from every text: from all its sentences with words that mark toxicity, and
    from at most ``other_words`` words of its other sentences.
    """
    sample = without_near_copies(sample)
    counts = (Counter(), Counter())
    sizes = [0, 0]
    for text, label in sample:
        sizes[label] += 1
        counts[label].update({p for w in set(TOKEN.findall(text)) - BREAKS for p in word_parts(w) if p})
    base = sizes[1] / max(sum(sizes), 1)
    marked = {p for p, n in counts[1].items() if is_toxic_part(n, counts[0][p], base, odds, surprise)}
    features: dict[str, list[int]] = {}
    rows, labels, lengths = [], [], []
    unseen = [0] + [SILENT] * (len(PREFIXES) + 1)
    for text, label in sample:
        for words in training_sentences(text, marked, other_words):
            lengths.append(len(words))
            for word in words:
                if word not in features:
                    features[word] = word_features(word)
                toxic = bool(label) and not marked.isdisjoint(word_parts(word))
                # some words count as unseen, so that the bias learns how words without weights are labelled
                rows.append(unseen if not toxic and len(rows) % UNSEEN_EVERY == 0 else features[word])
                labels.append(int(toxic))
    chain = fit_chain(np.array(rows, np.int64).reshape(-1, len(PREFIXES) + 2), np.array(labels, np.int64),
                      np.array(lengths, np.int64), 1 << FEATURE_BITS, penalty=1e-6, silent=SILENT)
    chain.weights = chain.weights.astype(np.float32)
    model = ToxicityModel(chain, np.array([-3.0, 1.0, 0.0, 0.0]))
    if 0 < base < 1 and marked:
        model.blend = fit_blend(model, sample)
    return model


def fit_blend(model: ToxicityModel, sample: list[tuple[str, int]], steps: int = 30) -> np.ndarray:
    """Logistic regression of the document label on the evidence, by Newton's method."""
    words = WordScores(model.chain)
    parts = []
    texts = [t for t, _ in sample]
    for start, end in text_chunks(texts):
        parts.append(evidence(*tag_texts(texts[start:end], model.chain, words)))
    x, y, blend = np.concatenate(parts), np.array([y for _, y in sample]), np.zeros(4)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ blend, -SCORE_LIMIT, SCORE_LIMIT)))
        slope = x.T @ (y - p) - 0.1 * blend
        blend = blend + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return blend


class WordScores(dict):
    """Emission score per word, computed on first sight; sentence breaks are NaN."""

    def __init__(self, model: ChainModel):
        super().__init__({b: float("nan") for b in BREAKS})
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        score = float(self.weights[word_features(word)].sum())
        if len(self) < CACHE_WORDS:
            self[word] = score
        return score


def tag_texts(texts: list[str], model: ChainModel,
              words: WordScores) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Strongest marginal and expected toxic words per text, and the spans with a marginal of one half or more."""
    tokens = [TOKEN.findall(t) for t in texts]
    sizes = np.array([len(t) for t in tokens])
    scores = np.fromiter((words[w] for t in tokens for w in t), float, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    real = np.flatnonzero(~np.isnan(scores))
    strongest, spans = np.zeros(len(texts)), [[] for _ in texts]
    if not len(real):
        return strongest, strongest, spans
    # a chain ends where a break was skipped or another text begins
    new = np.flatnonzero((np.diff(real) > 1) | (np.diff(owner[real]) > 0)) + 1
    lengths = np.diff(np.concatenate(([0], new, [len(real)])))
    marginals, _ = forward_backward(scores[real], lengths, model.transitions)
    np.maximum.at(strongest, owner[real], marginals)
    expected = np.bincount(owner[real], marginals, len(texts))
    hits = real[marginals >= 0.5]
    first = np.concatenate(([0], np.cumsum(sizes)))
    for i in np.unique(owner[hits]):
        inside = set((hits[owner[hits] == i] - first[i]).tolist())
        last = -2
        for k, match in enumerate(TOKEN.finditer(texts[i])):
            if k in inside:
                if last == k - 1:
                    spans[i][-1]["end"] = match.end()
                else:
                    spans[i].append({"start": match.start(), "end": match.end()})
                last = k
    return strongest, expected, spans


def tag_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``spans`` (character start and end).

    Null, empty and wordless texts score 0 and have no spans. Repeated rows are scored each
    by itself, other columns are ignored, and an empty table gives no rows.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordScores(model.chain)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, end in text_chunks(texts):
                strongest, expected, spans = tag_texts(texts[start:end], model.chain, words)
                scores = np.where(strongest > 0, model.score(strongest, expected, spans), 0.0)
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].values, "score": scores, "spans": spans})

    return (documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInPandas(run, f"id {id_type}, score double, spans array<struct<start:int,end:int>>")
            .withColumnRenamed("id", id_column))
