"""Document quality from a linear-chain conditional random field over lines.

Every line is described by binned measures (length, capitals, symbols, digits, word length,
repeated words, repetition of an earlier line) of itself and of the lines before and after.
The chain labels each line good or bad; marginals weighted by line length average to the
document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.common import code_points, text_chunks
from tessera.llm.crf import ChainModel, fit_chain, forward_backward

# Upper limits of the bins of each measure.
BINS = {
    "characters": (8, 20, 50, 120, 300, 800, 3000),
    "capitals": (0.005, 0.03, 0.08, 0.2, 0.5, 0.8),
    "symbols": (0.005, 0.02, 0.04, 0.07, 0.12, 0.2, 0.35),
    "digits": (0.001, 0.02, 0.08, 0.2, 0.5),
    "word_length": (2.0, 3.5, 5.0, 7.0, 10.0, 20.0),
    "distinct_words": (0.1, 0.25, 0.4, 0.55, 0.7, 0.85, 0.97),
    "repeated": (0.5,),
}
WIDTH = 9  # bins per measure, the last one for a line that does not exist
N_FEATURES = 1 + 3 * len(BINS) * WIDTH


def _kinds() -> np.ndarray:
    """Class of every code point below 65,536: 0 space, 1 small letter, 2 capital, 3 digit, 4 symbol."""
    table = np.full(1 << 16, 4, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        table[code] = 0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4
    return table


KINDS = _kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids per line, characters per line, and lines per text; blank lines are left out."""
    lines, counts, shape = [], np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        seen: set[str] = set()
        for line in text.split("\n"):
            words = line.split()
            if words:
                lines.append(line)
                shape.append((len(words), len(set(words)) / len(words), line in seen))
                seen.add(line)
                counts[i] += 1
    if not lines:
        return np.zeros((0, 1 + 3 * len(BINS)), np.int64), np.zeros(0), counts
    points = code_points("".join(lines))
    kinds = np.where(points < 1 << 16, KINDS[np.minimum(points, (1 << 16) - 1)], 4)
    size = np.array([len(x) for x in lines])
    starts = np.concatenate(([0], np.cumsum(size)[:-1]))
    per = {k: np.add.reduceat((kinds == k).astype(np.int64), starts) for k in (1, 2, 3, 4)}
    solid = np.maximum(sum(per.values()), 1)
    words, distinct, again = (np.array(x, float) for x in zip(*shape, strict=True))
    measures = (size, per[2] / np.maximum(per[1] + per[2], 1), per[4] / solid, per[3] / solid, solid / words,
                distinct, again)
    own = np.stack([np.searchsorted(edges, m, side="right") for edges, m in zip(BINS.values(), measures, strict=True)], 1)
    ends = np.cumsum(counts[counts > 0])
    before, after = np.full_like(own, WIDTH - 1), np.full_like(own, WIDTH - 1)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[np.concatenate(([0], ends[:-1]))] = WIDTH - 1
    after[ends - 1] = WIDTH - 1
    bins = np.concatenate((own, before, after), 1) + 1 + np.arange(3 * len(BINS)) * WIDTH
    return np.concatenate((np.zeros((len(own), 1), np.int64), bins), 1), size.astype(float), counts


def fit_quality(sample: list[tuple[str, int]]) -> ChainModel:
    """Learn from (text, quality 0/1) pairs; every line takes its document's label."""
    parts = []
    texts = [t for t, _ in sample]
    for start, end in text_chunks(texts):
        features, _, counts = line_features(texts[start:end])
        parts.append((features, np.repeat([y for _, y in sample[start:end]], counts), counts[counts > 0]))
    if not parts:
        return ChainModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    features, labels, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
    return fit_chain(features, labels.astype(np.int64), lengths, N_FEATURES, steps=120, rate=0.1)


def score_quality(documents: DataFrame, model: ChainModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1, high is good) and ``lines``.

    Null, empty and blank texts have no lines and score 0. Repeated rows are scored each by
    itself, other columns are ignored, and an empty table gives no rows.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, end in text_chunks(texts):
                features, size, counts = line_features(texts[start:end])
                marginals, _ = forward_backward(model.emissions(features), counts[counts > 0], model.transitions)
                owner = np.repeat(np.arange(end - start), counts)
                total = np.bincount(owner, size, end - start)
                score = np.bincount(owner, size * marginals, end - start) / np.maximum(total, 1)
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].values, "score": np.clip(score, 0, 1),
                                    "lines": counts})

    return (documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInPandas(run, f"id {id_type}, score double, lines long").withColumnRenamed("id", id_column))
