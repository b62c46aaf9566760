"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit per language, so a few probes return every language that
contains an n-gram. A text's bits are counted per language, corrected for the filter's false
positives, and the language with the most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import code_points, mix, text_chunks

GRAM = 4
PROBES = 3
WORD_BITS = 64
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Small form of every letter below 65,536, and 0 for everything else."""
    table = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


LETTERS = _letters()


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams (with word edges), their text's number, and letters per text."""
    points = code_points("\0".join(texts) + "\0")
    low = np.where(points < 1 << 16, LETTERS[np.minimum(points, (1 << 16) - 1)], 0).astype(np.uint64)
    far = np.flatnonzero(points >= 1 << 16)
    for i in far:  # letters outside the basic plane are rare
        if chr(points[i]).isalpha():
            low[i] = points[i]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    letters = np.bincount(owner, low > 0, len(texts)).astype(np.int64)
    # one edge between words, however many characters separate them
    keep = (low > 0) | np.concatenate(([True], low[:-1] > 0))
    low, owner = low[keep], owner[keep]
    if len(low) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), letters
    n = len(low) - GRAM + 1
    code = np.zeros(n, np.uint64)
    for k in range(GRAM):
        code = code * np.uint64(0x110000) + low[k : k + n]
    inner = low[1 : 1 + n] > 0  # edges only at the ends keep the grams inside one word
    for k in range(2, GRAM - 1):
        inner &= low[k : k + n] > 0
    inner &= owner[:n] == owner[GRAM - 1 :]
    return mix(code[inner]), owner[:n][inner], letters


@dataclass
class LanguageFilter:
    """Language names, the bit-sliced slots, each language's false-positive rate, and the commonest language.

    ``slots`` has one row of 64-bit words per 64 languages.
    """

    names: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    commonest: int = 0

    @classmethod
    def build(cls, members: dict[str, np.ndarray], commonest: str | None = None) -> LanguageFilter:
        """Insert each language's n-gram hashes; the filter has 16 slots or more per n-gram."""
        names = sorted(members)
        most = max([64, *(len(m) for m in members.values())])
        slots = np.zeros((-(-len(names) // WORD_BITS), 1 << int(np.ceil(np.log2(16 * most)))), np.uint64)
        for bit, name in enumerate(names):
            for at in cls.probes(members[name], slots.shape[1]):
                slots[bit // WORD_BITS, at] |= np.uint64(1) << np.uint64(bit % WORD_BITS)
        fill = np.array([cls.bit(slots, b).mean() for b in range(len(names))])
        return cls(names, slots, fill**PROBES, names.index(commonest) if commonest else 0)

    @staticmethod
    def probes(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for k in range(PROBES):
            yield ((hashes >> np.uint64(21 * k)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def bit(words: np.ndarray, language: int) -> np.ndarray:
        """The bit of one language in every column of ``words``."""
        return (words[language // WORD_BITS] >> np.uint64(language % WORD_BITS)) & np.uint64(1)

    def languages(self, hashes: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that contain each n-gram, one row per 64 languages."""
        found = np.full((len(self.slots), len(hashes)), np.iinfo(np.uint64).max, np.uint64)
        for at in self.probes(hashes, self.slots.shape[1]):
            for row, words in zip(found, self.slots, strict=True):
                row &= words[at]
        return found

    def decide(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score per text; ``und`` and 0 where there is no letter.

        Letters that no language knows give the commonest language with score 0, and equal counts the first by name.
        """
        hashes, owner, letters = grams(texts)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        masks = self.languages(hashes)
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        counts = np.stack([np.bincount(owner, self.bit(masks, b), len(texts))
                           for b in range(len(self.names))], 1)
        true = np.clip((counts / total[:, None] - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = np.where(true.any(1), true.argmax(1), self.commonest)
        names = [self.names[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        share = true[np.arange(len(texts)), best] / np.maximum(true.sum(1), 1e-9)
        return names, np.where(letters > 0, np.clip(share, 0, 1), 0.0)


def fit_languages(documents: DataFrame, training: Column, per_language: int = 2000, max_grams: int = 50_000,
                  id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageFilter:
    """Learn the filter from at most ``per_language`` training texts of each language.

    A language contains an n-gram if at least one in 20,000 of its n-grams is that one, and
    no other language uses it ten times as often; ``max_grams`` bounds what a language keeps.
    """
    known = documents.filter(training & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    ids = known.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"))
    texts = {r["lang"]: r["count"] for r in ids.groupBy("lang").count().collect()}
    if not texts:
        return LanguageFilter.build({})
    # each task passes on its first ids of a language only, so a common one is not sorted as a whole
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = ids.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= per_language).drop("turn")
    sample = (known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(F.broadcast(chosen), "id").select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for start, end in text_chunks(texts):
                    found, times = np.unique(grams(texts[start:end])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "times": times})

    counted = sample.mapInPandas(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times"))
    # every kept n-gram is over one 20,000th of its language's total, which bounds the table
    totals = counted.groupBy("lang").agg(F.sum("times").alias("total"))
    share = counted.join(F.broadcast(totals), "lang").withColumn("share", F.col("times") / F.col("total"))
    rows = share.filter("share >= 0.00005").select("lang", "gram", "share").toPandas()
    top = rows.groupby("gram")["share"].transform("max")
    rows = rows[rows["share"] * 10 >= top].sort_values(["lang", "share", "gram"], ascending=[True, False, True])
    return LanguageFilter.build({n: rows[rows["lang"] == n]["gram"].to_numpy(np.int64)[:max_grams].view(np.uint64)
                                 for n in texts}, min(texts, key=lambda n: (-texts[n], n)))


def identify_language(documents: DataFrame, model: LanguageFilter, text_column: str = "text",
                      lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row.

    Null texts and texts without a letter are ``und`` with score 0. Columns that already have
    the added names are replaced, repeated rows stay, and an empty table gives no rows.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            names, scores = [], []
            for start, end in text_chunks(texts):
                found, score = model.decide(texts[start:end])
                names += found
                scores.append(score)
            yield pd.DataFrame({"name": names, "score": np.concatenate([*scores, np.zeros(0)])})

    # otherwise a filter on the language would run the model a second time
    guess = F.pandas_udf(run, "name string, score double").asNondeterministic()
    return (documents.withColumn("__guess", guess(F.col(text_column)))
            .withColumns({lang_name: F.col("__guess.name"), score_name: F.col("__guess.score")}).drop("__guess"))
