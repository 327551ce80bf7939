"""Language identification by language-bitmask n-gram filters.

Every language has a Bloom filter of its frequent character n-grams.  The
filters are stored bit-sliced: slot i holds one bit for each language, so the
AND of an n-gram's slots gives at once all languages that contain it.  A text's
language is the one with the most n-grams found, after taking off the share
that its filter finds by chance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.rows import ROWS_AT_ONCE, add_from_text, bounded_sample_of_each

UNKNOWN = "und"
GRAM = 4
SLOTS = 1 << 20
#: A language keeps the n-grams that make up at least this share of its training
#: text, so a filter never holds more than 20,000 of them.
LEAST_SHARE = 1 / 20_000
#: Labelled documents that each language's filter is learned from, at most.
TRAINING_ROWS = 20_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def text_grams(text: str | None) -> np.ndarray:
    """Hashes of all character n-grams of the lower-cased text, with a space for
    every run-breaking character that isn't a letter; empty if it has no letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.empty(0, dtype=np.uint64)
    codes = np.where(is_letter, codes, np.uint32(32)).astype(np.uint64)
    n = max(0, len(codes) - GRAM + 1)
    packed = codes[:n].copy()
    for i in range(1, GRAM):
        packed *= np.uint64(0x100000001B3)
        packed += codes[i : i + n]
    packed *= np.uint64(0x9E3779B97F4A7C15)
    return packed ^ (packed >> np.uint64(29))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (grams & np.uint64(SLOTS - 1)).astype(np.int64), (grams >> np.uint64(44)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``masks[slot]`` holds a bit for each of ``languages``."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        bits = np.zeros((SLOTS, -(-max(1, len(languages)) // 8)), dtype=np.uint8)
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            for slots in _slots(grams[language]):
                bits[slots, i // 8] |= np.uint8(1 << i % 8)
            filled[i] = np.count_nonzero(bits[:, i // 8] & (1 << i % 8)) / SLOTS
        return cls(languages, bits, filled**2)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and the share of its n-grams that the language has."""
        grams = text_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        one, two = _slots(grams)
        counts = np.concatenate(
            [np.bincount(column[one] & column[two], minlength=256) @ BITS for column in self.masks.T]
        )[: len(self.languages)]
        shares = np.clip((counts / len(grams) - self.by_chance) / (1 - self.by_chance), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageFilters:
    """Learn the filters from labelled documents.

    Rows without a text or a language teach nothing.  Of a language with more than
    ``TRAINING_ROWS`` labelled rows, about so many are taken, by a hash of ``key``; so
    a rare language is learned however many rows the others have.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, lang, text)
    sample = bounded_sample_of_each(labelled, lang, key, TRAINING_ROWS).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE))
        for part in parts:
            found: dict[str, list[np.ndarray]] = {}
            for language, value in zip(part.column(0).to_pylist(), part.column(1)):
                found.setdefault(language, []).append(text_grams(value.as_py()))
            for language, grams in found.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    counts = sample.mapInArrow(count, "lang STRING, gram BIGINT, n BIGINT").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "gram").toPandas()
    return LanguageFilters.build({k: g.to_numpy(np.int64).view(np.uint64) for k, g in frequent.groupby("lang")["gram"]})


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``docs``, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when the filters know no language.  Equal counts go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return add_from_text(docs, text, "lang_pred STRING, score DOUBLE", lambda: shared.value.identify)
