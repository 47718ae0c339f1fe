"""Language of whole texts and of the spans of mixed-language texts.

Each word is scored under every language by its letters, each taken together with its two
neighbours (trigram frequencies learned from documents of known language). The script of a word
first narrows the languages to those written in it. A Viterbi pass over the document's words
then finds the best sequence of languages, where every change of language costs
``SWITCH_PENALTY``; runs of words in one language are the spans. The document's language is
the one whose spans hold most letters.

Defined results: null texts and texts without a letter are ``und`` with score 0 and no spans; a
script that no learned language uses leaves all languages possible; ties go to the language
first in the alphabet. Columns other than the text are never read. With nothing to learn from,
every text is ``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import fold_of, read_documents

#: First code point of each run of scripts; a letter belongs to the last start at or below it.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0700: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "indic",
    0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic",
    0x1380: "other", 0x1C80: "cyrillic", 0x1C90: "georgian", 0x1CC0: "other", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x2C60: "latin", 0x2C80: "other", 0x3040: "kana",
    0x3100: "han", 0x3130: "hangul", 0x3190: "han", 0xA000: "other", 0xA720: "latin",
    0xA800: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin",
    0xFB1D: "hebrew", 0xFB50: "arabic", 0xFF00: "latin", 0xFF66: "kana", 0x10000: "other",
    0x20000: "han", 0x32000: "other"}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
BITS = 16
#: Log-likelihood lost at every change of language within a text.
SWITCH_PENALTY = 12.0
#: Share of a language's letters that a script needs to count as used by it.
SCRIPT_SHARE = 0.01
#: Scores (words times languages) held in memory at once, except for a single longer text.
MAX_CELLS = 8_000_000
RESULT = ("lang string, score double, "
          "spans array<struct<first_word: int, n_words: int, lang: string>>")


@cache
def letter_table() -> np.ndarray:
    """For every code point: 0 if it isn't a letter, else 1 plus the number of its script."""
    letters = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x32000)), bool)
    starts = np.array(list(SCRIPT_STARTS))
    number = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()], np.uint8)
    script = number[np.searchsorted(starts, np.arange(0x32000), "right") - 1]
    return np.append(np.where(letters, script + 1, 0), 0).astype(np.uint8)


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """(bucket, word, script, document) of the words' letters: the first per letter, then per word.

    Returns each letter's trigram bucket, the position of each word's first letter among the
    letters, each word's script number and the number of words before each text.
    """
    # A line break after each text keeps words of neighbouring texts apart.
    parts = [f"{text or ''}\n".lower().encode("utf-32-le", "replace") for text in texts]
    codes = np.frombuffer(b"".join(parts), "<u4")
    kind = letter_table()[np.minimum(codes, 0x32000)]
    code = np.where(kind > 0, codes, 0).astype(np.uint32)
    mixed = code * np.uint32(0x9E3779B1)
    mixed[1:] += code[:-1] * np.uint32(0x85EBCA77)
    mixed[:-1] += code[1:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    is_letter = kind > 0
    starts = is_letter.copy()
    starts[1:] &= ~is_letter[:-1]
    begin = np.flatnonzero(starts)
    before = np.cumsum(is_letter)
    ends = np.cumsum([0] + [len(part) // 4 for part in parts])
    return (mixed[is_letter] >> np.uint32(32 - BITS), before[begin] - 1, kind[begin] - 1,
            np.searchsorted(begin, ends))


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The best language per word; all texts advance together, word by word.

    ``scores`` is (words, languages); the words of text ``i`` are those from ``offsets[i]`` to
    ``offsets[i + 1]``.
    """
    path = np.zeros(len(scores), np.int32)
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = offsets[:-1][order], sizes[order]
    start, sizes = start[sizes > 0], sizes[sizes > 0]
    if not len(sizes):
        return path
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    came_from = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    own = np.arange(scores.shape[1])
    total = scores[start].copy()
    for step in range(1, sizes[0]):
        n = active[step]
        now = total[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        stay = now >= switched[:, None]
        came_from[start[:n] + step] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, switched[:, None]) + scores[start[:n] + step]
    state = total.argmax(1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        at = start[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


@dataclass(frozen=True)
class LanguageModel:
    """Log frequency of every trigram bucket in each language, and the scripts they use."""

    languages: list[str]
    table: np.ndarray
    uses: np.ndarray

    def label(self, texts: list[str | None]) -> list[tuple]:
        """(language, share of letters, spans) per text."""
        if not self.languages:
            return [("und", 0.0, [])] * len(texts)
        bucket, word, script, offsets = letter_trigrams(texts)
        if not len(word):
            return [("und", 0.0, [])] * len(texts)
        scores = np.add.reduceat(self.table[bucket], word, axis=0)
        possible = self.uses[script]
        scores[~possible & possible.any(1)[:, None]] = -1e6
        path = best_path(scores, offsets, SWITCH_PENALTY)
        letters = np.diff(np.append(word, len(bucket)))
        n = len(self.languages)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        held = np.bincount(owner * n + path, letters, len(texts) * n).reshape(-1, n)
        change = np.flatnonzero(np.append(True, (np.diff(path) != 0) | (np.diff(owner) != 0)))
        length = np.diff(np.append(change, len(path)))
        spans: list[list[dict]] = [[] for _ in texts]
        for at, size in zip(change.tolist(), length.tolist(), strict=True):
            spans[owner[at]].append({"first_word": at - int(offsets[owner[at]]), "n_words": size,
                                     "lang": self.languages[path[at]]})
        most = held.argmax(1)
        return [(self.languages[k], float(row[k] / row.sum()), found) if row.any()
                else ("und", 0.0, []) for k, row, found in zip(most, held, spans, strict=True)]


def fit(documents: DataFrame, usable: Column) -> LanguageModel:
    """Learn from all documents of known ``lang`` that meet ``usable``."""
    known = documents.where(usable & F.col("lang").isNotNull()).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, part in rows.groupby("lang"):
                bucket, word, script, _ = letter_trigrams(part["text"].tolist())
                letters = np.diff(np.append(word, len(bucket)))
                by_script = np.bincount(script, letters, len(SCRIPTS)).astype(int)
                found, n = np.unique(bucket, return_counts=True)
                yield pd.DataFrame({"lang": lang, "n": np.append(n, by_script),
                                    "bucket": np.append(found.astype(int),
                                                        -1 - np.arange(len(SCRIPTS)))})

    # Of the corpus only these counts, at most 2 ** BITS a language, reach the driver.
    counts = (known.mapInPandas(count, "lang string, n bigint, bucket int")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((1, 0), bool))
    table = np.zeros((1 << BITS, len(languages)))
    letters = np.zeros((len(SCRIPTS), len(languages)))
    column = counts["lang"].map(languages.index).to_numpy(dtype=int)
    bucket, n = counts["bucket"].to_numpy(dtype=int), counts["n"].to_numpy(dtype=float)
    table[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    letters[-1 - bucket[bucket < 0], column[bucket < 0]] = n[bucket < 0]
    frequency = (table + 0.1) / (table.sum(0) + 0.1 * 10_000)
    uses = letters > SCRIPT_SHARE * np.maximum(1, letters.sum(0))
    return LanguageModel(languages, np.log(frequency).astype(np.float32), uses)


def label_texts(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function giving each text's language, its share of letters, and all spans."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # Groups of texts whose words (of two characters at least, with the gap) fit.
            cells = texts.str.len().fillna(0) // 2 * max(1, len(shared.value.languages))
            group = (cells.cumsum() // MAX_CELLS).to_numpy()
            rows = [row for _, part in texts.groupby(group, sort=True)
                    for row in shared.value.label(part.tolist())]
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return label


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter.

    One row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the share of the
    letters in that language) and the ``spans`` of languages.
    """
    documents = read_documents(spark, tables_dir)
    held_out = fold_of(F.col("doc_id"), 4) == 2
    label = label_texts(spark, fit(documents, ~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), label("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.spans"))
