"""Quality rules on words and lines, and limits on how well a text compresses.

Repetitive text compresses far better than prose, and encoded or random text hardly at all. The
operator takes the zstandard ratio (compressed to plain size) of the whole text and of fixed
chunks of it. What is usual depends on the length, as longer texts hold more repeats, so each
length band has limits of its own. A text is rejected if its whole ratio leaves its band or if
more than ``MAX_ODD_CHUNKS`` of its chunks leave theirs.

Defined results: null, empty and blank texts have no words and fail the word rule; equal texts
get equal results; columns other than id and text are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_documents

#: (bytes from, least ratio, greatest ratio): below is repetitive, above is incompressible.
#: Prose of 2,048 bytes and more stays under 0.55, while base64 is always above 0.75.
BANDS = [(0, 0.20, 1.20), (512, 0.20, 0.90), (2_048, 0.17, 0.65), (8_192, 0.14, 0.65),
         (65_536, 0.10, 0.65)]
CHUNK_BYTES = 4_096
MAX_ODD_CHUNKS = 0.5
LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
RULES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
         "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, "
         "odd_chunks double")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Numbering pairs first keeps the combined value small for any number of distinct words.
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, runs, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True,
                                return_counts=True)
    repeated = counts[runs] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def within_band(plain: int, packed: int) -> bool:
    least, greatest = next((low, high) for start, low, high in reversed(BANDS) if plain >= start)
    return least * plain <= packed <= greatest * plain


def text_rules(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``RULES`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    whole = len(compressor.compress(raw))
    # The last, shorter chunk belongs to the one before it.
    cuts = range(0, max(1, len(raw) - CHUNK_BYTES + 1), CHUNK_BYTES)
    chunks = [raw[at:at + CHUNK_BYTES] if at != cuts[-1] else raw[at:] for at in cuts]
    odd = (sum(not within_band(len(c), len(compressor.compress(c))) for c in chunks) / len(chunks)
           if len(chunks) > 1 else float(not within_band(len(raw), whole)))
    kept = not base_failed and within_band(len(raw), whole) and odd <= MAX_ODD_CHUNKS
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeat, base_failed, kept, whole / max(1, len(raw)),
            odd)


def compression_rules(text: Column) -> Column:
    """A struct of ``RULES``: the counts, the ratios and the verdict for each text."""
    names = [rule.split()[0] for rule in RULES.split(", ")]

    @F.pandas_udf(RULES)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for texts in batches:
            yield pd.DataFrame([text_rules(text, compressor) for text in texts], columns=names)

    return rules(text)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to every whole document, one row each."""
    return (read_documents(spark, tables_dir)
            .select("doc_id", compression_rules(F.col("text")).alias("rules"))
            .select("doc_id", "rules.*"))
