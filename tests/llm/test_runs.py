"""Periodic runs against trying every stretch and period."""

import random

import numpy as np
import pytest

from strata.llm import word_runs


def every_run(words):
    """(start, length, period) of each stretch that no neighbouring word extends."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                continue
            if i - start + period >= max(12, 2 * period):
                found[start, i - start + period] = period
            start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def text(pick):
    """Words of a small vocabulary, with stretches that repeat themselves."""
    words = []
    for _ in range(pick.randint(0, 5)):
        block = [f"w{pick.randrange(pick.choice([2, 5, 90]))}" for _ in range(pick.randint(1, 30))]
        words += (block * pick.choice([1, 1, 2, 5, 13]))[:pick.randint(1, 300)]
    return words


@pytest.mark.parametrize(("batch_words", "batch_pairs"), [(500_000, 1 << 18), (100, 50)])
def test_runs_equal_brute_force(documents, monkeypatch, batch_words, batch_pairs):
    monkeypatch.setattr(word_runs, "BATCH_WORDS", batch_words)
    monkeypatch.setattr(word_runs, "BATCH_PAIRS", batch_pairs)
    pick = random.Random(batch_words)
    texts = [text(pick) for _ in range(250)]
    numbers = [np.array([int(w[1:]) + 1 for w in words], np.int64) for words in texts]
    for words, runs in zip(texts, word_runs.find_runs(numbers)):
        assert list(map(tuple, runs.tolist())) == every_run(words)
    given = [pick.choice([" ", "\n", " \t"]).join(words) for words in texts[:80]]
    given += [None, "", " \v ", "é x " * 7, "a " * 100_000, "one two"]
    for row in word_runs.periodic_runs(documents(*given)).collect():
        words = (given[row.doc_id - 1] or "").encode().split()
        if len(words) < 1_000:
            expected = every_run(words)
            assert list(map(tuple, row.runs)) == expected
            gone = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert row.collapsed.encode() == b" ".join(
                word for i, word in enumerate(words) if i not in gone)
        else:
            assert (list(map(tuple, row.runs)), row.collapsed) == ([(0, 100_000, 1)], "a")


def test_no_documents(documents):
    assert word_runs.periodic_runs(documents("x").limit(0)).isEmpty()
