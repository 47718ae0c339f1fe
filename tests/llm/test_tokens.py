"""Token store and packing: exact round trips and a brute-force check of the boundaries."""

import base64
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import compression_bands, length_buckets, token_ids, token_store
from strata.llm.token_ids import TokenIds

TEXTS = ["Plain words, with stops. And more", None, "", " ", "two  blanks", "it's  x", "a\n b",
         "\n\n  b", "x² y½ ª ʰ", "naïve, Ünï. 日本 語。", "tail ", "<|endoftext|> x", "é, é. é",
         "end.\nNext, one\ntwo.\n\nthree x\n1. four.\n*five\nÜber x \nNext a.\r\nb", "x\nNext y \nNext",
         "long words " * 60_000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    ids_of = TokenIds(tokenizer_file)
    for text in TEXTS:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text), "<u4").tolist() == expected


@pytest.mark.parametrize("ids", [[], [7], [5] * 300, list(range(1000)), [2**32 - 1, 0] * 200,
                                 [3] * 250 + [2**31] * 6 + [9]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    starts, blocks = token_store.encode_blocks(ids)
    for first, n in [(0, len(ids)), (len(ids) // 2, len(ids) // 3)]:
        assert (token_store.decode_range(starts, blocks, first, n) == ids[first:first + n]).all()


def test_store_keeps_every_document(spark, documents, tokenizer_file, tmp_path):
    docs, path = documents(*TEXTS), str(tmp_path / "store")
    token_store.write_token_store(docs.union(docs.where("doc_id = 1")), path, tokenizer_file, 2)
    found = token_store.read_documents_of(spark.read.parquet(path)).toPandas()
    ids_of = TokenIds(tokenizer_file)
    expected = [(i, ids_of(text) + b"\2\0\0\0") for i, text in enumerate(TEXTS, 1)]
    assert sorted(zip(found.doc_id, map(bytes, found.ids))) == sorted([*expected, expected[0]])
    token_store.write_token_store(docs.limit(0), f"{path}-empty", tokenizer_file, 2)
    empty = spark.read.parquet(f"{path}-empty")
    assert token_store.read_documents_of(empty).isEmpty()


def test_starts_and_checksums_equal_the_tokenizers(spark, documents, tokenizer_file, tmp_path):
    # Ids beyond 2**53 don't fit into floating-point numbers, which a null id could turn them into.
    ids = [None, *(2**60 + 2 * i + 1 for i in range(len(TEXTS) - 1))]
    docs = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = token_store.stored_token_ids(spark, str(tmp_path), tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    start, expected = 0, []
    for doc_id, text in zip(ids, TEXTS):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(tokens),
                         zlib.crc32(b"".join(t.to_bytes(4, "little") for t in tokens))))
        start += len(tokens)
    assert {tuple(row) for row in found} == set(expected)


def test_texts_of_many_different_words(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_KNOWN", 50)
    tokenizer, ids_of, pick = Tokenizer.from_file(tokenizer_file), TokenIds(tokenizer_file), random.Random(3)
    for _ in range(60):
        text = " ".join(f"{''.join(pick.choices('abü', k=3))}{pick.choice(['', '.', '!?', chr(10) + 'b'])}"
                        for _ in range(40))
        assert np.frombuffer(ids_of(text), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_boundaries_pad_least():
    counts = np.array([0, 5, 0, 9, 1, 0, 2, 8, 0, 3])
    lengths = np.flatnonzero(counts)

    def padded(bounds):
        return sum(counts[n] * min(b for b in bounds if b >= n) for n in lengths)
    for k in range(1, 8):
        options = [c for size in range(1, min(k, len(lengths)) + 1)
                   for c in itertools.combinations(lengths, size) if c[-1] == lengths[-1]]
        assert padded(length_buckets.best_boundaries(counts, k)) == min(map(padded, options))


def test_every_token_is_packed_once(documents, tokenizer_file):
    rows = length_buckets.pack(documents(*TEXTS), tokenizer_file, max_tokens=50, n_buckets=3,
                               batch_tokens=200).toPandas()
    ids_of = TokenIds(tokenizer_file)
    assert rows.groupby("doc_id").n_tokens.sum().to_dict() == {
        i: len(ids_of(text)) // 4 for i, text in enumerate(TEXTS, 1)}
    assert (rows.n_tokens <= rows.bucket_tokens).all()
    batches = rows.groupby("batch_id")
    assert (batches.size() * batches.bucket_tokens.first() <= 200).all()
    assert not rows.duplicated(["batch_id", "place"]).any()
    assert length_buckets.pack(documents("x").limit(0), tokenizer_file).isEmpty()


def test_rules_on_words_and_compression(documents):
    pick = random.Random(2)
    prose = " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9)))
                     for _ in range(300))
    noise = " ".join(np.random.default_rng(1).bytes(30).hex() for _ in range(60))
    texts = [prose, None, "", "a b c\na b c\n\na b c", "# x " * 100, noise, "same line here\n" * 99]
    rows = [r.r for r in documents(*texts).orderBy("doc_id").select(
        compression_bands.compression_rules(F.col("text")).alias("r")).collect()]
    assert rows[0].kept and not rows[0].base_failed and rows[0].n_repeat_words == 0
    assert [(r.n_words, r.kept) for r in rows[1:3]] == [(0, False)] * 2
    assert (rows[3].n_words, rows[3].word_chars, rows[3].n_dup_lines,
            rows[3].n_repeat_words) == (9, 9, 2, 9)
    assert rows[4].n_symbols == 100 and rows[4].base_failed and not rows[6].kept


def test_encoded_text_is_no_prose(documents):
    pick = random.Random(5)
    # Made up for the test: random bytes in base64, and prose of random words.
    code = base64.b64encode(pick.randbytes(18_000)).decode()
    lines = "\n".join(code[i:i + 60] for i in range(0, len(code), 60))
    known = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(2_000)]
    prose = " ".join(pick.choices(known, k=2_000))
    texts = [lines[:6_100], prose[:12_000] + "\n" + lines[:18_000], prose[:12_000], prose[:3_000]]
    rows = [r.r for r in documents(*texts).orderBy("doc_id").select(
        compression_bands.compression_rules(F.col("text")).alias("r")).collect()]
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False)] * 2 + [(False, True)] * 2
