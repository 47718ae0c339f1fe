"""Ranked lexical search: the best documents for every query, by exact BM25-like integer scores.

Documents are indexed in segments of bounded size, one row each, that hold the posting lists of
the queries' terms. Every task searches its segments one after another and keeps the best
documents per query, so later segments have a high bar from the start. In a segment, a query is
answered in two steps:

1. Term at a time: its short lists are summed up into one list of accumulators.
2. Document at a time: these accumulators and the long lists are read side by side in order of
   documents, a window at a time. Each list has a greatest score. Lists that together can't lift
   a document over the bar are not read; they are only looked up for documents that the others
   brought up and that can still get there.

Scores: a term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and a document gets that
times ``10**9 * tf div (1000 * tf + 20 * m)`` for it, where ``m = 50 + 50 * n * N div L``. ``N``
is the number of documents with a term, ``L`` their terms, ``n`` the document's, ``df`` the number
of documents that hold the term and ``tf`` how often this one does.

Queries are taken in blocks of bounded size, so any number of them can be asked.

Defined results: terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; only A to Z change case. Null and empty texts have no terms. Rows that share a query id are
one query. Documents without an id are not indexed; rows that repeat an id are ranked one by one.
Equal scores rank by document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import read_documents, stored

#: Bytes that separate terms become spaces, A to Z become lower case.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Terms in a segment; a longer document is a segment of its own.
SEGMENT_TERMS = 2_000_000
#: Bytes of query texts searched at once; they are sent to every task.
QUERY_BYTES = 4_000_000
#: Lists of less than this share of a segment's documents are short.
SHORT = 1 / 16
#: Documents scored together.
WINDOW = 4_096
SEGMENT_DDL = ("n_terms bigint, doc_ids array<bigint>, lengths array<bigint>, terms array<int>, "
               "sizes array<bigint>, docs array<int>, tfs array<int>")
SEGMENT = pa.schema({"n_terms": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                     "lengths": pa.list_(pa.int64()), "terms": pa.list_(pa.int32()),
                     "sizes": pa.list_(pa.int64()), "docs": pa.list_(pa.int32()),
                     "tfs": pa.list_(pa.int32())})


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def _segment(doc_ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    """One row from the documents' terms, -1 for those that no query has."""
    lengths = np.array([len(terms) for terms in found])
    # Term and place of every occurrence in one number, so that equal ones count up to tf.
    keys = (np.concatenate(found).astype(np.int64) << 32) | np.repeat(np.arange(len(found)), lengths)
    keys, tfs = np.unique(keys[keys >= 0], return_counts=True)
    terms, sizes = np.unique(keys >> 32, return_counts=True)
    row = int(lengths.sum()), doc_ids, lengths, terms, sizes, keys & 0xFFFFFFFF, tfs
    return pa.record_batch([pa.array([value], field.type) for value, field in zip(row, SEGMENT)],
                           SEGMENT)


def index_segments(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Posting lists of the numbered ``terms``, a row per segment.

    ``doc_ids`` and ``lengths`` describe the segment's documents. The lists of its ``terms``
    follow each other in ``docs`` (places in ``doc_ids``, ascending) and ``tfs``; ``sizes`` holds
    how long they are.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, found, held = [], [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"]):
                words = terms_of(text.as_py())
                if words:
                    doc_ids.append(doc_id)
                    found.append(np.fromiter(map(terms.get, words, repeat(-1)), np.int32,
                                             len(words)))
                    held += len(words)
                if held >= SEGMENT_TERMS:
                    yield _segment(doc_ids, found)
                    doc_ids, found, held = [], [], 0
        if held:
            yield _segment(doc_ids, found)

    return (documents.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
            .mapInArrow(index, SEGMENT_DDL))


class Best:
    """The best documents of one query so far, and the score that a further one needs."""

    def __init__(self, k: int):
        self.k, self.bar = k, 1
        self.scores = self.doc_ids = np.array([], np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.k:
            self.bar = int(self.scores[-1])


def search_segment(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray,
                   best: Best) -> None:
    """Find a query's best documents among ``doc_ids``; ``lists`` are its (places, scores)."""
    n = len(doc_ids)
    summed = np.zeros(n, np.int64)
    for places, scores in lists:
        if len(places) < SHORT * n:
            summed[places] += scores
    held = np.flatnonzero(summed)
    lists = [(held, summed[held])] * bool(len(held)) + [x for x in lists if len(x[0]) >= SHORT * n]
    lists.sort(key=lambda x: x[1].max())
    #: What the first lists, up to each one, can add to a document together.
    reach = np.cumsum([scores.max() for _, scores in lists])
    for start in range(0, n, WINDOW):
        unread = int(np.searchsorted(reach, best.bar))
        if unread == len(lists):
            return
        window = np.zeros(min(WINDOW, n - start), np.int64)
        for places, scores in lists[unread:]:
            a, b = np.searchsorted(places, (start, start + WINDOW))
            window[places[a:b] - start] += scores[a:b]
        found = np.flatnonzero(window)
        sums, found = window[found], found + start
        for i in range(unread - 1, -1, -1):
            able = sums + reach[i] >= best.bar
            sums, found = sums[able], found[able]
            places, scores = lists[i]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            sums += np.where(places[at] == found, scores[at], 0)
        able = sums >= best.bar
        if able.any():
            best.add(sums[able], doc_ids[found[able]])


def search_index(index: DataFrame, queries: list[np.ndarray], n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): candidates for the ``k`` best documents of each query.

    ``queries`` holds the numbers of each query's terms, which are below ``n_terms``. Every task
    returns the best of its own segments.
    """
    n_docs, all_terms = index.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
    df = np.zeros(n_terms, np.int64)
    for term, n in (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x"))
                    .groupBy("x.terms").agg(F.sum("x.sizes")).collect()):
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1)))
                        for n in df.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for rows in batches:
            for i in range(rows.num_rows):
                doc_ids, lengths, terms, sizes, docs, tfs = (
                    np.asarray(rows[name][i].values).astype(np.int64) for name in
                    ("doc_ids", "lengths", "terms", "sizes", "docs", "tfs"))
                m = 50 + 50 * lengths * n_docs // all_terms
                scores = np.repeat(weights[terms], sizes) * (
                    10**9 * tfs // (1000 * tfs + 20 * m[docs]))
                ends = np.cumsum(sizes)
                place = np.full(n_terms, -1)
                place[terms] = np.arange(len(terms))
                for query, found in zip(queries, best):
                    at = place[query]
                    spans = [slice(ends[j] - sizes[j], ends[j]) for j in at[at >= 0]]
                    search_segment([(docs[x], scores[x]) for x in spans], doc_ids, found)
        for number, found in enumerate(best):
            if len(found.scores):
                yield pa.record_batch({"query": pa.repeat(pa.scalar(number, pa.int32()),
                                                          len(found.scores)),
                                       "doc_id": found.doc_ids, "score": found.scores})

    return index.mapInArrow(search, "query int, doc_id bigint, score bigint")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each of the ``queries``.

    ``documents`` has a whole-number ``doc_id`` and a ``text``, ``queries`` an ``item_id`` and a
    ``text``. Only documents that share a term with the query, and score above 0, are ranked.
    """
    queries = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + size // QUERY_BYTES
    found = None
    for block in range(n_blocks):
        terms: dict[bytes, int] = {}
        asked: dict[object, set[int]] = {}
        for item_id, text in queries.where(
                F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            asked.setdefault(item_id, set()).update(
                terms.setdefault(term, len(terms)) for term in terms_of(text))
        items = queries.sparkSession.createDataFrame(
            list(enumerate(asked)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        candidates = search_index(stored(index_segments(documents, terms), "segments"),
                                  [np.array(sorted(x), np.int64) for x in asked.values()],
                                  len(terms), k)
        part = candidates.join(F.broadcast(items), "query").drop("query")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, searched in all documents."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return best_documents(read_documents(spark, tables_dir), benchmark, k=50)
