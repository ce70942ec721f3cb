"""Ranked lexical search with geometric blocks, for a set of queries over all documents.

The documents are searched part by part.  In each part, the posting list of a
term is clustered by the similarity of its documents, and each cluster is a
block with a summary: the greatest weight that any of its documents gives to
each term.  The summary bounds the score of every document in the block, so a
block is skipped only when that bound is below the query's current limit, and
the results are exact.  A whole list is skipped in the same way, when the
greatest weights of it and of all lists skipped so far stay below the limit.
The limits start at what the best documents of a small share of the table
reach, which the best of the whole table can't fall below.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.llm.steps import settled

# Characters of query text that one pass over the documents serves.
PASS = 1 << 20
# Documents times terms in a part.
CELLS = 1 << 24
BLOCK = 32  # documents in a block, on average
# One document in so many is searched first, for the limits.
FIRST_SHARE = 64
_NO_ID = -(1 << 63)

# Terms are runs of letters and digits and of all that isn't ASCII; A to Z are lower-cased.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def count_terms(text: str | None, numbers: dict[bytes, int]) -> tuple[int, Counter]:
    """How many terms a text has, and how often each of those in ``numbers`` occurs."""
    raw = (text or "").encode().translate(_FOLD)
    n, found, start = 0, Counter(), 0
    while start < len(raw):
        end = raw.find(b" ", start + PASS)
        end = len(raw) if end < 0 else end
        terms = raw[start:end].split()
        n += len(terms)
        found.update(map(numbers.get, terms))
        start = end
    found.pop(None, None)
    return n, found


class Part:
    """Some documents as a matrix of term weights, with the blocks of each term's posting list."""

    def __init__(self, weights: np.ndarray, neighbours: list[np.ndarray]):
        self.weights = weights
        self.neighbours = neighbours
        self.peaks = weights.max(axis=0).astype(np.float64)
        directions = np.random.default_rng(1).choice(np.array([-1, 1], dtype=np.float32), (weights.shape[1], 16))
        shape = weights @ directions
        self.shape = shape / np.maximum(np.linalg.norm(shape, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold a term, block after block, the blocks' sizes, and their summaries over ``neighbours``."""
        if term not in self.lists:
            docs = np.flatnonzero(self.weights[:, term])
            centres = self.shape[docs[::BLOCK]]
            nearest = (self.shape[docs] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summaries = np.maximum.reduceat(self.weights[np.ix_(docs[order], self.neighbours[term])], starts)
            self.lists[term] = docs[order], np.diff(np.append(starts, len(docs))), summaries
        return self.lists[term]

    def search(self, terms: np.ndarray, factors: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``limit`` or more, which is above 0, and their scores."""
        most = factors * self.peaks[terms]
        rising = np.argsort(most, kind="stable")
        needed = rising[np.cumsum(most[rising]) >= limit]
        found = [np.zeros(0, dtype=np.int64)]
        for term in terms[needed[most[needed] > 0]]:
            docs, sizes, summaries = self.blocks(term)
            bounds = summaries[:, np.searchsorted(self.neighbours[term], terms)] @ factors
            found.append(docs[np.repeat(bounds >= limit, sizes)])
        docs = np.unique(np.concatenate(found))
        scores = self.weights[np.ix_(docs, terms)] @ factors
        return docs[scores >= limit], scores[scores >= limit]


def _best(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], limits: list[float], n_terms: int,
          n_docs: int, length: int, top: int) -> DataFrame:
    """``item_no``, ``doc_id`` and ``score`` of each task's best documents, no fewer than belong to the best of all.

    All numbers are whole and below 2 ** 53, so sums of doubles are exact.
    """
    neighbours = [set() for _ in range(n_terms)]
    for terms, _ in queries:
        for term in terms.tolist():
            neighbours[term].update(terms.tolist())
    neighbours = [np.array(sorted(x), dtype=np.int64) for x in neighbours]
    rows = max(64, CELLS // max(1, n_terms))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limit = list(limits)
        best = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * len(queries)
        for batch in (b[i:i + rows] for b in batches for i in range(0, len(b), rows)):
            counts = np.concatenate(batch["counts"].tolist()).astype(np.int64)
            norm = 50 + 50 * batch["n"].to_numpy(dtype=np.int64) * n_docs // length
            sizes = batch["terms"].map(len).to_numpy()
            weights = np.zeros((len(batch), n_terms), dtype=np.float32)
            weights[np.repeat(np.arange(len(batch)), sizes), np.concatenate(batch["terms"].tolist())] = (
                10 ** 9 * counts // (1000 * counts + 20 * np.repeat(norm, sizes)))
            part, ids = Part(weights, neighbours), batch["doc_id"].to_numpy(dtype=np.int64)
            for i, (terms, factors) in enumerate(queries):
                docs, scores = part.search(terms, factors, limit[i])
                if len(docs):
                    scores, docs = np.append(best[i][0], scores), np.append(best[i][1], ids[docs])
                    order = np.lexsort((docs, -scores))[:top]
                    best[i] = scores[order], docs[order]
                    if len(order) == top:
                        limit[i] = max(limit[i], scores[order[-1]])
        for i, (scores, docs) in enumerate(best):
            yield pd.DataFrame({"item_no": i, "doc_id": docs, "score": scores.astype(np.int64)})

    found = vectors.where(F.size("terms") > 0).mapInPandas(searched, "item_no int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best ``top`` documents for each item's text.

    A term counts by how few documents hold it, by how often it occurs in the
    document and by the document's length (BM25 in whole numbers).  Equal
    scores rank by ascending ``doc_id``, null first; only scores above 0 count.
    Rows of ``items`` with the same ``item_id`` are one item.  Null and empty
    texts have no terms: such an item finds nothing, such a document counts in
    no statistic.  Repeated documents each take a rank.  Empty tables give an
    empty result, and other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), "text")
    items = items.select("item_id", "text").where("text is not null")
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS))
    results = [_search_once(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top) for i in range(passes)]
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def _search_once(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    held: dict = {}
    for item_id, text in items.collect():  # at most about PASS characters
        terms = text.encode().translate(_FOLD).split()
        held.setdefault(item_id, set()).update(numbers.setdefault(t, len(numbers)) for t in terms)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [count_terms(text, numbers) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [n for n, _ in counted],
                                "terms": [list(found) for _, found in counted], "counts": [list(found.values()) for _, found in counted]})

    made = settled(docs.mapInPandas(vectors, "doc_id bigint, n bigint, terms array<int>, counts array<int>"))
    n_docs, length = made.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(made.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    factor = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], dtype=np.float64)
    queries = [(terms, factor[terms]) for terms in (np.array(sorted(x), dtype=np.int64) for x in held.values())]

    def best(some: DataFrame, limits: list[float]) -> DataFrame:
        return _best(some, queries, limits, len(numbers), n_docs, length, top)

    limits = [1.0] * len(queries)
    first = made.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for item_no, score in best(first, limits).where(F.col("rank") == top).select("item_no", "score").collect():
        limits[item_no] = float(score)
    ids = items.sparkSession.createDataFrame(list(enumerate(held)), f"item_no int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best(made, limits).join(F.broadcast(ids), "item_no").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
