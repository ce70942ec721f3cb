"""Near duplicates by chosen paths: documents branch by minwise tokens until few are together.

Each text becomes a set of word n-grams, and each set a row of minwise
tokens, one for each of ``TOKENS`` random orders of all n-grams; two sets agree
in a token with a probability that equals their Jaccard similarity.  A tree
sends every set down a path named by the tokens at ``FIRST`` chosen places.
Where more than ``SMALL`` sets share a path, each goes on along two more
paths, by one further token each, so similar sets stay together in about as
many places as before while others part.  Small nodes are compared
exhaustively.  Independent trees are repeated until a pair at the bound is
missed with a probability of about 3 in 100,000.

Near copies of one text never part.  Two passes over a few trees therefore link
them sparsely at first, and after each only sets of different components are
compared.  In a large node most sets are then of one component, and the few
outside it are compared with the whole node.  Where a large component would meet
the same few sets in node after node, one node takes the place of these: it holds
the whole component and all those sets.  All that remain together after the last
branching are compared, too, however many: no node is cut.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.components import components
from keyshelf.llm.steps import settled
from keyshelf.llm.words import FOLDED, run_numbers, word_numbers

TOKENS = 64
FIRST = 4  # tokens in the path to the first node of a tree
LEVELS = 4  # further branchings of nodes that stay large
SMALL = 16  # sets in a node that is compared exhaustively at once
OUTSIDE = 64  # a larger node branches if at least this many sets are outside its main component
BLOCK = 1024  # sets of a large node that one comparison takes from either side
BINS = 512  # equal parts of the number range; a sample of a set is the least n-gram in each
# Standard deviations under the bound, from which on a pair is confirmed.
_MARGIN = 4

_rng = np.random.default_rng(20240301)
_ORDERS = _rng.integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.permuted(np.tile(np.arange(TOKENS), (1024, 1)), axis=1)[:, :FIRST].tolist()


def grams(text: str | None, n_words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted numbers; a shorter text is one n-gram, an empty one has none."""
    words = word_numbers((text or "").encode(), FOLDED)
    return np.unique(run_numbers(words, min(n_words, len(words)))) if len(words) else words


def minwise(numbers: np.ndarray) -> np.ndarray:
    """The least n-gram under each random order, as 32-bit tokens."""
    least = np.full(TOKENS, ~np.uint64(0))
    for start in range(0, len(numbers), 4096):
        np.minimum(least, np.multiply.outer(numbers[start:start + 4096], _ORDERS).min(axis=0), out=least)
    return (least >> np.uint64(20)).astype(np.uint32).view(np.int32)


def sample(numbers: np.ndarray) -> bytes:
    """One byte of the least n-gram in each bin, 0 for an empty bin.  Of a small set it holds nearly all n-grams."""
    bins = (numbers // np.uint64((1 << 64) // BINS)).astype(np.int64)
    least = np.flatnonzero(np.diff(bins, prepend=-1))
    made = np.zeros(BINS, dtype=np.uint8)
    made[bins[least]] = numbers[least] % np.uint64(255) + np.uint64(1)
    return made.tobytes()


def _sketched(docs: DataFrame, n_words: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.pop("text"):
                own = grams(text, n_words)
                found.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), minwise(own), sample(own)))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(found, columns=["n", "set_key", "tokens", "sample"])], axis=1)

    return docs.mapInPandas(rows, "doc_id bigint, text_hash bigint, n int, set_key binary, tokens array<int>, sample binary")


def _token(place: Column) -> Column:
    return F.element_at("tokens", (place + 1).cast("int"))


def _in_trees(sets: DataFrame, trees: range) -> DataFrame:
    """Every set at the first node of each tree."""
    starts = [F.xxhash64(F.lit(tree), *[_token(F.lit(p)) for p in _PLACES[tree]]) for tree in trees]
    return sets.select("set_no", "component", F.explode(F.array(*starts)).alias("path"))


def _mixed_nodes(now: DataFrame) -> DataFrame:
    """``path`` and ``size`` of the nodes that hold sets of more than one component."""
    nodes = now.groupBy("path").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("set_no")).alias("members")).where("low < high")
    # Trees often bring the same few sets together; one node of them is enough.
    few = F.when(F.col("size") <= SMALL, F.col("members")).otherwise(F.col("path"))
    return settled(nodes.groupBy("size", few.alias("members")).agg(F.min("path").alias("path")).select("path", "size"))


def dealt_nodes(sets: DataFrame, trees: range) -> DataFrame:
    """``path`` and ``set_no`` of small nodes to look for first links in.

    Large nodes are dealt at random into small ones, differently in every
    tree.  That links most near copies; the others are left to ``grown_nodes``.
    """
    now = _in_trees(sets, trees)
    now = now.join(_mixed_nodes(now), "path")
    part = F.when(F.col("size") > SMALL, F.pmod(F.xxhash64("path", "set_no"), F.ceil(F.col("size") * 2 / SMALL))).otherwise(F.lit(0))
    return now.select(F.xxhash64("path", part).alias("path"), "set_no")


def _whole_components(sets: DataFrame, now: DataFrame, n_trees: int, level: int) -> tuple[DataFrame, DataFrame]:
    """Nodes of a whole component and the sets it meets, and the rest of the large nodes ``now``.

    A node gives way when most of it is one component, and so much of that one
    that the sets outside meet about all of it over all trees.  The component
    must be as large as all sets it meets, so these add little by being
    compared with each other.
    """
    totals = sets.groupBy(F.col("component").alias("main")).agg(F.count("*").alias("total"))
    near = F.col("outside") * 2 <= F.col("size")
    now = settled(now.join(totals, "main").withColumn("whole", near & ((F.col("size") - F.col("outside")) * n_trees >= F.col("total"))))
    met = settled(now.where("whole and component != main").select("set_no", "component", "main", "total").distinct())
    taken = settled(met.groupBy("main", "total").agg(F.count("*").alias("outside")).where("outside <= total"))
    own = sets.select("set_no", "component", F.col("component").alias("main"))
    made = own.unionByName(met.drop("total")).join(taken, "main").select(
        F.xxhash64("main", F.lit(level)).alias("path"), "set_no", "component", "main", (F.col("total") + F.col("outside")).alias("size"), "outside")
    left = now.join(taken.select("main", F.lit(True).alias("taken")), "main", "left").where("taken is null or not whole")
    return settled(made), settled(left.select(*made.columns))


def grown_nodes(sets: DataFrame, trees: range, levels: int = LEVELS) -> tuple[DataFrame, DataFrame | None]:
    """The nodes in which all sets of different components are to be compared, small and large ones.

    ``sets`` holds ``set_no``, ``component`` and ``tokens``.  Small nodes have
    ``path`` and ``set_no``; large ones also ``component``, the ``main`` one of
    the node, its ``size`` and how many sets are ``outside`` the main component.
    """
    now, small, large = _in_trees(sets, trees), [], []
    for level in range(levels + 1):
        nodes = _mixed_nodes(now)
        small.append(now.join(nodes.where(F.col("size") <= SMALL), "path").select("path", "set_no"))
        more = nodes.where(F.col("size") > SMALL)
        if more.isEmpty():
            break
        now = settled(now.join(more, "path"))
        parts = now.groupBy("path", "component").agg(F.count("*").alias("n"))
        main = parts.groupBy("path").agg(F.max(F.struct("n", "component")).alias("main"))
        now = now.join(main, "path").select(
            "path", "set_no", "component", F.col("main.component").alias("main"), "size", (F.col("size") - F.col("main.n")).alias("outside"))
        made, now = _whole_components(sets, now, len(trees), level)
        large.append(made)
        if level == levels:
            large.append(now)
            break
        large.append(now.where(F.col("outside") < OUTSIDE))
        now = now.where(F.col("outside") >= OUTSIDE)
        if now.isEmpty():
            break
        places = [F.pmod(F.xxhash64("path", F.lit(i)), F.lit(TOKENS)) for i in range(2)]
        further = F.array_distinct(F.array(*[F.xxhash64("path", p, _token(p)) for p in places]))
        now = settled(now.join(sets.select("set_no", "tokens"), "set_no").select("set_no", "component", F.explode(further).alias("path")))
    return reduce(DataFrame.unionByName, small), reduce(DataFrame.unionByName, large) if large else None


def likeness(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of equal n-grams in samples ``x`` and ``y``, and whether each allows a similarity of ``percent``.

    ``sizes`` adds up the sizes of both sets.
    """
    seen = np.maximum(((x > 0) | (y > 0)).sum(axis=1), 1)
    share = ((x == y) & (x > 0)).sum(axis=1) / seen
    bound = percent / 100
    # What the bins leave out of both sets together makes the share uncertain.
    unseen = np.maximum(1 - seen * (1 + bound) / sizes, 0)
    return share, share >= bound - _MARGIN * np.sqrt(bound * (1 - bound) * unseen / seen) - 1 / seen


def alike(samples: np.ndarray, sizes: np.ndarray, component: np.ndarray, percent: int, sparse: bool) -> list[tuple[int, int]]:
    """Pairs of sets in different components whose samples allow a similarity of ``percent``.

    With ``sparse`` only as many as it takes to connect the sets, most alike first.
    """
    first, second = np.triu_indices(len(samples), 1)
    share, fits = likeness(samples[first], samples[second], sizes[first] + sizes[second], percent)
    fit = np.flatnonzero(fits & (component[first] != component[second]))
    pairs = [(int(first[i]), int(second[i])) for i in fit[np.argsort(-share[fit], kind="stable")]]
    if not sparse:
        return pairs
    label, chosen = list(range(len(samples))), []
    for a, b in pairs:
        if label[a] != label[b]:
            chosen.append((a, b))
            label = [label[a] if x == label[b] else x for x in label]
    return chosen


def candidates(sets: DataFrame, nodes: DataFrame, percent: int, sparse: bool) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of sets that share a small node and have samples that are similar enough."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Node after node; the rows come sorted by path, so one node may span two batches."""
        def rows():
            for batch in batches:
                yield from zip(batch["path"], batch["set_no"], batch["component"], batch["n"], batch["sample"])

        pairs = []
        for _, node in groupby(rows(), key=lambda row: row[0]):
            _, set_no, component, sizes, samples = zip(*node)
            samples = np.frombuffer(b"".join(samples), dtype=np.uint8).reshape(-1, BINS)
            found = alike(samples, np.array(sizes), np.array(component), percent, sparse)
            pairs += [(min(set_no[a], set_no[b]), max(set_no[a], set_no[b])) for a, b in found]
            if len(pairs) > 10_000:
                yield pd.DataFrame(pairs, columns=["a", "b"])
                pairs = []
        yield pd.DataFrame(pairs, columns=["a", "b"])

    members = nodes.join(sets.select("set_no", "component", "n", "sample"), "set_no").repartition("path").sortWithinPartitions("path")
    return members.select("path", "set_no", "component", "n", "sample").mapInPandas(compared, "a bigint, b bigint").distinct()


def links_outside(sets: DataFrame, nodes: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links ``a`` < ``b`` from sets outside the main component of a large node to each component they reach there.

    Both sides come in blocks, so no task needs to hold a whole node.  Links are
    confirmed within the block, from ``text``: a set may be nearly similar enough
    to all of a component, and a row for each such pair would be too many.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Block after block; the rows come sorted, so one block may span two batches."""
        def rows():
            for batch in batches:
                yield from zip(zip(batch["path"], batch["i"], batch["j"]), *(batch[c] for c in ("asks", "set_no", "component", "n", "sample", "text")))

        for _, block in groupby(rows(), key=lambda row: row[0]):
            _, asks, set_no, component, sizes, samples, texts = zip(*block)
            asks, set_no, component, sizes = map(np.array, (asks, set_no, component, sizes))
            samples = np.frombuffer(b"".join(samples), dtype=np.uint8).reshape(-1, BINS)
            held = np.flatnonzero(~asks)
            known, full, found = samples[held], {}, []
            for one in np.flatnonzero(asks):
                share, fits = likeness(known, samples[one], sizes[held] + sizes[one], percent)
                fit = np.flatnonzero(fits & (component[held] != component[one]))
                reached, own = set(), grams(texts[one], n_words) if len(fit) else None
                for other in held[fit[np.argsort(-share[fit], kind="stable")]]:
                    if component[other] in reached:
                        continue
                    if other not in full:
                        full[other] = grams(texts[other], n_words)
                    if linked(own, full[other], percent):
                        reached.add(component[other])
                        found.append((min(set_no[one], set_no[other]), max(set_no[one], set_no[other])))
            yield pd.DataFrame(found, columns=["a", "b"])

    down, across = (F.ceil(F.col(n) / BLOCK) for n in ("outside", "size"))
    own, each = (lambda n: F.pmod(F.xxhash64("set_no"), n)), (lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)))
    held = nodes.select("path", "set_no", F.lit(False).alias("asks"), each(down).alias("i"), own(across).alias("j"))
    asking = nodes.where("component != main").select("path", "set_no", F.lit(True).alias("asks"), own(down).alias("i"), each(across).alias("j"))
    block = ["path", "i", "j"]
    members = held.unionByName(asking).join(sets.select("set_no", "component", "n", "sample", "text"), "set_no").repartition(*block).sortWithinPartitions(*block)
    return members.select(*block, "asks", "set_no", "component", "n", "sample", "text").mapInPandas(compared, "a bigint, b bigint").distinct()


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full sets of n-grams reach the bound."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirmed(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets of n-grams reach the bound; ``texts`` holds ``set_no`` and ``text``."""
    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fit = [linked(grams(one, n_words), grams(other, n_words), percent) for one, other in zip(batch["one"], batch["other"])]
            yield batch.loc[fit, ["a", "b"]]

    return (pairs.join(texts.select(F.col("set_no").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("set_no").alias("b"), F.col("text").alias("other")), "b")
            .mapInPandas(verified, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80, trees: int = 20) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``n_words``-grams is at least ``percent`` of 100, the case of A to Z aside.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of
    fewer words is one n-gram; an empty or null one has none, is linked with
    nothing and is its own component.  Repeated rows and ids stay; an empty
    table gives none.  A null id becomes a component's id only where there is
    no other.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = settled(_sketched(docs.select("doc_id", "text_hash", "text"), n_words).withColumn("row_no", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row_no"))
    keys = settled(rows.where("n > 0").groupBy("set_key").agg(first.alias("row")))
    sets = settled(rows.join(keys.select(F.col("row.row_no").alias("row_no"), "row"), "row_no").select(
        F.col("row_no").alias("set_no"), "n", "tokens", "sample", F.xxhash64("row.doc_id").alias("id_hash"), "text_hash"))

    def links(labelled: DataFrame, trees: range, sparse: bool) -> DataFrame:
        small, large = (dealt_nodes(labelled, trees), None) if sparse else grown_nodes(labelled, trees)
        pairs = settled(candidates(labelled, settled(small), percent, sparse))
        compared = pairs.select(F.explode(F.array("a", "b")).alias("set_no"))
        if large is not None:
            compared = compared.unionByName(large.select("set_no"))
        wanted = sets.select("set_no", "id_hash", "text_hash").join(compared.distinct(), "set_no")
        hashes = ["text_hash", "id_hash"]
        texts = docs.withColumn("id_hash", F.xxhash64("doc_id")).join(wanted, hashes).dropDuplicates(hashes).select("set_no", "text")
        texts = settled(texts)
        found = confirmed(pairs, texts, n_words, percent)
        if large is not None:
            found = found.unionByName(links_outside(labelled.join(texts, "set_no"), large, n_words, percent))
        return settled(found)

    labelled, found = sets.withColumn("component", F.col("set_no")), None
    for some, sparse in (range(2), True), (range(2, 6), True), (range(trees), False):
        more = links(labelled, some, sparse)
        found = found.unionByName(more) if found else more
        root = components(found)
        labelled = sets.join(root.withColumnRenamed("node", "set_no"), "set_no", "left").withColumn("component", F.coalesce("root", "set_no"))
        labelled = settled(labelled.select("set_no", "component", "n", "tokens", "sample"))
    root = root.withColumnRenamed("node", "row_no")
    rooted = keys.select("set_key", "row", F.col("row.row_no").alias("row_no")).join(root, "row_no", "left").withColumn("root", F.coalesce("root", "row_no"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("row").alias("first")), "root").select("set_key", F.col("first.doc_id").alias("first_id"))
    return rows.join(named, "set_key", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, and the one of each to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), n_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
