"""Benchmark questions in training texts, also with other numbers, names and units.

Texts and questions are reduced to templates: every number, name and unit
becomes a placeholder of its type, case and punctuation go.  Windows of
template words are joined by hash.  Where enough windows of a question follow
each other in a text, the placeholders' values are compared: a question with
new parameters replaces each value by one other value throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.llm.words import LETTERS, run_numbers, word_bounds, word_numbers

# Units of measure and money, as they follow a number.
UNITS = """mm cm m km inch inches foot feet ft yard yards mile miles g kg mg t ton tons tonne tonnes pound pounds lb lbs ounce ounces oz
ml l litre litres liter liters gallon gallons second seconds s minute minutes min hour hours h day days week weeks month months year
years dollar dollars cent cents euro euros usd eur percent degrees""".split()

_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)
_UNIT_NUMBERS = np.unique(word_numbers(" ".join(UNITS).encode(), LETTERS))
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 33, 46, 58, 63]] = True  # line break ! . : ?
# Windows of questions are marked in a table of this many places.  It only
# thins out the windows of texts before they are joined.
PLACES = 1 << 22


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of a text's template words, the value of each placeholder (0 for other words), and which begin a sentence or line.

    Neighbouring placeholders of one type are one, such as a full name or the two sides of a decimal point.
    """
    raw = (text or "").encode()
    words = word_numbers(raw, LETTERS)
    if not len(words):
        return words, words, np.zeros(0, dtype=bool)
    data = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_bounds(raw, LETTERS)
    number = np.logical_or.reduceat(_DIGIT[data], starts)
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    stops = np.concatenate([[0], _STOP[data].cumsum()])
    within = np.concatenate([[False], stops[starts[1:]] == stops[ends[:-1]]])  # not the first word of a sentence
    unit = np.concatenate([[False], number[:-1]]) & np.isin(words, _UNIT_NUMBERS)
    kind = np.select([number, unit, capital & within], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    begins = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == 0)]))
    kind, values = kind[begins], np.add.reduceat(words, begins)
    return np.where(kind > 0, kind, values), np.where(kind > 0, values, np.uint64(0)), ~within[begins]


def _windows(words: np.ndarray, values: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of a template's windows with at least ``least`` plain words."""
    numbers = run_numbers(words, size)
    plain = np.concatenate([[0], (values == 0).cumsum()])
    places = np.flatnonzero(plain[size:] - plain[:-size] >= least) if len(numbers) else np.zeros(0, dtype=np.int64)
    return places, numbers[places]


def _one_to_one(pairs: Column) -> Column:
    """Whether every value asked for has one value held."""
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"])))


def _joined(run: Column, near: Column) -> Column:
    """``run`` with those at neighbouring offsets, the longest first, that add to it and whose values fit."""
    def add(acc: Column, run: Column) -> Column:
        pairs = F.array_union(acc["pairs"], run["pairs"])
        more = (F.size(F.array_except(run["places"], acc["places"])) > 0) & _one_to_one(pairs)
        both = F.struct((acc["n"] + 1).alias("n"), F.array_union(acc["places"], run["places"]).alias("places"), pairs.alias("pairs"))
        return F.when(more, both).otherwise(acc)

    begin = F.struct(F.lit(1).alias("n"), run["places"].alias("places"), run["pairs"].alias("pairs"))
    return F.aggregate(F.sort_array(near, asc=False), begin, add)


def benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 8, share: float = 0.5) -> DataFrame:
    """Pairs of a text and a benchmark question that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  A question counts as held when at least ``share`` of its windows
    of ``size`` template words stand in the text, in their order and with
    placeholder values that map one to one other.  Where up to ``size`` words
    were put in or left out between them, the share is that of the words in
    such windows.  A question without a window, such as a short one, counts as
    held where its whole template stands as a sentence or line of its own (or
    several), with other values only if at least half of its words are plain.  Returns ``doc_id``,
    ``text_hash`` (``xxhash64`` of the text, which tells rows of equal id
    apart), ``item_id``, ``share`` and ``n_changed``, the number of different
    placeholder values.  Null texts and questions without words hold
    and give nothing; repeated rows count once.
    """
    least = size - size // 3
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def windows_of(key: list[str], marked: np.ndarray | None, lengths: list[int]):
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for no, text in enumerate(batch["text"]):
                    words, values, begins = template(text)
                    alone = np.append(begins, True)
                    places, numbers = _windows(words, values, size, least)
                    runs = [(size, places, numbers)]
                    if marked is None and not len(places) and len(words):
                        runs = [(len(words), np.zeros(1, dtype=np.int64), run_numbers(words, len(words)))]
                    for n in lengths:
                        numbers = run_numbers(words, n)
                        at = np.flatnonzero(alone[:len(numbers)] & alone[n:n + len(numbers)])
                        runs.append((n, at, numbers[at]))
                    for n, at, numbers in runs:
                        if marked is not None:
                            hit = marked[(numbers % PLACES).astype(np.int64)]
                            at, numbers = at[hit], numbers[hit]
                        found += [(no, w, p, values[p:p + n].view(np.int64), max(1, len(places)), len(words))
                                  for p, w in zip(at.tolist(), numbers.view(np.int64).tolist())]
                made = pd.DataFrame(found, columns=["no", "window", "place", "held", "total", "words"])
                keys = batch[key].reset_index(drop=True).iloc[made.pop("no").astype(int)].reset_index(drop=True)
                yield pd.concat([keys, made], axis=1)
        return rows

    columns = "window bigint, place int, held array<bigint>, total int, words int"
    questions = items.select("item_id", "text").distinct().mapInPandas(windows_of(["item_id"], None, []), f"item_id {item_type}, {columns}")
    whole = (F.col("total") == 1) & (F.size("held") == F.col("words"))
    asked = questions.select(F.pmod("window", F.lit(PLACES)).cast("int").alias("at"), F.when(whole, F.col("words")).alias("length")).distinct().toPandas()
    marked = np.zeros(PLACES, dtype=bool)
    marked[asked["at"].to_numpy(dtype=np.int64)] = True
    lengths = sorted({int(n) for n in asked["length"].dropna()})

    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        windows_of(["doc_id", "text_hash"], marked, lengths), f"doc_id {id_type}, text_hash bigint, {columns}")
    plain = F.size(F.filter("held", lambda v: v == 0))
    questions = questions.select(
        "item_id", "window", F.col("place").alias("item_place"), F.col("held").alias("asked"), F.col("total").alias("item_total"),
        F.col("words").alias("item_words"), (whole & (plain * 2 < F.col("words"))).alias("verbatim"))
    pairs = F.filter(F.arrays_zip("asked", "held"), lambda p: p["asked"] != 0)
    item = ["doc_id", "text_hash", "item_id", "item_total", "item_words", "verbatim"]
    runs = found.join(questions, "window").groupBy(*item, (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    near = Window.partitionBy(*item).orderBy("shift").rangeBetween(-size, size)
    run = F.struct(F.size("places").alias("n"), "shift", "places", "pairs")
    runs = runs.where(_one_to_one(F.col("pairs"))).select(*item, run.alias("run"), F.collect_list(run).over(near).alias("near"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("run.places", lambda p: F.sequence(p, p + size - 1)))))
    windows = F.size("run.places") / F.col("item_total")
    held = runs.select(*item, _joined(F.col("run"), F.col("near")).alias("run")).select(
        "doc_id", "text_hash", "item_id", "verbatim",
        F.when(F.col("run.n") > 1, F.greatest(windows, covered / F.col("item_words"))).otherwise(windows).alias("share"),
        F.size(F.filter("run.pairs", lambda p: p["asked"] != p["held"])).alias("n_changed")).where(
        (F.col("share") >= share) & (~F.col("verbatim") | (F.col("n_changed") == 0)))
    return held.groupBy("doc_id", "text_hash", "item_id").agg(F.max("share").alias("share"), F.min("n_changed").alias("n_changed"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark question."""
    held = benchmark_passages(docs, items).select(F.col("text_hash").alias("held_hash")).distinct()
    return docs.join(held, F.xxhash64(docs["text"]) == F.col("held_hash"), "left_anti")


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a question of the benchmark, with the question."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return benchmark_passages(read("documents"), read("benchmark")).drop("text_hash")
