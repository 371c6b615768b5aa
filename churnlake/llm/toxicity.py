"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

The toxic and the ordinary model each discount their counts of word pairs and hand the
discounted mass to their words' continuation counts: in how many contexts a word occurs.
These are discounted in turn, and what was taken from both classes makes one backoff
distribution, which both share, so that rare expressions weigh alike in both.  The discount is
scaled to the size of each class, since ordinary text is far more plentiful.

Every labelled row counts: the labels are sent to the texts in blocks of bounded size, so that
no text has to move.  Pairs, contexts and words whose counts are discounted entirely in both
classes need no entry of their own, so the model only holds the others, by full hash.

A document's two log-likelihoods are compared word by word, relative to the usual ratio of
ordinary texts.  Nothing but the text enters its score.  Three figures describe a document, all
divided by its number of words: the difference of its log-likelihoods, and the evidence beyond
one nat of words by themselves and of words in their context.  Pairs are rare and repeat in
copies, so how far they can be trusted is learned: a logistic curve, fitted on labelled rows
that the counts have not seen, turns the three into a probability.

Null, blank and letterless texts get the score of a document without toxic evidence.
Labels that are null are ignored; with repeated labels for one id the highest counts.
Without labels of both classes every document gets the same low-information score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.fitting import fit_logistic, sigmoid
from churnlake.llm.tables import learning_row, read_documents, stored
from churnlake.llm.words import MULTIPLIER, matched_hashes, mix, text_bytes
from churnlake.sources.raw import read_source

LETTERS = re.compile(r"[^\W\d_]+")
CLASSES = ("ordinary", "toxic")
# The context of a text's first word.
START = np.uint64(0)
# Word pairs are counted for about this many words at a time.
COUNTED_WORDS = 1 << 19
DISCOUNT = 1.0
LEAST_EVIDENCE = 1.0
FEATURES = 3
# About this many labels are sent to the texts at a time.
BLOCK_LABELS = 1_000_000
# The logistic curve is fitted on at most this many labelled rows, those of lowest id hash.
CALIBRATION_ROWS = 4096
TOXIC_FROM = 0.5


def pair_hashes(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(previous * MULTIPLIER + words)


@dataclass(frozen=True)
class Ratios:
    """Log-ratios by sorted hash, and the one of all other hashes."""

    hashes: np.ndarray
    values: np.ndarray
    other: float = 0.0

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), self.other)
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[places] == hashes, self.values[places], self.other)


def sorted_ratios(hashes: np.ndarray, values: np.ndarray, other: float = 0.0) -> Ratios:
    order = np.argsort(hashes)
    return Ratios(hashes[order], values[order].astype(np.float32), other)


NO_RATIOS = Ratios(np.empty(0, np.uint64), np.empty(0, np.float32))


@dataclass(frozen=True)
class BigramRatios:
    """log P(word | context, toxic) - log P(word | context, ordinary)."""

    pairs: Ratios = NO_RATIOS
    contexts: Ratios = NO_RATIOS
    words: Ratios = NO_RATIOS

    def of(self, text: bytes | None) -> np.ndarray:
        """The ratio of each word of ``text``, by itself and in its context."""
        words = matched_hashes(text, LETTERS)
        previous = np.r_[START, words][:-1]
        alone = self.words.of(words)
        own = Ratios(self.pairs.hashes, self.pairs.values, np.nan).of(pair_hashes(previous, words))
        return np.stack([alone, np.where(np.isnan(own), self.contexts.of(previous) + alone, own)])


def features(ratios: np.ndarray, baseline: np.ndarray) -> list[float]:
    """Evidence of words and of words in context, and difference of the log-likelihoods, per word."""
    if not ratios.shape[1]:
        return [0.0] * FEATURES
    above = ratios - baseline[:, None]
    return [*np.maximum(above - LEAST_EVIDENCE, 0).mean(axis=1).tolist(), float(above[1].mean())]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word pairs per class, for some texts at a time."""

    def counted(found: list[np.ndarray], labels: list[int]) -> pa.RecordBatch:
        words = np.concatenate([np.empty(0, np.uint64), *found])
        previous = np.concatenate([np.empty(0, np.uint64), *(np.r_[START, text][:-1] for text in found)])
        toxic = np.repeat(np.array(labels, int), [len(text) for text in found])
        _, first, places = np.unique(pair_hashes(previous, words), return_index=True, return_inverse=True)
        counts = [np.bincount(places[toxic == label], minlength=len(first)) for label in (0, 1)]
        columns = [previous[first].view(np.int64), words[first].view(np.int64), *counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["previous", "word", *CLASSES])

    found, labels, size = [], [], 0
    for batch in batches:
        for text, toxic in zip(text_bytes(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
            found.append(matched_hashes(text, LETTERS))
            labels.append(toxic)
            size += len(found[-1])
            if size >= COUNTED_WORDS:
                yield counted(found, labels)
                found, labels, size = [], [], 0
    yield counted(found, labels)


def labelled_texts(texts: DataFrame, labels: DataFrame, block_labels: int = BLOCK_LABELS) -> DataFrame:
    """``text, toxic`` of every row of ``texts`` that has a label."""
    blocks = max(1, math.ceil(labels.count() / block_labels))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    parts = [texts.join(F.broadcast(labels.where(block == i)), "doc_id").select("text", "toxic") for i in range(blocks)]
    return reduce(DataFrame.union, parts)


def bigram_ratios(labelled: DataFrame) -> BigramRatios:
    """Ratios of all word pairs of ``labelled`` (``text, toxic``)."""
    counted = labelled.mapInArrow(_count_pairs, "previous long, word long, ordinary long, toxic long")
    pairs = stored(counted.groupBy("previous", "word").agg(*(F.sum(c).alias(c) for c in CLASSES)), "word_pairs")

    def sums(table: DataFrame, values: list[Column]) -> np.ndarray:
        return np.array(table.agg(*(F.coalesce(F.sum(v), F.lit(0)) for v in values)).first(), float)

    def most_discounted(totals: np.ndarray) -> list[float]:
        return (DISCOUNT * totals / totals.min()).tolist()

    def discounts(most: list[float]) -> list[Column]:
        return [F.least(F.col(c), F.lit(m)) for c, m in zip(CLASSES, most, strict=True)]

    totals = sums(pairs, [F.col(c) for c in CLASSES])
    if not totals.all():
        return BigramRatios()
    most = most_discounted(totals)
    is_frequent = (F.col("ordinary") > most[0]) | (F.col("toxic") > most[1])

    # Words by the number of their contexts.
    words = stored(pairs.groupBy("word").agg(*(F.sum((F.col(c) > 0).cast("long")).alias(c) for c in CLASSES)), "word_contexts")
    contexts_of = sums(words, [F.col(c) for c in CLASSES])
    most_contexts = most_discounted(contexts_of)
    discounted = sums(words, discounts(most_contexts))
    shared = sum(discounts(most_contexts)) / float(discounted.sum())
    weights = (discounted / contexts_of).tolist()
    chances = [
        (F.col(c) - taken) / float(total) + weight * shared
        for c, taken, total, weight in zip(CLASSES, discounts(most_contexts), contexts_of, weights, strict=True)
    ]
    known = words.select("word", *(chance.alias(f"{c}_word") for c, chance in zip(CLASSES, chances, strict=True)))
    held = words.where((F.col("ordinary") > most_contexts[0]) | (F.col("toxic") > most_contexts[1]))
    held = held.select("word", F.log(chances[1] / chances[0]).alias("ratio")).toArrow()

    # The share of each context's words that is left to the backoff.
    ordinary, toxic = discounts(most)
    contexts = pairs.groupBy("previous").agg(
        F.sum("ordinary").alias("ordinary_all"),
        F.sum("toxic").alias("toxic_all"),
        F.sum(ordinary).alias("ordinary_left"),
        F.sum(toxic).alias("toxic_left"),
    )
    contexts = contexts.where("ordinary_left < ordinary_all OR toxic_left < toxic_all").select(
        "previous",
        "ordinary_all",
        "toxic_all",
        *(F.when(F.col(f"{c}_all") > 0, F.col(f"{c}_left") / F.col(f"{c}_all")).otherwise(1.0).alias(f"{c}_left") for c in CLASSES),
    )
    contexts = stored(contexts, "contexts")
    left = contexts.select("previous", F.log(F.col("toxic_left") / F.col("ordinary_left")).alias("ratio")).toArrow()

    in_context = [
        (F.col(c) - taken) / F.greatest(F.col(f"{c}_all"), F.lit(1)) + F.col(f"{c}_left") * F.col(f"{c}_word")
        for c, taken in zip(CLASSES, (ordinary, toxic), strict=True)
    ]
    frequent = (
        pairs.where(is_frequent)
        .join(known, "word")
        .join(contexts, "previous")
        .select("previous", "word", F.log(in_context[1] / in_context[0]).alias("ratio"))
        .toArrow()
    )

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table[name].to_numpy().view(np.uint64)

    return BigramRatios(
        sorted_ratios(pair_hashes(column(frequent, "previous"), column(frequent, "word")), frequent["ratio"].to_numpy()),
        sorted_ratios(column(left, "previous"), left["ratio"].to_numpy()),
        sorted_ratios(column(held, "word"), held["ratio"].to_numpy(), float(np.log(weights[1] / weights[0]))),
    )


@dataclass(frozen=True)
class ToxicityModel:
    ratios: Broadcast
    baseline: np.ndarray
    weights: np.ndarray

    def features(self, text: bytes | None) -> list[float]:
        return features(self.ratios.value.of(text), self.baseline)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        model = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            found = np.array([model.features(text) for text in text_bytes(texts)], float).reshape(-1, FEATURES)
            return pa.array(sigmoid(found @ model.weights[:-1] + model.weights[-1]))

        return toxicity(text)


def usual_ratios(sample: DataFrame, ratios: Broadcast) -> np.ndarray:
    """Median over the ordinary texts of ``sample`` of their median ratios."""

    @F.arrow_udf("array<double>")
    def middle(texts: pa.Array) -> pa.Array:
        found = (ratios.value.of(text) for text in text_bytes(texts))
        return pa.array([np.median(r, axis=1).tolist() if r.shape[1] else None for r in found], pa.list_(pa.float64()))

    rows = sample.where("toxic = 0").select(middle("text").alias("middle")).collect()
    found = [row["middle"] for row in rows if row["middle"] is not None]
    return np.median(found, axis=0) if found else np.zeros(2)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of the learning rows of ``docs``: three parts
    in four give the word counts, the last the calibration curve."""
    spark = docs.sparkSession
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = (
        labels.where(learning_row(F.col("doc_id")) & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())

    labelled = labelled_texts(texts.where(part.isin(1, 2, 3)), known.where(part.isin(1, 2, 3)))
    ratios = spark.sparkContext.broadcast(bigram_ratios(labelled))

    sample = known.where(part == 4).orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)

    # Read twice: for the usual ratios, then for the curve.
    sample = stored(texts.where(part == 4).join(F.broadcast(sample), "doc_id").select("text", "toxic"), "calibration")
    model = ToxicityModel(ratios, usual_ratios(sample, ratios), np.zeros(FEATURES + 1))

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(text) for text in text_bytes(texts)], pa.list_(pa.float64()))

    rows = sorted((*x, toxic) for x, toxic in sample.select(described("text").alias("x"), "toxic").collect())
    table = np.array(rows, float).reshape(-1, FEATURES + 1)
    spread = table[:, :-1].std(axis=0) if len(table) else np.zeros(FEATURES)
    scale = np.where(spread > 0, spread, 1.0)
    weights = fit_logistic(table[:, :-1] / scale, table[:, -1])
    return replace(model, weights=weights / np.r_[scale, 1.0])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.  Held-out documents
    took no part in learning, so accuracy is measured on them."""
    docs = read_documents(spark, folder)
    model = fit_toxicity(docs, read_source(spark, folder, "labels"))
    return docs.select(
        "doc_id",
        (~learning_row(F.col("doc_id"))).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not predicted toxic, unchanged."""
    model = fit_toxicity(docs, read_source(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)
