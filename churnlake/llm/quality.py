"""Document quality by hierarchical empirical Bayes.

A logistic classifier judges each document by the form of its text.  Its probabilities are
averaged per site and per section of a site, and the averages are shrunk: a section towards
its site, a site towards the whole corpus.  How strongly follows from the data: where sites
differ little, or have few documents, the shared average prevails.  A document's final score
adds its section's log odds, relative to the corpus, to its own.

Null text counts as empty.  A null site or section is one like any other.  Without labels of
both classes the classifier gives every document the same score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from churnlake.llm.fitting import fit_logistic
from churnlake.llm.tables import learning_row, read_documents, stored
from churnlake.llm.words import text_bytes, word_hashes
from churnlake.sources.raw import read_source

# The classifier is fitted on at most this many labelled rows, those of lowest id hash.
SAMPLE_ROWS = 20_000
GOOD_FROM = 0.5
FEATURES = 7

# Classes of UTF-8 bytes: 0 other, 1 upper case, 2 digit, 3 white space, 4 punctuation.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[33:127] = 4
_CLASSES[ord("a") : ord("z") + 1] = 0
_CLASSES[ord("A") : ord("Z") + 1] = 1
_CLASSES[ord("0") : ord("9") + 1] = 2
_CLASSES[list(b" \t\n\v\f\r")] = 3


def text_features(text: bytes | None) -> list[float]:
    """Length, shares of upper case, digits and punctuation, word length, share of distinct
    words, and share of words that repeat the word before."""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * FEATURES
    kinds = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=5) / len(text)
    repeats = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    length = float(np.log1p(len(words)))
    distinct = len(np.unique(words)) / len(words)
    return [length, kinds[1], kinds[2], kinds[4], np.log1p(len(text) / len(words)), distinct, repeats]


@F.arrow_udf(ArrayType(DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    rows = [text_features(text) for text in text_bytes(texts)]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * FEATURES
    return pa.ListArray.from_arrays(offsets, np.array(rows, float).ravel())


def classifier(measured: DataFrame, labels: DataFrame) -> Column:
    """Log odds of good quality as an expression on ``features``."""
    sample = (
        labels.where(learning_row(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_ROWS)
    )
    rows = measured.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "features").orderBy("doc_id", "features").toArrow()
    x = np.array(rows["features"].to_pylist(), float).reshape(-1, FEATURES)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    weights = fit_logistic((x - mean) / scale, rows["quality"].to_numpy().astype(float))
    slopes = weights[:-1] / scale
    odds = F.lit(float(weights[-1] - (slopes * mean).sum()))
    for place, slope in enumerate(slopes):
        odds += float(slope) * F.col("features")[place]
    return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def strength(groups: DataFrame, mean: Column) -> Column:
    """How many documents the prior of a group counts for, by the method of moments: from the
    spread of group means beyond what their sizes explain."""
    spread = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)) / F.sum("n")
    by_chance = F.count("*") * F.avg(mean * (1 - mean)) / F.sum("n")
    between = F.greatest(spread - by_chance, F.lit(1e-6))
    row = groups.agg((F.avg(mean * (1 - mean)) / between).alias("strength")).first()
    return F.lit(min(max(float(row["strength"] or 1.0), 1.0), 1e6))


def site_priors(scored: DataFrame) -> DataFrame:
    """``site, section, corpus_mean, section_mean`` from ``site, section, chance``."""
    sections = stored(
        scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("chance").alias("total")), "sections"
    )
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0]
    corpus = F.lit(min(max(float(overall if overall is not None else 0.5), 1e-6), 1 - 1e-6))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    weight = strength(sites, corpus)
    shrunk = sites.select(
        F.col("site").alias("of_site"), ((weight * corpus + F.col("total")) / (weight + F.col("n"))).alias("site_mean")
    )
    nested = sections.join(shrunk, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site")
    weight = strength(nested, F.col("site_mean"))
    section_mean = (weight * F.col("site_mean") + F.col("total")) / (weight + F.col("n"))
    return nested.select("site", "section", corpus.alias("corpus_mean"), section_mean.alias("section_mean"))


def quality_scores(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted, text_score, section_score`` of every document."""
    measured = stored(
        docs.select("doc_id", site.alias("site"), section.alias("section"), features("text").alias("features")), "features"
    )
    odds = classifier(measured, labels)
    scored = measured.select("doc_id", "site", "section", odds.alias("odds")).withColumn("chance", 1 / (1 + F.exp(-F.col("odds"))))
    priors = stored(site_priors(scored), "site_priors").alias("p")
    same = F.col("d.site").eqNullSafe(F.col("p.site")) & F.col("d.section").eqNullSafe(F.col("p.section"))
    combined = F.col("odds") + log_odds(F.col("section_mean")) - log_odds(F.col("corpus_mean"))
    return (
        scored.alias("d")
        .join(priors, same)
        .select(
            "doc_id",
            (~learning_row(F.col("doc_id"))).alias("held_out"),
            (1 / (1 + F.exp(-combined))).alias("score"),
            F.col("chance").alias("text_score"),
            F.col("section_mean").alias("section_score"),
        )
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the site and its language the section."""
    docs = read_documents(spark, folder)
    return quality_scores(docs, read_source(spark, folder, "labels"), F.col("source"), F.col("lang"))
