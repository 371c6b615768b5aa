"""Language identification by compression.

For each language a zstandard raw-content dictionary is filled with sample text of that
language.  A text compresses best with the dictionary of its own language, so the smallest
output names it.  Whole texts are compressed, in blocks of a few kilobytes: within a long
block a text would mostly refer to itself and the dictionaries would hardly matter.

Case, digits, punctuation and repeated white space are removed first.  Texts that are null
or have no letter get ``und``.  Between equal outputs the language with most learning rows wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlake.llm.tables import learning_row, read_documents
from churnlake.llm.words import pieces, text_bytes

UNDETERMINED = "und"
NO_LETTERS = regex.compile(r"\P{L}+")
# Each dictionary is filled from at most this many sample documents, with excerpts from so many
# evenly spaced places of each.
SAMPLE_DOCUMENTS = 400
EXCERPTS = 4
EXCERPT_CHARACTERS = 70
# Levels under 5 look for too few and too long matches to tell short texts apart.
BLOCK_BYTES = 2048
LEVEL = 5
# A prediction is reliable when the runner-up needs at least this share more bytes.
LEAST_MARGIN = 0.02


def plain(text: str) -> str:
    """Lower-cased letters with single spaces between words."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def excerpts(text: str) -> Column:
    """Parts from the whole length of a text; a short text as it is."""
    length = F.length(text)
    starts = [(length * i / EXCERPTS).cast("int") + 1 for i in range(EXCERPTS)]
    parts = F.concat_ws(" ", *(F.substring(text, start, F.lit(EXCERPT_CHARACTERS)) for start in starts))
    return F.when(length <= EXCERPTS * EXCERPT_CHARACTERS, F.col(text)).otherwise(parts)


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text per language, most frequent language first, from the learning rows of
    ``docs`` with the lowest id hash."""
    labelled = docs.where(learning_row(F.col("doc_id")) & F.col("lang").isNotNull())
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").toArrow()
    languages = frequent["lang"].to_pylist()
    # Of a frequent language only some rows, four times as many as needed, are ranked.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    limits = [min(1 << 30, (4 * SAMPLE_DOCUMENTS << 30) // count) for count in frequent["count"].to_pylist()]
    limit = F.lit(0)
    for lang, most in zip(languages, limits, strict=True):
        limit = F.when(F.col("lang") == lang, most).otherwise(limit)
    order = Window.partitionBy("lang").orderBy(drawn, "doc_id")
    chosen = (
        labelled.where(drawn < limit)
        .select("doc_id", "lang", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .select("doc_id", "rank")
    )
    rows = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .select("lang", "rank", excerpts("text").alias("text"))
        .orderBy("lang", "rank", "text")
        .toArrow()
        .to_pylist()
    )
    samples = dict.fromkeys(languages, "")
    for row in rows:
        samples[row["lang"]] += " " + plain(row["text"] or "")
    return {lang: text.encode() for lang, text in samples.items() if text.strip()}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in dictionaries.items():
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)
    return made


def identify(text: bytes | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """Language, confidence from 0 to 1, and whether the runner-up is clearly worse."""
    sizes = np.zeros(len(by_language))
    for piece in pieces(text or b""):
        letters = plain(piece.decode("utf-8", "replace")).encode()
        for start in range(0, len(letters), BLOCK_BYTES):
            block = letters[start : start + BLOCK_BYTES]
            sizes += [len(c.compress(block)) for c in by_language.values()]
    if not sizes.any():
        return UNDETERMINED, 0.0, False
    best = sizes.min()
    score = 1 / np.exp((best - sizes) / np.sqrt(best)).sum()
    reliable = len(sizes) == 1 or np.partition(sizes, 1)[1] >= best * (1 + LEAST_MARGIN)
    return list(by_language)[int(sizes.argmin())], float(score), bool(reliable)


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct ``(lang_pred, score, reliable)`` for a text column."""

    @F.arrow_udf("lang_pred string, score double, reliable boolean")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_language = compressors(dictionaries)
        for texts in columns:
            found = [identify(text, by_language) for text in text_bytes(texts)]
            langs, scores, sure = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                names=["lang_pred", "score", "reliable"],
            )

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score, reliable``.
    ``reliable`` is false where the margin between the best two languages is narrow."""
    docs = read_documents(spark, folder)
    dictionaries = learn_dictionaries(docs)
    return docs.select(
        "doc_id",
        (~learning_row(F.col("doc_id"))).alias("held_out"),
        language_of(F.col("text"), dictionaries).alias("found"),
    ).select("doc_id", "held_out", "found.*")
