"""Passages that repeat across documents, found with a sparse suffix array.

Of every document only some suffixes are kept: those that start at the minimiser, the word
run with the smallest hash, of a window of runs.  The choice depends on the text alone, so any
two copies of a passage of ``LEAST_WORDS`` words keep at least one suffix at the same place.
The kept suffixes of the whole corpus are sorted by their content, over all partitions, and
each is compared with its neighbour from another document.  Where both start with the same
run, their documents are laid side by side at that offset and the match is extended to the
left and the right as far as the words agree.

The sort key ends with the document, so that a passage of any frequency spreads over many
partitions, and each of its documents meets one neighbour, not all others.

One neighbour is not enough where a passage holds a stretch that is more frequent than the
passage itself: there the neighbour may share the stretch only.  So the windows of
``LEAST_WORDS`` words that no match has covered, and whose minimiser another document has too,
are compared once more by the hash of the whole window.  Together both steps find every
passage.

Words are separated by white space and compared with A-Z lower-cased.  Null and short texts
have no passages, and repeats inside one document do not count.  Rows that repeat an id are
one document.  Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents, stored
from churnlake.llm.words import run_hashes, text_bytes, word_hashes

LEAST_WORDS = 50
RUN_WORDS = 25
SUFFIXES = "run long, following long, doc_id long, place int"
NEIGHBOURS = "doc_id long, place int, other_id long, other_place int, run long, edge int"


def minimisers(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions that are the smallest value of some ``window`` consecutive values."""
    if len(runs) < window:
        return np.empty(0, np.int64)
    places = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(axis=1)
    places = np.unique(places + np.arange(len(places)))
    values = runs[places]
    # In a stretch of one repeated word every place is a minimiser: its ends and one place per
    # run are enough to cover it.
    inner = (values == np.roll(values, 1)) & (values == np.roll(values, -1)) & (places % RUN_WORDS != 0)
    inner[[0, -1]] = False
    return places[~inner]


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes: their first run, the run after it, document and word position."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 4]
            ids = batch.column("doc_id").to_pylist()
            for doc_id, text in zip(ids, text_bytes(batch.column("text")), strict=True):
                runs = run_hashes(word_hashes(text), RUN_WORDS)
                places = minimisers(runs, LEAST_WORDS - RUN_WORDS + 1)
                after = np.append(runs, np.uint64(0))[np.minimum(places + RUN_WORDS, len(runs))]
                found.append((runs[places].view(np.int64), after.view(np.int64), np.full(len(places), doc_id), places))
            run, following, doc, place = (np.concatenate(column) for column in zip(*found, strict=True))
            columns = [pa.array(run), pa.array(following), pa.array(doc), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "following", "doc_id", "place"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.mapInArrow(sample, SUFFIXES)


def _neighbours(run: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each sorted suffix the index of the nearest one of another document with the same
    run, the one before if there is any; -1 if there is none."""
    index = np.arange(len(run))
    starts = np.r_[True, (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])]
    first = np.flatnonzero(starts)
    group = np.cumsum(starts) - 1
    before = first[group] - 1
    after = np.append(first[1:], len(run))[group]
    has_before = (before >= 0) & (run[before] == run)
    has_after = (after < len(run)) & (run[np.minimum(after, len(run) - 1)] == run)
    return np.where(has_before, before, np.where(has_after, after, -1)) if len(index) else index


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match neighbours within one sorted partition.  Its first and last suffix are returned
    too (``edge`` above 0), to be compared with those of the adjoining partitions."""
    partition = TaskContext.get().partitionId()

    def rows(run, doc, place, other, other_place, edge) -> pa.RecordBatch:
        columns = [pa.array(doc), pa.array(place), pa.array(other), pa.array(other_place), pa.array(run)]
        edges = pa.array(np.full(len(run), edge, np.int32))
        return pa.RecordBatch.from_arrays(
            [*columns, edges], names=["doc_id", "place", "other_id", "other_place", "run", "edge"]
        )

    kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)]
    done = np.empty(0, bool)
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        added = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("run", "doc_id", "place")]
        if first:
            yield rows(added[0][:1], added[1][:1], added[2][:1], added[1][:1], added[2][:1], 2 * partition + 1)
            first = False
        run, doc, place = (np.concatenate(pair) for pair in zip(kept, added, strict=True))
        done = np.concatenate([done, np.zeros(batch.num_rows, bool)])
        other = _neighbours(run, doc)
        new = (other >= 0) & ~done
        yield rows(run[new], doc[new], place[new], doc[other[new]], place[other[new]], 0)
        # The next batch needs the last document's open suffixes and the one before them.
        tail = (run == run[-1]) & (doc == doc[-1])
        start = len(run) - int(np.argmin(tail[::-1])) if not tail.all() else 0
        keep = np.unique(np.r_[max(start - 1, 0), start + np.flatnonzero(other[start:] < 0), len(run) - 1]).astype(int)
        done = (other >= 0)[keep] | done[keep]
        kept = [run[keep], doc[keep], place[keep]]
    if not first:
        last = [column[-1:] for column in kept]
        yield rows(last[0], last[1], last[2], last[1], last[2], 2 * partition + 2)


def matched_suffixes(suffixes: DataFrame) -> DataFrame:
    """``doc_id, place, other_id, other_place, run`` of neighbouring suffixes with the same run."""
    order = ["run", "following", "doc_id", "place"]
    ranged = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(_compare_sorted, NEIGHBOURS), "suffix_neighbours")
    # Two rows per partition.
    across = Window.orderBy("edge")
    edges = found.where("edge > 0").select(
        "doc_id",
        "place",
        F.lag("doc_id").over(across).alias("other_id"),
        F.lag("place").over(across).alias("other_place"),
        "run",
        (F.col("run") == F.lag("run").over(across)).alias("same"),
    )
    columns = ["doc_id", "place", "other_id", "other_place", "run"]
    return found.where("edge = 0").select(columns).union(edges.where("same AND doc_id != other_id").select(columns))


def common_runs(a: np.ndarray, b: np.ndarray, shift: int) -> Iterator[tuple[int, int]]:
    """Longest stretches, as start and end in ``a``, where ``a[i] == b[i - shift]``."""
    start = max(shift, 0)
    end = min(len(a), len(b) + shift)
    if end - start < LEAST_WORDS:
        return
    equal = np.r_[False, a[start:end] == b[start - shift : end - shift], False]
    bounds = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
    for low, high in bounds[bounds[:, 1] - bounds[:, 0] >= LEAST_WORDS]:
        yield start + int(low), start + int(high)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, words = None, None
    for batch in batches:
        spans = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other_id", "shifts")), strict=True)
        texts = zip(text_bytes(batch.column("own_text")), text_bytes(batch.column("other_text")), strict=True)
        for (doc_id, other_id, shifts), (text, other_text) in zip(rows, texts, strict=True):
            if other_text != last:
                last, words = other_text, word_hashes(other_text)
            own = word_hashes(text)
            for shift in shifts:
                for start, end in common_runs(own, words, shift):
                    spans.append((doc_id, start, end))
                    spans.append((other_id, start - shift, end - shift))
        ids, starts, ends = zip(*spans, strict=True) if spans else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["doc_id", "start_word", "end_word"],
        )


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first word of the windows whose minimiser is a shared run and that lie in no
    known passage."""
    for batch in batches:
        found = [(np.empty(0, np.int64),) * 3]
        columns = zip(*(batch.column(c) for c in ("doc_id", "runs", "spans")), strict=True)
        for (doc_id, runs, spans), text in zip(columns, text_bytes(batch.column("text")), strict=True):
            words = word_hashes(text)
            if len(words) < LEAST_WORDS:
                continue
            values = run_hashes(words, RUN_WORDS)
            smallest = np.lib.stride_tricks.sliding_window_view(values, LEAST_WORDS - RUN_WORDS + 1).min(axis=1)
            is_open = np.isin(smallest, runs.values.to_numpy().view(np.uint64))
            for span in spans.as_py():
                is_open[span["start_word"] : max(span["end_word"] - LEAST_WORDS + 1, 0)] = False
            starts = np.flatnonzero(is_open)
            hashes = run_hashes(words, LEAST_WORDS)[starts]
            found.append((hashes.view(np.int64), np.full(len(starts), doc_id.as_py()), starts))
        window, doc, start = (np.concatenate(column) for column in zip(*found, strict=True))
        columns = [pa.array(window), pa.array(doc), pa.array(start.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, names=["window", "doc_id", "start_word"])


def _spans_of_shared_windows(texts: DataFrame, matches: DataFrame, spans: DataFrame) -> DataFrame:
    """The windows outside ``spans`` that several documents have, as spans."""
    nothing = F.lit(None)
    shared_runs = matches.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"), "run")
    known = (
        shared_runs.select("doc_id", "run", nothing.cast("struct<start_word:int,end_word:int>").alias("span"))
        .union(spans.select("doc_id", nothing.cast("long"), F.struct("start_word", "end_word")))
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("runs"), F.collect_set("span").alias("spans"))
    )
    windows = stored(
        known.join(texts, F.col("doc_id") == F.col("id"))
        .select("doc_id", "runs", "spans", "text")
        .mapInArrow(_open_windows, "window long, doc_id long, start_word int"),
        "open_windows",
    )
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return windows.join(shared, "window", "left_semi").select(
        "doc_id", "start_word", (F.col("start_word") + LEAST_WORDS).alias("end_word")
    )


def _joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of a document that overlap or touch become one."""
    by_start = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reach.isNull() | (F.col("start_word") > reach)).cast("int")
    return (
        spans.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(by_start))
        .groupBy("doc_id", "passage")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
        .select("doc_id", "start_word", "end_word")
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, end_word, n_words`` of every passage that another document has
    too.  Passages of a document that overlap or touch are joined; ``end_word`` is exclusive."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    a, b = F.col("doc_id"), F.col("other_id")
    matches = stored(matched_suffixes(stored(sparse_suffixes(docs), "suffixes")), "matched_suffixes")
    pairs = (
        matches.select(
            F.greatest(a, b).alias("doc_id"),
            F.least(a, b).alias("other_id"),
            F.when(a > b, F.col("place") - F.col("other_place")).otherwise(F.col("other_place") - F.col("place")).alias("shift"),
        )
        .groupBy("doc_id", "other_id")
        .agg(F.collect_set("shift").alias("shifts"))
    )
    # Renamed after the joins only, so that both can read one exchange of the texts.
    beside = (
        stored(pairs, "matched_documents")
        .join(texts.alias("own"), F.col("doc_id") == F.col("own.id"))
        .join(texts.alias("other"), F.col("other_id") == F.col("other.id"))
        .select("doc_id", "other_id", "shifts", F.col("own.text").alias("own_text"), F.col("other.text").alias("other_text"))
    )
    extended = beside.mapInArrow(_extend, "doc_id long, start_word int, end_word int").distinct()
    passages = stored(_joined_spans(extended), "extended_matches")
    both = passages.union(_spans_of_shared_windows(texts, matches, passages))
    return _joined_spans(both).withColumn("n_words", F.col("end_word") - F.col("start_word"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read_documents(spark, folder))
