"""Which tokens of one tokenizer stand where those of another do.

Both tokenizers cut the same bytes.  Offsets where both end a token divide a text into groups,
and a token of the first is linked with each token of the second whose bytes it overlaps.
Counted over a corpus, the links tell which token of one vocabulary stands for which of the
other, as needed to carry embeddings or labels over.

* Most groups hold one token from each side, with the same bytes.  A table made once from the
  vocabularies names the partner of each first token.  Such groups are counted in an array as
  long as the vocabulary, so they never enter a shuffle.
* The pairs of all other groups are counted by block, a run of documents with some megabytes
  of text.  A pair enters the shuffle once for each block that has it, however common it is.
* The corpus-wide counts return to the blocks in the same way, and documents look theirs up.

The first tokenizer is byte-level BPE in a ``tokenizers`` file, the second a ``sentencepiece``
model with byte fallback.  The second puts a space before each text, so the first gets one too.
A text has no tokens if it is null or empty, or if the bytes of its tokens are not those of
the text, as when a tokenizer normalises it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents, stored

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_CHARACTERS = 1 << 22
ENCODED_TOGETHER = 1 << 17

ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_links array<int>, a array<int>, b array<int>, links array<int>"
)
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters are themselves, all others follow from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return {chr(byte if byte in printable else next(others)): byte for byte in range(0x100)}


@dataclass
class Tokenizers:
    """Both tokenizers of a folder, with the bytes of each token."""

    folder: str

    def __post_init__(self):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core its own task
        self.first = Tokenizer.from_file(os.path.join(self.folder, FIRST_FILE))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=os.path.join(self.folder, SECOND_FILE))

        byte_of = byte_level_alphabet()
        pieces = (self.first.id_to_token(i) for i in range(self.first.get_vocab_size()))
        self.first_bytes = [bytes(byte_of[c] for c in piece) for piece in pieces]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        ]
        self.lengths = [np.array([len(b) for b in side]) for side in (self.first_bytes, self.second_bytes)]

        # Later entries win, so a byte that also has a piece of its own gets that piece.
        ids = {token: i for i, token in enumerate(self.second_bytes)}
        self.partner = np.array([ids.get(token, -1) for token in self.first_bytes])

        # Every id as text with the sign that follows it: first "," or "|", then "," or ";".
        sizes = len(self.first_bytes), len(self.second_bytes)
        self.written = [f"{i}{sign}" for size, signs in zip(sizes, (",|", ",;"), strict=True) for sign in signs for i in range(size)]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for each text; none where their bytes are not the text's."""
        spaced = [f" {text}" if text else "" for text in texts]
        first = self.first.encode_batch_fast(spaced, add_special_tokens=False)
        for text, coded in zip(spaced, first, strict=True):
            a, b = coded.ids, self.second.encode(text[1:]) if text else []
            whole = text.encode()
            if b"".join(map(self.first_bytes.__getitem__, a)) != whole or b"".join(map(self.second_bytes.__getitem__, b)) != whole:
                a, b = [], []
            yield np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def tokenizers(folder: str | None) -> Tokenizers:
    return Tokenizers(folder or os.environ["TOKENIZER_DIR"])


def _group_hashes(
    both: Tokenizers,
    a: np.ndarray,
    b: np.ndarray,
    group_of_a: np.ndarray,
    group_of_b: np.ndarray,
    groups_before: np.ndarray,
) -> list[str]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``, hashed."""
    last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_of_a, group_of_b))
    first_size, second_size = len(both.first_bytes), len(both.second_bytes)
    codes = np.concatenate([a + first_size * last_a, b + 2 * first_size + second_size * last_b])
    groups = np.concatenate([2 * group_of_a, 2 * group_of_b + 1])
    order = np.argsort(groups, kind="stable")
    codes, starts = codes[order], np.searchsorted(groups[order], 2 * groups_before)
    hashes = []
    for start, end in zip(starts, starts[1:], strict=False):
        text = "".join(map(both.written.__getitem__, codes[start:end].tolist()))
        hashes.append(sha256(text[:-1].encode()).hexdigest() if text else "")
    return hashes


def _lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    """``values`` as one list per row, where ``rows`` (ascending) names the row of each."""
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))


def _align(both: Tokenizers, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after the id.  The documents are aligned as one long text,
    since both tokenizers end a token where a document ends."""
    n_a, n_b = (np.array([len(tokens[side]) for tokens in encoded], np.int64) for side in (0, 1))
    a, b = (np.concatenate([tokens[side] for tokens in encoded]) for side in (0, 1))
    end_a, end_b = np.cumsum(both.lengths[0][a]), np.cumsum(both.lengths[1][b])
    ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
    ends[0, end_a], ends[1, end_b] = True, True

    # Between two neighbouring ends lies the overlap of one first and one second token: a link.
    at = np.flatnonzero(ends[0] | ends[1])
    ends_a, ends_b = ends[:, at]
    link_a, link_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    both_end = ends_a & ends_b
    group = np.cumsum(both_end) - both_end
    document = np.repeat(np.arange(len(encoded)), n_a)[link_a]
    n_groups = np.bincount(document[both_end], minlength=len(encoded))
    n_links = np.bincount(document, minlength=len(encoded))
    groups_before = np.concatenate([[0], np.cumsum(n_groups)])
    hashes = _group_hashes(both, a, b, group[ends_a], group[ends_b], groups_before)

    token_a, token_b = a[link_a], b[link_b]
    alone = np.bincount(group, minlength=groups_before[-1])[group] == 1
    same = alone & (both.partner[token_a] == token_b)
    sizes = len(both.first_bytes), len(both.second_bytes)
    same_keys, same_links = np.unique(document[same] * sizes[0] + token_a[same], return_counts=True)
    keys, links = np.unique((document[~same] * sizes[0] + token_a[~same]) * sizes[1] + token_b[~same], return_counts=True)
    of_document, pair = np.divmod(keys, sizes[0] * sizes[1])
    same_document, same_token = np.divmod(same_keys, sizes[0])
    return [
        *(pa.array(numbers.astype(np.int64)) for numbers in (n_a, n_b, n_groups, n_links)),
        pa.array(hashes, pa.string()),
        _lists(same_document, same_token, len(encoded)),
        _lists(same_document, same_links, len(encoded)),
        _lists(of_document, pair // sizes[1], len(encoded)),
        _lists(of_document, pair % sizes[1], len(encoded)),
        _lists(of_document, links, len(encoded)),
    ]


def aligned_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The alignment of each text: token, group and link numbers, a hash of its groups, and how
    many links each pair of ids has.  ``same`` holds first ids whose partner has the same bytes
    and stands alone with them; ``a`` and ``b`` hold the other pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(folder)
        block, characters = TaskContext.get().partitionId() << 32, 0
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in batches:
            start = 0
            while start < len(batch):
                texts, size, end = [], 0, start
                while end < len(batch) and size < ENCODED_TOGETHER:
                    texts.append(batch.column("text")[end].as_py() or "")
                    size, end = size + len(texts[-1]), end + 1
                columns = _align(both, list(both.encode(texts)))
                blocks = pa.array(np.full(len(texts), block))
                ids = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([blocks, ids, *columns], names=names)
                start, characters = end, characters + size
                if characters >= BLOCK_CHARACTERS:
                    block, characters = block + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _same_counts(aligned: DataFrame, folder: str | None) -> DataFrame:
    """``a, b, links`` of the one-to-one groups, one row for each task and first id."""

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner = tokenizers(folder).partner
        total = np.zeros(len(partner), np.int64)
        for batch in batches:
            tokens, links = (batch.column(c).flatten().to_numpy() for c in ("same", "same_links"))
            total += np.bincount(tokens, links, len(partner)).astype(np.int64)
        found = np.flatnonzero(total)
        columns = [found.astype(np.int32), partner[found].astype(np.int32), total[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "links"])

    return aligned.select("same", "same_links").mapInArrow(count_same, "a int, b int, links long")


def corpus_pairs(aligned: DataFrame, by_block: DataFrame, folder: str | None = None) -> DataFrame:
    """``a, b, total, best``: the links of each pair of ids in the corpus, and whether no other
    first id has more links with ``b``."""
    links = _same_counts(aligned, folder).unionByName(by_block.select("a", "b", "links"))
    totals = stored(links.groupBy("a", "b").agg(F.sum("links").alias("total")), "token_pairs")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    return totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))


def alignment_scores(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the columns of ``RESULT``.

    ``count_sum`` adds up, over the links of a text, how many links their pair has in the whole
    corpus; ``n_best`` counts the links whose pair is the most frequent for its second id.
    ``folder`` holds the tokenizer files on every machine (default: ``TOKENIZER_DIR``).
    """
    aligned = stored(aligned_documents(docs, folder), "aligned_documents")
    pairs = aligned.select("block", F.explode(F.arrays_zip("a", "b", "links")).alias("pair")).select("block", "pair.*")
    by_block = stored(pairs.groupBy("block", "a", "b").agg(F.sum("links").alias("links")), "block_pairs")
    totals = stored(corpus_pairs(aligned, by_block, folder), "corpus_pairs")

    # One entry for each first id at most: bounded by the vocabulary.
    both = tokenizers(folder)
    found = np.flatnonzero(both.partner >= 0).astype(np.int32)
    partners = docs.sparkSession.createDataFrame(pa.table({"a": found, "b": both.partner[found].astype(np.int32)}))
    same_total, same_best = np.zeros(len(both.partner), np.int64), np.zeros(len(both.partner), np.int64)
    for row in totals.join(F.broadcast(partners), ["a", "b"]).toLocalIterator():
        same_total[row["a"]], same_best[row["a"]] = row["total"], row["best"]

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        second_size = len(tokenizers(folder).second_bytes)

        def keys(table: pa.Table, flat: bool) -> np.ndarray:
            a, b = ((c.combine_chunks().flatten() if flat else c).to_numpy().astype(np.int64) for c in (table["a"], table["b"]))
            return a * second_size + b

        def sums(values: np.ndarray, links: pa.ChunkedArray) -> np.ndarray:
            links = links.combine_chunks()
            running = np.concatenate([[0], np.cumsum(values * links.flatten().to_numpy())])
            ends = np.cumsum(links.value_lengths().to_numpy())
            return running[ends] - running[np.concatenate([[0], ends[:-1]])]

        pair = keys(known, False)
        order = np.argsort(pair)
        place = order[np.searchsorted(pair[order], keys(documents, True))] if len(pair) else np.empty(0, np.int64)
        same = documents["same"].combine_chunks().flatten().to_numpy()
        best = sums(known["best"].to_numpy().astype(np.int64)[place], documents["links"])
        total = sums(known["total"].to_numpy()[place], documents["links"])
        found = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        found = found.append_column("n_best", pa.array(best + sums(same_best[same], documents["same_links"])))
        found = found.append_column("count_sum", pa.array(total + sums(same_total[same], documents["same_links"])))
        return found.append_column("groups_sha256", documents["groups_sha256"])

    known = by_block.select("block", "a", "b").join(totals, ["a", "b"])
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, RESULT)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both vocabularies align in all documents; see :func:`alignment_scores`."""
    return alignment_scores(read_documents(spark, folder))
