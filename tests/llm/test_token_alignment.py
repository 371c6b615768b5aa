from collections import Counter
from hashlib import sha256

from churnlake.llm.token_alignment import alignment_scores, tokenizers
from tests.llm.corpus import ODD_TEXTS, documents, words

# Made up: scripts, signs and white space on which the tokenizers disagree.
TEXTS = [
    "The quick brown fox doesn't jump over 12345 lazy dogs.",
    "The quick brown fox",
    "naïve café – „Übergröße“ 😀😀 ﬁn",
    "  two  spaces\n\n\ttabs \r\n",
    "<|endoftext|> and </s> are plain text",
    "▁ lower block",
    "日本語のテキスト и русский",
    "",
    None,
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    " ".join(words(7, 3000)),
]


def naive_links(text):
    """Groups and linked id pairs of a text, by comparing the byte ranges of all tokens."""
    both = tokenizers(None)
    if not text:
        return [], [], [], []
    a = both.first.encode(" " + text, add_special_tokens=False).ids
    b = both.second.encode(text)
    pieces = [both.first_bytes[i] for i in a], [both.second_bytes[i] for i in b]
    if not all(b"".join(side) == (" " + text).encode() for side in pieces):
        return [], [], [], []
    ranges = []
    for side in pieces:
        ends = [0]
        for piece in side:
            ends.append(ends[-1] + len(piece))
        ranges.append(list(zip(ends, ends[1:])))
    links, first = [], 0
    for i, (start, end) in enumerate(ranges[0]):
        while ranges[1][first][1] <= start:
            first += 1
        j = first
        while j < len(b) and ranges[1][j][0] < end:
            links.append((a[i], b[j]))
            j += 1
    cuts = sorted({end for _, end in ranges[0]} & {end for _, end in ranges[1]})
    groups, last = [], 0
    for cut in cuts:
        sides = [
            ",".join(str(t) for t, (start, end) in zip(ids, side) if last <= start and end <= cut)
            for ids, side in zip((a, b), ranges)
        ]
        groups.append("|".join(sides))
        last = cut
    return a, b, groups, links


def test_scores_equal_those_of_compared_ranges(spark):
    texts = TEXTS[:-1] + [" ".join(words(7, 60))] + TEXTS[:2]
    naive = [naive_links(text) for text in texts]
    counts = Counter(link for *_, links in naive for link in links)
    highest = Counter()
    for (_, b), total in counts.items():
        highest[b] = max(highest[b], total)
    got = {r["doc_id"]: r for r in alignment_scores(documents(spark, texts).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(naive):
        row = got[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)
        assert row["groups_sha256"] == (sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert got[5]["n_a"] == 0, "a lower block is a space to the second tokenizer"


def test_odd_and_missing_rows(spark):
    rows = alignment_scores(documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {(r["n_links"], r["count_sum"], r["groups_sha256"]) for r in rows if r["doc_id"] in (1, 2)} == {(0, 0, "")}
    assert alignment_scores(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_bytes_of_tokens_spell_the_text():
    both = tokenizers(None)
    for (a, b), text in zip(both.encode(TEXTS[:5]), TEXTS[:5], strict=True):
        assert b"".join(both.first_bytes[i] for i in a).decode() == f" {text}"
        assert b"".join(both.second_bytes[i] for i in b).decode() == f" {text}"
