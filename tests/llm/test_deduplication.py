import hashlib
from collections import defaultdict

from churnlake.llm.components import connected_components
from churnlake.llm.exact import equal_texts, without_copies
from churnlake.llm.near_duplicates import LONG, SHORT, near_duplicate_components, without_near_copies
from churnlake.llm.repeated_passages import repeated_passages
from tests.llm.corpus import DOCUMENT, ODD_TEXTS, documents, words


def shingle_set(text, width):
    found = (text or "").lower().split()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components_by_brute_force(texts, width, similarity):
    sets = [shingle_set(t, width) for t in texts]
    name = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= similarity * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    return name


def edited(text, step, word):
    """``text`` with every ``step``-th word replaced."""
    return " ".join(word if i % step == step - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_equal_brute_force(spark):
    base = [" ".join(words(seed, 120)) for seed in range(12)]
    texts = base + [edited(t, 30 + 3 * i, "new") for i, t in enumerate(base)]
    texts += [edited(edited(base[0], 40, "new"), 39, "other"), base[1].upper(), base[2] + " more", "short text", "Short  text", "", None]
    found = near_duplicate_components(documents(spark, texts), width=2).collect()
    assert [r["doc_id"] for r in found if r["kept"] != (r["component_id"] == r["doc_id"])] == []
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}
    want = components_by_brute_force(texts, 2, 80)
    assert got == {i: (len(shingle_set(t, 2)), want[i]) for i, t in enumerate(texts)}


def test_long_keys_miss_no_more_than_short_ones():
    def missed(keys, similarity):
        none = (1 - similarity**keys.length) ** keys.collection
        return 1 - (1 - none) ** 2

    for similarity in (0.8, 0.82, 0.9):
        assert missed(LONG, similarity) <= missed(SHORT, similarity)
    assert missed(LONG, 0.8) + missed(SHORT, 0.8) < 0.006


def test_near_duplicates_of_a_large_group_stay_together(spark):
    base = " ".join(words(1, 200))
    texts = [edited(base, 50 + i % 60, f"w{i}") for i in range(150)] + [" ".join(words(9, 200))]
    found = near_duplicate_components(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in found if r["kept"]) == [0, 150]


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "1 AS component_id", "2 AS kept")
    found = {(r["doc_id"], r["n_shingles"]): r["kept"] for r in near_duplicate_components(docs, width=2).collect()}
    assert found[(None, 2)] and found[(1, 0)] and found[(4, 2)] and found[(5, 1)]
    assert without_near_copies(spark, docs, "").columns == docs.columns
    assert near_duplicate_components(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_equal_texts_keep_the_largest_id(spark):
    texts = ["Same Text", "same text", "ÄB", "äb", "SAME TEXT", "Äb", "", None]
    found = {r["doc_id"]: r for r in equal_texts(documents(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        # Lower-casing A-Z only: the capital umlaut stays.
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, ODD_TEXTS + [(None, "x"), (None, "X")]).selectExpr("*", "'c' AS text_sha256", "0 AS place")
    kept = without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "").strip().lower()[:13] for r in kept.collect()) == ["", "", "...", "one two three", "x", "x x x x x x x"]
    assert equal_texts(spark.createDataFrame([], DOCUMENT)).count() == 0


def passages_by_brute_force(texts, least=50):
    """Word positions covered by runs of ``least`` words that another text has too."""
    owners = defaultdict(set)
    split = [(t or "").lower().split() for t in texts]
    for i, found in enumerate(split):
        for p in range(len(found) - least + 1):
            owners[tuple(found[p : p + least])].add(i)
    return {
        (i, p + k)
        for i, found in enumerate(split)
        for p in range(len(found) - least + 1)
        if len(owners[tuple(found[p : p + least])]) > 1
        for k in range(least)
    }


def test_repeated_passages_equal_brute_force(spark):
    shared = {n: " ".join(words(1000 + n, n)) for n in (49, 50, 51, 75, 130)}
    texts = [" ".join([*words(i, 20 + 7 * i), shared[n], *words(50 + i, 30)]) for i, n in enumerate([49, 49, 50, 50, 51, 51, 75, 75, 75, 130, 130])]
    texts += [texts[3].upper(), "the " * 300, "the " * 120, None, "few words", f"{shared[75]} {shared[130]}"]
    found = repeated_passages(documents(spark, texts)).collect()
    covered = {(r["doc_id"], p) for r in found for p in range(r["start_word"], r["end_word"])}
    assert covered == passages_by_brute_force(texts)
    assert all(r["n_words"] >= 50 for r in found)


def test_a_passage_in_every_document_is_found_in_each(spark):
    passage = " ".join(words(5, 60))
    texts = [" ".join([*words(100 + i, 15), passage, *words(900 + i, 15)]) for i in range(300)]
    found = repeated_passages(documents(spark, texts)).collect()
    # Two of the texts go on with the same word by chance.
    assert {(r["doc_id"], p) for r in found for p in range(r["start_word"], r["end_word"])} == passages_by_brute_force(texts)
    assert {(r["doc_id"], r["start_word"]) for r in found} == {(i, 15) for i in range(300)}


def test_passages_around_a_more_frequent_stretch_are_all_found(spark):
    texts = []
    core = words(7, 40)
    for i in range(30):
        passage = [*words(2000 + i, 8), *core, *words(3000 + i, 7)]
        texts += [" ".join([*words(10 * i + k, 20), *passage, *words(10 * i + k + 5, 20)]) for k in range(2)]
    texts += [" ".join([*words(5000 + i, 20), *core, *words(6000 + i, 20)]) for i in range(100)]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["start_word"], r["n_words"]) for r in found} == {(i, 20, 55) for i in range(60)}


def test_overlapping_passages_of_different_partners_are_joined(spark):
    long = words(8, 90)
    parts = [long, long[:60], long[35:]]
    texts = [" ".join([*words(40 + i, 10), *part, *words(60 + i, 10)]) for i, part in enumerate(parts)]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["start_word"], r["n_words"]) for r in found} == {(0, 10, 90), (1, 10, 60), (2, 10, 55)}


def test_repeated_passages_of_odd_rows(spark):
    assert repeated_passages(documents(spark, ODD_TEXTS)).count() == 0
    assert repeated_passages(spark.createDataFrame([], DOCUMENT)).count() == 0
