import random
import re
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm.contamination import find_leaks, tile_coverage
from churnlake.llm.language import compressors, document_languages, identify, language_of, learn_dictionaries
from churnlake.llm.licenses import TEMPLATES, scan_licenses
from churnlake.llm.mixing import find_cuts, mixed_documents, sized, take_words
from churnlake.llm.quality import document_quality, quality_scores
from churnlake.llm.toxicity import bigram_ratios, fit_toxicity, labelled_texts, toxicity_scores
from tests.conftest import data_folder, plan_text
from tests.llm.corpus import DOCUMENT, ODD_TEXTS, documents, words


def targets_by_resharing(sizes):
    """Share 150% by weight; whoever is above twice its size stops there, the rest reshare."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 2 * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= above
    return target


def test_mix_meets_each_budget(spark):
    pick = random.Random(4)
    sources = ["b", "a", None, "é", "z", "A", "empty"]
    rows = [(i, " ".join(["w"] * pick.randint(1, 40)), None, pick.choice(sources[:-1]), 0) for i in range(600)]
    rows += [(i, " ".join(["w"] * 30), None, "a", 0) for i in range(600, 900)] + [(900, None, None, "empty", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    measured = sized(docs)
    found = take_words(measured, find_cuts(measured)).collect()
    sizes = {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets_by_resharing(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert own[0]["source_size"] == size and own[0]["target"] == pytest.approx(want[source])
        assert sum(r["taken"] for r in own) == pytest.approx(want[source], abs=1)
    again = take_words(measured.repartition(7), find_cuts(measured.repartition(3))).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in found)


def test_mix_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("size", F.lit("clash"))
    assert {r["doc_id"] for r in mixed_documents(spark, docs, "").collect()} == {None, 4, 5}
    assert mixed_documents(spark, spark.createDataFrame([], DOCUMENT), "").count() == 0


def test_licenses_are_found_without_python(spark):
    texts = [f"{' '.join(words(i, 30))}\n{text}\nend" for i, (_, text) in enumerate(TEMPLATES)]
    texts += ["MIT", "Released under the MIT License", " ".join(words(77, 9)), *[t for _, t in ODD_TEXTS]]
    found = scan_licenses(documents(spark, texts))
    got = {(r["doc_id"], r["line"], r["license"]) for r in found.collect()}
    assert {(i, 2, name) for i, (name, _) in enumerate(TEMPLATES)} <= got
    assert {d for d, _, _ in got} == {*range(len(TEMPLATES)), len(TEMPLATES) + 1}
    assert not re.search("EvalPython|InArrow|InPandas", plan_text(found))


def test_wrapped_license_texts_are_found_as_paragraphs(spark):
    long = [(name, text) for name, text in TEMPLATES if len(text) > 120]
    texts = []
    for mark, end in (("", "\n"), ("# ", "\n"), (" * ", "\r\n")):
        for _, text in long:
            lines = [" ".join(words(5, 12)), "", *textwrap.wrap(text, 60), "", "", " ".join(words(6, 12))]
            texts.append(end.join(mark + line for line in lines))
    found = scan_licenses(documents(spark, texts)).where("paragraph > 0").collect()
    got = {(r["doc_id"], r["paragraph"], r["license"]) for r in found}
    assert got == {(i, 2, long[i % len(long)][0]) for i in range(len(texts))}


def test_similarity_of_licenses_equals_brute_force(spark):
    def bigrams(text):
        found = re.sub(r"[\W_]+", " ", text.lower()).split()
        return set(zip(found, found[1:], strict=False))

    texts = [" ".join(w for i, w in enumerate(text.split()) if i % step) for _, text in TEMPLATES for step in (7, 13, 29)]
    want = {}
    for i, text in enumerate(texts):
        own = bigrams(text)
        best = max((2 * len(own & bigrams(t)) / (len(own) + len(bigrams(t))), name) for name, t in TEMPLATES)
        if best[0] >= 0.8:
            want[i] = best
    assert {r["doc_id"]: (r["similarity"], r["license"]) for r in scan_licenses(documents(spark, texts)).collect()} == want
    assert scan_licenses(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_tiles_cover_reordered_passages():
    item = np.arange(1, 41, dtype=np.uint64)
    noise = np.arange(1000, 1100, dtype=np.uint64)
    assert tile_coverage(item, np.r_[noise, item[20:], noise, item[:20]]) == 1
    assert tile_coverage(item, np.r_[item[:10], noise, item[:10], noise[:4], item[30:34]]) == 0.25
    assert tile_coverage(np.r_[item[:10], item[:10]], np.r_[item[:10], noise]) == 0.5


def plain_tiling(item, text):
    """Mark the longest free common run, first in the item and then in the text, until none of
    five words is left."""
    in_item, in_text = [False] * len(item), [False] * len(text)
    for length in range(len(item), 4, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                free = not any(in_item[i : i + length]) and not any(in_text[j : j + length])
                if free and item[i : i + length] == text[j : j + length]:
                    in_item[i : i + length] = in_text[j : j + length] = [True] * length
    return sum(in_item) / len(item)


def test_tiling_equals_a_plain_one():
    draw = np.random.default_rng(3)
    for _ in range(60):
        item, text = (draw.integers(1, 4, size).astype(np.uint64) for size in draw.integers(10, 45, 2))
        text = np.r_[text, item[: len(item) // 2], item[len(item) // 3 :]]
        assert tile_coverage(item, text) == plain_tiling(item.tolist(), text.tolist())


def test_tiling_of_long_items_takes_no_longer_than_reading_them():
    item = np.random.default_rng(4).integers(1, 1 << 60, 10_000).astype(np.uint64)
    start = time.process_time()
    assert tile_coverage(item, np.r_[item[5_000:], np.uint64(7), item[:5_000]]) == 1
    assert tile_coverage(np.tile(item[:10], 1_000), np.tile(item[:10], 2_000)) == 1
    assert time.process_time() - start < 2


def test_leaks(spark):
    items = [" ".join(words(i, 24)) for i in range(4)]
    parts = items[1].split()
    texts = [items[0].upper() + "!", " ".join(parts[12:] + ["between"] + parts[:12]), " ".join(items[2].split()[:15]), None, "", items[3] * 2]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (5, 3)}
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_of_repeating_and_short_items(spark):
    line = " ".join(words(1, 10))
    texts = [f"before {' '.join([line] * 10)} after", "so Blue, whale! sings", "whale blue"]
    benchmark = spark.createDataFrame([(0, " ".join([line] * 10)), (1, "blue whale"), (2, "...")], "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark)
    assert {tuple(r) for r in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0)}


def accuracy(found, truth):
    known = [(r, truth[r["doc_id"]]) for r in found if r["held_out"] and truth.get(r["doc_id"]) is not None]
    return known, lambda column: sum(r[column] == want for r, want in known) / len(known)


def test_toxicity_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    known, right = accuracy(toxicity_scores(spark, folder).collect(), truth)
    assert right("predicted") > 0.96
    toxic = [r["score"] for r, want in known if want]
    assert sum(s >= 0.5 for s in toxic) / len(toxic) > 0.85


def test_toxicity_depends_on_the_text_alone(spark):
    docs = spark.read.parquet(f"{data_folder('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_folder('sf0.01')}/labels.parquet")
    swapped = docs.withColumn("source", F.lit("s")).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.reverse("lang")))
    scores = [
        sorted(d.select("doc_id", fit_toxicity(d, labels).score(F.col("text"))).collect()) for d in (docs, swapped)
    ]
    assert scores[0] == scores[1]


def test_toxicity_counts_every_labelled_row(spark):
    docs = documents(spark, [f"shared only{'abcdefghij'[i % 10]} w" for i in range(60)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    found = labelled_texts(docs.select("doc_id", "text"), labels, block_labels=7)
    assert found.count() == 60 and found.where("toxic = 1").count() == 30
    assert len(bigram_ratios(found).pairs.hashes) == 21


def test_toxicity_of_short_insults_and_phrases(spark):
    # Made up for the test: "vile" and "rat" are insults, "kick" and "them" only as a phrase.
    plain = [" ".join(words(i, 12)) for i in range(610)]
    texts = [f"{t} kick the ball to them" for t in plain[:400]] + [f"{t} vile rat" for t in plain[400:500]] + [f"{t} kick them" for t in plain[500:600]]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id >= 400) AS toxic"))
    asked = documents(spark, ["vile", "Vile rat!", "so vile rat", f"{plain[601]} kick them", f"{plain[602]} kick the ball to them", plain[603]])
    scores = dict(asked.select("doc_id", model.score(F.col("text"))).collect())
    assert [scores[i] >= 0.5 for i in range(6)] == [True, True, True, True, False, False]


def test_toxicity_without_labels_or_text(spark):
    docs = documents(spark, ODD_TEXTS)
    model = fit_toxicity(docs, spark.createDataFrame([(4, None), (None, 1)], "doc_id long, toxic int"))
    scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
    assert len(scores) == len(ODD_TEXTS) and set(scores) == {0.5}


def test_language_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    _, right = accuracy(document_languages(spark, folder).collect(), truth)
    assert right("lang_pred") > 0.95


def test_language_of_odd_texts(spark):
    samples = {"xx": b"kalo minu resota", "yy": b"brim drob glim"}
    assert identify(b"KALO, minu! resota", compressors(samples))[0] == "xx"
    docs = documents(spark, [*ODD_TEXTS, (9, "123 !?"), (10, "½ ² Ⅷ")])
    found = {(r["doc_id"], r["found"]["lang_pred"]) for r in docs.select("doc_id", language_of(F.col("text"), samples).alias("found")).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (9, "und"), (10, "und")} <= found
    assert {r[0]["lang_pred"] for r in docs.select(language_of(F.col("text"), {})).collect()} == {"und"}


def test_language_learns_from_all_parts_of_a_text(spark):
    notice = " ".join(["standard notice"] * 100)
    texts = {"xx": "kalo minu resota tavu", "yy": "brim drob glim snaf"}
    rows = [(i, f"{notice} {texts[lang] * 50}", lang, "s", 0) for i in range(40) for lang in texts]
    samples = learn_dictionaries(spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], DOCUMENT))
    assert set(samples) == set(texts)
    assert all(texts[lang].split()[1] in sample.decode() for lang, sample in samples.items())


def test_quality_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    _, right = accuracy(document_quality(spark, folder).collect(), truth)
    assert right("predicted") > 0.95


def test_quality_shrinks_small_sites(spark):
    # Documents in capitals are poor; site "b" is poor throughout, site "c" has one document.
    rows = [(i, f"{' '.join(words(i, 30))}.", "s", "a", 0) for i in range(200)]
    rows += [(i, " ".join(words(i, 30)).upper(), "s", "b", 0) for i in range(200, 300)] + [(300, rows[0][1], "s", "c", 0), (301, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    labels = docs.selectExpr("doc_id", "int(source = 'a') AS quality").where("doc_id < 300")
    found = {r["doc_id"]: r for r in quality_scores(docs, labels, F.col("source"), F.col("lang")).collect()}
    assert len(found) == 302
    assert found[250]["section_score"] < found[300]["section_score"] < found[0]["section_score"] + 0.01
    assert found[250]["predicted"] == 0 and found[0]["predicted"] == 1
