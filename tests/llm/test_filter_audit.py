from itertools import permutations

from churnlake.llm.filter_audit import audit_orders, failed_filters, removal_steps
from tests.llm.corpus import ODD_TEXTS, documents, words

# Made up: texts near each limit, with copies and signs.
TEXTS = [
    " ".join(words(1, 200)),
    " ".join(words(1, 200)),
    " ".join(words(2, 199)),
    " ".join(words(3, 100) * 2),
    " ".join(words(3, 99) * 2 + ["end", "End"]),
    " ".join(words(4, 200)) + " #",
    ("é" * 97 + "ABC ") * 200,
    ("é" * 95 + "ABCD ") * 200,
    "",
    None,
    "no-break space only " * 90,
]


def naive_failures(rows):
    """The failed filters of each document, by their definitions."""
    found, texts = [], {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        text = text or ""
        parts = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        failed = {
            "A": len(parts) < 200,
            "B": 100 * len(set(parts)) < 50 * len(parts),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": text in texts,
        }
        texts.setdefault(text, doc_id)
        found.append((doc_id, *failed.values()))
    return found


def test_failures_follow_their_definitions(spark):
    got = failed_filters(documents(spark, TEXTS)).select("doc_id", *"ABCDE").collect()
    assert sorted(map(tuple, got)) == naive_failures(list(enumerate(TEXTS)))


def test_every_order_equals_running_the_filters(spark):
    flagged = failed_filters(documents(spark, TEXTS * 3))
    flagged = flagged.selectExpr("*", "doc_id % 2 = 0 AS good", "doc_id % 5 = 0 AS toxic")
    rows = [r.asDict() for r in flagged.collect()]
    got = {(r["filter_order"], r["step"]): r for r in audit_orders(flagged, "ABCDE").collect()}
    assert len(got) == 120 * 5
    removed_anywhere = dict.fromkeys("ABCDE", 0)
    for order in map("".join, permutations("ABCDE")):
        left = rows
        for step, name in enumerate(order, 1):
            gone, stay = [r for r in left if r[name]], [r for r in left if not r[name]]
            row = got[order, step]
            assert (row["removed"], row["kept"]) == (len(gone), len(stay))
            assert row["good_lost"] == sum(r["good"] for r in gone)
            assert row["toxic_lost"] == sum(r["toxic"] for r in gone)
            assert row["redundant"] == sum(r[name] for r in rows) - len(gone)
            assert row["unique_fails"] == sum(r[name] and sum(r[f] for f in "ABCDE") == 1 for r in rows)
            removed_anywhere[name] += len(gone)
            left = stay
    assert all(row["shapley"] == removed_anywhere[order[step - 1]] for (order, step), row in got.items())


def test_a_document_without_failures_has_no_removal_step():
    import numpy as np

    steps = removal_steps(2, np.array([[0, 1], [1, 0]]))
    assert steps.tolist() == [[3, 3], [1, 2], [2, 1], [1, 1]]


def test_odd_and_missing_rows(spark):
    flagged = failed_filters(documents(spark, ODD_TEXTS)).selectExpr("*", "null AS good", "true AS toxic")
    flagged = flagged.withColumn("good", flagged["good"].cast("boolean"))
    assert flagged.count() == len(ODD_TEXTS)
    result = audit_orders(flagged, "ABCDE")
    assert {r["kept"] + r["removed"] for r in result.where("step = 1").collect()} == {len(ODD_TEXTS)}
    assert audit_orders(flagged.limit(0), "ABCDE").count() == 0
