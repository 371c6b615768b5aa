from hashlib import sha256

from pyspark.sql import functions as F

from churnlake.llm.chat_format import conversation_digests, format_conversations, parsed
from tests.conftest import plan_text

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up: texts that look like the markers around them, whole, cut, nested or escaped.
PARTS = ["</s>", "<s>", "[INST] ", " [/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]"]
TRICKY = [
    *PARTS,
    *(part[0] + "\\" + part[1:] for part in PARTS[:6]),
    "<\\\\/s>",
    "<</s>",
    "<<s>>",
    "[[INST]]",
    "ends with <",
    "/s> starts with the rest of a marker",
    "ends with \\",
    "[",
    "",
    "  two  spaces  ",
    "line\nbreak\r\n  $1 \\1 é 😀",
    "</s>[INST] ok [/INST]",
]


def tricky_conversations():
    rows = [(1, i, ("user", "assistant", "system", "tool")[i % 4], text) for i, text in enumerate(TRICKY)]
    rows += [(2, i, "assistant", text) for i, text in enumerate(TRICKY)]
    rows += [(3, i, text, text) for i, text in enumerate(TRICKY)]
    return rows + [(4, i, "user", a + b) for i, (a, b) in enumerate((a, b) for a in PARTS for b in TRICKY)]


def test_turns_come_back_unchanged(spark):
    rows = tricky_conversations()
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    for row in formatted.withColumn("turns", parsed(F.col("formatted"))).collect():
        assert [tuple(t) for t in row["turns"]] == [(r, t) for c, _, r, t in rows if c == row["conv_id"]]


def test_digests_are_those_of_the_source(spark):
    rows = tricky_conversations()
    for row in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect():
        turns = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        answers = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(answers), sha256(answers.encode()).hexdigest())


def test_plain_texts_are_left_as_they_are(spark):
    rows = [(1, 0, "user", "1 < 2 [sic] \\ </b>"), (1, 1, "assistant", "yes")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["formatted"] == "[INST] 1 < 2 [sic] \\ </b> [/INST]<s>yes</s>"
    assert [tuple(s) for s in row["loss_spans"]] == [(row["formatted"].index("yes"), 3)]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 1, "user", None), (1, 1, "user", None), (1, None, "assistant", "first"), (2, 0, "user", "x" * 300000)]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r["n_turns"] for k, r in found.items()} == {None: 1, 1: 3, 2: 1}
    assert found[1]["turns_sha256"] == sha256(b"assistant\nfirst\nuser\n\nuser\n\n").hexdigest()
    assert found[2]["formatted_chars"] == 300000 + len("[INST]  [/INST]")
    empty = spark.createDataFrame([], SCHEMA).withColumn("formatted", F.lit("an extra column"))
    assert conversation_digests(empty).count() == 0


def test_runs_without_python_workers(spark):
    rows = spark.range(3).selectExpr("id AS conv_id", "id AS turn", "'user' AS role", "'text' AS text")
    plan = plan_text(conversation_digests(rows))
    assert "Python" not in plan and "Arrow" not in plan
