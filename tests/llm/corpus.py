"""Small corpora made up for the tests."""

import random

SYLLABLES = "ka lo mi nu re so ta vu wen zor bal dim fex gol hup jin kop lar".split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    """Invented words, long enough that texts of different seeds share hardly any."""
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=4)) for _ in range(count)]


def documents(spark, texts, source="a", lang="xx"):
    """Documents numbered from 0, from texts or ``(doc_id, text)``."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENT)


# Null ids, null and blank texts, repeated rows and ids.
ODD_TEXTS = [
    (None, "one two three"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One two three"),
    (4, "One two three"),
    (5, "..."),
    (5, "x " * 3000),
]
