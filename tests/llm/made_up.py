"""Made-up documents for the tests: random words, copies with edits, and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, text_size long, words array<string>, row string, key string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Random texts, near and exact copies of the first ones, shared passages, and odd texts."""
    dice = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]

    def text(size: int) -> list[str]:
        return [dice.choice(vocabulary) for _ in range(size)]

    passage = text(70)
    made = [text(dice.randint(60, 200)) for _ in range(n)]
    for at in range(n):
        if at % 5 == 1:
            made[at] = list(made[at - 1])
            for _ in range(dice.randint(0, 8)):
                made[at][dice.randrange(len(made[at]))] = dice.choice(vocabulary)
        if at % 6 == 2:
            made[at] = text(10) + passage + text(5)
    rows = [(at, dice.choice([" ", "\n", " \t "]).join(words)) for at, words in enumerate(made)]
    odd = [None, "", " \n ", "one", "two words", "Ünï cödé", "same " * 300, "x" * 5000, rows[0][1]]
    return rows + [(n + at, text) for at, text in enumerate(odd)] + [(None, rows[0][1]), (None, None)]


def frame(spark, rows):
    """The rows with columns whose names operators might use themselves."""
    full = [(doc_id, text, f"s{(doc_id or 0) % 3}" if doc_id != 4 else None, 7, ["a"], "r", None) for doc_id, text in rows]
    return spark.createDataFrame(full, SCHEMA)
