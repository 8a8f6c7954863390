"""Small made-up texts: copies, near copies, shared passages, and odd rows."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, _row string, score int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdéßz") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    passage = " ".join(words(rng, 60))
    found = [None, "", " \n ", "one", "one two", "x" * 300, "ab " * 200, passage, passage]
    for _ in range(12):
        body = words(rng, rng.randint(40, 120))
        found.append(" ".join(body) + ".")
        for edits in (0, 1, 3, 9):
            copy = list(body)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            found.append(" ".join(copy) + ".")
        at = rng.randrange(len(body))
        found.append(" ".join(body[at:]) + "\n" + passage + " " + " ".join(body[:at]))
    return found


def documents(spark, rows=None):
    """The texts with ids, and with columns whose names the library uses itself."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, "mine", 1)
                                  for k, t in enumerate(rows)], COLUMNS)
