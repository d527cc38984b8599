"""Documents with every oddity the operators must take, made up for the tests."""

from __future__ import annotations

import random

WORDS = ("river stone window garden market letter winter bridge candle forest silver engine mirror "
         "basket harbor pencil ladder meadow copper lantern").split()


def prose(seed: int, words: int) -> str:
    """Made-up prose with a few common words and line breaks."""
    pick = random.Random(seed)
    out = []
    for i in range(words):
        out.append(pick.choice(("the", "and", "of", "to", "in")) if i % 3 == 0 else
                   pick.choice(WORDS) + str(pick.choice(("", "s", "ed"))))
        if i % 12 == 11:
            out.append("\n")
    return " ".join(out).replace(" \n ", "\n")


SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "hash long, token long, score double, keep string, n long, place int")


def rows(*texts: str | None, start: int = 0) -> list[tuple]:
    """Rows of documents with further columns whose names operators use themselves."""
    return [(start + i, t, "en", "s", len(t or ""), 1, 2, 0.5, "x", 3, 4) for i, t in enumerate(texts)]
