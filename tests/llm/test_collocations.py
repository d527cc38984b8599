"""Phrase collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from made_up_text import SCHEMA, rows

from bookpulse.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(texts: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    f: Counter = Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                f[lang or "und", ()] += 1
                for n in range(1, 6):
                    if i + n <= len(words):
                        f[lang or "und", tuple(words[i:i + n])] += 1
    found = {k: a for k, a in f.items() if a >= min_count and len(k[1]) > 1}
    inside = set()
    for (lang, w), a in found.items():
        for i in range(len(w)):
            for j in range(i + 1, len(w) + 1):
                if j - i < len(w) and f[lang, w[i:j]] <= a:
                    inside.add((lang, w[i:j]))
    out: dict[str, list] = {}
    for (lang, w), a in found.items():
        if (lang, w) in inside:
            continue
        n = f[lang, ()]
        score, k = min((1000 * a * n // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
        out.setdefault(lang, []).append(
            (-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]], n))
    return sorted((lang, rank, p.decode(), -a, left, right, n, -score) for lang, all_ in out.items()
                  for rank, (score, a, p, left, right, n) in enumerate(sorted(all_)[:top], 1))


def test_equals_plain_counting(spark):
    pick = random.Random(5)
    words = ["a", "A", "b", "c\x01", "c", "é", "\U0001F600", "￿", "x-y", "\x00", "to", "be"]
    texts = [(pick.choice(["en", "fr", None, "und"]),
              "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ",", "\x0c"])
                      for _ in range(pick.randrange(200)))) for _ in range(60)]
    texts += [("en", None), ("en", ""), ("fr", " \n "), (None, None), ("en", "once upon a time " * 3000)]
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(5)
    got = collocations(docs, min_count=4, top=50)
    assert sorted(map(tuple, got.collect())) == plain(texts, 4, 50)


def test_odd_tables(spark, odd_documents, no_documents):
    assert collocations(no_documents).count() == 0
    texts = [(r["lang"], r["text"]) for r in odd_documents.collect()]
    assert sorted(map(tuple, collocations(odd_documents).collect())) == plain(texts, 100, 2000)
    assert collocations(spark.createDataFrame(rows("one two"), SCHEMA)).count() == 0
