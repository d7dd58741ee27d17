"""Collocations against plain counting in Python, and the filters they are counted in."""

import random
import re
from collections import Counter

import numpy as np

from ledgerlake.llm import phrases


def plain(rows, least, limit, covered):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + 2] for p, a in found.items() if len(p) == 3 for i in (0, 1) if 100 * a >= covered * found[p[i : i + 2]]}
        ranked = []
        for p, a in found.items():
            if p not in hidden:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CUT", 500)
    rng = random.Random(8)
    words = ["the", "New", "york", "é", "of", "Times", "a", "b", "東京", "x-y", "\x1c", "\xa0", "c", "d", "e"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n", " ; "]) for _ in range(rng.randint(0, 80)))
    rows = [(text() + "new york times " * rng.randint(0, 2), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("only once", "de"), *rows[:5], ("long and long " * 20_000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 n", "2 words").repartition(5)
    for limit in (2000, 7):
        assert sorted(map(tuple, phrases.collocations(docs, least=4, limit=limit).collect())) == plain(rows, 4, limit, 50)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_filters_keep_phrases_that_share_a_quotient():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 4, (2, 1000)).astype(np.uint64)
    made = phrases.QuotientFilter([first, second])
    assert dict(zip(zip(*(p.tolist() for p in made.parts)), made.counts.tolist())) == Counter(zip(first.tolist(), second.tolist()))
    words = [rng.integers(0, 1 << 63, 1000, np.uint64) for _ in range(3)]
    assert sorted(zip(*phrases.QuotientFilter.of(words).words())) == sorted(zip(*words))
