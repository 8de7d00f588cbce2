"""Source divergence against plain arithmetic over all terms. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from groovelake.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    """All result rows, from every term of every pair of groups."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    share = lambda c, n, v: 1 + 10**9 * (c + 1) // (n + v)
    price = lambda p, q: (p - q) ** 2 // q
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        total = lambda c: sum(c[t] for t in kept)
        shares = lambda c: {t: share(c[t], total(c), len(kept)) for t in kept}
        p = shares(own)
        every = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        pairs = []
        for (g, other), c in counts.items():
            if g == lang and other != source:
                q = shares(c)
                pairs.append((other, sum(price(p[t], q[t]) for t in kept)))
        terms = [(t, price(p[t], every[t])) for t in kept if own[t] and p[t] > every[t]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, 200)):
            ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_divergence_matches_plain_arithmetic(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    r = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in ("a", "É", "Z", "ß", "漢", "ing", "'s", "_x", "ers", "ly")]
    rows = [(r.choice(["en", "de", None]), r.choice(["s1", "s2", "", None, "ü"]),
             " ".join(words[int(len(words) * r.random() ** 2)] for _ in range(r.randrange(120)))) for _ in range(150)]
    rows += [("fr", "only", "un deux"), ("it", "a", None), ("it", "b", "uno"), ("en", "s1", None), ("en", "s9", "\x7f 12")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, count int")
    found = [tuple(row) for row in source_divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
