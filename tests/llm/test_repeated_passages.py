"""Passage removal against a search through all windows. All texts are made up."""

import random
import re

import numpy as np
import pytest

from groovelake.llm.repeated_passages import _spelled, remove_repeated_passages

SPLIT = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, width):
    """Kept text, words and removed words per row, in the given order."""
    seen, out = set(), []
    for _, text in rows:
        words = SPLIT.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        out.append((" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)))
    return out


def documents():
    r = random.Random(3)
    prose = lambda n: " ".join(r.choice("abcdefghijklmnop") + str(r.randrange(30)) for _ in range(n))
    shared, base = prose(45), prose(200)
    rows = [(0, None), (1, ""), (2, " \n "), (3, "short text"), (4, base), (5, base), (6, base.upper()), (7, "x " * 90),
            (8, prose(20)), (9, prose(4000) + "\n" + shared), (10, "y z " * 30), (11, "1" * 300000), (12, "x " * 19)]
    rows += [(20 + i, f"{prose(r.randrange(60))}\t{shared[r.randrange(40):]}  {prose(30)}") for i in range(40)]
    rows += [(80 + i, " ".join(w if r.random() > .02 else "new" for w in base.split())) for i in range(30)]
    return rows + [(200, rows[9][1]), (201, "漢字 " * 25), (202, "a漢字 " + "漢字 " * 25)]


@pytest.mark.parametrize("width,phrase,shard_bytes", [(20, 8, 4000), (20, 8, 1 << 23), (5, 2, 9000)])
def test_removal_matches_all_windows(frame, monkeypatch, width, phrase, shard_bytes):
    monkeypatch.setattr("groovelake.llm.repeated_passages.SHARD_BYTES", shard_bytes)
    rows = documents()
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(frame(rows[::-1]), width, phrase).collect()}
    assert len(found) == len(rows)
    for (k, _), want in zip(rows, brute_force(rows, width)):
        assert found[k] == want, k


def test_repeated_and_missing_ids(frame):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, text), (7, text), (7, text), (3, "other")]
    found = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_passages(frame(rows)).collect())
    assert found == [(3, 0), (7, 0), (7, 30), (99, 30), (99, 30)]
    assert remove_repeated_passages(frame(rows).limit(0)).count() == 0


def test_automata_choose_among_few_letters():
    letters = np.arange(1, 20_001, 2, dtype=np.uint64)
    text = _spelled(np.concatenate([letters, [np.uint64(0), np.uint64(4), np.uint64(30_000)]]), letters)
    words = [text[i:i + 2] for i in range(0, len(text), 2)]
    assert len(set(words)) == 10_001 and len(set(words[-3:])) == 1
    first, second = set(text[::2]), set(text[1::2])
    assert not first & second and max(len(first), len(second)) <= 101
