"""Token alignment against a comparison of all token pairs. All texts are made up."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from groovelake.llm import token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(sizes):
    at = 0
    for n in sizes:
        yield at, at + n
        at += n


def brute_force(texts, paths):
    """Links and groups of every text by comparing all pairs of tokens."""
    a_tokens, b_tokens = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_tokens.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = []
    for text in texts:
        a = a_tokens.encode(" " + (text or ""), add_special_tokens=False)
        b = b_tokens.encode(text or "")
        raw_a = [bytes(byte[c] for c in t) for t in a.tokens]
        raw_b = [bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tokens.id_to_piece(i)]]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            out.append(([], "", 0, 0, 0))
            continue
        ra, rb = list(ranges(map(len, raw_a))), list(ranges(map(len, raw_b)))
        links = [(i, j) for i, x in zip(a.ids, ra) for j, y in zip(b, rb) if x[0] < y[1] and y[0] < x[1]]
        common, groups, start = sorted({e for _, e in ra} & {e for _, e in rb}), [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, r in zip(ids, rs) if start <= r[0] < end) for ids, rs in ((a.ids, ra), (b, rb))))
            start = end
        out.append((links, ";".join(groups), len(a.ids), len(b), len(groups)))
    return out


def test_alignment_matches_all_pairs(frame, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 900)
    r = random.Random(1)
    words = ["internationalisation", "it's", "naïve", "漢字かな", "🙂👍🏽", "<|endoftext|>", "</s>", "<0x41>", "▁", "12345", "\n\n", "  ", "ﬁ", "é",
             "Ᲊ", "a", "the", "\x85", "\x1c", "\x00", "don't", "ǅ", "½²", "ꟊ", "​", "﻿"]
    texts = ["".join(r.choice(words) + r.choice(["", " ", "."]) for _ in range(r.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "\n", "hello world", "hello world", "hello world", " two spaces  ", "a" * 3000, "tab\tand\r\nlines"]
    want = brute_force(texts, paths)
    count = Counter(p for links, *_ in want for p in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    rows, pairs = token_alignment.align_tokenizers(frame(enumerate(texts)), *paths)
    assert {(p.a, p.b): (p["count"], p.best) for p in pairs.collect()} == {p: (n, n == most[p[1]]) for p, n in count.items()}
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == len(texts)
    for k, (links, groups, n_a, n_b, n_groups) in enumerate(want):
        f = found[k]
        assert (f.n_a, f.n_b, f.n_groups, f.n_links) == (n_a, n_b, n_groups, len(links)), texts[k]
        assert f.count_sum == sum(count[p] for p in links) and f.n_best == sum(count[p] == most[p[1]] for p in links)
        assert f.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
    assert sum(bool(w[0]) for w in want) > 20


def test_no_texts(frame, paths):
    rows, pairs = token_alignment.align_tokenizers(frame([(None, None), (1, "")]), *paths)
    assert [tuple(r) for r in rows.orderBy("doc_id").collect()] == [(None, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]
    assert pairs.count() == 0 and token_alignment.align_tokenizers(frame([(1, "a")]).limit(0), *paths)[0].count() == 0
