"""Token ids of whole texts with a tokenizer file, at corpus speed.

A tokenizer that drops white space encodes each word by itself. For such files
`TextEncoder` cuts many texts at once by the file's split pattern, lets the
tokenizer encode each distinct word once and looks repeated words up. Texts with
unusual characters or special tokens, and all other tokenizers, go through the
tokenizer as a whole. Both ways give the same ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Remembered words per Python worker, unless a caller asks for more. Beyond that,
# or beyond `_WORD_CHARS` characters for each of them, the memory is emptied.
MEMORY_WORDS = 250_000
_WORD_CHARS = 16
# Letters that normalisation leaves alone and that lower-case one by one.
_PLAIN = re.compile("[\x00-\x1b\x20-\x84\x86-ĩı-ɏ]*")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BATCH_WORDS = 20_000
# Texts are cut together until they hold this many characters.
_BATCH_CHARS = 4_000_000
# The split pattern that `_cut_words` follows.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# Kinds of the plain letters and of what they become in lower case.
_KINDS = np.array([_SPACE if c.isspace() else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(c)[0], _OTHER)
                   for c in map(chr, range(0x3000))], np.uint8)


def _cut_words(text: str) -> tuple[np.ndarray, pa.Array]:
    """Where the words of a text of plain characters start, and the words in UTF-16."""
    chars = np.frombuffer((text + "   ").encode("utf-16-le"), "<u2")
    kinds = _KINDS[chars]
    starts = kinds == _NUMBER
    starts[0] = True
    starts[1:] |= kinds[1:] != kinds[:-1]
    # An apostrophe by itself takes a short ending with it: 's, 'll.
    at = np.flatnonzero(chars == ord("'"))
    at = at[starts[at] & (kinds[at + 1] == _LETTER)]
    one, two = chars[at + 1], chars[at + 2]
    ending = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for a, b in ("re", "ve", "ll"):
        ending[(one == ord(a)) & (two == ord(b))] = 2
    at, ending = at[ending > 0], ending[ending > 0]
    starts[at + 1] = False
    starts[at + 1 + ending] = True
    kept = kinds != _SPACE
    starts &= kept
    data = chars[kept]
    ends = np.append(np.flatnonzero(starts[kept]), len(data)) * 2
    return np.flatnonzero(starts), pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def _words_only(spec: dict) -> bool:
    """Whether the tokenizer lower-cases and keeps only what `_PATTERN` matches."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    kinds = {n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])}
    removed = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    return bool(removed and steps[0]["pattern"].get("Regex") == _PATTERN and kinds == {"NFC", "Replace", "Lowercase"}
                and spec["model"].get("end_of_word_suffix"))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str, memory_words: int = MEMORY_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._by_word = _words_only(spec)
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self._memory: dict[str, bytes] = {}
        self._memory_words, self._memory_chars = memory_words, 0
        if self._by_word:
            suffix = spec["model"]["end_of_word_suffix"]
            vocabulary = spec["model"]["vocab"]
            self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
            spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
                "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}
            self._words = Tokenizer.from_str(json.dumps(spec))

    def _learn(self, words: list[str]) -> None:
        self._memory_chars += sum(map(len, words))
        for at in range(0, len(words), _BATCH_WORDS):
            part = words[at:at + _BATCH_WORDS]
            ids = np.array(self._words.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(part):
                raw, cuts = ids.tobytes(), (4 * ends).tolist()
                self._memory.update(zip(part, map(raw.__getitem__, map(slice, [0, *cuts[:-1]], cuts))))
            else:
                self._memory.update((w, self._encode_whole(w)) for w in part)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts of plain characters, looked up word by word."""
        starts, words = _cut_words(" ".join(texts).lower())
        words = words.dictionary_encode()
        _, places, data = words.dictionary.buffers()
        ends = np.frombuffer(places, np.int64)[1:len(words.dictionary)] // 2
        distinct = np.insert(np.frombuffer(data, "<u2"), ends, ord(" ")).tobytes().decode("utf-16-le").split()
        if len(self._memory) > self._memory_words or self._memory_chars > _WORD_CHARS * self._memory_words:
            self._memory.clear()
            self._memory_chars = 0
        self._learn([w for w in distinct if w not in self._memory])
        ids = pa.array(map(self._memory.__getitem__, distinct), pa.large_binary()).take(words.indices)
        first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        _, places, raw = ids.buffers()
        cuts = np.frombuffer(places, np.int64)[first].tolist()
        return [raw[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out: list[bytes] = [b""] * len(texts)
        plain, held = [], 0
        for i, t in enumerate(texts):
            if not t:
                continue
            if (not self._by_word or self._special.search(t)
                    or not (t.isascii() and not _SEPARATORS.search(t) or _PLAIN.fullmatch(t))):
                out[i] = self._encode_whole(t)
                continue
            plain.append(i)
            held += len(t)
            if held >= _BATCH_CHARS:
                for k, ids in zip(plain, self._encode_plain([texts[k] for k in plain])):
                    out[k] = ids
                plain, held = [], 0
        if plain:
            for k, ids in zip(plain, self._encode_plain([texts[k] for k in plain])):
                out[k] = ids
        return out


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, memory_words: int = MEMORY_WORDS) -> TextEncoder:
    """This worker's encoder of a tokenizer file, loaded once."""
    key = path, memory_words
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(*key)
    return _ENCODERS[key]
