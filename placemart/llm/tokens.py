"""Byte-level BPE token ids of whole texts, encoded word by word.

The split pattern of byte-level BPE never joins the characters before a space
with that space when a visible character follows it, so a text may be cut there
and the ids of its chunks joined.  Most chunks are frequent words: their ids are
remembered per worker process.  New words are encoded many at a time as one
text, whose ids are told apart by the space that each word starts with.  A text
that holds one of the tokenizer's special tokens is encoded whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that is followed by white space or ends the text is no safe cut.
_UNSAFE_SPACE = (r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
                 r"|\z)")
_SAFE_CUT = re.compile(r" (?=\S)")
#: The split pattern of byte-level BPE.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content (a few MB), to be sent along with the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def _ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes of each token to its id, which is also its merge rank."""
    model = json.loads(tokenizer_json)["model"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids = model["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(ids[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        raise ValueError("the tokenizer's ids do not follow its merge order")
    return {bytes(byte_of[c] for c in token): i for token, i in ids.items() if i < 256 + len(merges)}


class WordEncoder:
    """Encodes a column of texts to token ids.

    ``max_words`` bounds the remembered words and ``max_chars`` their length;
    neither changes a result."""

    def __init__(self, tokenizer_json: str, max_words: int = 250_000, max_chars: int = 40):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(tokenizer_json)
        self._special = "|".join(re.escape(t["content"]) for t in json.loads(tokenizer_json).get("added_tokens") or [])
        ranks = _ranks(tokenizer_json)
        self._joined = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._starts_word = np.zeros(len(ranks), bool)
        self._starts_word[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self._max_words = max_words
        self._max_chars = max_chars
        self._known: dict[str, bytes] = {}

    def _texts(self, texts: list[str]) -> list[bytes]:
        encoded = self._whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of words that hold no space, each taken with a space before it."""
        ids = np.array(self._joined.encode_ordinary(" " + " ".join(words)) if words else [], dtype="<u4")
        cuts = 4 * np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words as they follow a space."""
        if len(self._known) > self._max_words:
            self._known.clear()
        found = list(map(self._known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if words[i] and " " not in words[i] and len(words[i]) <= self._max_chars]
        for i, ids in zip(plain, self._plain([words[i] for i in plain])):
            found[i] = self._known[words[i]] = ids
        rest = [i for i in new if found[i] is None]
        for i, ids in zip(rest, self._texts([" " + words[i] for i in rest])):
            found[i] = ids
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, ``end_id`` closing each text, and the n + 1 text boundaries.

        A null text is empty."""
        texts = texts.fill_null("")
        special = pc.match_substring_regex(texts, self._special) if self._special else pa.array([False])
        if pc.any(pc.match_substring_regex(texts, _UNSAFE_SPACE)).as_py() or pc.any(special).as_py():
            whole = re.compile(self._special or r"(?!)").search
            parts = pa.array([[t] if whole(t) else _SAFE_CUT.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        words = parts.values.dictionary_encode()
        heads = parts.values.take(pa.array(bounds[:-1])).to_pylist()
        ids = self._words(words.dictionary.to_pylist())
        which = words.indices.to_numpy().astype(np.int64)
        which[bounds[:-1]] = len(ids) + np.arange(len(heads))  # the first word follows no space
        which = np.insert(which, bounds[1:], len(ids) + len(heads))
        ids = pa.array([*ids, *self._texts(heads), np.array([end_id], "<u4").tobytes()], pa.large_binary())
        _, offsets, data = ids.take(pa.array(which)).buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds + np.arange(len(bounds))] // 4
        return np.frombuffer(data, "<u4")[:ends[-1]], ends


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker process's encoder, built on first use."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
