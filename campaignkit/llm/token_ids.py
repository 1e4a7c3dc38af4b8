"""Token ids of many texts at once, with each word tokenized once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

from campaignkit.llm.words import WordNumbers

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Text tokenized at once.
BLOCK_BYTES = 4 << 20
#: Words whose ids a Python worker remembers, about 150 bytes each; beyond that it starts anew.
REMEMBERED = 1_500_000

# 0xFF occurs in no UTF-8 text.
_SEPARATOR = b"\xff"
_LETTERS, _STOPS, _SPACES = (np.isin(np.arange(256), list(b)) for b in (b"abcdefghijklmnopqrstuvwxyz0123456789", b".,", b" \t\n\r"))
# Latin words are one unit for the tokenizer and need no normalizing but lower case.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+").fullmatch
# How byte-level vocabularies write each byte: visible Latin-1 characters as they are, others from U+0100.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_CHARACTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


def default_tokenizer() -> str:
    """Path of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _apart(text: bytes) -> bytes:
    """``text`` with a space before every full stop or comma that ends a word; the tokenizer sees a unit of its own there."""
    codes = np.frombuffer(text, np.uint8)
    closing = _STOPS[codes[1:-1]] & _LETTERS[codes[:-2]] & _SPACES[codes[2:]]
    return np.insert(codes, np.flatnonzero(closing) + 1, 32).tobytes()


def splits_by_word(definition: str) -> bool:
    """Whether a tokenizer drops white space and ignores letter case, so that a text's ids are those of its words."""
    stages = json.loads(definition)
    split = json.dumps(stages.get("pre_tokenizer"))
    return '"Lowercase"' in json.dumps(stages.get("normalizer")) and '"behavior": "Removed", "invert": true' in split and "[^\\\\s" in split


class TokenIds:
    """Ids of whole texts, each closed by the end id.

    With a tokenizer that works word by word, each distinct word is tokenized
    once and the texts' ids are gathered from those of their words. With any
    other, every text is tokenized whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = splits_by_word(definition)
        self._forget()

    def _forget(self) -> None:
        """Start anew with the separator alone, which stands for the end id."""
        self.numbers = WordNumbers()
        self.numbers[_SEPARATOR]
        self.numbers.fresh.clear()
        self.ids, self.starts, self.lengths = np.array([END_ID], np.uint32), np.array([0]), np.array([1])

    def _learn(self) -> None:
        """Tokenize the words met for the first time."""
        words = [w.decode() for w in self.numbers.fresh]
        tokenize, ids, lengths, others = self.tokenizer.model.tokenize, [], [], []
        for place, word in enumerate(words):
            before = len(ids)
            if _PLAIN(word):
                word = word.lower()
                ids.extend([t.id for t in tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS))])
            else:
                others.append(place)
            lengths.append(len(ids) - before)
        starts = np.cumsum(lengths) - lengths
        for place, encoded in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False), strict=True):
            starts[place], lengths[place] = len(ids), len(encoded)
            ids.extend(encoded.ids)
        self.starts = np.concatenate([self.starts, len(self.ids) + starts])
        self.lengths = np.concatenate([self.lengths, np.array(lengths, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.numbers.fresh.clear()

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if not self.by_word:
            encoded = self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)
            whole = [[*e.ids, END_ID] for e in encoded]
            return np.array([i for ids in whole for i in ids], np.uint32), np.cumsum([len(ids) for ids in whole], dtype=np.int64)
        if len(self.numbers) > REMEMBERED:
            self._forget()
        joined = b" \xff ".join([*texts, b""])
        if b"<|" not in joined:  # Names of special tokens are matched with their letter case.
            joined = joined.lower()
        words = _apart(joined).split()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.fresh:
            self._learn()
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[places], ends[numbers == 0]


_WORKER: dict[int, TokenIds] = {}


def worker_tokens(definition: str) -> TokenIds:
    """The Python worker's own instance, kept from task to task."""
    key = hash(definition)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = TokenIds(definition)
    return _WORKER[key]
