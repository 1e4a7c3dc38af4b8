"""Words of a text as bytes: the fast form that the batch operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLDED = bytes.maketrans(bytes(range(65, 91)) + _BREAKS, bytes(range(97, 123)) + b" " * len(_BREAKS))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased; characters beyond ASCII count as letters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


class WordNumbers(dict):
    """Numbers words from 0 in the order they are first looked up; ``fresh`` lists those not handled yet."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


def text_blocks(texts: Iterable[str | None], size: int = 8 << 20) -> Iterator[list[bytes]]:
    """UTF-8 texts in blocks of about ``size`` bytes, so that memory stays bounded; null counts as empty."""
    block, held = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if block and held + len(raw) > size:
            yield block
            block, held = [], 0
        block.append(raw)
        held += len(raw)
    if block:
        yield block
