"""Plain single-machine versions of the corpus operators, written for clarity, to compare with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def lower_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(found: list[tuple[int, int, str, int]]) -> str:
    """Spans as (start, rank, kind, end)."""
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found)).encode()).hexdigest()


def _spans(text, rank, kind, pattern, passes, flags=0):
    return [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if passes(m)]


def secrets(text: str | None) -> tuple:
    t = text or ""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))"""
    kinds = [
        _spans(t, 0, "assign", assign, lambda m: len(m[2]) >= 6, re.IGNORECASE | re.ASCII),
        _spans(t, 1, "access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        _spans(t, 2, "hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    return (*map(len, kinds), digest(sum(kinds, [])))


def luhn(text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> tuple:
    t = text or ""

    def digits(m):
        return len(re.sub("[^0-9]", "", m[0]))

    kinds = [
        _spans(t, 0, "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        _spans(t, 1, "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        _spans(t, 2, "card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= digits(m) <= 19 and luhn(m[0])),
        _spans(t, 3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= digits(m) <= 15),
    ]
    return (*map(len, kinds), digest(sum(kinds, [])))


def simhash(text: str | None) -> str:
    words = spaced_words((text or "").translate(UPPER))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    ones = Counter()
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        ones.update(b for b in range(64) if h >> b & 1)
    return f"{sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles)):016x}"


def components(prints: list[str], distance: int = 2) -> dict[str, str]:
    """For each fingerprint the smallest one that is reachable."""
    values = sorted(set(prints))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (int(a, 16) ^ int(b, 16)).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def licenses(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels."""
    words = lower_words(text)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    hits = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in hits]
    return len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in hits}))


def overlaps(texts: dict, benchmark: list[tuple[str, str | None]]) -> dict:
    """For each key: n_words, n_hit, n_items, items_sha256, contaminated."""
    windows: dict[tuple, set] = {}
    for item, text in benchmark:
        words = lower_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    widths, result = {len(w) for w in windows}, {}
    for key, text in texts.items():
        words, hit, items = lower_words(text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                found = windows.get(tuple(words[i:i + width]))
                if found:
                    hit.update(range(i, i + width))
                    items |= found
        result[key] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                       len(hit) > 0 and 20 * len(hit) >= len(words))
    return result


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    words, lines = spaced_words(text), [x for x in (text or "").split("\n") if spaced_words(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def perplexities(texts: list[str]) -> list[float]:
    """Perplexity of each text by a modified Kneser-Ney model of three-word runs, counted in the texts whose CRC-32 has the other last bit."""
    runs = [[tuple(w[i:i + 3]) for i in range(len(w) - 2)] for w in ([None, None, *spaced_words(t)] for t in texts)]
    half = [zlib.crc32(t.encode()) % 2 for t in texts]
    vocabulary = len({r[-1] for rs in runs for r in rs})

    def model(h):
        counts = {3: Counter(r for rs, x in zip(runs, half) if x == h for r in rs)}
        for size in (2, 1):
            counts[size] = Counter()
            for r, n in counts[size + 1].items():
                counts[size][r[1:]] += n if r[1] is None else 1
        cuts = {}
        for size, c in counts.items():
            kinds = [max(1, sum(n == k for n in c.values())) for k in (1, 2, 3, 4)]
            y = kinds[0] / (kinds[0] + 2 * kinds[1])
            cuts[size] = [0.0, *(min(max(k - (k + 1) * y * kinds[k] / kinds[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

        def p(run):
            if not run:
                return 1 / vocabulary
            c, cut = counts[len(run)], cuts[len(run)]
            after = [n for r, n in c.items() if r[:-1] == run[:-1]]
            if not after:
                return p(run[1:])
            n = c[run]
            return (n - cut[min(n, 3)] + sum(cut[min(x, 3)] for x in after) * p(run[1:])) / sum(after)
        return {r: p(r) for rs in runs for r in rs}

    models = [model(0), model(1)]
    return [math.exp(-sum(math.log(models[1 - h][r]) for r in rs) / len(rs)) for rs, h in zip(runs, half)]
