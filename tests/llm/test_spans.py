"""Weak credential parts against comparing all pairs, and bank account numbers of every country.

All credentials and account numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from campaignkit.llm import personal_data, secret_scan

PIECES = ["user=bob", "login: amy1", "https://a.example/x", "s3://bucket", "Ab3" * 7, "password=hunter22", "AKIA" + "Q" * 16, "0af1" * 7, " ", "\n", "\n\n",
          " text ", "x" * 140, "client_id=AKIA" + "Z" * 18, "token: https://b.example/"]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Base spans, and weak ones with a complementary part in reach that overlap no base span."""
    t = text or ""
    patterns = {"assign": secret_scan.ASSIGN, "access": secret_scan.ACCESS, "hex": secret_scan.HEX, "identifier": secret_scan.IDENTIFIER,
                "token": secret_scan.TOKEN, "endpoint": secret_scan.ENDPOINT}
    parts = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, t, re.ASCII)
                   if kind != "assign" or len(m[2]) >= 6)
    ends = [m.start() for m in re.finditer(secret_scan.SCOPE_END, t)]
    base = [p for p in parts if p[1] < 3]

    def completes(a, b):
        roles = {secret_scan.KINDS[a[2]], secret_scan.KINDS[b[2]]}
        first, second = sorted((a, b))
        return "secret" in roles and len(roles) == 2 and second[0] - first[3] <= secret_scan.REACH \
            and not any(first[0] <= e < second[0] for e in ends)

    weak = [p for p in parts if p[1] > 2 and any(completes(p, q) for q in parts) and not any(s[0] < p[3] and p[0] < s[3] for s in base)]
    return [(kind, start, end) for start, _, kind, end in sorted(base + weak)]


def test_linked_parts_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", *("".join(rng.choices(PIECES, k=rng.randint(1, 14))) for _ in range(1500))]
    df = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "parts int, text string"))
    got = {r["parts"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in df.collect()}
    wrong = [(t, got[i], plain_spans(t)) for i, t in enumerate(texts) if got[i] != plain_spans(t)]
    assert not wrong, (len(wrong), min(wrong, key=lambda x: len(x[0] or "")))
    assert any(kind == "token" for found in got.values() for kind, _, _ in found)
    assert secret_scan.scan_secrets(df.select("text").limit(0)).count() == 0


def account(country: str, length: int, rng: random.Random) -> str:
    """An account number with right check digits."""
    body = "".join(rng.choices("0123456789ABCXYZ", k=length - 4))
    check = 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97
    return f"{country}{check:02}{body}"


@pytest.mark.parametrize("after", [" BIC GKCCBEBB", " today", "", ", 12"])
def test_bank_accounts(spark, after):
    rng = random.Random(5)
    numbers = [account(c, n, rng) for c, n in personal_data.IBAN_LENGTHS.items()] + ["BE68539007547034"]
    grouped = [" ".join(n[i:i + 4] for i in range(0, len(n), 4)) for n in numbers]
    wrong = [n[:-1] + ("1" if n[-1] != "1" else "2") for n in numbers]
    rows = [(True, n) for n in numbers + grouped] + [(False, n) for n in wrong]
    df = spark.createDataFrame([(valid, n, f"to {n}{after}") for valid, n in rows], "valid boolean, number string, text string")
    for r in personal_data.find_personal_data(df).collect():
        found = [(s["start"], s["end"]) for s in r["personal"] if s["kind"] == "iban"]
        assert found == ([(3, 3 + len(r["number"]))] if r["valid"] else []), r["text"]
