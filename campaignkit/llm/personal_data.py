"""Finding and masking personal data: patterns propose, checksums confirm, context adjusts.

Regular expressions propose mail addresses, IP addresses, card numbers, phone
numbers, bank account numbers (IBAN) and short card numbers. Card numbers must
pass the Luhn check and bank accounts the mod-97 check. Words shortly before a
span, such as "card" or "call", raise its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.spans import count_kind, find, listed, once, spans, sweep
from campaignkit.llm.storage import free_name, read_corpus

# Possessive quantifiers and look-behinds keep long runs of digits or letters linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
SHORT_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Characters of a bank account number (IBAN) by country, as registered.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18,
    "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23,
    "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28,
    "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def _iban_pattern() -> str:
    """Country, check digits and as many characters as the country prescribes, in one run or in groups of four."""
    forms = []
    for length in sorted(set(IBAN_LENGTHS.values())):
        groups, rest = divmod(length - 4, 4)
        countries = "|".join(c for c, n in IBAN_LENGTHS.items() if n == length)
        forms.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


IBAN = _iban_pattern()

#: Kinds in the order in which they are listed at one place: score alone, and with a context word before.
BASE = ("email", "ip", "card", "phone")
RANK = {kind: rank for rank, kind in enumerate((*BASE, "iban", "short_card"))}
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.85, 1.0), "phone": (0.7, 0.95),
          "iban": (0.85, 1.0), "short_card": (0.3, 0.8)}
CONTEXT_WORDS = {
    "email": "mail|contact|write|kontakt|correo|courriel|adress",
    "ip": r"\bip\b|address|server|host|client|login",
    "card": "card|visa|credit|debit|pay|karte|tarjeta|carte",
    "phone": "phone|call|tel|mobile|fax|anruf|llam|appel",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "short_card": "card|visa|credit|debit|pay|karte|tarjeta|carte",
}
#: Spans with a lower score are not reported. All base kinds score higher even without context.
LEAST_SCORE = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check: from the right, every second one doubled."""
    digits = F.filter(F.split(F.reverse(_digits(text)), ""), lambda d: d != "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def passes_mod97(text: Column) -> Column:
    """Whether an IBAN passes its check: country and check digits moved last, letters as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    letters = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.aggregate(letters, F.lit(0), lambda rest, c: F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97)
                       .otherwise((rest * 10 + F.ascii(c) - 48) % 97)) == 1


def _scored(kind: str):
    plain, near = SCORES[kind]
    return lambda x: F.when(F.lower(x["before"]).rlike(CONTEXT_WORDS[kind]), near).otherwise(plain)


def _found(text: Column) -> dict[str, Column]:
    def digits_within(x: Column, least: int, most: int) -> Column:
        return F.length(_digits(x["match"])).between(least, most)

    return {
        "email": find(text, EMAIL),
        "ip": F.filter(find(text, IP), lambda x: x["match"].rlike(IP_VALID)),
        "card": F.filter(find(text, CARD), lambda x: passes_luhn(x["match"])),
        "phone": F.filter(find(text, PHONE), lambda x: digits_within(x, 10, 15)),
        "iban": F.filter(find(text, IBAN), lambda x: passes_mod97(x["match"])),
        "short_card": F.filter(find(text, SHORT_CARD), lambda x: passes_luhn(x["match"])),
    }


def find_personal_data(docs: DataFrame, text_column: str = "text", to: str = "personal") -> DataFrame:
    """Add ``to``: the personal-data spans of each text, in order, with kind, place and score.

    Spans of different kinds may overlap. A null or empty text has none, an
    empty table gives an empty one, and long texts are searched whole. Other
    columns pass through, repeated rows included; ``to`` replaces a column of
    that name.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != to.lower()]
    text = free_name(docs, "scanned")
    df = docs.withColumn(text, F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")))
    every = F.concat(*(spans(x, kind, RANK[kind], _scored(kind)) for kind, x in _found(F.col(text)).items()))
    return once(df.select(*kept, text), **{to: F.array_sort(F.filter(every, lambda s: s["score"] >= LEAST_SCORE))}).drop(text)


def mask_spans(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans by the first one's.

    ``text`` and ``found`` must be columns, not longer expressions: they are used for every span.
    """
    pieces = sweep(
        found, F.lit(0), lambda at, s: F.greatest(at, s["end"]),
        lambda at, s: F.when(s["start"] >= at, F.concat(
            F.substr(text, at + 1, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""), "string")
    last = F.array_max(F.transform(found, lambda s: s["end"]))
    return F.when(F.size(found) > 0, F.concat(F.array_join(pieces, ""), F.substr(text, last + 1))).otherwise(text)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text masked; a null text stays null, all rows stay."""
    found = free_name(docs, "personal")
    df = find_personal_data(docs, text_column, found)
    text = F.col(f"`{text_column}`")
    return df.select(*(mask_spans(text, F.col(found)).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, and all spans."""
    df = find_personal_data(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "personal")
    df = once(df, base=F.filter("personal", lambda s: s["kind"].isin(*BASE)))
    return df.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in BASE),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"),
        F.array_max(F.transform("personal", lambda s: s["score"])).alias("top_score"))
