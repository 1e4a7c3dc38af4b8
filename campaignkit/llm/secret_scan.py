"""Finding credentials in texts, and weak parts of them that only count together.

Assignments to words like ``password``, cloud access keys and long runs of hex
digits are reported wherever they stand. A user name, a random-looking token or
a service address alone says little; each is reported only when a part that
completes it stands in the same scope. A scope ends at a blank line, and parts
link over at most ``REACH`` code points. The link is an interval join of the
parts of one text: they are sorted by position and swept once in each direction,
so the work grows with the number of parts and never pairs them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.spans import count_kind, find, listed, once, spans, sweep
from campaignkit.llm.storage import free_name, read_corpus

REACH = 300

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

IDENTIFIER = (r"""(?<![A-Za-z0-9])(?i:client_?id|user_?name|user|login|account_?id|key_?id)["']?\x20*[:=]\x20*"""
              r"""["']?[A-Za-z0-9@._-]{3,}""")
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\x22'<>]{3,}"
SCOPE_END = r"\n[\x20\t\r]*+\n"

#: The order of kinds that start at the same place. Which part each kind can play in a credential.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "token": "secret", "endpoint": "endpoint"}
RANK = {kind: rank for rank, kind in enumerate(KINDS)}
BASE, WEAK = ("assign", "access", "hex"), ("identifier", "token", "endpoint")
BREAK = "break"


ALONE, LINKED, COVERED = 0, 1, 2


def _partners(parts: Column, forwards: bool) -> Column:
    """What comes before each part in the sweep's direction.

    ``COVERED`` by a base span that reaches into it, else ``LINKED`` to a part shortly before that completes it, else ``ALONE``.
    """
    far = -(1 << 30)
    near_edge, far_edge = ("start", "end") if forwards else ("end", "start")
    sign = 1 if forwards else -1

    def role(kind: Column) -> Column:
        return F.when(kind.isin("access", "identifier"), "identifier").when(kind == "endpoint", "endpoint").otherwise("secret")

    def step(state: Column, part: Column) -> Column:
        place = part[far_edge] * sign
        return F.struct(*(
            F.when(part["kind"] == BREAK, F.lit(far)).when(role(part["kind"]) == name, F.greatest(state[name], place))
            .otherwise(state[name]).alias(name) for name in ("identifier", "secret", "endpoint")),
            F.when(part["kind"].isin(*BASE), F.greatest(state["base"], place)).otherwise(state["base"]).alias("base"))

    def emit(state: Column, part: Column) -> Column:
        here, own = part[near_edge] * sign - REACH, role(part["kind"])
        secret, other = state["secret"] >= here, (state["identifier"] >= here) | (state["endpoint"] >= here)
        return F.when(part["kind"] == BREAK, ALONE).when(state["base"] > part[near_edge] * sign, COVERED).when(
            F.when(own == "secret", other).otherwise(secret), LINKED).otherwise(ALONE)

    nothing = F.struct(*(F.lit(far).alias(name) for name in ("identifier", "secret", "endpoint", "base")))
    return sweep(parts, nothing, step, emit, "int")


def scan_secrets(docs: DataFrame, text_column: str = "text", to: str = "secrets") -> DataFrame:
    """Add ``to``: the credential spans of each text, in order, as an array of spans.

    Base kinds (``assign``, ``access``, ``hex``) have score 1. Weak kinds
    (``identifier``, ``token``, ``endpoint``) have score 0.5 and appear only
    beside a complementary part: a secret next to an identifier or an endpoint,
    or the reverse. A null or empty text has no spans, an empty table gives an
    empty one, and long texts take time in proportion to their length. Other columns pass
    through, repeated rows included; ``to`` replaces a column of that name.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != to.lower()]
    text, parts, strong = (free_name(docs, n) for n in ("scanned", "parts", "strong"))
    df = docs.withColumn(text, F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")))
    t = F.col(text)
    assigned = F.filter(find(t, ASSIGN), lambda x: F.length(F.regexp_extract(x["match"], ASSIGNED_VALUE, 1)) >= 6)
    found = {"assign": assigned, "access": find(t, ACCESS), "hex": find(t, HEX)}
    df = once(df, **{strong: F.array_sort(F.concat(*(spans(f, k, RANK[k]) for k, f in found.items())))})
    weak = {"identifier": IDENTIFIER, "token": TOKEN, "endpoint": ENDPOINT}
    candidates = F.concat(*(spans(find(t, p), k, RANK[k], 0.5) for k, p in weak.items()))
    # Scope ends matter only where there are weak candidates.
    breaks = F.when(F.size(candidates) > 0, spans(find(t, SCOPE_END), BREAK, len(RANK)))
    df = once(df, **{parts: F.when(t.rlike("|".join(weak.values())),
                                   F.array_sort(F.concat(F.col(strong), candidates, breaks)))})
    forwards = _partners(F.col(parts), True)
    backwards = F.reverse(_partners(F.reverse(F.col(parts)), False))
    # A weak part that overlaps a base span says nothing new.
    linked = F.zip_with(F.col(parts), F.zip_with(forwards, backwards, lambda a, b: F.greatest(a, b)),
                        lambda part, found: F.when(part["kind"].isin(*WEAK) & (found == LINKED), part))
    linked = F.filter(linked, lambda part: part.isNotNull())
    secrets = F.coalesce(F.array_sort(F.concat(F.col(strong), linked)), F.col(strong))
    return df.select(*kept, secrets.alias(to))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the base spans, and all spans."""
    df = scan_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    df = once(df, base=F.filter("secrets", lambda s: s["kind"].isin(*BASE)))
    return df.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in BASE),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size("base")).cast("long").alias("n_linked"))
