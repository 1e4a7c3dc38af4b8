"""Finding licence notices by a positional index of their rarest words.

Each licence has one or more template sentences. The words of the templates are
counted over all texts; the rarest words of each template, with their places in
it, form the index. A text's rare words are looked up, and postings that agree
on where the template would start ("relative position") propose a place. The
place counts when the template's key phrase stands there word for word, and its
score is the share of template words found at their places.

Texts are compared as lower-case words of letters and digits (only A-Z are
lower-cased; characters beyond ASCII count as letters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.spans import once, sweep
from campaignkit.llm.storage import free_name, read_corpus

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, template sentence, key phrase that must stand in it).
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "for any purpose with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", "attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international", "attribution sharealike"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international", "attribution noderivatives"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international", "attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international", "attribution noncommercial noderivatives"),
    ("epl", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    # Short names in the header of a source file.
    *((name, f"spdx license identifier {name}", f"license identifier {name}")
      for name in ("mit", "apache", "bsd", "gpl", "lgpl", "agpl", "mpl", "isc", "epl", "unlicense")),
]
#: Words that, right behind a key phrase, make it the name of another licence.
OTHER_LICENSE = {
    "creative commons attribution": ["noncommercial", "sharealike", "noderivatives"],
    "attribution noncommercial": ["sharealike", "noderivatives"],
}

#: Postings for each template, rarest words first, and how many must agree on its place.
INDEXED_WORDS, AGREEING = 4, 2
#: Share of template words that must stand at their places.
LEAST_SCORE = 0.5


def _words(text: Column) -> Column:
    # Splitting at the breaks is much faster than extracting every word.
    return F.array_remove(F.split(text, BREAKS), "")


def word_rarity(docs: DataFrame, text_column: str = "text") -> dict[str, int]:
    """In how many texts each template word occurs.

    The result has one entry per distinct template word, whatever the size of ``docs``.
    """
    vocabulary = sorted({w for _, sentence, _ in TEMPLATES for w in sentence.split()})
    known = F.array(*(F.lit(w) for w in vocabulary))
    words = docs.select(F.explode(F.array_intersect(_words(F.lower(F.col(f"`{text_column}`").cast("string"))), known)).alias("word"))
    counts = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    return {w: counts.get(w, 0) for w in vocabulary}


def template_index(rarity: dict[str, int]) -> list[tuple[str, int, int]]:
    """Postings (word, template number, place) of each template's rarest words.

    Those of the key phrase come first, so every place with the phrase is proposed.
    """
    postings = []
    for number, (_, sentence, key) in enumerate(TEMPLATES):
        places = sorted(enumerate(sentence.split()), key=lambda x: (rarity[x[1]], x[0]))
        start = key_place(sentence, key)
        inside = [x for x in places if start <= x[0] < start + len(key.split())][:AGREEING]
        rest = [x for x in places if x not in inside]
        postings += [(word, number, place) for place, word in [*inside, *rest][:INDEXED_WORDS]]
    return postings


def key_place(sentence: str, key: str) -> int:
    """The word of the template at which its key phrase starts."""
    words, phrase = sentence.split(), key.split()
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def find_licenses(docs: DataFrame, text_column: str = "text", to: str = "licenses",
                  rarity: dict[str, int] | None = None) -> DataFrame:
    """Add ``to``: number of words, places of the base phrases, and licences found by template.

    A struct of ``n_words``, ``phrases`` (label, first word and length of each
    place), and ``matches`` (label, first word, score), in order of place.
    ``rarity`` defaults to the counts over ``docs`` itself. A null or empty text
    has no words, an empty table gives an empty one, and long texts are read whole. Other columns pass through, repeated rows included; ``to``
    replaces a column of that name.
    """
    rarity = rarity or word_rarity(docs, text_column)
    postings = template_index(rarity)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != to.lower()]
    count_name, words_name, hits_name, places_name = (free_name(docs, n) for n in ("word_count", "words", "hits", "places"))
    words, hits, places = F.col(words_name), F.col(hits_name), F.col(places_name)
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    # Every notice holds the rarest word of its key phrase, so only texts with such a word are searched.
    needed = {min(p.split(), key=lambda w: (rarity.get(w, 0), w)) for p in [*PHRASES, *(key for _, _, key in TEMPLATES)]}
    searched = text.rlike(f"(?<![A-Za-z0-9])(?i:{'|'.join(sorted(needed))})(?![A-Za-z0-9])")
    df = once(docs, **{count_name: F.size(_words(text)).cast("long"),
                       words_name: F.when(searched, _words(F.translate(text, UPPER, LOWER))).otherwise(F.array().cast("array<string>"))})

    wanted = sorted({w for w, _, _ in postings} | {p.split()[0] for p in PHRASES})
    df = once(df, **{hits_name: F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(*wanted), F.struct(i.alias("at"), w.alias("word")))),
        lambda x: x.isNotNull())})

    def stands(at: Column, phrase: list[str]) -> Column:
        """Whether the words of ``phrase`` stand one after another from ``at``."""
        same = F.lit(True)
        for i, word in enumerate(phrase):
            same = same & F.coalesce(F.get(words, at + i) == word, F.lit(False))
        return same

    def labelled(x: Column) -> Column:
        name = F.lit(None).cast("string")
        length = F.lit(0)
        for phrase, own in PHRASES.items():
            here = (x["word"] == phrase.split()[0]) & stands(x["at"], phrase.split())
            name, length = F.when(here, own).otherwise(name), F.when(here, len(phrase.split())).otherwise(length)
        return F.struct(x["at"].alias("at"), length.alias("length"), name.alias("label"))

    phrases = F.filter(F.transform(hits, labelled), lambda x: x["label"].isNotNull())

    # Where each template would start if the word is in its indexed place; agreeing postings lie side by side once sorted.
    index = F.array(*(F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(p).alias("place"))
                      for w, t, p in postings))
    starts = F.array_sort(F.flatten(F.transform(hits, lambda x: F.transform(
        F.filter(index, lambda p: p["word"] == x["word"]),
        lambda p: F.struct(p["template"].alias("template"), (x["at"] - p["place"]).alias("at"))))))
    # Each group of equal starts is taken once, when enough postings have agreed.
    agreed = sweep(
        starts, F.struct(F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(0).alias("n")),
        lambda s, x: F.struct(x["template"].alias("template"), x["at"].alias("at"), F.when(
            (s["template"] == x["template"]) & (s["at"] == x["at"]), s["n"] + 1).otherwise(1).alias("n")),
        lambda s, x: F.when((s["template"] == x["template"]) & (s["at"] == x["at"]) & (s["n"] == AGREEING - 1), x),
        "struct<template:int,at:int>")
    df = once(df, **{places_name: F.filter(agreed, lambda x: x.isNotNull())})

    def judged(x: Column) -> Column:
        name, key_stands, share = F.lit(None).cast("string"), F.lit(False), F.lit(0.0)
        for number, (own, sentence, key) in enumerate(TEMPLATES):
            this, template = x["template"] == number, sentence.split()
            place = key_place(sentence, key)
            own_name = stands(x["at"] + place, key.split())
            if key in OTHER_LICENSE:
                after = F.get(words, x["at"] + place + len(key.split()))
                own_name = own_name & ~F.coalesce(after.isin(*OTHER_LICENSE[key]), F.lit(False))
            found = sum((F.when(F.get(words, x["at"] + i) == w, 1).otherwise(0) for i, w in enumerate(template)), F.lit(0))
            name = F.when(this, own).otherwise(name)
            key_stands = F.when(this, own_name).otherwise(key_stands)
            share = F.when(this, found / len(template)).otherwise(share)
        return F.when(key_stands & (share >= LEAST_SCORE), F.struct(
            F.greatest(x["at"], F.lit(0)).alias("at"), name.alias("label"), share.alias("score")))

    matches = F.array_sort(F.filter(F.transform(places, judged), lambda x: x.isNotNull()))
    return df.select(*kept, F.struct(F.col(count_name).alias("n_words"), phrases.alias("phrases"),
                                     matches.alias("matches")).alias(to))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: places of the base phrases, labels and the best score."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    df = find_licenses(docs).select("doc_id", "licenses.*")
    df = once(df, base=F.array_distinct(F.transform("phrases", lambda x: x["label"])),
              found=F.transform("matches", lambda x: x["label"]))
    return df.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["at"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["at"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "found")), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("matches", lambda x: x["score"])), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))
