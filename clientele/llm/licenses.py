"""Finding licence texts with a positional index of their rare words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.text_arrays import settled

# Lower-case letters, digits and everything outside ASCII form words; A-Z count as a-z.
NON_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Short names of licences, which count wherever they stand word for word: label, words.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Longer wordings: label, template, and the phrase in it that must be there word for word.
TEMPLATES = [
    ("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
# Share of a template's words that must stand at their places.
MIN_COVERAGE = 0.8


def build_index() -> tuple[list[dict], dict[str, list[int]]]:
    """Templates, and the postings of each template's rarest key-phrase word (highest inverse
    document frequency over the templates)."""
    rows = [(label, words, words, True) for label, words in NAMES] + [(*x, False) for x in TEMPLATES]
    seen = Counter(w for _, text, _, _ in rows for w in set(text.split()))
    idf = {w: math.log(len(rows) / n) for w, n in seen.items()}
    templates, postings = [], defaultdict(list)
    for k, (label, text, phrase, is_name) in enumerate(rows):
        words, key = text.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = max(range(at, at + len(key)), key=lambda i: (idf[words[i]], -i))
        templates.append({"label": label, "words": words, "key_start": at, "key_end": at + len(key), "rare": rare, "is_name": is_name})
        postings[words[rare]].append(k)
    return templates, dict(postings)


def scan_licenses(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence wordings in every text: ``doc_id``, ``n_words`` and ``matches``.

    ``matches`` holds a struct for each place where a wording stands: ``start`` (its first word, from
    0), ``label``, ``is_name`` (a short name rather than a longer wording) and ``coverage`` (share of
    the template's words found at their places). Each text is searched for the rare words of the
    index only; a hit fixes where the whole template would lie, and its other words are compared
    there. Null and empty texts have no words or matches; repeated rows each get their result; other
    columns are left out. Nothing is shuffled.
    """
    templates, postings = build_index()

    def place(words: Column, hit: Column, template: dict) -> Column:
        """The template laid over the text so that its rare word falls on ``hit``."""
        start = hit - template["rare"]
        same = [F.translate(F.get(words, start + i), UPPER, LOWER) == w for i, w in enumerate(template["words"])]
        key = same[template["key_start"]]
        for x in same[template["key_start"] + 1:template["key_end"]]:
            key = key & x
        found = sum((F.coalesce(x, F.lit(False)).cast("int") for x in same), F.lit(0)) / len(same)
        match = F.struct(start.alias("start"), F.lit(template["label"]).alias("label"), F.lit(template["is_name"]).alias("is_name"), found.alias("coverage"))
        return F.when(key & (found >= MIN_COVERAGE), match)

    def places(words: Column, hit: Column) -> Column:
        word, found = F.lower(F.get(words, hit)), None
        for rare, ks in postings.items():
            here = F.array(*(place(words, hit, templates[k]) for k in ks))
            found = F.when(word == rare, here) if found is None else found.when(word == rare, here)
        return F.array_compact(found)

    content = F.coalesce(F.col(text), F.lit(""))
    split = df.select(F.col(doc_id).alias("doc_id"), F.array_remove(F.split(content, NON_WORDS), "").alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(F.lower(w).isin(*postings), i)), lambda i: i.isNotNull())
    return settled(split.select("doc_id", "words", hits.alias("hits")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.flatten(F.transform("hits", lambda i: places(F.col("words"), i))).alias("matches")))
