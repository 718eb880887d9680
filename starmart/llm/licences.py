"""Find licence notices with a positional index of rare licence words.

The index holds, for each notice template, the positions of its rarest words: those
with the highest inverse document frequency over the templates and common prose.  A
file's own rare licence words are looked up in it; each pair of a file position and a
template position votes for the shift between the two, and the shift with the most
votes shows where the template would lie in the file.  A label is given when enough of
the template's rare words agree on one shift and its key phrase stands exactly where
that shift puts it.  Short plain phrases such as "mit license" give their label by
themselves, and so does a line that names the licence by its SPDX identifier.

Everything is a DataFrame expression.  A NULL text has no words and no labels; repeated
rows are judged alike.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import ascii_lower, let, pieces, text_or_empty

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label -> (opening words of the public notice, phrase that must be there)
TEMPLATES = {
    "agpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
        "general public license as published by the free software foundation",
        "gnu affero general public license",
    ),
    "apache": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license",
        "may not use this file except in compliance",
    ),
    "boost": (
        "boost software license version 1 0 permission is hereby granted free of charge to any person or organization "
        "obtaining a copy of the software and accompanying documentation covered by this license",
        "boost software license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "source and binary forms",
    ),
    "cc-by": (
        "this work is licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution",
    ),
    "cc-by-sa": (
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        "creative commons attribution sharealike",
    ),
    "cc0": (
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related",
    ),
    "epl": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "eclipse public license",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        "gnu general public license",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
    ),
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation",
        "gnu lesser general public license",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain anyone is free to copy modify "
        "publish use compile sell or distribute this software",
        "free and unencumbered software",
    ),
    "zlib": (
        "in no event will the authors be held liable for any damages arising from the use of this software permission is "
        "granted to anyone to use this software for any purpose including commercial applications and to alter it",
        "including commercial applications",
    ),
}
# a key phrase followed by one of these words names another licence
OTHER_LICENCE = {"cc-by": ["sharealike", "share", "noncommercial", "noderivatives", "noderivs"]}
# what follows "SPDX-License-Identifier:", up to the first mark between words
IDENTIFIED = "spdx license identifier"
IDENTIFIERS = {
    "0bsd": "bsd", "agpl": "agpl", "apache": "apache", "bsd": "bsd", "bsl": "boost", "cc0": "cc0", "epl": "epl", "gpl": "gpl",
    "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}
# words of ordinary prose, which say nothing about a licence
COMMON = set("a an and any are as at be by can code for free from in is it may met not of on or that the this to under use with you your".split())
MIN_AGREEMENT = 0.6


def rare_postings(templates: dict[str, tuple[str, str]]) -> dict[str, list[tuple[str, int]]]:
    """Positions of each template's words that at most three templates share, common prose left out."""
    spread = Counter(w for text, _ in templates.values() for w in set(text.split()))
    least_idf = math.log(len(templates) / 3)
    return {
        label: [
            (w, i)
            for i, w in enumerate(text.split())
            if w not in COMMON and not w.isdigit() and math.log(len(templates) / spread[w]) >= least_idf
        ]
        for label, (text, _) in templates.items()
    }


def _stands_at(words: Column, position: Column, phrase: str) -> Column:
    parts = phrase.split()
    inside = F.slice(words, F.greatest(position, F.lit(0)) + 1, F.lit(len(parts)))
    return (position >= 0) & (inside == F.array(*[F.lit(p) for p in parts]))


def _best_shift(hits: Column, postings: list[tuple[str, int]]) -> Column:
    """``(votes, shift)`` of the shift on which most rare words agree."""
    index = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(i).alias("i")) for w, i in postings])
    shifts = F.flatten(
        F.transform(hits, lambda h: F.transform(F.filter(index, lambda p: p["w"] == h["w"]), lambda p: h["i"] - p["i"]))
    )
    start = F.struct(*[F.lit(0).alias(n) for n in ("votes", "shift", "run", "at")])

    def step(s: Column, x: Column) -> Column:
        run = F.when((s["run"] > 0) & (s["at"] == x), s["run"] + 1).otherwise(F.lit(1))
        better = run > s["votes"]
        return F.struct(
            F.when(better, run).otherwise(s["votes"]).alias("votes"),
            F.when(better, x).otherwise(s["shift"]).alias("shift"),
            run.alias("run"),
            x.alias("at"),
        )

    return F.aggregate(F.sort_array(shifts), start, step)


def _phrase_places(words: Column, hits: Column, phrase: str) -> Column:
    found = F.filter(hits, lambda h: (h["w"] == phrase.split()[0]) & _stands_at(words, h["i"], phrase))
    return F.transform(found, lambda h: h["i"])


def _match(words: Column, hits: Column, label: str, text: str, key: str, postings: list[tuple[str, int]]) -> Column:
    """Share of the template's rare words that agree on a place, and its label if that is enough."""
    key_at = text[: text.index(key)].count(" ")

    def verify(best: Column) -> Column:
        enough = best["votes"] >= MIN_AGREEMENT * len(postings)
        there = enough & _stands_at(words, best["shift"] + key_at, key)
        if others := OTHER_LICENCE.get(label):
            there &= ~F.coalesce(F.get(words, best["shift"] + key_at + len(key.split())).isin(others), F.lit(False))
        return F.struct((best["votes"] / len(postings)).alias("score"), F.when(there, F.lit(label)).alias("label"))

    return let(_best_shift(hits, postings), verify)


def _identified(words: Column, hits: Column) -> Column:
    """Labels of the licences that SPDX lines name."""
    names = F.create_map(*[F.lit(x) for pair in IDENTIFIERS.items() for x in pair])

    def label(place: Column) -> Column:
        first, second, third = (F.get(words, place + len(IDENTIFIED.split()) + i) for i in range(3))
        attribution = F.when((first == "cc") & (second == "by") & (third == "sa"), "cc-by-sa").when(
            (first == "cc") & (second == "by") & ~F.coalesce(third.isin("nc", "nd"), F.lit(False)), "cc-by"
        )
        return F.coalesce(attribution, F.try_element_at(names, first))

    return F.array_compact(F.transform(_phrase_places(words, hits, IDENTIFIED), label))


def find_licences(docs: DataFrame, templates: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with one more column ``licence``.

    It holds ``n_words``; the word positions ``places`` of the plain phrases; the
    ``base_labels`` those give; all ``labels``; and ``score``, 1 where a plain phrase
    or an SPDX identifier stands and otherwise the largest share of a template's rare words found in place.  Label lists are distinct and sorted.
    """
    templates = TEMPLATES if templates is None else templates
    postings = rare_postings(templates)
    rare = sorted({w for p in postings.values() for w, _ in p} | {p.split()[0] for p in [*PHRASES, IDENTIFIED]})
    words = pieces(ascii_lower(text_or_empty()), SEPARATORS)

    def judge(w: Column, hits: Column) -> Column:
        places = {phrase: _phrase_places(w, hits, phrase) for phrase in PHRASES}
        no_labels = F.array().cast("array<string>")
        base = F.concat(*[F.when(F.size(places[p]) > 0, F.array(F.lit(v))).otherwise(no_labels) for p, v in PHRASES.items()])
        named = F.concat(base, _identified(w, hits))
        matches = F.array(*[_match(w, hits, label, *templates[label], postings[label]) for label in templates])
        return let(
            matches,
            lambda m: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.sort_array(F.concat(*places.values())).alias("places"),
                F.array_sort(F.array_distinct(base)).alias("base_labels"),
                F.array_sort(F.array_distinct(F.concat(named, F.array_compact(F.transform(m, lambda x: x["label"]))))).alias("labels"),
                F.when(F.size(named) > 0, F.lit(1.0)).otherwise(F.array_max(F.transform(m, lambda x: x["score"]))).alias("score"),
            ),
        )

    def look_up(w: Column) -> Column:
        numbered = F.transform(w, lambda x, i: F.when(x.isin(rare), F.struct(x.alias("w"), i.alias("i"))))
        none = F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.array().cast("array<int>").alias("places"),
            F.array().cast("array<string>").alias("base_labels"),
            F.array().cast("array<string>").alias("labels"),
            F.lit(0.0).alias("score"),
        )
        return let(F.array_compact(numbered), lambda hits: F.when(F.size(hits) > 0, judge(w, hits)).otherwise(none))

    return docs.withColumn("licence", let(words, look_up))


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document its words, plain phrases and labels, without its text."""
    found = F.col("licence")
    return find_licences(docs.select("doc_id", "text")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(found["places"]).cast("long").alias("n_base"),
        F.array_min(found["places"]).cast("long").alias("first_word"),
        F.array_max(found["places"]).cast("long").alias("last_word"),
        F.array_join(found["base_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"),
        found["score"].alias("score"),
    )
