"""Find licence statements with a positional index of rare words.

Every licence template is indexed by its highest-IDF words and their places in it; the document
frequencies come from the scanned corpus. In a file only those words are looked up. Each one says
where its template would have to start, the starts that a template's rare words agree on are
kept, and there its key phrase must stand word for word, with most of the template around it.
Everything happens inside a row, so nothing is shuffled but the document counts of the licence
words.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.texts import set_aside, words


class Template(NamedTuple):
    """A licence text as lower-case words; ``key`` is the part that must stand verbatim."""

    label: str
    text: str
    key: str


#: Short names; the whole phrase is the key.
NAMES = tuple(Template(label, phrase, phrase) for label, phrase in (
    ("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")))

#: Names of further licences, and the sentences by which licences grant, limit and disclaim. A longer
#: name is a template of its own, so "Attribution-NonCommercial 4.0" isn't taken for "Attribution 4.0".
STATEMENTS = tuple(Template(label, text, key or text) for label, text, key in (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy "
            "modify merge publish distribute sublicense and or sell copies of the software",
     "to deal in the software without restriction"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the software", "copies or substantial portions of the software"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", "you may not use this file except in compliance with the license"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
               "irrevocable copyright license", "each contributor hereby grants to you"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as "
            "published by the free software foundation", "gnu general public license"),
    ("lgpl", "gnu lesser general public license", None),
    ("agpl", "gnu affero general public license", None),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and "
            "the following disclaimer", "redistributions of source code must retain"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
            "the following disclaimer in the documentation and or other materials provided with the distribution",
     "redistributions in binary form must reproduce"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "distribute this software for any purpose"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("cc-by", "creative commons attribution 4 0", None), ("cc-by", "creative commons attribution 3 0", None),
    ("cc-by-sa", "creative commons attribution sharealike", None),
    ("cc-by-nc", "creative commons attribution noncommercial", None),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0", "cc0 1 0 universal", None),
))

#: Share of a template's words that must stand in their places.
MIN_SHARE = 0.6
#: Rare words by which a template is indexed; all of them must agree on its start.
RARE_WORDS = 2


def document_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` stands; one row per word comes back."""
    found = (documents.select(words(F.col("text")).alias("words"))
             .select(F.explode_outer(F.array_distinct(
                 F.filter("words", lambda w: w.isin(vocabulary)))).alias("word")))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: counts.get(w, 0) for w in vocabulary}


def _key_place(template: Template) -> int:
    """The first word of the key phrase, counted in the template."""
    all_words, key = template.text.split(), template.key.split()
    return next(i for i in range(len(all_words)) if all_words[i:i + len(key)] == key)


def _rare_places(template: Template, frequencies: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest words of the template's key phrase, each with its first place in the template."""
    key, start = template.key.split(), _key_place(template)
    rare = sorted(set(key), key=lambda w: (frequencies[w], w))[:RARE_WORDS]
    return [(w, start + key.index(w)) for w in rare]


def _postings(word: str, place: int) -> Column:
    """Where a template that has ``word`` at ``place`` would start, for each such word found."""
    return F.transform(F.filter("rare", lambda hit: hit["word"] == word),
                       lambda hit: hit["at"] - place)


def _places(template: Template, frequencies: dict[str, int]) -> Column:
    """Where the key phrase stands in ``words``: ``at``, and the ``share`` of the template there."""
    key, key_at = template.key.split(), _key_place(template)
    agreed = functools.reduce(F.array_intersect, [
        _postings(word, place) for word, place in _rare_places(template, frequencies)])
    phrase = F.array(*[F.lit(w) for w in key])
    starts = F.filter(F.transform(agreed, lambda s: s + key_at), lambda s: (s >= 0) & (
        F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == phrase))
    share = (lambda s: F.lit(1.0)) if template.key == template.text else (lambda s: _share(template, s))
    return F.transform(starts, lambda s: F.struct(s.alias("at"), share(s).alias("share")))


def _share(template: Template, start: Column) -> Column:
    """The share of the template's words that stand in their places around its key phrase."""
    said = F.split(F.lit(template.text), " ")
    begin, n_words = start - _key_place(template), len(template.text.split())
    hits = F.aggregate(F.sequence(F.lit(0), F.lit(n_words - 1)), F.lit(0), lambda n, i: n + F.coalesce(
        (F.get("words", begin + i) == F.get(said, i)).cast("int"), F.lit(0)))
    return hits / n_words


def scan_licences(documents: DataFrame, names: tuple[Template, ...] = NAMES,
                  statements: tuple[Template, ...] = STATEMENTS) -> DataFrame:
    """The documents with their licences added; columns named like the added ones are replaced.

    ``n_words`` words of the text; ``name_starts`` the places, in words from 0, where a short
    name stands; ``name_labels`` and ``labels`` the sorted labels by name alone and by name or
    statement, which must stand there for the most part; ``score`` how much of the best template
    stands in the text, 0 to 1. A null or empty text has no words, no labels and score 0. Repeated
    rows are answered alike.
    """
    templates = names + statements
    frequencies = document_frequencies(
        documents, sorted({w for t in templates for w in t.key.split()}))
    anchors = sorted({w for t in templates for w, _ in _rare_places(t, frequencies)})
    renamed, old = set_aside(documents, "words", "rare", "found")
    found = (renamed.withColumn("words", words(F.col("text")))
             .withColumn("rare", F.array_compact(F.transform("words", lambda w, i: F.when(
                 w.isin(anchors), F.struct(w.alias("word"), i.alias("at"))))))
             .withColumn("found", F.when(F.size("rare") > 0, F.array(
                 *[_places(t, frequencies) for t in templates]))))
    stands = lambda places: F.exists(places, lambda place: place["share"] >= MIN_SHARE)
    labels = lambda some: F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when(stands(F.get("found", F.lit(i))), F.lit(templates[i].label)) for i in some]))))
    named = F.flatten(F.slice("found", F.lit(1), F.lit(len(names))))
    return (found.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("name_starts", F.coalesce(F.transform(named, lambda place: place["at"]),
                                                  F.array().cast("array<int>")))
            .withColumn("name_labels", labels(range(len(names))))
            .withColumn("labels", labels(range(len(templates))))
            .withColumn("score", F.coalesce(F.array_max(F.transform(
                F.flatten("found"), lambda place: place["share"])), F.lit(0.0)))
            .drop("words", "rare", "found").withColumnsRenamed(old))
