"""License notices in documents, found by an exact set-similarity join.

A notice counts as found in a text block that holds a given share of its
distinct words.  Blocks and notices are sets of words in one global order,
rarest first.  Two sets that share enough words must share one near their
start (prefix filter), must both be large enough (length filter), and must have
enough words left behind the first shared one (positional filter).  What passes
is counted exactly.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.stored import store

# Phrases that name a license wherever their words stand side by side.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wording of common license notices.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction including without limitation the rights to "
           "use copy modify merge publish distribute sublicense and or sell copies of the software",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "gpl": "licensed under the gnu general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
             "not distributed with this file you can obtain one at",
    "creative-commons": "this work is licensed under the creative commons attribution international license",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A blank line ends a block; so does any line end beside a line too long to be wrapped text.
BLOCK_END = r"\n[ \t\r]*\n|\n(?<=[^\n]{100}\n)|\n(?=[^\n]{100})"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, NOT_WORD), "")


def ordered(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named in each document, by phrase and by notice.

    Returns the id, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last of these, null
    without), ``base_labels`` (of phrases), ``labels`` (of notices too) and
    ``score``: the largest share of a phrase or notice found, or 0 below
    ``threshold``.  Words are runs of digits, letters and non-ASCII characters,
    in any case.  A null text counts as empty; every row gets its own result,
    also where ids are missing or repeated.  ``phrases`` and ``notices`` are
    small: every task holds them.
    """
    phrase_words = [(phrase.split(), label) for phrase, label in phrases.items()]
    notice_words = [(sorted(set(text.split())), label) for label, text in notices.items()]
    vocabulary = sorted({word for words, _ in notice_words for word in words})
    need = [math.ceil(threshold * len(words) - 1e-9) for words, _ in notice_words]

    def places(words: list[str]) -> Column:
        """Where the words of a phrase stand side by side."""
        return F.filter("starts", lambda at: reduce(
            lambda a, b: a & b, (F.get("words", at + k) == word for k, word in enumerate(words))))

    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    firsts = sorted({words[0] for words, _ in phrase_words})
    rows = store(
        docs.select(F.col(id_col).alias("id"), F.transform(F.split(text, BLOCK_END), words_of).alias("blocks"))
        .select("id", F.flatten("blocks").alias("words"),
                # Words outside all notices never match.
                F.filter(F.transform("blocks", lambda b: F.array_intersect(b, ordered(vocabulary))),
                         lambda b: F.size(b) >= min(need)).alias("blocks"))
        .select("*", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(firsts), i))).alias("starts"))
        .select("id", "blocks", F.size("words").cast("long").alias("n_words"),
                F.array(*(F.struct(places(words).alias("at"), F.lit(label).alias("label")) for words, label in phrase_words))
                .alias("found"))
        .select(F.monotonically_increasing_id().alias("row"), "id", "blocks", "n_words",
                F.flatten(F.col("found.at")).alias("at"),
                F.filter("found", lambda f: F.size(f.at) > 0).label.alias("base")), "license_words")

    # The global order; no more rows than the notices have words.
    counted = rows.select(F.explode(F.flatten("blocks")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    count = {row.word: row.n for row in counted.collect()}
    order = sorted(vocabulary, key=lambda word: (count.get(word, 0), word))
    starts = [(words[at], at, len(words), least, words, label)
              for (given, label), least in zip(notice_words, need)
              for words in [sorted(given, key=order.index)] for at in range(len(words) - least + 1)]
    sides = docs.sparkSession.createDataFrame(
        starts, "word string, at int, size int, need int, notice array<string>, label string")

    blocks = (rows.select("row", F.explode("blocks").alias("block"))
              .select("row", F.array_intersect(ordered(order), "block").alias("block"))
              .withColumn("length", F.size("block")))
    # Bounded by the notices given.
    meets = (blocks.select("*", F.posexplode(F.slice("block", F.lit(1), F.col("length") - min(need) + 1)).alias("pos", "word"))
             .join(F.broadcast(sides), "word")
             .where((F.col("length") >= F.col("need"))
                    & (1 + F.least(F.col("size") - 1 - F.col("at"), F.col("length") - 1 - F.col("pos")) >= F.col("need"))))
    matched = (meets.withColumn("common", F.size(F.array_intersect("block", "notice")))
               .where("common >= need")
               .groupBy("row").agg(F.collect_set("label").alias("more"), F.max(F.col("common") / F.col("size")).alias("share")))

    none = F.array().cast("array<string>")
    return rows.join(matched, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"), F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
