"""Finds licence texts in documents by diagonal voting.

Every run of k words in a document votes for the places where the same run
stands in a licence template. Votes of one copy lie on one diagonal: the
document position minus the template position is constant. Words put in or left
out move the rest of the copy to a neighbouring diagonal, so neighbours are
merged before a span is checked for how many of the template's words it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.llm.common import ascii_lower

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPANS = "array<struct<label:string,first_word:bigint,last_word:bigint,coverage:double,exact:boolean,phrase:boolean>>"


class Template(NamedTuple):
    label: str
    text: str
    #: a short phrase that names a licence, not part of its notice
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)

#: Opening or telling sentences of common licence notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by", "creative commons attribution 4 0"),
    Template("cc-by", "creative commons attribution 3 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("proprietary", "all rights reserved"),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, gram: int = 3,
    drift: int = 3, coverage: float = 0.75,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and the spans where templates were found.

    A span has the template's label, its first and last word (from 0), the share
    of the template's words found there in runs, and whether the whole template
    stands there word for word. Spans under ``coverage`` are left out, and so are
    phrases with a word missing. Templates need ``gram`` to 63 words. Neighbouring diagonals are up to ``drift``
    words apart; every exact copy keeps a span of its own. An empty or NULL text
    has no words and no spans.
    """
    spark = docs.sparkSession
    if not all(gram <= len(t.text.split()) <= 63 for t in templates):
        raise ValueError(f"templates need {gram} to 63 words")
    rows = [
        (number, t.label, t.phrase, place, len(words) - gram + 1, words[place:place + gram])
        for number, t in enumerate(templates) for words in [t.text.split()] for place in range(len(words) - gram + 1)
    ]
    # the templates are an argument of this call, a few hundred rows at most
    known = F.broadcast(
        spark.createDataFrame(rows, "template int, label string, phrase boolean, place int, size int, words array<string>")
        .select("template", "label", "phrase", "place", "size", F.xxhash64(*[F.col("words")[i] for i in range(gram)]).alias("run"))
    )
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.array_remove(F.split(ascii_lower("text"), NOT_WORDS), "").alias("words"),
    )
    runs = F.transform(F.array("words"), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - gram, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(gram)]),
    ))[0]
    # a last element without a hash carries the number of words along with the votes
    spread = words.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(
        F.concat(runs, F.array(F.lit(None).cast("bigint")))
    ).alias("at", "run"))
    votes = spread.join(known, "run", "left").filter("run IS NULL OR template IS NOT NULL").withColumn(
        "diagonal", F.col("at") - F.col("place")
    )
    lines = votes.groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size", "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
        # a bit for each word of the template that a run has met
        F.bit_or(F.expr(f"shiftleft({(1 << gram) - 1}L, place)")).alias("met"),
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    whole = F.col("votes") == F.col("size")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > drift) | whole | F.lag(whole).over(along)
    merged = lines.withColumn("exact", F.coalesce(whole, F.lit(False))).withColumn(
        "span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along)
    ).groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size", "span").agg(
        F.bit_or("met").alias("met"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("exact").alias("exact")
    )
    share = F.bit_count("met") / (F.greatest(F.col("size"), F.col("last") - F.col("first") + 1) + gram - 1)
    found = F.when(
        F.col("template").isNotNull() & (share >= coverage) & (F.col("exact") | ~F.col("phrase")),
        F.struct(
            "label", F.col("first").cast("bigint").alias("first_word"),
            (F.col("last") + gram - 1).cast("bigint").alias("last_word"), share.alias("coverage"), "exact", "phrase",
        ),
    )
    return merged.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_list(found)).cast(SPANS).alias("spans")
    ).drop("row")
