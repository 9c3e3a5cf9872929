"""Detect license notices using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to its positions in the templates. A match at document position p
and template position q votes for the diagonal p - q. A verbatim notice puts all its votes on one diagonal. An
inserted or deleted word shifts the remaining votes to an adjacent diagonal, so nearby diagonals are merged.
A span is reported if enough of the template's words are verified to appear in order.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import select_id_and_text, deduplicate_by_id

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that assigns `label` when the fraction of its words found in one span is at least `min_score`.

    A `min_score` of 1 requires the words to be consecutive. For lower values, diagonals are merged if the distance
    between them is at most the number of words allowed to be missing.
    """

    label: str
    text: str
    min_score: float = 1.0

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.translate(_ASCII_LOWERCASE_TABLE))


# Names of common licenses and the opening lines of their standard notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    gram_words: int = 3,
) -> DataFrame:
    """Return one row per document with its `doc_id`, `n_words` and matched `spans`, sorted by position.

    Each span has zero-based word offsets `start` and `end` (exclusive), the `template` index and its `label`, and a
    `score` giving the fraction of template words matched. Matching is case-insensitive for ASCII letters. A null text
    has no words. Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Only matching n-grams are shuffled.
    """
    ngrams_df = _explode_ngrams(
        deduplicate_by_id(select_id_and_text(docs_df)), gram_words
    )
    template_index_df = _build_template_index(
        docs_df.sparkSession, templates, gram_words
    )
    # Keep each document's first n-gram even if it is unmatched, to preserve the word count.
    matches_df = (
        ngrams_df.join(broadcast(template_index_df), "hash", "left")
        .filter("template IS NOT NULL OR at = 0")
        .withColumn(
            "is_true", F.slice("words", col("at") + 1, gram_words) == col("gram")
        )
        .select(
            "doc_id",
            size("words").alias("n_words"),
            "at",
            "is_true",
            *template_index_df.drop("hash", "gram").columns,
        )
        .repartition("doc_id")
    )
    spans_df = _verify_matches(_merge_diagonals(matches_df), gram_words)
    return spans_df.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(collect_list("span")).alias("spans"),
    )


def _explode_ngrams(docs_df: DataFrame, gram_words: int) -> DataFrame:
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = docs_df.select(
        "doc_id",
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(0), greatest(size("words") - gram_words, lit(0)))
    exploded_df = tokenized_df.select("*", explode_outer(starts).alias("at"))
    return exploded_df.withColumn(
        "hash", _hash_ngram(col("words"), col("at"), gram_words)
    )


def _hash_ngram(words: Column, start: Column, gram_words: int) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(gram_words)))


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    if not templates or min(len(template.words) for template in templates) < gram_words:
        raise ValueError(
            f"give at least one template, each of {gram_words} words or more"
        )
    rows = [
        {
            "template": index,
            "label": template.label,
            "length": len(words),
            "min_score": float(template.min_score),
            "place": position,
            "gram": words[position : position + gram_words],
        }
        for index, (template, words) in enumerate(
            (template, template.words) for template in templates
        )
        for position in range(len(words) - gram_words + 1)
    ]
    index_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return index_df.withColumn("hash", _hash_ngram(col("gram"), lit(0), gram_words))


def _merge_diagonals(matches_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals per document and template into one row per band, with `votes` sorted by position."""
    group_cols = ["doc_id", "n_words", "template", "label", "length", "min_score"]
    diagonals_df = matches_df.groupBy(
        *group_cols, (col("at") - col("place")).alias("diagonal")
    ).agg(collect_list(struct("at", "place", "is_true")).alias("votes"))
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > expr(
        "length * (1 - min_score)"
    )
    banded_df = diagonals_df.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    return banded_df.groupBy(*group_cols, "band").agg(
        sort_array(flatten(collect_list("votes"))).alias("votes")
    )


def _verify_matches(bands_df: DataFrame, gram_words: int) -> DataFrame:
    """Add a `span` column for each band, which is null if the score is below the template's `min_score`.

    A vote counts only if its words equal the template's and it follows the last counted vote in both texts.
    """

    def accumulate_vote(acc: Column, vote: Column) -> Column:
        new_word_count = least(
            vote["at"] - acc["at"], vote["place"] - acc["place"], lit(gram_words)
        )
        updated_acc = struct(
            coalesce(acc["start"], vote["at"]).alias("start"),
            vote["at"].cast("long").alias("at"),
            vote["place"].alias("place"),
            (acc["found"] + new_word_count).alias("found"),
        )
        return when(vote["is_true"] & (new_word_count > 0), updated_acc).otherwise(acc)

    initial_acc = expr(
        "CAST((NULL, NULL, NULL, 0) AS STRUCT<start: LONG, at: LONG, place: LONG, found: LONG>)"
    )
    chained_df = bands_df.withColumn(
        "chain", aggregate("votes", initial_acc, accumulate_vote)
    )
    score = col("chain.found") / col("length")
    end = col("chain.at") + gram_words
    span = struct(
        "chain.start", end.alias("end"), "template", "label", score.alias("score")
    )
    return chained_df.withColumn("span", when(score >= col("min_score"), span))
