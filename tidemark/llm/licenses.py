"""Finds licence notices in texts by their rarest words.

Of the words of each mandatory key phrase, those with the highest inverse
frequency over all files are looked up by word and position. Where the key phrase
stands word for word, the template is laid over the file at every place that
holds the phrase. A notice counts where enough of the template's weight agrees,
so edits around the phrase do no harm, whatever words other files have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.positional_index import align, texts_of, word_counts
from tidemark.llm.text import count_words, row_key, stored, words

#: Phrases that name a licence wherever they stand: label, phrase.
NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Public notice texts: label, notice, mandatory key phrase within it.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted free of charge"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
]
#: Share of a notice's weight that must agree.
LEAST_SHARE = 0.6


def templates(spark: SparkSession, names=NAMES, notices=NOTICES) -> DataFrame:
    """``phrase_id, label, name, words, key`` where ``name`` marks bare licence names, which are all key."""
    rows = [(i, label, text, key, i < len(names))
            for i, (label, text, key) in enumerate([(a, b, b) for a, b in names] + list(notices))]
    t = spark.createDataFrame(rows, "phrase_id long, label string, notice string, key string, name boolean")
    return t.select("phrase_id", "label", "name", words(F.col("notice")).alias("words"), words(F.col("key")).alias("key_words"))


def license_places(docs: DataFrame, names=NAMES, notices=NOTICES) -> DataFrame:
    """``key, label, name, start, length, share``: every verified place, ``start`` counting words from 0.

    ``key`` is :func:`tidemark.llm.text.row_key`; ``share`` is the part of the template's weight that agrees.
    """
    t = stored(templates(docs.sparkSession, names, notices))
    counts = stored(word_counts(docs, t.select(F.explode("words").alias("word")).distinct()))
    candidates = stored(align(docs, t.select("phrase_id", F.col("key_words").alias("words")), counts))
    # Weight of each template word: inverse frequency; words that no file has weigh most.
    weighed = t.select("*", F.posexplode("words").alias("place", "word")).join(F.broadcast(counts), "word", "left")
    weight = 1 / F.log(F.coalesce("total", F.lit(0)) + 2.8)
    weighed = weighed.groupBy("phrase_id", "label", "name", "words", "key_words").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", weight.alias("weight")))), lambda s: s["weight"]).alias("weights"))
    placed = candidates.join(F.broadcast(weighed), "phrase_id")
    read = texts_of(docs, candidates).withColumnRenamed("words", "text_words").join(
        placed.groupBy("key").agg(F.collect_list(F.struct(
            "start", "phrase_id", "key_words", F.size("words").alias("length"))).alias("phrases")), "key")
    whole = F.filter("phrases", lambda p: (p.start >= 0) & (F.slice("text_words", F.greatest(p.start, F.lit(0)) + 1, F.size(p.key_words)) == p.key_words))
    # Every start from which the template's length takes in the key phrase.
    around = F.transform(whole, lambda p: F.transform(
        F.sequence(p.start + F.size(p.key_words) - p.length, p.start),
        lambda i: F.struct(i.alias("start"), p.phrase_id.alias("phrase_id"), p.length.alias("length"))))
    read = read.select("key", "text_words", F.array_distinct(F.flatten(around)).alias("places"))
    # What the file has at each place of the template; NULL beyond its ends.
    read = read.select("key", F.inline(F.transform("places", lambda p: F.struct(
        p.start.alias("start"), p.phrase_id.alias("phrase_id"),
        F.transform(F.sequence(p.start, p.start + p.length - 1),
                    lambda i: F.when((i >= 0) & (i < F.size("text_words")), F.col("text_words")[i])).alias("read")))))
    read = read.join(F.broadcast(weighed), "phrase_id")
    agree = F.zip_with(F.zip_with("read", "words", lambda a, b: a.eqNullSafe(b)), "weights", lambda same, w: F.when(same, w).otherwise(0.0))
    total = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    share = F.least(F.aggregate(agree, F.lit(0.0), lambda a, b: a + b) / total, F.lit(1.0))
    return read.select("key", "label", "name", "start", F.size("words").alias("length"), share.alias("share")).where(
        F.col("share") >= LEAST_SHARE)


def scan_licenses(docs: DataFrame, names=NAMES, notices=NOTICES) -> DataFrame:
    """``doc_id, n_words, places``, one row per input row; ``places`` lists ``start, length, label, name, share`` in order.

    NULL and empty texts have no words and no places; repeated rows get equal results.
    """
    found = license_places(docs.select("doc_id", "text"), names, notices).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "label", "name", "share"))).alias("places"))
    rows = docs.select("doc_id", row_key().alias("key"), count_words(F.col("text")).alias("n_words"))
    none = F.array().cast(found.schema["places"].dataType)
    return rows.join(found, "key", "left").select("doc_id", "n_words", F.coalesce("places", none).alias("places"))
