"""Spelling variants: words one edit apart, found among sorted rotations.

A word is closed by a terminator and rotated, so that each of its letters comes last once.
Cutting that letter off leaves what the word shares with every word that has another
letter there (a replacement), and what is a whole rotation of the word without it (a
deletion; seen from the other side, an insertion). Words one edit apart therefore
meet under one prefix. As a prefix fixes all letters but one, no group can outgrow the
alphabet, however common its words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "([A-Za-zÀ-ÿ]+)"
END = "$"
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5                   # how much more frequent a word's form must be


def word_list(text: Column) -> Column:
    """Runs of letters in a text, ASCII capitals made small."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS))


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough."""
    return (documents.select(F.explode(word_list(F.col("text"))).alias("word"))
            .where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each word, once whole and once without its last letter.

    Of equal neighbouring letters only the first counts as ``deletable``: taking out
    either gives the same word.
    """
    word, size = F.col("word"), F.char_length("word")

    def rotated(i: Column, kept: Column) -> Column:
        return F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), kept))

    def letter(i: Column) -> Column:
        return F.substring(word, i, F.lit(1))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        rotated(i, i).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("deletable")))
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        rotated(i, i - 1).alias("prefix"), F.lit(False).alias("whole"),
        ((i == 1) | (letter(F.greatest(i - 1, F.lit(1))) != letter(i))).alias("deletable")))
    return words.select("word", "n", F.inline(F.concat(whole, cut)))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, best): how many words are one edit away, and the most frequent of them.

    ``best`` is a struct of the negated count and the word, so that the least one is
    the most frequent, and of equally frequent ones the first in code-point order.
    """
    ranked = F.struct((-F.col("n")).alias("minus_n"), "word")
    groups = (rotations(words).groupBy("prefix").agg(
        F.min(F.when(F.col("whole"), ranked)).alias("shorter"),
        F.sort_array(F.collect_list(F.when(~F.col("whole"), ranked))).alias("others"),
        F.sort_array(F.collect_list(F.when(F.col("deletable"), ranked))).alias("longer"))
        .where(F.size("others") + F.col("shorter").isNotNull().cast("int") > 1))
    others, longer, shorter = F.col("others"), F.col("longer"), F.col("shorter")

    def seen_from(one: Column) -> Column:
        deletion = F.when(F.array_contains(longer, one), shorter)
        replacement = F.when(one == F.get(others, F.lit(0)), F.get(others, F.lit(1))).otherwise(F.get(others, F.lit(0)))
        return F.struct(one.word.alias("word"),
                        (F.size(others) - 1 + deletion.isNotNull().cast("int")).cast("long").alias("n_near"),
                        F.least(replacement, deletion).alias("best"))

    from_shorter = F.struct(shorter.word.alias("word"), F.size(longer).cast("long").alias("n_near"),
                            F.get(longer, F.lit(0)).alias("best"))
    met = groups.select(F.inline(F.concat(F.transform(others, seen_from), F.array(from_shorter))))
    return (met.where("n_near > 0 and word is not null")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Follow ``forms`` (word, root) until no root has a form of its own.

    Each round doubles the steps taken. A form is several times as frequent as its word,
    so chains are short and have no cycles.
    """
    spark, number = forms.sparkSession, 0
    while True:
        forms.write.parquet(f"{folder}/{number}")
        forms = spark.read.parquet(f"{folder}/{number}")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        number += 1


def spelling_variants(documents: DataFrame, folder: str, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Each frequent word of ``documents`` with its likely correct form.

    Returns word, form (the most frequent word one edit away, if ``times`` as frequent;
    else null), root (the last form reached from the word), n, n_near and form_n.
    Only the text column is read. Null and empty texts have no words, repeated rows count
    each time, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    count_words(documents, least_letters, least_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.when(-F.col("best.minus_n") >= times * F.col("n"), F.col("best"))
    (words.join(near_words(words), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.word.alias("form"),
             (-best.minus_n).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
