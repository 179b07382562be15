"""I-Match fingerprints of texts, as Spark expressions only.

Terms that very many or very few documents use tell little about a text. The lexicon
keeps those within a band of inverse document frequency. It is split at random into
subsets; each gives one hash of the text's sorted distinct terms in it, so an edit
changes only the hashes of the subsets that it touches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 64
# Terms in 4 % to 20 % of the documents. A document has a bounded number of distinct
# terms on average, so at most 25 times that many terms can reach the lower share.
IDF_BAND = (math.log(1 / 0.20), math.log(1 / 0.04))


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct words of a text, without regard to case."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def lexicon(documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """One row with ``terms``: hashes of all terms whose idf over ``documents`` is in the band."""
    least, most = (math.exp(-idf) * documents.count() for idf in reversed(idf_band))
    return (documents.select(F.explode(term_hashes(F.col("text"))).alias("term"))
            .groupBy("term").count()
            .where(F.col("count").between(least, most))
            .agg(F.array_sort(F.collect_list("term")).alias("terms")))


def known_terms(text: Column, terms: Column) -> Column:
    """The text's distinct terms that the lexicon ``terms`` holds, sorted as it is."""
    return F.array_intersect(terms, term_hashes(text))


def fingerprint(text: Column, known: Column, subsets: int = SUBSETS) -> Column:
    """Dot-separated subset hashes of a text's ``known`` terms; a subset without any leaves its place empty.

    A text without any is described by all its terms. So texts of a rare language and large
    groups of copies, whose words lie outside the band, keep most of their fingerprint when
    they are edited. Texts without words (null and empty ones too) get one hash of the whole
    text. Repeated rows get equal fingerprints.
    """
    hashes = lambda found: F.transform(F.sequence(F.lit(0), F.lit(subsets - 1)), lambda subset: _subset_hash(
        F.filter(found, lambda term: F.pmod(F.shiftrightunsigned(term, 20), F.lit(subsets)) == subset)))
    # Bound as the argument of a lambda, terms are found once and not once a subset.
    chosen = F.transform(F.array(known), lambda found: F.when(F.size(found) > 0, found)
                         .otherwise(F.array_sort(term_hashes(text))))
    joined = F.get(F.transform(chosen, lambda found: F.when(
        F.size(found) > 0, F.array_join(hashes(found), "."))), F.lit(0))
    return F.coalesce(joined, F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256))


def _subset_hash(terms: Column) -> Column:
    return F.when(F.size(terms) == 0, F.lit("")).otherwise(
        F.lpad(F.lower(F.hex(F.xxhash64(terms).bitwiseAND(F.lit(0xFFFFFF)))), 6, "0"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that either fingerprint has terms in."""
    pairs = F.zip_with(F.split(left, r"\."), F.split(right, r"\."), lambda a, b: F.struct(
        ((a != "") | (b != "")).alias("used"), F.coalesce((a == b) & (a != ""), F.lit(False)).alias("equal")))
    used = F.size(F.filter(pairs, lambda pair: F.coalesce(pair.used, F.lit(True))))
    return F.size(F.filter(pairs, lambda pair: pair.equal)) / used
