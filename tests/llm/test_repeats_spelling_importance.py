"""Exact copies, spelling variants and importance draws against brute force, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import exact_repeats, importance, spelling

DOCUMENTS = "doc_id long, text string, n string, word string, digest string, score string"
SMALL = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    """Made-up texts: misspelt words, copies that differ in white space, nulls, empty and odd ones."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abcéÿ") for _ in range(draw.randint(5, 8))) for _ in range(30)]
    common = ["balloon", "baloon", "ballon", "galloon", "Straßen", "strassen"]
    texts = [" ".join(draw.choice(words + common[:1] * 40 + common * 3) for _ in range(draw.randint(1, 90)))
             for _ in range(60)]
    texts += ["ballons " * 6, None, "", " ", "\t\n ", "a b", "a \x0b\x0c\r b", "a b", "a b", " a b", "A b"]
    return texts + ["日本 語x 1,2.3 'tis\0 😀" * 30, "same " * 5000, "x" * 30_000] + ["one text"] * 40


@pytest.fixture(scope="module")
def rows(spark):
    made = [(number, text, "1", "x", None, "y") for number, text in enumerate(made_up_texts())]
    return spark.createDataFrame(made, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.mark.parametrize("last_known", [-1, 50, 90, 1000])
def test_exact_copies_for_any_delivery(rows, tmp_path, last_known):
    groups = defaultdict(list)
    for number, text in enumerate(made_up_texts()):
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", text or "").encode()).digest()].append(number)
    found = exact_repeats.mark_repeats(rows, f"{tmp_path}", F.col("doc_id") <= last_known).collect()
    assert sorted((r.doc_id, bytes(r.digest), r.keep_id, r.copies) for r in found) == sorted(
        (number, digest, ids[0], len(ids)) for digest, ids in groups.items() for number in ids)


def test_exact_copies_with_missing_and_repeated_ids(spark, nothing, tmp_path):
    made = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    found = exact_repeats.mark_repeats(made, f"{tmp_path}/made", F.col("doc_id") < 3).collect()
    assert Counter((r.doc_id, r.keep_id, r.copies) for r in found) == {
        (None, 4, 3): 1, (4, 4, 3): 2, (None, None, 1): 1}
    assert exact_repeats.mark_repeats(nothing, f"{tmp_path}/none", F.lit(True)).count() == 0


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    sizes, marks = exact_repeats.build_hash(words)
    assert sorted(exact_repeats.slots(words, sizes, marks)) == list(range(5000))


def expected_spellings(least_letters=6, least_count=5, times=5):
    counts = Counter(word.translate(SMALL) for text in made_up_texts() for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= least_count}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    forms = {a: min(found, key=lambda b: (-counts[b], b), default=None) for a, found in near.items()}
    forms = {a: b if b and counts[b] >= times * counts[a] else None for a, b in forms.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {a: (forms[a], root(a), n, len(near[a]), counts.get(forms[a])) for a, n in counts.items()}


@pytest.mark.parametrize("times", [1.5, 5])
def test_spelling_variants(rows, tmp_path, times):
    expected = expected_spellings(times=times)
    found = spelling.spelling_variants(rows, f"{tmp_path}", times=times).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert expected["ballons"][:2] == ("ballon", "balloon")


def test_spelling_of_no_documents_and_long_chains(spark, nothing, tmp_path):
    assert spelling.spelling_variants(nothing, f"{tmp_path}/none").count() == 0
    chain = spark.createDataFrame([(f"{n:02}", f"{n + 1:02}") for n in range(11)], "word string, root string")
    assert {r.root for r in spelling.last_forms(chain, f"{tmp_path}/chain").collect()} == {"11"}


def expected_draw(target, percent, least_words):
    def buckets(text):
        words = WORD.findall((text or "").translate(SMALL))
        return len(words), [zlib.crc32(" ".join(words[at:at + n]).encode()) % 10_000
                            for n in (1, 2, 3) for at in range(len(words) - n + 1)]

    texts = [buckets(text) for text in made_up_texts()]
    source = Counter(bucket for _, found in texts for bucket in found)
    wanted = Counter(bucket for text in target for bucket in buckets(text)[1])
    of_source, of_wanted = source.total() + 10_000, wanted.total() + 10_000
    scored = []
    for number, (n_words, found) in enumerate(texts):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * of_source / ((source[b] + 1) * of_wanted)))
                     for b in found)
        part = (int(hashlib.sha256(f"42:{number}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        scored.append((number, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(part))), n_words))
    eligible = sorted((r for r in scored if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: place for place, r in enumerate(eligible[:percent * len(eligible) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in scored]


@pytest.mark.parametrize("percent, least_words", [(5, 20), (50, 2), (100, 0)])
def test_importance_draw(spark, rows, tmp_path, percent, least_words):
    target = ["balloon galloon Balloon", None, "", "one text of many"]
    found = importance.draw(rows, spark.createDataFrame([(text,) for text in target], "text string"),
                            f"{tmp_path}", percent, least_words)
    assert sorted(map(tuple, found.collect())) == expected_draw(target, percent, least_words)


def test_importance_with_missing_ids_and_empty_tables(spark, nothing, tmp_path):
    made = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    found = importance.draw(made, nothing, f"{tmp_path}/made", 100, 1).collect()
    assert [r.rank for r in found if r.n_features == 0] == [None]
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert importance.draw(nothing, made, f"{tmp_path}/none").count() == 0
