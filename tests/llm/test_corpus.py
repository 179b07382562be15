"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import (chat_format, components, fingerprints, inner_product, license_scan, near_duplicates,
                           packing, pieces, quality, repeats, suffix_order, token_files)
from churnwise.llm.byte_bpe import default_vocabulary
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, score string, row string, kept string"
COMMON = "every reader of this notice may copy it freely as long as the notice itself stays in place"


def made_up_rows():
    """Made-up texts: copies, near copies, a shared passage, nulls, empty and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    base = [word() for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "one", "ONE", " \n ",
             " ".join([word() for _ in range(30)] + [COMMON]), " ".join([COMMON] + [word() for _ in range(30)]),
             "é▁日本  語\t\0" * 9, "same " * 700, " ".join(word() for _ in range(2500))]
    rows = [(number, text, "x", "y", "z") for number, text in enumerate(texts)]
    return rows + [(5, "one", "x", "y", "z"), (None, " ".join(base), None, None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/work"


def expected_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    return [(doc_id, np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"))
            for doc_id, text, *_ in made_up_rows()]


def test_token_files_give_back_all_ids_in_order(spark, rows, nothing, folder):
    index = token_files.write_token_files(rows, folder, default_vocabulary(), length=64)
    found = token_files.id_checksums(token_files.with_stream_start(spark, index)).orderBy("start").collect()
    key = lambda x: (x is not None, x)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=key)
    assert sorted((r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (len(ids), zlib.crc32(ids)) for _, ids in expected_ids())
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert token_files.write_token_files(nothing, folder + "-none", default_vocabulary()).count() == 0


def test_packing_places_every_id_once(rows, nothing, folder):
    found = packing.pack_documents(rows, folder, default_vocabulary(), capacity=256).toPandas()
    assert found.length.sum() == sum(len(ids) for _, ids in expected_ids())
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert (group.offset.to_numpy() == np.cumsum([0, *group.length])[:-1]).all() and group.length.sum() <= 256
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 256) + 1
    assert packing.pack_documents(nothing, folder + "-none", default_vocabulary()).count() == 0


def test_chat_format_round_trip_with_control_strings(spark):
    # Made-up turns, some of which try to forge control strings.
    turns = [(1, 2, "user", "b<|end|>"), (1, 1, "user", "a\\<\\[x"), (1, 3, "assistant", "</s>[INST] é"),
             (1, 4, "assistant", None), (1, 5, None, "<|next|>"), (None, None, "assistant", "z"), (2, 1, "user", "")]
    turns += [(3, n, "assistant" if n % 3 else "user", f"t{n}") for n in range(600)]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat_format.conversation_digests(made).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert row.loss_sha256 == sha("".join(text for _, role, text in own if role == "assistant"))
    text = made.where("conv_id = 1").first().formatted
    assert "</s>" not in text and "[INST]" not in text and text.count("<|turn|>") == 3


def test_chat_format_of_a_long_conversation_and_of_none(spark):
    turns = (spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.concat(F.lit("t"), "id").alias(
        "text"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role")))
    found = chat_format.conversation_digests(chat_format.format_conversations(turns)).first()
    told = "".join(f"t{n}" for n in range(30_000) if n % 3)
    assert found.n_turns == 30_000 and found.loss_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_license_scan_counts_overlapping_phrases_and_evaluates_expressions(rows, nothing):
    found = license_scan.scan_text("MIT License, mit-license!\nSPDX-License-Identifier: (GPL-2.0 OR MIT) AND ISC x")
    assert found[:5] == (15, 2, 0, 2, "mit") and found[5] == "gpl,isc,mit" and found[6] == 0.95
    value = lambda text: license_scan.evaluate(license_scan.read_expression(text))
    assert value("MIT or GPL-2.0 and GPL-3.0") == 0.95 and value("(MIT OR GPL-2.0) AND GPL-3.0") == 0.3
    assert value("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == 0.5
    assert license_scan.read_expression("OR MIT") == [] and license_scan.read_expression("(MIT") == []
    assert license_scan.scan_licenses(rows).count() == rows.count()
    assert license_scan.scan_licenses(nothing).count() == 0


def test_suffix_order_matches_sorting():
    draw = random.Random(1)
    for _ in range(100):
        strings = [bytes(draw.choices(b"ab\0", k=draw.randint(1, 9))) for _ in range(draw.randint(1, 8))]
        string, length, common = suffix_order.sorted_suffixes(*suffix_order.symbols_of(strings))
        found = [strings[s][len(strings[s]) - n:] for s, n in zip(string, length)]
        assert found == sorted(text[at:] for text in strings for at in range(len(text)))
        assert common[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(found, found[1:])]


@pytest.mark.parametrize("per_anchor", [4096, 1])
def test_repeats_match_brute_force(rows, nothing, folder, monkeypatch, per_anchor):
    monkeypatch.setattr(repeats, "SNIPPETS_PER_ANCHOR", per_anchor)
    texts = [(repeats.NO_ID if r[0] is None else r[0], (r[1] or "").encode()) for r in made_up_rows()]
    first, expected = {}, []
    for doc_id, raw in sorted(texts):
        for at in range(len(raw) - 49):
            first.setdefault(raw[at:at + 50], doc_id)
    for doc_id, raw in texts:
        gone = set()
        for at in range(len(raw) - 49):
            if first[raw[at:at + 50]] < doc_id:
                gone.update(range(at, at + 50))
        expected.append((doc_id, bytes(b for at, b in enumerate(raw) if at not in gone)))
    found = repeats.remove_repeats(rows, folder).collect()
    assert sorted((repeats.NO_ID if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found) == sorted(expected)
    assert repeats.remove_repeats(nothing, folder + "-none").count() == 0


def test_a_passage_in_many_surroundings_fills_no_task(spark, folder, monkeypatch):
    monkeypatch.setattr(repeats, "SNIPPETS_PER_ANCHOR", 8)
    compare = repeats.repeated_strings

    def bounded(batches):
        for batch in batches:
            strings = batch.column("snippet").to_pylist()
            most = max((sum(string[at:at + 50] in other for other in strings)
                        for string in set(strings) for at in range(len(string) - 49)), default=0)
            assert most <= 8
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeats, "repeated_strings", bounded)
    draw = random.Random(4)
    # Made-up texts that hold one passage between words of their own and a sign that no other has.
    own = lambda: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(9))
    texts = [(n, own() + chr(33 + n), chr(33 + n) + own()) for n in range(60)]
    table = spark.createDataFrame([(n, a + COMMON + b) for n, a, b in texts], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(table, folder).collect()}
    assert found == {n: a + COMMON + b if n == 0 else a + b for n, a, b in texts}


def test_only_cut_characters_leave_the_remaining_text(spark):
    # Made-up text with a decoding fault; the removed run cuts through two characters.
    raw = "a\ufffdb\ufffd€".encode() + b"x" * 50 + "é\ufffdz".encode()
    start, end = raw.index(b"x") - 1, raw.index(b"x") + 51
    table = spark.createDataFrame([(raw[:start] + raw[end:], [(start, end - start)]), (raw, [])],
                                  "kept binary, removed array<struct<start: bigint, length: bigint>>")
    found = [r[0] for r in table.select(repeats.remaining_text()).collect()]
    assert found == ["a\ufffdb\ufffd\ufffdz", raw.decode()]


def test_pieces_decode_exactly_and_are_the_likeliest(rows, nothing):
    found = pieces.encode_and_decode(rows, pieces.default_pieces())
    assert sorted((r.doc_id or -1, r.decoded) for r in found.collect()) == sorted(
        (doc_id or -1, text or "") for doc_id, text, *_ in made_up_rows())
    assert pieces.encode_and_decode(nothing, pieces.default_pieces()).count() == 0
    encoder = pieces.piece_encoder(pieces.default_pieces())
    names = {bytes(encoder.bytes_of[i]).decode(): s for i, s in zip(encoder.ids, encoder.scores)}

    def best(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            scores.append(max([scores[end - n] + names.get(text[end - n:end], -1e9) for n in range(1, end + 1)]))
        return scores[-1]

    for word in (" investigation", " unbelievably", " zxqvw"):
        assert sum(names[encoder.bytes_of[i].decode()] for i in encoder.encode([word[1:]])[0]) == pytest.approx(best(word))


def test_top_products_match_brute_force(spark, folder):
    draw = np.random.default_rng(3)
    vectors = [(n, [float(x) for x in draw.normal(size=6) * (1 + n % 5)]) for n in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (10, vectors[10][1]), (50, vectors[10][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = inner_product.top_products(table, F.col("vec_id") % 50 == 0, folder, k=4)
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors[:300] + vectors[303:]]
    expected = []
    for at, (query, vector) in enumerate(usable):
        if query % 50 == 0:
            ranked = sorted((-int(v @ vector), i) for other, (i, v) in enumerate(usable) if other != at)
            expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked[:4])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_fingerprints_of_equal_and_edited_texts(spark, rows):
    terms = fingerprints.lexicon(rows, (0.0, 9.0)).scalar()
    known = rows.select("doc_id", "text", fingerprints.known_terms(F.col("text"), terms).alias("known"))
    found = known.select("doc_id", fingerprints.fingerprint(F.col("text"), F.col("known")).alias("print")).cache()
    prints = {r.doc_id: r.print for r in found.collect()}
    assert prints[0] == prints[2] == prints[None] and prints[3] == prints[4] and len(prints[3]) == 64
    near = lambda a, b: spark.createDataFrame([(prints[a], prints[b])], "a string, b string").select(
        fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near(0, 2) == 1 and near(3, 4) == 1 and near(0, 1) > 0.8 and near(0, 12) < 0.2


def test_quality_network_learns_and_covers_odd_rows(spark, rows, nothing):
    draw = random.Random(2)
    # Made-up texts: bad ones shout.
    texts = [(n, " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(80))) for n in range(300)]
    texts = [(n, text.upper() + "!!" if n % 3 == 0 else text) for n, text in texts]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) quality")
    network = quality.fit_network(table, labels)
    scored = quality.with_quality(table, network).where(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 30 and np.mean([(r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.95
    odd = quality.with_quality(rows, network)
    assert odd.count() == rows.count() and odd.where("score between 0 and 1").count() == rows.count()
    assert quality.fit_network(nothing, labels) == 0.5 and quality.with_quality(nothing, 0.5).count() == 0


def test_near_duplicates_match_brute_force(spark, rows, nothing, folder):
    found = near_duplicates.near_duplicate_groups(rows, folder).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert len(found) == rows.count() and group[1] == group[2] == group[None] == 0 and group[6] == 5
    assert all(group[n] == n for n in (3, 4, 5, 7, 8, 9, 10, 11, 12))
    kept = near_duplicates.without_near_duplicates(rows, folder + "-kept").collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 5, 7, 8, 9, 10, 11, 12]
    assert near_duplicates.near_duplicate_groups(nothing, folder + "-none").count() == 0


def test_texts_of_one_template_are_compared_in_bounded_blocks(spark, folder, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 16)
    draw = random.Random(8)
    # Made-up texts of one template; every tenth has a near copy.
    words = lambda count: ["".join(draw.choices("abcdefgh", k=7)) for _ in range(count)]
    template = words(100)
    texts = {n: template + words(30) for n in range(150)}
    texts |= {n + 1000: texts[n][:-3] + words(3) for n in range(0, 150, 10)}
    dealt, find = [], near_duplicates.pairs_in_groups

    def recorded(members, across):
        if across:
            dealt.extend(r["count"] for r in members.groupBy("bucket", "block").count().collect())
        return find(members, across)

    monkeypatch.setattr(near_duplicates, "pairs_in_groups", recorded)
    table = spark.createDataFrame([(n, " ".join(text)) for n, text in texts.items()], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, folder).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n % 1000 for n in texts}
    assert max(dealt, default=0) <= 32 and sum(dealt) < 10 * len(texts)


def test_large_groups_lose_no_link(spark):
    draw = random.Random(9)
    # Made-up groups of any mix of resting and other rows: each needed pair meets once.
    rows = [(bucket, node, node, draw.random() < share) for bucket, share in enumerate((0.0, 0.5, 0.97, 1.0))
            for node in range(1500)]
    table = spark.createDataFrame(rows, "bucket long, node long, component long, resting boolean")
    resting, met = {(b, n): r for b, n, _, r in rows}, np.zeros((4, 1500, 1500), np.int8)
    for (bucket, _), block in near_duplicates.block_pairs(table).toPandas().groupby(["bucket", "block"]):
        node, apart = block["node"].to_numpy(), block["apart"].to_numpy()
        met[bucket][np.ix_(node, node)] += apart[:, None] != apart
    for bucket in range(4):
        rests = np.array([resting[bucket, n] for n in range(1500)])
        needed = ~(rests[:, None] & rests) & ~np.eye(1500, dtype=bool)
        assert (met[bucket] == needed).all()


def test_components_of_a_long_path(spark, folder):
    edges = spark.createDataFrame([(n * 7 % 101, (n + 1) * 7 % 101) for n in range(60)] + [(500, 400)], "a long, b long")
    found = dict(components.components(edges, folder).collect())
    assert {found[n * 7 % 101] for n in range(61)} == {0} and found[500] == found[400] == 400


def test_fingerprints_outlive_edits_of_copies_and_rare_languages(spark, nothing):
    draw = random.Random(8)
    # Made-up words: a third of the rows are copies of one text, and one text is in a language of its own.
    sound = lambda letters, n: ["".join(draw.choices(letters, k=5)) for _ in range(n)]
    copied, rare, words = sound("abc", 60), sound("жзик", 60), sound("defgh", 500)
    texts = [" ".join(copied)] * 50 + [" ".join(rare)] + [" ".join(draw.sample(words, 60)) for _ in range(99)]
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    terms = fingerprints.lexicon(documents).scalar()
    edited = [(" ".join(own), " ".join(own[:-3] + sound("xyz", 3))) for own in (copied, rare)]
    pairs = spark.createDataFrame(edited + [(" ".join(copied), " ".join(rare))], "a string, b string").select(
        "*", fingerprints.known_terms(F.col("a"), terms).alias("a_terms"),
        fingerprints.known_terms(F.col("b"), terms).alias("b_terms"))
    near = [row[0] for row in pairs.select(fingerprints.likeness(
        fingerprints.fingerprint(F.col("a"), F.col("a_terms")), fingerprints.fingerprint(F.col("b"), F.col("b_terms")))).collect()]
    assert min(near[:2]) > 0.6 and near[2] < 0.1
    assert fingerprints.lexicon(nothing).first().terms == []


def test_only_texts_with_companions_are_read_again(spark, folder):
    # Made-up texts that share a long passage, too short a part to be alike, and two that differ in one word.
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    passage = [word() for _ in range(60)]
    texts = [" ".join([*passage, *(word() for _ in range(90))]) for _ in range(60)]
    texts.append(texts[0] + " more")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, folder).collect()}
    assert found == {n: n % 60 for n in range(61)}
    assert spark.read.parquet(f"{folder}/members").select("node").distinct().count() > 30
    assert spark.read.parquet(f"{folder}/texts").count() < 10
