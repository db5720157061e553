"""Text operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagewise.llm import license_scan, near_dedup, nearest, packing, quality_model, quality_rules, secret_scan, sharding
from stagewise.llm.arrays import chunks, mixed
from stagewise.llm.bpe import codec, decode_ids, encode_texts

WORDS = "the thing of running, water über 42 'tis a it's São x. (no) stone".split()
SCHEMA = "doc_id bigint, text string, source string, key string, k bigint"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", "word", prose(1, 60), prose(1, 60), prose(1, 60) + " more", prose(2, 900),
             "ab" * 3000, "same line here\n" * 40, "password = 'hunter2hunter2' # made up for the test"]
    rows = [(i, t, None if i % 3 else "host", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no key", None, None, None)], SCHEMA)


def test_decomposed_syllables_are_not_cut():
    """Three signs make one Korean syllable; parts must not end before the third."""
    own, text = codec("$TOKENIZER_DIR/word_bpe_49k.json"), "\u1112\u1161\u11ab" * 400
    for most in range(50, 70):
        parts = own.halves(text, most)
        assert len(parts) > 10 and own.concatenate([(p, own.encode(p)) for p in parts]).tolist() == own.encode(text).tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_join_to_the_whole_encoding(name):
    own, draw = codec(f"$TOKENIZER_DIR/{name}"), random.Random(5)
    signs = ["a", "b", "the", "ing", "'re", "'s", " ", "S", ".", "12", "\n", "é", "中文", "<|endoftext|>", "aaaa"]
    for most in [9, 40] * 60:
        text = "".join(draw.choices(signs[: draw.choice([3, 15])], k=300))
        parts = own.halves(text, most)
        assert own.concatenate([(p, own.encode(p)) for p in parts]).tolist() == own.encode(text).tolist()


def test_encoding_equals_the_tokenizer(docs):
    path = "$TOKENIZER_DIR/word_bpe_49k.json"
    rows = decode_ids(encode_texts(docs, path, most=1000), path).collect()
    texts, tokenizer = {r.doc_id: r.text or "" for r in docs.collect()}, codec(path).tokenizer
    assert len(rows) == docs.count()
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_nearest_is_exact_with_ties_and_odd_vectors(spark):
    draw = random.Random(3)
    data = [(i, [float(draw.randrange(-3, 4)) for _ in range(4)]) for i in range(300)]
    odd = [(300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 4), (None, [1.0] * 4)]
    frame = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<float>")
    found = nearest.top_k(nearest.whole_vectors(frame, scale=1), F.col("vec_id") % 50 == 0, 5, shard_rows=60, block_rows=3)
    want = []
    for i, v in data[::50]:
        best = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in data if j != i)[:5]
        want += [(i, r, j, -s) for r, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_packing_is_gapless_and_whole(docs):
    out = packing.pack_documents(docs, "$TOKENIZER_DIR/byte_bpe_50k.json", 128).collect()
    by = {}
    for row in out:
        by.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in by.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert len({r.doc_id for r in out}) == docs.select("doc_id").distinct().count()


def test_packed_pieces_hold_the_ids_of_their_documents(spark, docs):
    odd = spark.createDataFrame([(90, " " * 1_000_000), (91, "<|endoftext|>\n한국"), (92, "a\t\t b's 12½")], "doc_id bigint, text string")
    path, whole = "$TOKENIZER_DIR/byte_bpe_50k.json", docs.where("doc_id != 4").select("doc_id", "text").union(odd)  # 4 occurs twice
    found = {}
    for row in sorted(packing.pack_documents(whole, path, 128).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += ids
    own = lambda text: codec(path).tokenizer.encode(text or "", add_special_tokens=False).ids
    assert found == {r.doc_id: [*own(r.text), 0] for r in whole.collect()}


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_every_item_once(seed):
    draw = random.Random(seed)
    counts = Counter(draw.randrange(1, 65) for _ in range(2000))
    plan, fill = packing.plan_bins(dict(counts), 64), Counter()
    assert Counter({n: int(plan[plan[:, 0] == n, 4].sum()) for n in counts}) == counts
    for length, _, start, offset, n in sorted(plan.tolist(), key=lambda r: r[3]):
        for sequence in range(start, start + n):
            assert fill[sequence] == offset
            fill[sequence] += length
    assert max(fill.values()) <= 64 and len(fill) <= 1.02 * sum(n * c for n, c in counts.items()) / 64 + 1


def test_shards_move_rows_only_into_a_new_one(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'é' text")
    rows = sharding.shard_rows(docs, 10, settled=10).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {10}
    assert all(r.size == 18 and r.text_crc32 == zlib.crc32("é".encode()) for r in rows)
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 500
    for shards in (10, 11):  # the next run has the shards that the one before announced
        more = {r.doc_id: r for r in sharding.shard_rows(docs, shards + 1, settled=10).collect()}
        assert all(more[r.doc_id].shard == r.grown_shard for r in rows)
        rows = list(more.values())
        assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {shards + 1}


def test_quality_rules_and_hosts(spark, docs):
    report = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert report[0].n_words == 0 and report[0].base_failed and not report[0].kept
    assert report[4].n_words == 60 and report[9].n_dup_lines == 39 and report[9].n_repeat_words == 120
    bad = [(i, prose(i, 50) + " # # # # # # # #", "bad") for i in range(40)]
    good = [(100 + i, prose(i, 50), f"host{i % 4}") for i in range(80)]
    kept = quality_rules.keep_good(spark.createDataFrame(bad + good, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in kept} == {i for i, _, _ in good}


def test_a_failing_document_stays_only_if_its_host_is_clear(spark):
    signs = " # # # # # # # #"
    mixed = [(i, prose(i, 50) + signs * (i % 5 == 0), "mixed") for i in range(100)]
    clear = [(1000 + i, prose(i, 50) + signs * (i == 0), "clear") for i in range(1000)]
    alone = [(5000, prose(1, 50) + signs, None), (5001, prose(1, 50), None)]
    frame = spark.createDataFrame(mixed + clear + alone, "doc_id long, text string, source string")
    gone = {i for i, _, _ in mixed if i % 5 == 0} | {5000}
    assert {r.doc_id for r in quality_rules.keep_good(frame).collect()} == {i for i, _, _ in mixed + clear + alone} - gone


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert classes[4] == classes[5] == classes[6] == 4 and classes[7] == 7 and classes[0] == classes[1] == 0
    assert near_dedup.keep_one(docs).count() == len(set(classes.values()))


def test_small_groups_lose_no_link(spark):
    """A row of texts of which only neighbours are alike is one class."""
    words = [f"w{i}" for i in range(240)]
    frame = spark.createDataFrame([(i, " ".join(words[12 * i : 12 * i + 150])) for i in range(8)], "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_classes(frame).collect()} == {0}


def test_near_copies_among_texts_with_a_common_passage_are_found(spark):
    """Each text is the passage and an end of its own, which only its copy shares for the most part."""
    passage, texts = [f"p{i}" for i in range(350)], []
    for i in range(60):
        end = [f"e{i}x{j}" for j in range(55)]
        texts += [" ".join(passage + end), " ".join(passage + end[:30] + [f"f{i}x{j}" for j in range(25)])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_classes(frame).collect()}
    assert classes == {i: i - i % 2 for i in range(120)}


def test_edited_copies_meet_only_texts_they_can_be_like(spark):
    """Around one text lie a class of close copies and many remote ones, of which some have a copy of their own."""
    draw, root = random.Random(5), [f"r{i}" for i in range(300)]
    texts = [" ".join(root)]
    for edits in [3] * 100 + [7, 8, 9, 10, 11, 12] * 20:
        words = list(root)
        for place in draw.sample(range(300), edits):
            words[place] = draw.choice(["the", "of", "and", "by"])
        texts.append(" ".join(words))
        if edits == 12:
            texts.append(" ".join([*words[:-1], "end"]))
    blobs = [hashlib.md5(x.encode()).digest() for x in texts]
    labels = [near_dedup.shingles(part, 5)[0] for x in texts for _, _, part in chunks(pa.array([x]))]
    own = [blobs[0] if near_dedup.alignment(labels[0], x, 0.8) >= 0.8 else blob for x, blob in zip(labels, blobs, strict=True)]
    want = {tuple(sorted((blobs[i], blobs[j]))) for i in range(len(texts)) for j in range(i)
            if own[i] != own[j] and near_dedup.alignment(labels[i], labels[j], 0.8) >= 0.8}
    frame = spark.createDataFrame(list(zip(blobs, texts, strict=True)), "blob binary, _text string")
    classes = spark.createDataFrame(list(zip(blobs, own, strict=True)), "node binary, component binary")
    found = [tuple(map(bytes, r)) for r in near_dedup.rare_pairs(frame, classes, 5, 0.8).collect()]
    assert want and want <= set(found) and len(found) <= 2 * len(want)


def test_secrets_are_scanned_once_and_masked(spark, docs, tmp_path):
    report = {r.doc_id: r for r in secret_scan.secret_report(docs).collect()}
    assert report[10].n_assign == 1 and report[10].spans == "assign:0:26" and report[0].spans == ""
    folder = str(tmp_path / "ledger")
    secret_scan.scan_new(docs).write.parquet(folder)
    ledger = spark.read.parquet(folder)
    assert secret_scan.scan_new(docs, ledger).count() == 0
    newer = (*secret_scan.RULES, secret_scan.Rule("card", "[0-9]{16}"))
    assert {tuple(r.rules) for r in secret_scan.scan_new(docs, ledger, newer).collect()} == {("card@1",)}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[10] == "[secret]' # made up for the test" and masked[0] is None


def test_a_ledger_follows_corpus_and_rules(spark, tmp_path):
    """Runs of one ledger give what a new scan gives, and a replaced rule's findings are gone."""
    folder, rule = str(tmp_path / "ledger"), secret_scan.Rule
    texts = ["id 1234 and AKIA", "id 99", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    old, new = (rule("number", "[0-9]+"), rule("key", "AKIA")), (rule("key", "AKIA"), rule("number", "[0-9]{4}", version=2))
    plain = lambda rows: sorted((bytes(r.blob), [(s.start, s.stop, s.kind) for s in r.spans]) for r in rows.collect())
    for corpus, rules in ((docs.limit(1), old), (docs, old), (docs, new), (docs, new), (docs, old[:1])):
        assert plain(secret_scan.scan(corpus, folder, rules)) == plain(secret_scan.scan(corpus, None, rules))
    assert [[s[2] for s in spans] for _, spans in plain(secret_scan.scan(docs, folder, new))] == [["number", "key"]]


def test_quality_model_separates_held_out_texts(spark):
    rows = [(i, prose(i, 80) if i % 5 else prose(i, 80).upper().replace(" ", " ### "), int(i % 5 > 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    model = quality_model.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality"), F.col("doc_id") < 300)
    out = quality_model.scored(frame, model).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in out) >= 98
    assert quality_model.learn(frame.limit(0), frame.limit(0), F.lit(True)) is None


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/x.py", "code"), ("a/b/c/y.py", None), ("z.py", "a licence plate"), (None, "text")]
    found = {r.path: r.license for r in license_scan.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/x.py": "MIT", "a/b/c/y.py": "Apache-2.0",
                     "z.py": None, None: None}
