"""Corpus operators against brute force, round trips and held-out labels, on
small made-up rows: nulls, blanks, ties, repeats, long texts, empty tables
and extra columns whose names clash with the operators' own."""

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from granary.llm import (byte_bpe, exact_copies, quality, repeated_phrases, shingle_join, source_mixing, token_shards,
                         url_rules, vector_links, web_archive)
from granary.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, lang string, block int, component_id string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def rows() -> list[tuple]:
    base, passage = words(120, 1), words(20, 2)
    texts = {
        1: base, 2: base.upper(), 3: base + " tail", 4: f"  {base}\n", 5: None, 6: "", 7: " \t\n", 8: "two words",
        9: "Two  words", 10: words(30, 3) + " " + passage, 11: passage + " " + words(30, 4), 12: passage,
        13: "a b" * 3000 + " né 漢字 \U0001f600 it's 12,5", 14: " ".join(base.split()[:60]), 15: "x" * 9000,
        16: " ".join([passage, passage]), 17: "\x1c\u00a0 odd\u2003space",
    }
    return [(k, t, None if k % 5 == 0 else f"s{k % 3}", "en" if k % 2 else None, 7, "clash") for k, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_key(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_components_follow_chains_and_ignore_self_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 5), (50, 49), (49, 50), (12, 3)]
    found = by_key(connected_components(spark.createDataFrame(links, "x bigint, y bigint")))
    assert found == {**{i: (3,) for i in range(10, 41)}, 50: (49,)}


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = {}
    for key, text, *_ in rows():
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert by_key(shingle_join.similar_documents(docs)) == {k: (len(sets[k]), label[k]) for k in sets}
    assert shingle_join.similar_documents(nothing).count() == 0
    # Identical repeated rows are one document.
    assert by_key(shingle_join.similar_documents(docs.union(docs)))[3] == (len(sets[3]), 1)


def test_near_duplicates_keep_rows_without_an_id(spark):
    table = spark.createDataFrame([(None, words(30, 1)), (None, None), (4, words(30, 1))], "doc_id bigint, text string")
    found = sorted(map(tuple, shingle_join.similar_documents(table).collect()), key=str)
    assert found == [(4, 26, 4), (None, 0, None), (None, 26, None)]


def test_near_duplicates_run_one_python_function_at_a_time(spark, monkeypatch, capsys):
    plans = []

    def components(links):
        links.explain()
        plans.append(capsys.readouterr().out)
        return connected_components(links)
    monkeypatch.setattr(shingle_join, "connected_components", components)
    table = spark.createDataFrame([(1, words(30, 1)), (2, words(30, 1) + " end")], "doc_id bigint, text string")
    assert by_key(shingle_join.similar_documents(table)) == {1: (26, 1), 2: (27, 1)}
    # Components begin with a Python function of their own.
    assert len(plans) == 2 and not any("InArrow" in plan for plan in plans)


def test_groups_of_near_copies_link_over_shared_passages(spark):
    # One passage in all; copies of two bases with edits of their own; sizes that differ too much.
    passage, draw = words(30, 100), random.Random(9)
    texts = []
    for base in (words(200, 1), words(200, 2), words(200, 3)):
        for _ in range(25):
            own = base.split()
            for _ in range(draw.choice([0, 1, 3, 5, 8])):
                own[draw.randrange(200)] = "edit"
            texts.append(" ".join([*own[:draw.choice([200, 170, 150])], passage]))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    label = list(range(len(texts)))
    for _ in range(6):
        for a, b in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    assert 3 < len(set(label)) < 70
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert by_key(shingle_join.similar_documents(table)) == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_repeated_passages_match_brute_force(docs, nothing):
    first, expected = {}, {}
    for key, text, *_ in rows():
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - 12):
            if first.setdefault(tuple(w[i:i + 13]), key) < key:
                gone |= set(range(i, i + 13))
        expected[key] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    assert by_key(repeated_phrases.remove_repeated_passages(docs)) == expected
    assert repeated_phrases.remove_repeated_passages(nothing).count() == 0


def test_equal_texts_keep_the_longest_then_the_smallest_key(docs, nothing, spark):
    groups = {}
    for key, text, *_ in rows():
        groups.setdefault((text or "").encode().translate(None, b" \t\n\v\f\r"), []).append((-len(text or ""), key))
    expected = {key: (min(own)[1], len(own), key == min(own)[1], hashlib.sha256(bare).hexdigest())
                for bare, own in groups.items() for _, key in own}
    assert by_key(exact_copies.group_equal_texts(docs)) == expected
    assert exact_copies.group_equal_texts(nothing).count() == 0
    hot = spark.createDataFrame([(i, "same text" if i % 3 else f"own {i}") for i in range(300)], "doc_id bigint, text string")
    kept = [r for r in exact_copies.group_equal_texts(hot).collect() if r.kept]
    assert len(kept) == 101 and max(r.group_size for r in kept) == 200


def test_equal_texts_stay_a_group_when_a_key_has_another_text_too(spark):
    table = spark.createDataFrame([(1, "same words"), (2, "same words"), (1, "other words"), (None, "same words")],
                                  "doc_id long, text string")
    found = exact_copies.group_equal_texts(table).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]


def test_golomb_codes_return_the_values():
    for values in ([0], [5, 6, 7], [0, 1, 1 << 40, (1 << 62) + 3], sorted(random.Random(3).sample(range(1 << 50), 500))):
        values = np.array(values, np.uint64)
        k, packed = exact_copies.golomb_encode(values)
        assert (exact_copies.golomb_decode(k, len(values), packed) == values).all()


def test_byte_bpe_equals_the_reference_tokenizer(docs, nothing):
    lines = byte_bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    done = by_key(byte_bpe.decode_texts(byte_bpe.encode_texts(docs, lines), lines))
    for key, text, *_ in rows():
        ids = np.frombuffer(done[key][0], "<u4").tolist()
        assert ids == reference.encode_ordinary(text or "") and done[key][1] == (text or "")
    assert by_key(byte_bpe.recode_texts(docs, lines)) == done
    assert byte_bpe.encode_texts(nothing, lines).count() == byte_bpe.recode_texts(nothing, lines).count() == 0


def test_decoder_waits_for_the_end_of_a_character():
    stream = byte_bpe.StreamDecoder({0: b"\xe6\xbc", 1: b"\xa2!", 2: b"\xff"})
    assert [stream.feed([0]), stream.feed([1]), stream.feed([2, 0], final=True)] == ["", "漢!", "\ufffd\ufffd"]


def test_token_shards_return_every_document(docs, nothing, spark):
    definition = token_shards.read_tokenizer()
    reference, start, expected = Tokenizer.from_str(definition), 0, {}
    for key, text, *_ in rows():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    written = token_shards.write_token_shards(docs, definition, shard_tokens=500)
    assert by_key(token_shards.list_documents(written.table)) == expected
    shard = token_shards.Shard(written.table.orderBy("shard_id").first().asDict())
    assert shard.find(np.array([1, -12345])).tolist() == [0, -1]
    assert token_shards.list_documents(token_shards.write_token_shards(nothing, definition).table).count() == 0
    odd = spark.createDataFrame([(None, "a"), (4, "b"), (4, "c c"), (None, None)], "doc_id bigint, text string")
    got = token_shards.list_documents(token_shards.write_token_shards(odd, definition).table).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 1), (None, 2), (4, 2), (4, 3)]


def test_words_with_marks_have_the_tokenizers_ids():
    definition = token_shards.read_tokenizer()
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    texts = ["Stop. stop, STOP! it's. it' e.g., a.. ,a a?! .", "é. e\u0301. 3. x\u0301, don't; \u00a0a:\tb.\rc, <|endoftext|>.", ". , a."]
    found = token_shards.WordTokenizer(definition).encode(texts)
    assert [f.tolist() for f in found] == [reference.encode(t, add_special_tokens=False).ids for t in texts]


def test_perfect_hash_fills_every_slot():
    keys = np.array(random.Random(1).sample(range(1 << 60), 3000), np.uint64)
    assert sorted(token_shards.PerfectHash.build(keys).slots(keys)) == list(range(3000))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((900, 16))
    near = base[:300] + 0.02 * rng.standard_normal((300, 16))
    hot = base[0] + 0.03 * rng.standard_normal((1500, 16))
    x = np.concatenate([base, near, hot, base[5:8], 2 * base[5:8]])
    data = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    n = len(data)
    data += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] + [1.0] * 15, 1), (n + 3, x[5].tolist(), None),
             (n + 4, x[5].tolist(), 2), (n + 5, [], 1), (n + 6, [None] + [1.0] * 15, 1), (n + 7, [1.0, 2.0], 1)]
    found = by_key(vector_links.link_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int")))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    label = np.arange(n)
    for _ in range(20):
        label = np.where(close, label[None, :], n).min(axis=1)
    assert found == {**{i: (int(close[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(n)},
                     **{n + i: (0, n + i, True) for i in range(8)}}


def test_vectors_that_share_a_key_keep_their_own_links(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    data = [(1, a), (1, b), (2, [1.0, 0.01, 0.0]), (3, b), (3, c), (4, c), (5, None), (5, a), (None, a)]
    found = vector_links.link_vectors(spark.createDataFrame([(i, v, 1) for i, v in data],
                                                            "vec_id bigint, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 2, 1, True), (1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False),
         (5, 0, 5, True), (5, 2, 1, False), (None, 0, None, True)], key=str)


def test_quality_separates_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows_ = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows_) >= 0.93 * len(rows_)


def test_quality_scores_any_row(docs, nothing, spark):
    # Without labels nothing is known, so that every score is a half.
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {s for (s,) in by_key(quality.score_documents(docs, model)).values()} == {0.5}
    assert quality.score_documents(nothing, model).count() == 0


def test_quality_dictionaries_see_the_ends_of_long_texts():
    # Made-up words: filler that never repeats, and a phrase at the end of each text.
    phrase = b"an ending that all of these texts share, word for word"
    filler = ["".join(f"{(i * 7919 + j * 104729) % 999983:x} " for j in range(60_000)) for i in range(3)]
    found = quality.dictionary([text + phrase.decode() for text in filler])
    assert len(found) <= quality.DICTIONARY_BYTES and phrase[8:40] in found
    assert len(quality.dictionary([None, ""])) >= 8


def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([(s, lang, 100 * (i + 1) * (j + 2)) for i, s in enumerate(["a", "b", None])
                                   for j, lang in enumerate(["x", "y"])], "source string, lang string, tokens bigint")
    targets = {"source": spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 1.0), ("y", 1.0)], "lang string, target double")}
    raked = source_mixing.rake(cells, targets, keep_share=0.3).collect()
    budget = 0.3 * sum(r.tokens for r in raked)
    assert sum(r.weight for r in raked if r.source is None) == pytest.approx(budget / 2, rel=0.02)
    assert sum(r.weight for r in raked if r.lang == "x") == pytest.approx(budget / 2, rel=0.02)
    assert all(0 <= r.weight <= r.tokens for r in raked)


def test_samples_are_as_large_as_the_targets_allow(spark):
    cells = spark.createDataFrame([("a", "x", 6000), ("a", "y", 2000), ("b", "x", 1500), ("b", "y", 500), ("c", "x", 1)],
                                  "source string, lang string, tokens bigint")

    def kept(**shares):
        targets = {"source": spark.createDataFrame(list(shares.items()), "source string, target double")}
        raked = source_mixing.rake(cells, targets).collect()
        assert all(0 <= r.weight <= r.tokens for r in raked)
        return {s: sum(r.weight for r in raked if r.source == s) for s in "abc"}
    assert sum(kept(a=8000.0, b=2000.0, c=1.0).values()) == pytest.approx(10_001)
    # Source b has 2,000 tokens for a quarter; the one token of c holds nobody back.
    scarce = kept(a=0.749, b=0.25, c=0.001)
    assert sum(scarce.values()) == pytest.approx(8_000, rel=0.02)
    assert scarce["b"] / sum(scarce.values()) == pytest.approx(0.25, rel=0.02)


def test_sampling_plan_has_every_row(docs, nothing):
    plan = source_mixing.sampling_plan(docs).collect()
    assert sorted(r.doc_id for r in plan) == sorted(k for k, *_ in rows())
    assert all(0 <= r.probability <= 1 for r in plan)
    assert source_mixing.sampling_plan(nothing).count() == 0


def test_topics_are_learned_from_every_whole_text(spark):
    # Two subjects; the second shows only after 20,000 characters of the first.
    opening = "river stone " * 1_700
    table = spark.createDataFrame([(i, "s", "en", "river stone " * 20 if i % 2 else opening + "cloud engine " * 9_000)
                                   for i in range(40)], "doc_id long, source string, lang string, text string")
    profiles = source_mixing.profile_words(table).repartition(5).cache()
    centres = source_mixing.fit_topics(profiles, topics=2)
    every = source_mixing.directions([bytes(r.profile) for r in profiles.collect()])
    assert len(centres) == 2 and (every @ centres.T).max(1) == pytest.approx(1)
    found = source_mixing.assign_topics(profiles, centres).collect()
    assert len({(r.doc_id % 2, r.topic) for r in found}) == len({r.topic for r in found}) == 2


def test_archive_keeps_payloads_once_and_records_exactly(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None),
                                   (4, "x\r\ny", ""), (5, "http://c/", "own")], "page_id bigint, url string, html string")
    archive = web_archive.write_archive(pages)

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert by_key(web_archive.record_facts(archive)) == {
        1: (9, digest("<p>é</p>"), "revisit", 2), 2: (9, digest("<p>é</p>"), "response", None),
        3: (0, digest(""), "revisit", 4), 4: (0, digest(""), "response", None), 5: (3, digest("own"), "response", None)}
    assert archive.payloads.table.count() == 3
    records = [bytes(r.record) for r in web_archive.full_records(archive).collect()]
    for record in records:
        head, body = record.split(b"\r\n\r\n", 1)
        size = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert head.startswith(b"WARC/1.1\r\n") and body[size:] == b"\r\n\r\n"
    assert web_archive.record_facts(web_archive.write_archive(pages.limit(0))).count() == 0


def test_url_rules_prefer_the_longest_fit(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/en/x", "block"), ("a.b.com", "/en/", "allow"),
                                   ("b.com", "/en/x", "allow"), (None, "/", "block"), ("org", "", "block")],
                                  "host string, path string, verdict string")
    urls = {1: "https://A.b.COM/en/xyz?q=/", 2: "http://b.com/en/", 3: "http://notb.com/en/xyz#f", 4: None, 5: "b.com/en/x",
            6: "http://b.com", 7: "ftp://q.org?a://b.com/", 8: "http://c.b.com/en/x", 9: "http:///en/x"}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    assert by_key(url_rules.judge_urls(pages, rules)) == {
        1: ("a.b.com", "/en/xyz", "a.b.com/en/", "allow"), 2: ("b.com", "/en/", "com/", "allow"),
        3: ("notb.com", "/en/xyz", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("b.com", "", None, "allow"), 7: ("q.org", "", "org", "block"), 8: ("c.b.com", "/en/x", "b.com/en/x", "block"),
        9: ("", "/en/x", None, "allow")}
    assert by_key(url_rules.judge_urls(pages, rules.limit(0)))[1] == ("a.b.com", "/en/xyz", None, "allow")
