"""Fill-in-the-middle texts, benchmark overlap and dataset manifests against
brute force, on the small tables and on made-up odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from granary.llm import dataset_manifest, middle_filling, phrase_index

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def cut_in_three(key, text: str | None) -> tuple:
    text = text or ""
    tokens, digest = TOKENS.findall(text), sha(f"42:{key}")
    one, two, three, four = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return key, len(tokens), "plain", None, None, sha(text), sha(text)
    low, high = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    form = "spm" if four % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(tokens), form, len(prefix), len(middle), sha(output), sha(text)


def test_documents_are_cut_at_the_drawn_tokens(spark, folder):
    expected = Counter(cut_in_three(r["doc_id"], r["text"]) for r in table(folder, "documents"))
    assert counted(middle_filling.middle_filling_texts(spark, folder)) == expected


def test_index_finds_every_token_end():
    draw = random.Random(7)
    texts = ["", " ", "a", " a\n", "né 漢字  \U0001f600 x ", "x" * 9000, "a " * 9000,
             " ".join("y" * draw.choice([1, 2, 3, 900]) for _ in range(5000)), "b " * 3000 + "c" * 5000 + " d" * 3000]
    for text in texts:
        ends = middle_filling.token_ends(text)
        assert ends.tolist() == np.cumsum([0] + [len(t) for t in TOKENS.findall(text)]).tolist()
        segments, beside = middle_filling.fit_segments(ends)
        place = np.searchsorted([s["rank"] for s in segments], np.arange(len(ends)), "right") - 1
        lines = [segments[i]["at"] + int(segments[i]["slope"] * (k - segments[i]["rank"])) for k, i in enumerate(place)]
        assert (np.array(lines) + beside == ends).all()
    assert len(middle_filling.fit_segments(middle_filling.token_ends("word " * 9000))[0]) == 1


def test_odd_rows_are_rearranged(spark):
    texts = ["a b c", None, "", "has <S> in it", " \n", "<P", "x <S", "one two three four " * 2000]
    rows = [(k, t, k, "clash") for k, t in zip([1, 1, 2, 3, 4, 5, None, None], texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int, segments string")
    done = middle_filling.rearrange(middle_filling.index_tokens(docs), seed=1, rate=100)
    back = done.select("form", middle_filling.restored(done.output, done.form).alias("text")).collect()
    assert sorted(r.text for r in back) == sorted(t or "" for t in texts)
    assert sum(r.form == "plain" for r in back) == 3
    assert middle_filling.rearrange(middle_filling.index_tokens(docs.limit(0)), seed=1).count() == 0


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(SMALL))


def overlap(docs: list[tuple], items: list[tuple]) -> Counter:
    known: dict[tuple, set[str]] = {}
    for key, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            known.setdefault(tuple(own[i:i + 10]), set()).update([] if key is None else [str(key)])
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in known:
                    hit.update(range(i, i + size))
                    found |= known[tuple(own[i:i + size])]
        out.append((key, len(own), len(hit), tuple(sorted(found))))
    return Counter(out)


def test_benchmark_overlap_matches_brute_force(spark, folder):
    expected = overlap([(r["doc_id"], r["text"]) for r in table(folder, "documents")],
                       [(r["item_id"], r["text"]) for r in table(folder, "benchmark")])
    assert counted(phrase_index.benchmark_overlap(spark, folder)) == Counter(
        {(key, n, hit, len(found), sha(",".join(found)), hit > 0): c for (key, n, hit, found), c in expected.items()})


def test_odd_rows_are_searched_for_items(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, passage), (1, "other words"), (None, f"x {passage.upper()}! y"), (2, None), (3, ""), (4, "short ITEM, short item"),
            (5, "the the the the the the the the the the the the"), (6, passage.replace("six", "sixth")), (7, f"{passage} {passage}"),
            (8, "é漢 café")]
    items = [(1, passage), (10, passage), (2, "short item"), (3, None), (4, "?!"), (None, "CAFé"), (5, "the " * 11), (9, "absent word")]
    table_ = spark.createDataFrame([(k, t, k, "clash") for k, t in docs], "doc_id bigint, text string, row bigint, words string")
    found = phrase_index.find_items(table_, spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter((*r[:3], tuple(r[3])) for r in found.collect()) == overlap(docs, items)
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert {r.n_hit for r in phrase_index.find_items(table_, empty).collect()} == {0}
    assert phrase_index.find_items(table_.limit(0), empty).count() == 0


def test_near_matches_hold_all_words_close_by(spark):
    docs = spark.createDataFrame([(1, "red big house stands here"), (2, "house so far away from anything red and big"), (3, "big red")],
                                 "doc_id bigint, text string")
    index = phrase_index.build_index(docs).table
    phrases = phrase_index.number_phrases(spark.createDataFrame([(["big", "red", "house"],)], "words array<string>"))
    keys = {r.row: r.doc_id for r in index.where("place = 0").collect()}
    assert [keys[r.row] for r in phrase_index.near_matches(index, phrases, 2).collect()] == [1]
    assert sorted(keys[r.row] for r in phrase_index.near_matches(index, phrases, 8).collect()) == [1, 2]


def tree(digests: list[str]) -> tuple[str, list[list]]:
    steps, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
        for i, place in enumerate(places):
            run = runs[place // 16]
            steps[i].append((run[:place % 16], run[place % 16 + 1:]))
            places[i] = place // 16
        digests = [sha(*run) for run in runs]
    return digests[0], steps


def test_manifest_proofs_match_brute_force(spark, folder):
    def leaf(row: dict, text: str | None) -> str:
        values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    sources: dict[str | None, list[dict]] = {}
    for row in sorted(table(folder, "documents"), key=lambda r: r["doc_id"]):
        sources.setdefault(row["source"], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r["text"]) for r in sources[s]]) for s in names]
    root, above = tree([subroot for subroot, _ in trees])
    expected = Counter()
    for name, (subroot, steps), upper in zip(names, trees, above):
        for row, own in zip(sources[name], steps):
            folded = first = leaf(row, row["text"])
            if row["text"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
                folded = leaf(row, row["text"].translate(SMALL))
            for before, after in own + upper:
                folded = sha(*before, folded, *after)
            siblings = [d for before, after in own + upper for d in before + after]
            expected[row["doc_id"], first, subroot, root, sha(*siblings), folded, folded == root] += 1
    assert counted(dataset_manifest.document_proofs(spark, folder)) == expected


def test_large_trees_climb_in_several_sweeps(spark):
    rows = [("a", i, sha(str(i))) for i in range(4097 * 3)] + [(None, 1, "x"), (None, None, "y"), (None, 1, "x"), ("b", 5, "z")]
    made = dataset_manifest.build_manifest(spark.createDataFrame(rows, "tree string, doc_id bigint, digest string").repartition(7))
    folded = made.select("tree", "subroot", "root", dataset_manifest.fold(made.digest, made.steps).alias("folded")).distinct().collect()
    parts = [tree(d)[0] for d in (["y", "x", "x"], [r[2] for r in rows if r[0] == "a"], ["z"])]
    root = tree(parts)[0]
    assert {(r.tree, r.subroot, r.root, r.folded) for r in folded} == {(t, s, root, root) for t, s in zip([None, "a", "b"], parts)}
    leaves = made.select("tree", "doc_id", "digest")
    assert dataset_manifest.build_manifest(leaves.limit(0)).count() == 0
    (alone,) = dataset_manifest.build_manifest(leaves.where("tree = 'b'")).collect()
    assert alone.root == alone.subroot == alone.digest == "z" and alone.steps == []
