"""Corpus operators on small rows made up here, odd ones included, against plain recomputations."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
from collections import Counter
from datetime import date
from itertools import combinations
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import text_likelihood as tl
from cohortlens.llm import warc
from cohortlens.llm.components import connected_components
from cohortlens.llm.contamination import find_contamination
from cohortlens.llm.languages import predict_languages
from cohortlens.llm.licenses import licence_texts, scan_licences
from cohortlens.llm.mixing import mix_sources, mixing_targets
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.quality import judge_quality, text_statistics
from cohortlens.llm.sharding import kd_shards
from cohortlens.llm.url_lists import filter_urls
from cohortlens.llm.warc import read_warc, write_warc
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, size string, component string"
ODD = [None, "", " \t\n", "a", "one two", "one  two", "É ß \x0b x", "!!! ???", "w " * 3000]


def _docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, x, ("en", "de", None)[k % 3], ("a", None, "b")[k % 3], "clash", "clash") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _edited_copies(seed=1):
    """Texts with a chain of edited copies each, in which only neighbours may be alike."""
    rng, out = random.Random(seed), []
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 200))]
        for _ in range(6):
            out.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return out


def test_near_duplicates_equal_brute_force(spark):
    texts = _edited_copies() + ODD + ODD
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = {r["doc_id"]: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(x) for x in sets]
    assert all(got[k]["kept"] == (root[k] == k) for k in got)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


def test_contamination_finds_other_names_and_numbers_but_not_mixed_ones(spark):
    item = "Alice buys 3 apples and 4 pears for 20 dollars at the old market before Alice walks home with them"
    texts = [
        f"Some words come first. {item} and more follow",
        item.replace("Alice", "Bob").replace("3", "17").replace("20", "2.50"),
        item.replace("Alice walks", "Carol walks").replace("buys", "sells"),
        "a text about apples and pears at the market that only shares its subject with the question",
        *ODD,
    ]
    benchmark = spark.createDataFrame([(5, item, "x"), (6, None, "x"), (7, "too short", "x")], "item_id long, text string, doc_id string")
    got = {r["doc_id"]: r for r in find_contamination(_docs(spark, texts), benchmark).collect()}
    assert set(got) == {0, 1}
    assert got[0]["changed"] == 0 and got[1]["changed"] >= 4
    assert find_contamination(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_contamination_finds_verbatim_copies_of_any_item_in_any_case(spark):
    items = {
        1: "What is 12 + 7 * 3 - 4?", 2: "Name the largest planet", 3: "The Old Man And The Sea Was Written By Whom", 4: "WHO WROTE THE BOOK OF THE DEAD",
        5: "On Monday Anna met Bert. In Rome they saw Carla. Then Dora came. Later Emil left.",
    }
    texts = [f"before it {x} and after" for x in items.values()] + [f"before it {x.upper()} and after" for x in items.values()] + [
        "what is 12 + 7 * 3 - 5?", "name the planet that is largest", *ODD,
    ]
    benchmark = spark.createDataFrame(list(items.items()) + [(6, "?!"), (7, None)], "item_id long, text string")
    got = find_contamination(_docs(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(k, k % 5 + 1) for k in range(10)]
    assert all(r["changed"] == 0 for r in got)


def test_contamination_in_scripts_without_spaces_and_by_single_names(spark):
    items = {1: "Paris", 2: "New York", 3: "中国最长的河流是哪一条河", 4: "北京大学", 5: "Who wrote Faust?"}
    texts = ["I have been to Paris and New York", "我想问一下中国最长的河流是哪一条河请告诉我", "他在北京大学学习", "中国最长的城墙在哪里", "so who wrote faust then", "who wrote it"]
    got = find_contamination(_docs(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 3), (4, 5)}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(11)
    word = lambda: f"w{'abcdefgh'[rng.randrange(8)]}{'abc'[rng.randrange(3)]}"
    common = " ".join(word() for _ in range(9))
    items = [" ".join(word() for _ in range(rng.randrange(3, 25))) + (f" {common}" if k % 2 else "") for k in range(30)]
    texts = []
    for k in range(300):
        words = items[k % 30].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join([word() for _ in range(rng.randrange(20))] + words + [word()] * rng.randrange(3)))
    windows = lambda words, n: [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = windows(item.split(), min(5, len(item.split())))
            there = set(windows(text.split(), len(own[0])))
            if 10 * sum(x in there for x in own) >= 8 * len(own):
                want.add((d, i))
    got = find_contamination(_docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(want) > 100


def test_languages_are_learned_from_text_only(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "ing", "tion", "er"], "fr": ["eau", "é", "oi", "que"]}
    rows = [(k, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x) for k in range(200) for x in (("en", "fr")[k % 2],)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !?", "en"), (902, "the thing", None)], "doc_id long, text string, lang string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("score", "lang_pred", "row", "guess", "label")})
    got = {r["doc_id"]: r for r in predict_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    assert all(got[k]["lang_pred"] == x for k, _, x in rows)
    assert [got[k]["lang_pred"] for k in (900, 901, 902)] == ["und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in predict_languages(docs, F.lit(False)).collect()} == {"und"}


def test_byte_model_probabilities_sum_to_one(spark):
    texts = ["the cat sat on the mat", "the hat", "a cat", None, ""]
    table = pa.table({"text": texts, "held_out": [False] * 5, "block": [0] * 5})
    totals = tl._add_up(tl._counter(1)(table))
    codes, counts = (np.frombuffer(totals[c][0].as_py(), k) for c, k in (("codes", np.uint64), ("code_counts", np.int64)))
    trie = tl._Trie(codes, counts)
    for context in (b"e cat", b"zzzzz", b"zzthe", b"\xfe" * 5, b"zzzz "):
        symbols = np.array([x for x in range(256) if x != 0xFE], dtype=np.uint64)
        logs = trie.log_probabilities((np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | symbols)
        assert (10 ** logs).sum() == pytest.approx(1)


def test_parts_of_counts_stay_small_as_texts_grow(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(400)] + ODD
    largest = []
    for n in (50, 400):
        blocks = n // 10
        tables = [pa.table({"text": texts[k:k + 10], "held_out": [False] * 10, "block": [k] * 10}) for k in range(0, n, 10)]
        counted = pa.concat_tables([tl._counter(2 * blocks)(x) for x in tables])
        sizes = Counter()
        for part, words, codes in zip(*(counted[c].to_pylist() for c in ("part", "words", "codes")), strict=True):
            sizes[part] += len(words) + len(codes)
        largest.append(max(sizes.values()))
    assert largest[1] < 2 * largest[0]
    whole, cut = (
        {r["doc_id"]: tuple(r) for r in tl.score_texts(_docs(spark, texts), F.col("doc_id") % 5 == 1, size).collect()} for size in (1 << 20, 20_000)
    )
    assert whole.keys() == cut.keys() and all(cut[k] == pytest.approx(whole[k]) for k in whole)


def test_base_scores_equal_plain_counts(spark):
    texts = _edited_copies(3) + ODD
    got = {r["doc_id"]: r for r in tl.score_texts(_docs(spark, texts), F.col("doc_id") % 5 == 1).collect()}
    tokens = [_words(x) + [None] for x in texts]
    counts = Counter(w for k, x in enumerate(tokens) if k % 5 != 1 for w in x)
    total = sum(counts.values())
    for k, words in enumerate(tokens):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert got[k]["base_score"] == pytest.approx(base)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[k]["score"] < 0


def test_text_statistics_equal_plain_counts(spark):
    texts = ODD + ["a b c a b c\nx\nx \nx\n\n a b", "of the of the of the " * 40, "#$ <b> | & %*", "a b c d a b c"]
    for r in text_statistics(_docs(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(re.findall("[#*$%&|<>]", text)))
        assert r["n_repeat_words"] == len({k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)})


def test_repeated_words_are_exact_in_very_long_texts(spark):
    many = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(5_000_000)), lambda k: F.concat(F.lit("w"), k)), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d a b c "), many).alias("text"))
    assert text_statistics(docs).select("n_words", "n_repeat_words").first() == (5_000_007, 6)


def test_quality_rules_separate_bad_documents(spark):
    rng = random.Random(4)
    make = lambda mark: " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(80))
    docs = _docs(spark, [make("!!" if k % 4 == 0 else "") for k in range(240)] + ODD)
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(180)] + [(5000, 0), (1, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels).collect()}
    assert all(got[k] == (k % 4 != 0) for k in range(240)) and not any(got[k] for k in range(240, 240 + len(ODD)))
    assert sum(r["kept"] for r in judge_quality(docs, labels.limit(0)).collect()) == 240


def test_quality_rules_find_a_rare_kind_of_junk(spark):
    rng = random.Random(8)
    # Made up: 1 in 50 texts is full of symbols, 1 in 5 of marks, and clean texts have a symbol now and then.
    kind = lambda k: " ##" if k % 50 == 0 else "!!" if k % 5 == 1 else ""
    make = lambda k: " ".join(f"w{rng.randrange(10**6)}{kind(k)}" for _ in range(60)) + " &" * (k % 4)
    docs = _docs(spark, [make(k) for k in range(4000)])
    labels = spark.createDataFrame([(k, int(not kind(k))) for k in range(4000)], "doc_id long, quality int")
    wrong = [r["doc_id"] for r in judge_quality(docs, labels).collect() if r["kept"] == bool(kind(r["doc_id"]))]
    assert len(wrong) <= 8


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randrange(40), ("a", "b", "c", None)[min(3, k % 9)]) for k in range(3000)] + [(-1, None, "b"), (-2, "", None), (7, "w w", "a"), (7, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got, key=repr) == sorted(mix_sources(docs.repartition(5)).collect(), key=repr)
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 40
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in mine)


def test_capped_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing_targets(sizes, (5, 2, 1)).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(6)
    texts = [f"{k // 3} " + "x" * rng.randrange(50, 900) * (k % 3 == 0) for k in range(3000)] + ODD
    got = kd_shards(_docs(spark, texts), 8).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.08 * min(sizes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert kd_shards(_docs(spark, texts).limit(0), 8).count() == 0


@pytest.mark.parametrize("n_copies", [40, 150, 370, 2000])
def test_no_group_of_equal_texts_below_a_shard_is_split(spark, n_copies):
    rng = random.Random(n_copies)
    texts = [f"{k} " + "x" * rng.randrange(50, 300) for k in range(3000)] + [f"copy {g} " + "y" * 170 for g in range(5) for _ in range(n_copies)]
    got = kd_shards(_docs(spark, texts), 8).groupBy("text_crc32").agg(F.sum("size").alias("bytes"), F.collect_set("shard").alias("shards")).collect()
    sizes = kd_shards(_docs(spark, texts), 8).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    shard = sum(r["size"] for r in sizes) / 8
    assert all(len(r["shards"]) == 1 for r in got if r["bytes"] <= shard)
    assert len(sizes) == 8 and max(r["size"] for r in sizes) < 1.08 * min(r["size"] for r in sizes)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_equal_documents_share_a_shard(spark, scale):
    got = kd_shards(spark.read.parquet(f"{data_dir(scale)}/documents.parquet"), 40)
    shard = got.groupBy().agg(F.sum("size")).first()[0] / 40
    groups = got.groupBy("text_crc32", "size").agg(F.count_distinct("shard").alias("shards"), F.sum("size").alias("bytes"))
    assert groups.where((F.col("shards") > 1) & (F.col("bytes") <= shard)).count() == 0


def test_shards_are_even_if_few_long_texts_hold_most_bytes(spark):
    length = F.when(F.col("doc_id") % 200 == 0, 50_000 + F.col("doc_id") % 997).otherwise(20)
    docs = spark.range(80_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat(F.col("doc_id"), F.repeat(F.lit("x"), length)))
    sizes = [r["size"] for r in kd_shards(docs, 8).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.08 * min(sizes)


def test_archive_round_trip_with_revisits_and_large_records(spark, scratch):
    big = random.Random(7).randbytes(9 << 20).hex()
    pages = [(1, "http://a/", "same"), (5, "http://b/ x", "same"), (3, None, None), (9, "http://c/", ""), (4, "http://d/", "é\r\n\r\n"), (6, "http://e/", big), (None, "u", "h")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("record", F.lit(1))
    manifest = write_warc(df, os.path.join(scratch, "archive"), roll_bytes=200)
    got = {r["page_id"]: r for r in read_warc(spark, manifest).collect()}
    assert set(got) == {1, 3, 4, 5, 6, 9}
    for page, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page]["payload"] == (None if page in (1, 3) else payload)
    assert {k: r["refers_to"] for k, r in got.items() if r["record_type"] == "revisit"} == {1: 5, 3: 9}
    assert read_warc(spark, write_warc(df.limit(0), os.path.join(scratch, "empty-archive"))).count() == 0


def test_archives_of_hashed_page_ids_are_cut_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "_CHUNK_RECORDS", 50)
    pages = spark.range(500).select(F.xxhash64("id").alias("page_id"), F.lit("http://a/").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    made = []
    for name in ("hashed-1", "hashed-2"):
        manifest = write_warc(pages.repartition(3 if made else 7), os.path.join(scratch, name), roll_bytes=9_000)
        listed = json.loads(Path(manifest).read_text())
        made.append([Path(manifest).with_name(x["file"]).read_bytes() for x in listed])
        assert [len(x) for x in made[-1]] == [x["bytes"] for x in listed] and sum(x["records"] for x in listed) == 500
        assert len(listed) > 10 and all(8_000 < x["bytes"] < 10_000 for x in listed[:-1])
    assert made[0] == made[1]
    ids = [r["page_id"] for r in read_warc(spark, manifest).where("intact").collect()]
    assert sorted(ids) == sorted(r["page_id"] for r in pages.collect())


def test_licences_come_from_the_text_or_the_nearest_folder_above(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/COPYING.txt", "Text.\nLicensed under the Apache License, Version 2.0."),
        ("a/b/x.py", "plain words"), ("a/y.py", "Licensed under CC BY-NC 4.0."), ("c/z.py", None), ("top.py", ""), (None, "Released under the MIT License."),
    ]
    df = spark.createDataFrame(files, "path string, text string").withColumn("folder", F.lit("clash"))
    df = df.withColumns({c: F.lit("clash") for c in ("below", "above", "file", "licence", "score", "_licence")})
    scanned = scan_licences(df)
    assert [c for c in scanned.columns if c in df.columns] == ["path", "folder", "below", "above", "file", "_licence", "licence", "score"]
    got = {r["path"]: (r["licence"], r["inherited_from"]) for r in scanned.collect()}
    assert got == {
        "LICENSE": ("MIT", None), "a/COPYING.txt": ("Apache-2.0", None), "a/b/x.py": ("Apache-2.0", "a"), "a/y.py": ("CC-BY-NC-4.0", None),
        "c/z.py": ("MIT", ""), "top.py": ("MIT", ""), None: (None, None),
    }


def test_whole_licence_texts_are_told_apart_and_unknown_ones_end_inheritance(spark):
    texts = {}
    for licence, text in licence_texts():
        texts.setdefault(licence, text)
    holder = "Copyright (c) 2019, Jane Roe and others\nAll rights reserved.\n\n"
    files = [(f"{k}/LICENSE", holder + x) for k, x in texts.items()] + [(f"{k}/x/a.py", "x = 1") for k in texts]
    comment = lambda text, mark: "".join(f"{mark} {x}\n" for x in text.split("\n"))
    files += [
        ("LICENSE", "Released under the MIT License."), ("own/COPYING", "Ask the owner before you do anything with it."), ("own/a.py", "x = 1"),
        ("isc.py", comment(holder + texts["ISC"], "#") + "\nimport os\n" + "x = 1\n" * 500), ("bsd.c", f"/*\n{holder}{texts['BSD-2-Clause']}*/\nint x;\n" + "y();\n" * 500),
        ("gpl.c", comment(holder + next(x for k, x in reversed(licence_texts()) if k == "GPL-2.0"), "//") + "int x;"),
    ]
    want = {f"{k}/{name}": k for k in texts for name in ("LICENSE", "x/a.py")}
    files += [("free/UNLICENSE", texts["Unlicense"]), ("free/a.py", "x = 1")]
    got = {r["path"]: r["licence"] for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert (got.pop("free/UNLICENSE"), got.pop("free/a.py")) == ("Unlicense", "Unlicense")
    assert {"GPL-2.0", "AGPL-3.0", "ISC", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "Zlib"} <= set(texts)
    assert got == want | {
        "LICENSE": "MIT", "own/COPYING": "unknown", "own/a.py": "unknown", "isc.py": "ISC", "bsd.c": "BSD-2-Clause", "gpl.c": "GPL-2.0",
    }


def test_whole_top_level_domains_and_empty_lists(spark):
    captures = spark.createDataFrame([("http://a.zz/x", date(2024, 1, 2)), ("http://b.com/", date(2024, 1, 2))], "url string, fetched date")
    entries = spark.createDataFrame([("new", "zz", True, date(2024, 1, 1))], "list_name string, pattern string, listed boolean, date date")
    assert {r["url"]: r["blocked"] for r in filter_urls(captures, entries).collect()} == {"http://a.zz/x": True, "http://b.com/": False}
    assert not any(r["blocked"] for r in filter_urls(captures, entries.limit(0)).collect()) and filter_urls(captures.limit(0), entries).count() == 0


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = lambda n: date(2024, 1, n)
    entries = spark.createDataFrame(
        [("bad", "evil.com", True, day(5)), ("bad", "evil.com", False, day(10)), ("ads", "ok.com/ads", True, day(1)), ("ads", None, True, day(1))],
        "list_name string, pattern string, listed boolean, date date",
    )
    asked = [
        ("http://www.Evil.com:80/x?y", 4, False), ("http://www.Evil.com:80/x?y", 5, True), ("http://evil.com", 9, True), ("http://evil.com", 10, False),
        ("http://notevil.com/", 6, False), ("https://ok.com/ads/1.html#t", 2, True), ("https://ok.com/adsx", 2, False), ("nonsense", 6, False), (None, 6, False),
    ]
    captures = spark.createDataFrame([(u, day(n), want) for u, n, want in asked] * 2, "url string, fetched date, want boolean")
    captures = captures.withColumns({c: F.lit("clash") for c in ("pattern", "blocked", "capture", "_entry", "list_name")})
    got = filter_urls(captures, entries).collect()
    assert {r["pattern"] for r in got} == {None, "evil.com", "ok.com/ads"} and {r["capture"] for r in got} == {"clash"}
    assert len(got) == 2 * len(asked) and all(r["blocked"] == r["want"] for r in got)
