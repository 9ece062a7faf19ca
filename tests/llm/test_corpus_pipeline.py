"""The stages of corpus preparation on small rows, odd ones included."""

from __future__ import annotations

import corpus_pipeline
from cohortlens.llm.near_duplicates import side_keys

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(name: str, n: int) -> str:
    return " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(n))


def test_each_stage_drops_what_it_rejects_and_keeps_the_rest(spark, scratch):
    item = _words("question", 20)
    texts = {
        1: _words("apple", 60), 2: _words("apple", 60), 3: _words("apple", 60) + " more", 4: _words("pear", 40),
        5: f"{_words('plum', 30)} {item} {_words('fig', 30)}", 6: None, 7: "", 8: "12 34 !", None: _words("grape", 30),
    }
    rows = [(k, t, "en" if k != 4 else None, None if k == 4 else "web", None) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, COLUMNS)
    folder = f"{scratch}/small-corpus"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def ids(df):
        assert df.columns == docs.columns
        return {r["doc_id"] for r in df.collect()}

    docs = corpus_pipeline.identify_language(spark, docs, folder)
    assert ids(docs) == {1, 2, 3, 4, 5, None}
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert ids(docs) == {1, 4, 5, None}
    docs = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert ids(docs) == {1, 4, None}


def test_stages_keep_columns_whose_names_they_use_themselves(spark, scratch):
    names = ("score", "lang_pred", "copies", "copy", "doc", "ids", "slots", "component_id", "window")
    rows = [(k, f"{_words('plum', 20)} {_words(chr(97 + k % 26) * 3, 30)}", "en", "ab"[k % 2], k, *names) for k in range(26)]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, {', '.join(f'{x} string' for x in names)}")
    folder = f"{scratch}/clashing-corpus"
    spark.createDataFrame([(1, _words("question", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns[:len(columns)] == columns, name
        got = docs.collect()
        assert got and all(tuple(r)[5:5 + len(names)] == names and rows[r["doc_id"]][:5] == tuple(r)[:5] for r in got), name
    assert len({(r["shard"], r["slot"]) for r in got}) == len(got)


def test_copies_that_are_alike_by_four_fifths_are_dropped(spark, scratch):
    # 96 shingles each; a changed word is in five of them, so these pairs share 86 of 106 and 81 of 111.
    words = _words("plum", 100).split()
    alike = [x if k not in (30, 60) else "new" for k, x in enumerate(words)]
    other = [x if k not in (20, 50, 80) else "new" for k, x in enumerate(words)]
    rows = [(k, " ".join(x), "en", "web", None) for k, x in ((1, words), (2, alike), (3, other))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), scratch)
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_pairs_just_similar_enough_are_hardly_missed():
    for percent in (80, 85):
        one_side = 1 - (1 - (percent / 100) ** 3) ** side_keys(percent)
        assert 1 - one_side**2 <= 0.001


def test_each_stage_reads_the_table_that_the_one_before_left(spark, scratch, monkeypatch):
    folder = f"{scratch}/staged-corpus"
    spark.createDataFrame([(k, "a b", "en", "web", 3) for k in range(5)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    read = []

    def odd_ids(spark, docs, source_dir):
        read.append(docs.inputFiles())
        return docs.where("doc_id % 2 = 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first pass", odd_ids), ("second pass", odd_ids)])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {1, 3}
    assert read[1] and all("/corpus-first-pass-" in x and x.endswith(".parquet") for x in read[1])
