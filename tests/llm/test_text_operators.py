"""Decontamination, language identification, sharding, chats and archives."""

import re

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import chat_format, decontamination, hilbert_sharding, language_id, web_archive


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_of_every_window(spark, odd_docs):
    rng = np.random.default_rng(8)
    make = lambda n: " ".join(f"t{k}" for k in rng.integers(0, 6, n))
    items = [("a", make(14)), ("b", make(11)), ("c", "One, two THREE"), ("d", ""), ("e", None), ("f", "漢字"), ("c", "one two three")]
    docs = [(100 + i, make(30) + " " + items[i % 2][1].upper() + ". " + make(5)) for i in range(20)]
    docs += [(200, "one two"), (201, "t1 " * 3), (202, items[0][1] * 2)]
    table = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").union(spark.createDataFrame(docs, "doc_id long, text string"))
    expected = {}
    for row in table.collect():
        text, hit, found = plain_words(row.text), set(), set()
        for name, item in items:
            item = plain_words(item)
            for window in (item[i : i + 10] for i in range(max(len(item) - 9, 1)) if item):
                for at in range(len(text) - len(window) + 1):
                    if text[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(name)
        expected[row.doc_id] = (len(text), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = decontamination.contamination(table, benchmark).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected
    assert len(result) == table.count() > len(expected)  # a repeated row stays repeated
    clean = decontamination.contamination(table, benchmark.limit(0)).collect()
    assert {r.id: r.n_hit for r in clean} == {i: 0 for i in expected}


def test_languages_of_unseen_texts(spark, odd_docs):
    # Made-up languages that prefer different syllables.
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ra"], "cc": ["eau", "oi", "ç", "mi"]}
    rng = np.random.default_rng(9)
    rows = [(i, " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(25)), k) for i, k in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 != doc_id % 7 % 3"))
    found = {r.id: r for r in language_id.predict(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = language_id.predict(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in odd if r.id is not None and r.id < 4)
    # Rows without id, and thousands of copies of one row, are sampled like any other.
    hot = docs.withColumn("doc_id", F.lit(None).cast("long")).union(docs.where("doc_id = 0").select(docs.columns).crossJoin(spark.range(3000)).drop("id"))
    model = language_id.train(hot, sample_per_language=40)
    found = {r.id: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows]) > 0.95
    untaught = language_id.predict(docs, language_id.train(docs.limit(0)))
    assert untaught.select("lang_pred").distinct().collect() == [("und",)]


def test_language_training_sends_few_texts_at_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "ab"[i % 2] * 9, "xy"[i % 2]) for i in range(40)], "doc_id long, text string, lang string")
    limits, collect = [], type(docs).collect

    def watched(self):
        if "MapInArrow" in self._jdf.queryExecution().toString():
            limits.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return collect(self)

    monkeypatch.setattr(type(docs), "collect", watched)
    assert language_id.train(docs).languages == ["x", "y"]
    assert len(limits) == 2 and max(limits) <= language_id.TRAIN_ROWS


def test_positions_walk_the_grid_in_unit_steps():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        walk = cells[np.argsort(hilbert_sharding.hilbert_positions(cells, bits))]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_shards_are_whole_runs_of_equal_length(spark):
    rows = [(i, None if i % 50 == 0 else "abc"[i % 3 > 0], i * i % 97, "taken") for i in range(701)] + [(5, "a", 5, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long, slot string")
    found = hilbert_sharding.shard_rows(docs, ["lang", "size"], shards=16).toPandas()
    assert len(found) == 702
    sizes = found.groupby("shard").size()
    assert list(sizes.index) == list(range(16)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert found.sort_values(["shard", "slot"]).curve.is_monotonic_increasing
    assert hilbert_sharding.shard_rows(docs.limit(0), ["lang", "size"]).count() == 0


def test_chats_read_back_as_written(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [
        (1, 0, "user", "<|end|>\n<|turn|>x<|text|>"), (1, 1, "assistant", "<\\|end|> [INST] \\ </s>"), (1, 2, "assistant", None),
        (2, 1, "assistant", "漢字 🙂"), (2, 0, None, ""), (3, None, "assistant", "first"), (3, 4, "user", "last"), (3, 4, "user", "last"), (None, 0, "user", "no id"),
    ]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, formatted long")
    found = {r.conversation: r for r in chat_format.read_chats(chat_format.format_chats(table)).collect()}
    for name in (1, 2, 3, None):
        own = sorted((t[1:] for t in turns if t[0] == name), key=lambda t: (-1 if t[0] is None else t[0], t[1] or ""))
        assert [tuple(t) for t in found[name].turns] == [(role or "", text or "") for _, role, text in own]
        assert found[name].loss == [text or "" for _, role, text in own if role == "assistant"]
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_derivatives_refer_to_their_response(spark):
    # Made-up responses.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<head><title>A &amp; B</title></head><p>Caf\xe9<script>x</script><p>two <b>words</b><a href='/c'>c</a>"
    rows = [(1, {"WARC-Record-ID": "<urn:1>", "WARC-Payload-Digest": "sha1:X", "WARC-Date": "2024-01-01T00:00:00Z"}, page, "x"),
            (2, {"WARC-Record-ID": "<urn:2>"}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG", "x"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary, type string")
    records = web_archive.record_bytes(web_archive.derivatives(table)).collect()
    assert sorted((r.id, r.type) for r in records) == [(1, "conversion"), (1, "metadata"), (2, "metadata"), (3, "metadata")]
    made = {(r.id, r.type): r for r in records}
    text, facts = made[1, "conversion"], made[1, "metadata"]
    assert bytes(text.block).decode() == "Café\ntwo wordsc"
    for record in (text, facts):
        assert record.headers["WARC-Refers-To"] == "<urn:1>" and record.headers["WARC-Source-Payload-Digest"] == "sha1:X"
        assert int(record.headers["Content-Length"]) == len(record.block)
        assert bytes(record.record).startswith(b"WARC/1.1\r\n") and bytes(record.record).endswith(bytes(record.block) + b"\r\n\r\n")
    assert b"title: A & B\r\n" in facts.block and b"outlink: /c\r\n" in facts.block and b"http-content-type: text/html" in facts.block
    assert len({r.headers["WARC-Record-ID"] for r in records}) == 4
