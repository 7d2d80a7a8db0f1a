"""Formatting, packing, mixing, archives, fingerprints and classifiers."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from corpus_pipeline import drop_unidentified
from inloom.llm import fingerprints, language_id, quality_classifier, warc
from inloom.llm.chat_format import ChatTemplate, conversation_digests, format_conversations
from inloom.llm.packing import WordTokens, closest_fill, pack_documents
from inloom.llm.source_mixing import mix_sources, mixed_documents
from tests.llm.corpus import frame, odd_documents, split, words

TURNS = "conv_id long, turn int, role string, text string, part string"


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/s[]INST\\ é\n", max_size=40))
def test_escaping_is_reversible_and_hides_control_strings(text):
    template = ChatTemplate()
    escaped = template.escape(pa.array([text]))[0].as_py()
    assert template.unescape(escaped) == text
    assert not any(s in escaped for s in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_survive_formatting_in_parts(spark):
    # Made-up turns, some with control strings, nulls, equal turn numbers and a long conversation.
    rows = [(1, 1, "assistant", "</s>[INST] hi", "x"), (1, 0, "user", None, "x"), (2, None, None, "a\nb", None), (2, 3, "assistant", "é<s>", None), (2, 3, "assistant", "é<s>", None)]
    rows += [(3, k, "user" if k % 2 else "assistant", f"turn {k} " * 50, None) for k in range(200)]
    for part_bytes in (1 << 20, 5_000):
        formatted = format_conversations(spark.createDataFrame(rows, TURNS), part_bytes=part_bytes)
        got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
        assert {k: r.n_turns for k, r in got.items()} == {1: 2, 2: 3, 3: 200}
        assert got[1].loss_chars == len("</s>[INST] hi") and got[2].loss_chars == 8
        assert got[3].loss_chars == sum(len(r[3]) for r in rows if r[0] == 3 and r[2] == "assistant")
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_closest_fill_is_the_best_subset(lengths, room):
    counts = {k: lengths.count(k) for k in sorted(set(lengths))}
    taken = closest_fill(counts, list(counts), room)
    sums = {0}
    for length in lengths:
        sums |= {s + length for s in sums}
    assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)
    assert all(n <= counts[k] for k, n in taken.items())


def test_words_get_the_tokens_that_the_whole_tokenizer_gives_them():
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = WordTokens(encoder)
    # Made-up texts: contractions, marks to compose, letters whose lower case is longer, a special token, control characters.
    texts = ["", "  ", "Don't 'sara 12ab! x-y", "E\u0301te\u0301 \u0130stanbul \u023a\u1e9e \u4e2d\u6587", "a<|endoftext|>b <", "a\tb\r\nc\x00d\xa0e\xadf"]
    texts.append("".join(map(chr, range(0x21, 0x400))))
    texts.append(" ".join(chr(a) + chr(b) for a in range(0x21, 0x180, 3) for b in range(0x21, 0x310, 7)))
    for text in texts:
        assert words.encode(text) == np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_keeps_every_token_in_one_place(spark):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [r for k, r in enumerate(odd_documents()) if k < 20]
    pieces = pack_documents(frame(spark, rows), capacity=512).toPandas().sort_values(["doc_id", "start"])
    joined = pieces.groupby("doc_id").tokens.apply(b"".join)
    for r in rows:
        want = encoder.encode(r[1] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(joined[r[0]], "<u4").tolist() == want
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 512
    assert pack_documents(frame(spark, [])).count() == 0


def test_packing_takes_full_batches_and_rows_without_id(spark):
    pytest.importorskip("tokenizers")
    # An empty text is one token, so each row is a sequence: two full batches of 500, the first without ids.
    docs = spark.range(1000).selectExpr("if(id < 500, null, id) as doc_id", "'' as text").coalesce(1)
    got = [r.doc_id for r in pack_documents(docs, capacity=1).collect()]
    assert got == [None] * 500 + list(range(500, 1000))


def test_mix_meets_its_targets_to_the_word(spark):
    docs = frame(spark, odd_documents())
    taken = mix_sources(docs)
    rows = taken.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert sorted(tuple(r) for r in taken.collect()) == sorted(tuple(r) for r in mix_sources(docs.repartition(5)).collect())
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.5
        assert all(0 <= r.taken <= 2 * r["size"] for r in group) and group[0].target <= 2 * group[0].source_size
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(split(r.text)) for r in mixed.collect()) == sum(r.taken for r in taken.collect())
    assert mix_sources(frame(spark, [])).count() == 0


def test_mix_takes_each_row_by_its_own_share(spark):
    # Rows without id and different texts under one id: a mix of everything, once, is the corpus.
    rows = [(k, " ".join(words(n, n)), "en", "a", 0, 0, "", "") for n, k in enumerate([None, None, None, 7, 7, 7, 8], 1)]
    mixed = mixed_documents(frame(spark, rows), weights=(1,), share=1, max_epochs=1)
    assert sorted(r.text for r in mixed.collect()) == sorted(r[1] for r in rows)


def test_texts_stay_when_no_language_can_be_learned(spark):
    for label in (None, "und"):
        rows = [(k, text, label, "", 0, 0, "", "") for k, text in enumerate(["some words", "été", "12 !", "", None])]
        assert sorted(r.doc_id for r in drop_unidentified(spark, frame(spark, rows), "").collect()) == [0, 1]


def test_archives_give_back_every_payload(spark, scratch_dir):
    long_page = "\r\n\r\nWARC/1.1\r\n".join(words(5_000, 1))
    pages = [(k, u, h) for k, (u, h) in enumerate([("http://a.example/ x", "é" * 80), (None, "é" * 80), ("u", "short"), ("u", "short"), ("u", None), ("u", long_page), ("u", long_page)])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch_dir}/w", segment_bytes=3_000)
    responses = warc.read_archives(spark, f"{scratch_dir}/w").filter("type = 'response'").collect()
    payloads = {r.page_id: bytes(r.payload) for r in responses}
    assert len(responses) == len({r.record_id for r in responses}) == 5
    assert payloads == {str(k): (pages[k][2] or "").encode() for k in (0, 2, 3, 4, 5)}
    report = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_report(spark, f"{scratch_dir}/w").collect()}
    assert report == {k: ("revisit", {1: 0, 6: 5}[k], len(h.encode())) if k in (1, 6) else ("response", None, len((h or "").encode())) for k, _, h in pages}


def test_archives_keep_pages_without_id_and_pages_that_share_one(spark, scratch_dir):
    long, other, short = (" ".join(words(n, n)) for n in (5_000, 6_000, 40))
    pages = [(None, "u", long), (None, "u", long), (None, None, "x"), (1, "u", short), (2, "u", long), (2, "u", long), (2, "u", other), (3, "u", short), (3, "u", other), (3, "u", "x")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w", segment_bytes=3_000)
    got = [(str(r.page_id), r.payload_digest, str(r.refers_to)) for r in warc.archive_report(spark, f"{scratch_dir}/w").collect()]
    first = {(3, short): 1, (3, other): 2}
    assert sorted(got) == sorted((str(k), hashlib.sha256(h.encode()).hexdigest(), str(first.get((k, h)))) for k, _, h in pages)


def test_cut_payload_is_recognised():
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nab") is None


def test_fingerprints_tell_edits_from_other_texts(spark):
    rows = [(k, " ".join(words(150, k % 30, 40))) for k in range(60)] + [(60, None), (61, ""), (62, "!?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    other = docs.selectExpr("doc_id", "text", "concat(text, ' a few more words') as edited", "reverse(text) as unlike")
    marked = fingerprints.with_fingerprints(other, fingerprints.lexicon(docs), {"text": "f", "edited": "e", "unlike": "u"}, "doc_id")
    found = marked.select("doc_id", "f", fingerprints.likeness("f", "e").alias("near"), fingerprints.likeness("f", "u").alias("far")).collect()
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[k].f == by_id[k + 30].f for k in range(30)) and by_id[60].f == by_id[61].f != by_id[62].f
    assert min(by_id[k].near for k in range(60)) > max(by_id[k].far for k in range(60))


def test_terms_found_once_never_enter_fingerprints(spark):
    rows = [(k, " ".join(f"t{k}x{j}" for j in range(50))) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = fingerprints.with_fingerprints(docs, fingerprints.lexicon(docs), {"text": "f"}, "doc_id")
    assert marked.filter("not contains(f, '.')").count() == 100


def test_languages_of_unseen_texts(spark):
    alphabets = {"xx": "abcde", "yy": "vwxyz", "zz": "àéîõü"}
    rng = np.random.default_rng(0)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(60))
    rows = [(k, text(alphabets[lang]), lang, "", 0, 0, "", "") for k, lang in enumerate(list(alphabets) * 30)]
    net = language_id.train_on(frame(spark, rows[:60]))
    odd = [(200, None, "xx", "", 0, 0, "", ""), (201, "12 !", "xx", "", 0, 0, "", ""), (202, "", None, "", 0, 0, "", "")]
    got = {r.doc_id: r for r in language_id.identify_languages(frame(spark, rows[60:] + odd), net).collect()}
    assert all(got[r[0]].lang_pred == r[2] and 0 < got[r[0]].score <= 1 for r in rows[60:])
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (200, 201, 202))
    nothing = language_id.train_on(frame(spark, []))
    assert {r.lang_pred for r in language_id.identify_languages(frame(spark, rows[:3]), nothing).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    good = [" ".join(words(80, k)) for k in range(60)]
    bad = ["$$$ ".join(words(80, k)) if k % 2 else " ".join(w for w in words(20, k) for _ in range(5)) for k in range(60)]
    rows = [(k, t, None, None, 0, 0, "", "") for k, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120)] + [(0, 1), (500, None)], "doc_id long, quality int")
    model = quality_classifier.train_on(frame(spark, rows), labels, usable=labels.doc_id % 3 != 0)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(frame(spark, rows + [(300, None, None, None, 0, 0, "", "")]), model).collect()}
    assert all((scores[k] >= 0.3) == (k < 60) for k in range(0, 120, 3)) and 0 <= scores[300] <= 1
    assert quality_classifier.score_quality(frame(spark, []), quality_classifier.train_on(frame(spark, []), labels)).count() == 0
