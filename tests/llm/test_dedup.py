"""De-duplication against direct comparisons of all rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from inloom.llm.components import connected_components
from inloom.llm.exact_dedup import exact_duplicates
from inloom.llm.minhash_dedup import _joined, near_duplicates
from inloom.llm.passage_dedup import _anchors, without_repeated_passages
from tests.llm.corpus import frame, odd_documents, split, words


def _shingles(text):
    w = [x.lower() for x in split(text)]
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def _groups(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_direct_comparison(spark):
    rows = odd_documents()
    # A chain of texts, each near the next one only, and many near copies of one text.
    chain = words(200, 9)
    rows += [(100 + k, " ".join(chain[12 * k : 12 * k + 120]), None, None, 0, 0, "", "") for k in range(6)]
    rows += [(200 + k, " ".join(chain[:60] + words(1 + k % 9, k) + chain[60:]), None, None, 0, 0, "", "") for k in range(40)]
    sets = {r[0]: _shingles(r[1]) for r in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _groups(links, ids)
    got = near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(k, len(sets[k]), want[k], want[k] == k) for k in ids}


def test_bucket_comparison_joins_components_by_full_sets():
    sets = [[1, 2, 3, 4], [1, 2, 3, 4, 5], [2, 3, 4, 5], [9, 10]]
    table = pa.table({"rep": [4, 5, 6, 7], "root": [4, 5, 6, 7], "shingles": pa.array(sets, pa.list_(pa.int64()))})
    links = _joined(75)(table).to_pylist()
    assert _groups([(x["a"], x["b"]) for x in links], [4, 5, 6, 7]) == {4: 4, 5: 4, 6: 4, 7: 7}


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(20)] + [(50, k) for k in range(51, 60)] + [(70, 70), (80, 81), (81, 80)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(21)}, **{k: 50 for k in range(50, 60)}, 80: 80, 81: 80}


def test_repeated_passages_match_direct_search(spark):
    rows = odd_documents()
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: r[0]):
        w = split(text)
        keep = np.ones(len(w), bool)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            keep[k : k + 20] &= window not in seen
            seen.add(window)
        want[doc_id] = (len(w), int((~keep).sum()), b" ".join(x for x, stays in zip(w, keep) if stays).decode())
    got = without_repeated_passages(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_anchors_of_a_text_with_more_words_than_places():
    grams = np.random.default_rng(0).permutation(1000).astype(np.uint64) << np.uint64(40)
    want = [k + int(grams[k : k + 15].argmin()) for k in range(len(grams) - 14)]
    assert _anchors(grams, 15).tolist() == _anchors(grams, 15, place_bits=6).tolist() == want


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    rows = odd_documents()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    for keep, chosen in (("smallest", min), ("largest", max)):
        got = exact_duplicates(frame(spark, rows), keep=keep).collect()
        assert sum(r.kept for r in got) == len(groups)
        text = {r[0]: r[1] or "" for r in rows}
        assert all((r.keep_id, r.group_size, r.text_sha256) == (chosen(groups[text[r.doc_id]]), len(groups[text[r.doc_id]]), hashlib.sha256(text[r.doc_id].encode()).hexdigest()) for r in got)


def test_empty_tables_and_rows_without_id(spark):
    for job in (near_duplicates, without_repeated_passages, exact_duplicates):
        assert job(frame(spark, [])).count() == 0
        nameless = [(None, "a b c d e f", None, None, 0, 0, "", "")] * 2
        assert job(frame(spark, nameless)).count() == 2
