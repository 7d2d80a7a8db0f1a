"""The conversation trie, token alignment and vector links against direct computation."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from inloom.llm import embedding_dedup, prefix_trie, tokenizer_alignment
from tests.llm.corpus import frame, odd_documents

TURNS = "conv_id long, turn int, role string, text string, depth string"
VECTORS = "vec_id long, embedding array<float>, label int, id string, space int"


def _conversations() -> list[tuple]:
    """Made-up turns: shared openings, copies, nulls, a repeated row, conversations longer than a matrix is wide."""
    rng, rows = random.Random(3), []
    for conv in range(60):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", f"{rng.choice('ab')} said\tso", "x"))
    rows += [(conv, turn, "user", "on and on", None) for conv in (70, 71, 72, 75) for turn in range(64 + conv % 5 * 3)]
    rows += [(80, None, None, None, None), (80, 1, "user", "a said\tso", None), (81, 5, None, "", None), (None, 0, "user", "lost", None), rows[0]]
    return rows


def _trie(rows: list[tuple], turnless: list[int]) -> dict:
    paths = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, last = defaultdict(list), {}
    for conv, turns in paths.items():
        path = tuple(t[2:] for t in sorted(turns))
        last[conv] = path
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    nodes = {}
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if last[c] == path)))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), len(children[path]), sum(not children[p] for p in under),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in under if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("tasks", [1, 4, 25])
def test_trie_is_the_same_however_conversations_are_dealt(spark, tasks):
    rows, turnless = _conversations(), [3, 90, 91]
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in turnless], "conv_id long"))
        got = prefix_trie.with_end_digests(trie).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got} == _trie(rows, turnless)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_trie_of_no_conversations_has_no_nodes(spark):
    trie = prefix_trie.conversation_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == 0


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(k, (centres[k % 12] + rng.normal(size=16) * (0.02 if k % 12 == 0 else 0.25)).tolist(), k % 12 % 3) for k in range(600)]
    rows += [(1000 + k, centres[1].tolist(), 1) for k in range(50)]  # equal vectors
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], [1e-30, 2e-30]]
    rows += [(2000 + k, v, 1) for k, v in enumerate(odd)] + [(3000, centres[1].tolist(), None), (None, centres[1].tolist(), 1), rows[0]]
    return [(*row, "x", 1) for row in rows]


@pytest.mark.parametrize("block, leaf", [(1 << 20, 512), (16 * 40, 8)])
def test_vector_links_match_direct_comparison(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", block)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", leaf)
    rows = _vectors()
    usable = [k for k, (i, v, label, *_) in enumerate(rows) if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {k: [j for j in usable if rows[j][2] == rows[k][2] and len(rows[j][1]) == len(rows[k][1]) and _cosine(rows[j][1], rows[k][1]) >= 0.93] for k in usable}
    lowest = {k: rows[k][0] for k in usable}
    while True:
        lower = {k: min(lowest[j] for j in links[k]) for k in usable}
        if lower == lowest:
            break
        lowest = lower
    want = Counter((row[0], len(links.get(k, [k])) - 1, lowest.get(k, row[0])) for k, row in enumerate(rows))
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def _cosine(a, b) -> float:
    a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


def test_no_vectors(spark):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def _plain_alignment(text: str | None, a, b) -> tuple[list[int], list[int], list[tuple], str]:
    """Token by token, with the offsets of all tokens at hand."""
    if not text:
        return [], [], [], ""
    sides = []
    for tokenizer, vocabulary in ((a, a.vocabulary), (b, b.vocabulary)):
        ids, spans, at = tokenizer.encode([" " + text])[0], [], 0
        for i in ids:
            spans.append((at, at + int(vocabulary.lengths[i])))
            at = spans[-1][1]
        if vocabulary.spelled(np.array(ids)).tobytes() != (" " + text).encode():
            return [], [], [], ""
        sides.append((ids, spans))
    (a_ids, a_spans), (b_ids, b_spans) = sides
    links = [(x, y) for x, (s, e) in zip(a_ids, a_spans) for y, (t, f) in zip(b_ids, b_spans) if s < f and t < e]
    cuts, start, groups = sorted({e for _, e in a_spans} & {e for _, e in b_spans}), 0, []
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, spans) if start <= s < cut) for ids, spans in sides))
        start = cut
    return a_ids, b_ids, links, ";".join(groups)


@pytest.mark.parametrize("block", [2_000_000, 50])
def test_tokens_align_as_their_bytes_do(spark, monkeypatch, block):
    pytest.importorskip("tiktoken")
    pytest.importorskip("sentencepiece")
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_PAIRS", block)
    rows = [r for r in odd_documents() if len(r[1] or "") < 5000]
    texts = ["<|endoftext|> and <s>", "a▁b", "tabs\t\tand\r\nlines", "日本語 \U0001f600 é", " " * 6000 + "x", "x" * 3000]  # made up to be hard to cut
    rows += [(300 + k, text, None, None, 0, 0, "", "") for k, text in enumerate(texts)] + [(None, "no id", None, None, 0, 0, "", "")]
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as settings, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        a, b = tokenizer_alignment.ByteTokenizer(settings.read()), tokenizer_alignment.PieceTokenizer(model.read())
    plain = [(row[0], *_plain_alignment(row[1], a, b)) for row in rows]
    met = Counter(link for *_, links, _ in plain for link in links)
    best = defaultdict(int)
    for (_, y), n in met.items():
        best[y] = max(best[y], n)
    want = Counter((i, len(x), len(y), groups.count("|"), len(links), sum(met[p] == best[p[1]] for p in links), sum(met[p] for p in links), groups)
                   for i, x, y, links, groups in plain)
    got = tokenizer_alignment.align_tokenizers(frame(spark, rows)).collect()
    assert Counter(map(tuple, got)) == want
    assert {r.groups for r in got if r.doc_id == 301} == {""}  # its mark reads as a space
    assert tokenizer_alignment.align_tokenizers(frame(spark, [])).count() == 0


def test_byte_tokenizer_gives_the_ids_of_the_original():
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    whole = tokenizers.Tokenizer.from_str(settings)
    whole.encode_special_tokens = True
    texts = [" it's 12½ <|endoftext|>", " \t\n  x", " ǅ ñ́ 中文 ​\u0000", " " * 20_000]
    assert tokenizer_alignment.ByteTokenizer(settings).encode(texts) == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_groups_are_joined_whatever_the_order_of_links():
    groups = embedding_dedup.Groups(8)
    groups.join(np.array([5, 6, 7]), np.array([6, 7, 1]))
    groups.join(np.array([2, 3]), np.array(3))
    assert groups.of(np.arange(8)).tolist() == [0, 1, 2, 2, 4, 1, 1, 1]
