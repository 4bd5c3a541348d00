"""Token alignment, tokenizer-based quality rules and vector codes against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import fertility, token_alignment, vector_codes

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES, RANKS = (f"{FOLDER}/{n}" for n in ("byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"))
SCHEMA = "doc_id long, text string, lang string, block long, tokens string, id int"


def table(spark, texts, langs=("en",)):
    """Documents with columns whose names the operators use themselves; the last row comes twice, and one has no id."""
    rows = [(i, t, langs[i % len(langs)], 5, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "lost id", None, None, None, None)] if rows else [], SCHEMA)


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = "the river runs past old mills and quiet farms where people mend nets while children count boats near a stone bridge every morning before rain comes from western hills".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def test_gallop_finds_the_first_item_not_below():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (5, 0), (40, 300), (300, 40), (1, 1)):
        values, into = np.sort(rng.integers(0, 500, n)), np.unique(rng.integers(0, 500, m))
        for guess in (np.zeros(n, np.int64), rng.integers(-3, m + 3, n)):
            assert token_alignment.gallop(values, into, guess).tolist() == np.searchsorted(into, values).tolist()


def plain_alignment(texts):
    """The same counts and group strings from sets of byte offsets."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    known = token_alignment._byte_level_bytes()
    out, links = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(known[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in (b_model.encode(text) if text else []) for p in [b_model.id_to_piece(i)]]
        if any(b"".join(x for _, x in side) != whole for side in (a, b)):
            out.append((0, 0, 0, "", []))
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for i, x in side:
                at += len(x)
                found[at] = i
            ends.append(found)
        groups, own, before = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= end) for side in ends))
            own.append((ends[0][end], ends[1][end]))
            before = end
        links.update(own)
        out.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), own))
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    return [(*x, len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own)) for *x, own in out]


def test_alignment_matches_sets_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "ROWS", 7)
    texts = [sentences(i, 3 * i) for i in range(20)] + [None, "", " ", "\n", "naïve café 日本語 😀", "<|endoftext|> <s> </s>", "a▁b", "x" * 3000, " leading", "ﬁ ①   é", sentences(99, 1_500)]
    docs = table(spark, texts)
    found = token_alignment.alignment_summary(docs, BYTES, PIECES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = docs.collect()
    want = [(r.doc_id, a, b, n, links, best, total, digest) for r, (a, b, n, digest, links, best, total) in zip(rows, plain_alignment([r.text for r in rows]))]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert token_alignment.alignment_summary(table(spark, []), BYTES, PIECES).collect() == []


def test_groups_of_tokens_spell_the_same_text(spark):
    docs = table(spark, [sentences(1, 9), None, "naïve 日本語 😀"])
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in docs.select("text", token_alignment.aligned_tokens(BYTES, PIECES)("text").alias("t")).collect():
        ends = [(0, 0), *zip(r.t.a_ends, r.t.b_ends)]
        groups = [(a_model.decode(r.t.a[a:c]), b_model.decode(r.t.b[b:d])) for (a, b), (c, d) in zip(ends, ends[1:])]
        assert [a.strip() for a, _ in groups] == [b.strip() for _, b in groups] and "".join(a for a, _ in groups).strip() == (r.text or "")


def test_quality_counts_and_bands(spark):
    clean = [sentences(i, 60 + i) for i in range(80)]
    odd = [  # junk made up for the test
        re.sub(r" ", "%%% ", sentences(200, 90)), sentences(201, 90).upper(), " ".join(f"{x:x}" for x in random.Random(4).choices(range(10**9), k=80)),
        "same line here\n" * 40, sentences(202, 12), "", None, " \n\t ", "a b c\n a b c\na b c\n\n\n", "日本語 " * 60,
    ]
    docs = table(spark, clean + odd + [sentences(300, 20_000)], langs=("en", "en", "EN-us"))
    out = fertility.judge_quality(docs, PIECES, RANKS).collect()
    assert len(out) == docs.count()
    found = {r.doc_id: r for r in out}
    for i, text in enumerate(clean + odd):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 300 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)
    assert all(found[i].kept for i in range(80) if not found[i].base_failed) and not any(found[80 + i].kept for i in range(len(odd)))
    assert fertility.judge_quality(table(spark, []), PIECES, RANKS).collect() == []


def test_entropy_of_windows():
    assert fertility.entropy(np.arange(50)) == pytest.approx(np.log2(50))
    assert fertility.entropy(np.zeros(120, int)) == 0 == fertility.entropy(np.zeros(0, int))
    assert fertility.entropy(np.array([1, 2, 1, 2])) == pytest.approx(1)


def plain_codes(rows, parts, size, rounds, scale):
    """Codebooks and codes by comparing everything in whole numbers."""
    x = {i: [[int(np.floor(float(np.float32(c)) * scale)) for c in p] for p in np.array_split(v, parts)] for i, v, _ in rows}
    books = [[x[i][p] for i in sorted(x)[:size]] for p in range(parts)]
    away = lambda a, b: sum((m - n) ** 2 for m, n in zip(a, b))
    assign = lambda: {i: [min((away(v[p], e), j) for j, e in enumerate(books[p])) for p in range(parts)] for i, v in x.items()}
    for _ in range(rounds):
        got = assign()
        for p in range(parts):
            for j in range(len(books[p])):
                if own := [x[i][p] for i in x if got[i][p][1] == j]:
                    books[p][j] = [sum(c) // len(own) for c in zip(*own)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{j:02x}" for _, j in got), sum(d for d, _ in got)) for i, got in assign().items()}, digest


@pytest.mark.parametrize("coarse", [False, True])
def test_vector_codes_match_full_comparison(spark, coarse):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(300, 32)) * 0.2
    values = np.round(values * 4) / 4 if coarse else values  # coarse values have many ties and equal entries
    rows = [(i * 3, v.tolist(), [None, 1, 1, 2][i % 4]) for i, v in enumerate(values)]
    odd = [(1, None, 1), (2, [None] * 32, 1), (4, [float("nan")] * 32, 2), (5, [float("inf")] * 32, 2), (7, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, embedding array<float>, label int, code string, error int")
    want, digest = plain_codes(rows, 16, 64, 2, 256)
    found = vector_codes.vector_codes(vectors).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(rows)
    totals = Counter()
    for i, _, label in rows:
        totals[label] += want[i][1]
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == totals[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in found)


def test_vector_codes_of_few_rows(spark):
    shape = "vec_id long, embedding array<float>, label int"
    assert vector_codes.vector_codes(spark.createDataFrame([], shape)).collect() == []
    few = vector_codes.vector_codes(spark.createDataFrame([(1, [0.5] * 16, None), (1, [0.5] * 16, None)], shape)).collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in few] == [(1, "00" * 16, 0, 0)] * 2


def test_tree_leaves_out_subtrees_and_stays_exact():
    rng = np.random.default_rng(5)
    entries, queries = rng.integers(-99, 99, (64, 4)) + 1000 * rng.integers(0, 4, (64, 1)), rng.integers(-99, 3099, (500, 4))
    away = vector_codes.squared(queries, entries)
    at, best = vector_codes.nearest(vector_codes.build(entries), entries, queries)
    assert at.tolist() == away.argmin(axis=1).tolist() and best.tolist() == away.min(axis=1).tolist()
