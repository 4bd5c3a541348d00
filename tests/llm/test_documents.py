"""Dedup, near copies, line dedup, mixing and the whole pipeline on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, jobs, line_dedup, mixing, near_copies
from tillroll.llm.rows import word_count
from tillroll.llm.shared_runs import anchors, windows
from tillroll.llm.shingles import Shingler

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, n long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    """Documents 0, 1, ... with columns whose names the operators use themselves; repeats the last row."""
    rows = [(i, t, "en", [None, "a", "b", "hot", "hot"][i % 5], len(t or ""), "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "lost id " * 20, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = [" ".join(base[:k] + ["CHANGED"] + base[k + 1 :]) for k in (10, 100, 200)]
    half = " ".join(base[:150] + words(2, 150))
    short = ["one two three", "One  two\tthree", "one two", "", None, " \n ", "a b c d e", "a b c d e f"]
    long = " ".join(words(3, 30_000))
    return [" ".join(base), *near, half, *short, long, long + " end", "same text", "same text", "same \n text"]


def shingles(text):
    found = re.findall(r"[^ \t-\r]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copy_groups_match_all_pairs(spark, texts):
    docs = table(spark, texts + [" ".join(words(9, 100)[:k]) for k in range(80, 101)])
    rows = docs.collect()
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(list)
    for r, g in zip(rows, group):
        smallest[g] += [r.doc_id] * (r.doc_id is not None)
    want = sorted(((r.doc_id, len(s), min(smallest[g], default=None)) for r, s, g in zip(rows, sets, group)), key=repr)
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect()), key=repr) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    empty = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + empty


def test_few_texts_and_bytes_are_exchanged_for_near_copies(spark):
    keys = spark.range(20_000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("key"), "id")
    found = {r.id for r in near_copies.likely_among(keys, keys.where("id % 100 = 0"), 1 << 20).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 250
    texts = pa.RecordBatch.from_pydict({"body": [" ".join(f"w{i}-{j}" for j in range(300)) for i in range(20)]})
    rows = pa.Table.from_batches(near_copies._sign(iter([texts]), np.zeros(0, np.uint64), 80, 7)).to_pylist()
    assert {len(r["first"]) / len(r["second"]) for r in rows if not r["edges"]} == {5 / 8}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 300)
    base = words(4, 120)
    docs = table(spark, [" ".join(base[:k] + [f"w{k}"] + base[k + 1 :]) for k in range(30)])
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert {found[i] for i in range(30)} == {0}


@pytest.mark.parametrize("sizes", [[2] + [1] * 8, [2] * 20, [1, 3, 1, 2, 5, 1, 4] * 3])
def test_each_group_of_a_cluster_is_found(sizes):
    groups = [g for g, n in enumerate(sizes) for _ in range(n)]
    for order in (list(range(len(groups))), random.Random(5).sample(range(len(groups)), len(groups))):
        mine = [groups[i] for i in order]
        sets = [np.arange(g * 100, g * 100 + 50 + i % 3, dtype=np.uint64) for i, g in enumerate(mine)]
        assert near_copies.reachable(sets, 80).tolist() == [mine.index(g) for g in mine]


def test_exact_groups_match_normalised_texts(spark, texts):
    docs = table(spark, texts)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[ \t-\r]+", " ", r.text or "")].append(r.doc_id)
    found = exact_dedup.duplicate_groups(docs, bucket_texts=3).collect()
    assert len(found) == docs.count()
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups)


def test_buckets_split_until_small_enough():
    assert exact_dedup.bucket_ranges({0: 5, 1: 5, 9: 3}, 8, depth=4) == [0, 1, 2, 4, 8]
    assert exact_dedup.bucket_ranges({3: 100}, 8, depth=2) == [0, 2, 3]
    assert exact_dedup.bucket_ranges({}, 8, depth=2) == [0]


def test_equal_keys_are_told_apart_by_bytes():
    import pyarrow as pa

    rows = pa.RecordBatch.from_pydict({"key": [7, 7, 7, 8], "digest": list("abac"), "body": ["x", "y", "x", "x"], "id": [5, 4, 3, 1], "n": [1, 1, 2, 1]})
    out = [r for b in exact_dedup._chain(iter([rows])) for r in b.to_pylist()]
    assert [(r["key"], r["digest"], r["keep_id"], r["group_size"]) for r in out] == [(7, "a", 3, 3), (7, "b", 4, 1), (8, "c", 1, 1)]


def test_shared_passages_stay_in_the_first_document_only(spark):
    passage = ". ".join(" ".join(words(s, 12)) for s in range(20, 26)) + "."
    lines = "\n".join(" ".join(words(s, 8)) for s in range(40, 52))
    texts = [f"{' '.join(words(60 + i, 9))}\n{passage}\n{' '.join(words(80 + i, 9))}" for i in range(4)]
    texts += [f"{' '.join(words(100 + i, 9 + i))}\n{lines}\nend {i}" for i in range(3)]
    texts += ["short line\nshort line", "short line\nshort line", None, "", " ".join(words(7, 40_000))]
    docs = table(spark, texts)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "removed_chunks"] and out.count() == docs.count()
    found = {r.doc_id: r for r in out.collect()}
    assert found[0].text == texts[0] and found[4].text == texts[4]
    for i in (1, 2, 3):
        assert found[i].text == texts[i].replace(passage + "\n", "") and found[i].removed_chunks > 0
    for i in (5, 6):  # the cuts inside the passage don't depend on what stands before it
        assert len(found[i].text) < len(texts[i]) - len(lines) / 3
        assert found[i].text.startswith(texts[i].split("\n")[0]) and found[i].text.endswith(f"end {i - 4}")
    assert all(found[i].text == texts[i] for i in range(7, len(texts)))


@pytest.mark.parametrize("n, ends", [(5, "\n"), (8, "\n"), (5, ". "), (6, " ")])
def test_shared_passages_go_from_end_to_end(spark, n, ends):
    passage = ends.join(" ".join(words(s, 12)) for s in range(300, 300 + n))
    around = [[" ".join(words(k + i, 30)) for k in (400, 500)] for i in range(12)]
    docs = table(spark, [ends.join([a, passage, b]) for a, b in around] + ["é " + passage.replace(" ", "  ").upper()])
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[0] == ends.join([around[0][0], passage, around[0][1]])
    assert [found[i].split() for i in range(1, 12)] == [re.sub(r"\s+$", "", a + ends).split() + b.split() for a, b in around[1:]]
    assert all(("\n" in found[i]) == (ends == "\n") for i in range(12))
    assert found[12].startswith("é ") and len(found[12]) > len(passage)


def test_texts_hashed_together_give_the_anchors_of_each_text_alone():
    words = [str(n) for n in range(400)]
    texts = [" ".join(words), None, " ".join(words[:49]), "", " ".join(words[30:80]), "a\n" * 200, " ".join(words[100:] * 2)]
    shingler = Shingler(fold=False)
    together = list(zip(*(x.tolist() for x in anchors(*shingler.joined_hashes(texts)))))
    alone = []
    for i, text in enumerate(texts):
        of_text, found, hashes = anchors(*shingler.joined_hashes([text]))
        assert not of_text.any()
        assert set(found.tolist()) == set(windows(shingler.word_hashes(text))[0].tolist())
        alone += [(i, *pair) for pair in zip(found.tolist(), hashes.tolist())]
    assert together == alone
    assert {i for i, _, _ in together} == {0, 4, 5, 6}


def test_chunks_cover_the_text():
    for text in ("", "\n", "a", "a. b. c\n\n", "x " * 200 + "\n" + "y. " * 90, "\n".join(words(1, 99))):
        spans = line_dedup.chunks(text)
        assert "".join(text[a:b] for a, b, _ in spans) == text


def test_sources_get_their_budgets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(0, 40)), rng.choice(["a", "b", "c", None, "hot", "hot", "hot"])) for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, "d")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, word_count(F.col("text")), F.xxhash64("doc_id", "text"), rows_per_range=30).collect()
    assert len(mixed) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.mix_taken <= 3 * r.mix_size
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_taken
        target[r.source] = r.mix_target
    assert {r.source: r.mix_source_size for r in mixed} == dict(sizes)
    want, open_, left = {}, dict(zip(["a", "b", "c", "d", "hot", None], [5, 2, 1, 5, 2, 1])), float(sum(sizes.values()))
    while full := [s for s, w in open_.items() if w * left / sum(open_.values()) >= 3 * sizes[s]]:
        for s in full:
            want[s] = 3.0 * sizes[s]
        left -= sum(want[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    want |= {s: w * left / sum(open_.values()) for s, w in open_.items()}
    assert target == pytest.approx(want)
    assert all(target[s] - 1 <= taken[s] <= target[s] + 1e-6 for s in target)
    copies = mixing.mix_documents(docs, rows_per_range=30)
    assert copies.columns == docs.columns
    assert copies.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())


@pytest.mark.parametrize("job", ["near_copies", "exact", "lines", "mix"])
def test_empty_tables_give_empty_results(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    run = {
        "near_copies": near_copies.near_copy_groups,
        "exact": exact_dedup.duplicate_groups,
        "lines": line_dedup.drop_repeated_lines,
        "mix": mixing.mix_documents,
    }[job]
    assert run(docs).count() == 0


def test_documents_of_odd_tables_all_come_back(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (jobs.repeated_lines, jobs.source_mix, jobs.token_digests, jobs.toxicity_scores, jobs.personal_spans, jobs.equal_texts, jobs.near_copy_groups):
        assert job(spark, odd_dir).count() == n, job


def test_similar_sets_share_a_signature_and_most_others_do_not():
    rng = np.random.default_rng(3)
    met = []
    for size in [*range(1, 40), *range(40, 700, 13)]:
        pool = np.unique(rng.integers(0, 2**64, 3 * size + 9, np.uint64))
        rng.shuffle(pool)
        own = rng.integers(0, size + 1)  # one of the pair has `own` shingles to itself, the other as many as the bound allows
        while True:
            both = size - own
            more = (100 * both - 80 * size) // 80  # both / (size + more) >= 0.8
            if more >= 0:
                break
            own //= 2
        pair = [np.sort(pool[:size]), np.sort(np.concatenate((pool[own:size], pool[size : size + more])))]
        signs = [near_copies.signatures(x, len(x), 80, 0)[0] for x in pair]
        assert len(np.intersect1d(*signs)), (size, own, more)
        far = np.sort(np.concatenate((pool[: size // 4], pool[size : 2 * size - size // 4])))  # a quarter in common
        if size >= 40:
            met.append(len(np.intersect1d(signs[0], near_copies.signatures(far, len(far), 80, 0)[0])) > 0)
    assert np.mean(met) < 0.5
