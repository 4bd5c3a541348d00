"""BPE, toxicity, personal data, page text, URL rules and vector search on small made-up input."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tillroll.llm import bpe, html_text, jobs, personal_data, topk_search, toxicity, url_filter


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)


def test_ids_equal_the_tokenizers_library(spark, vocabulary):
    rng = random.Random(3)
    letters = "abcdeéèßñİΣσ '.,!?1٣中文😀\u0301\u00a0\u2003\x1c\x1f\x85\n\tABC"
    texts = ["", " ", None, "I'll don't WE'VE", "ΟΔΟΣ ΣΑΣ", "<|endoftext|>a<|startoftext|>", "x" * 3000, "ab" * 500 + "!" * 700]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)]
    known = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.withColumn("ids", bpe.encoder(spark, vocabulary)("text")).withColumn("back", bpe.decoder(spark, vocabulary)("ids")).collect()
    for r in rows:
        want = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.text
        assert r.back == known.decode(want, skip_special_tokens=False)


def toxic_corpus(n: int):
    """Made-up sentences; a text is toxic if it has an insult, which may carry any ending."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(plain, k=rng.randint(1, 60)), rng.random() < 0.2
        if toxic:
            text.insert(rng.randrange(len(text) + 1), rng.choice(["blighter", "zorgling" + rng.choice(["s", "en", "ibus", "a"])]))
        rows.append((i, " ".join(text) + rng.choice([".", "!\n", ""]), int(toxic)))
    return rows


def test_learned_grammar_finds_unseen_toxic_texts(spark):
    rows = toxic_corpus(800)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2] + [(1, None), (None, 1)], "doc_id long, toxic int")
    grammar = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs, grammar).alias("s")).collect()}
    held_out = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i % 2 == 0]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert scores[900] < 0.5 and scores[901] < 0.5


def test_a_clause_decides_how_an_insult_counts():
    grammar = toxicity.Grammar({"idiot*": 4.0}, toxicity.fit_readings(np.zeros((0, len(toxicity.READINGS) + 1)), np.zeros(0)))
    reading = lambda text: [n for n, f in zip(toxicity.READINGS, grammar.features(text)) if f]
    assert reading("You are an idiot.") == ["aimed"]
    assert reading("That is not idiotic. Fine") == ["negated"]
    assert reading("The paper said idiots won") == ["reported"]
    assert reading("I will kill you") == ["threat"]
    assert reading("nonidiot, skill your craft") == []
    assert reading("You aren't an idiot") == reading("You aren’t an idiot") == reading("You are not an idiot") == ["negated"]
    assert reading("You're an idiot") == ["aimed"]
    assert reading("I will not kill you") == reading("I won't ever hurt you") == ["negated threat"]
    assert reading("The report said he would kill you") == ["reported threat"]
    assert reading("He killed you") == reading("Je te tuerai") == ["threat"]
    assert reading("I will kill you, idiot") == ["threat", "aimed"]
    assert grammar.score("I will kill you") >= 0.5 > max(map(grammar.score, ("I will not kill you", "The report said he would kill you")))
    assert grammar.score("You idiot!") > 0.5 > grammar.score("He wrote about idiots")


def test_without_labels_texts_still_get_scores(spark):
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    grammar = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(docs, grammar)).first()[0] < 0.5


def by_pattern(text):
    """The fixed formats as plain regular expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    cards = ((m, re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text))
    found += [("card", *m.span()) for m, d in cards if 13 <= len(d) <= 19 and personal_data.luhn(d)]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_fixed_formats_equal_their_patterns():
    rng = random.Random(2)
    # made-up numbers and addresses
    parts = ["a@b.co", "x.y@", "@z.de", "é", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", ".", "-", "7", "@", "00001.2.3.4"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert personal_data.fixed_spans(text) == by_pattern(text), text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    assert personal_data.fixed_spans("1" * 200_000 + "a" * 200_000) == []


def test_identifiers_are_learned_from_context(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=18)) + "0a"  # made-up secrets
    texts = [f"see password={key()} and room B12345678" for _ in range(20)] + [f"unlabelled {(last := key())} here", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select("text", personal_data.spans(docs)("text").alias("s")).collect()
    assert [(s.kind, rows[20].text[s.start : s.end]) for s in rows[20].s] == [("id", last)]
    assert all([s.kind for s in r.s] == ["id"] for r in rows[:20])
    assert rows[21].s == rows[22].s == []


def test_rare_identifiers_are_found_in_a_large_corpus(spark):
    # made-up identifiers among very many other tokens
    texts = [" ".join(f"w{i}x{k}abcd" for k in range(500)) for i in range(100)]
    rare = ["passport=X1234567A", "passport=Y7654321B", "AKIA" + "7" * 16] + [f"badge={c * 3}12345{c}" for c in "QRST"]
    rare += [f"password={c * 3}12345{c}" for c in "QRST"]
    docs = spark.createDataFrame([(t,) for t in texts + rare], "text string")
    found = {r.text: [r.text[s.start : s.end] for s in r.s] for r in docs.select("text", personal_data.spans(docs)("text").alias("s")).collect()}
    assert all(found[t] == [t.split("=")[-1]] for t in rare)
    assert not any(found[t] for t in texts)


def test_digits_and_words_around_identifiers_count(spark):
    rng = random.Random(12)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))  # made-up numbers
    seeds = ["account=123456789012", "ssn: 123-45-6789", "pwd=ab12x"]
    known = [f"X{digits(7 + i % 5)}" for i in range(10)]
    texts = seeds + [f"passport={k} the" for k in known] + [f"the passport number {k} was shown" for k in known]
    texts += ["the " * 2000, "room 7086638319846192 the one"]
    texts += ["a passport number Q99887766554433 is new", "in 2024 we sold 1500 units for 12.50 on 2024-01-05"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: [r.text[s.start : s.end] for s in r.s] for r in docs.select("text", personal_data.spans(docs)("text").alias("s")).collect()}
    assert [found[t] for t in seeds] == [["123456789012"], ["123-45-6789"], ["ab12x"]]
    assert found[texts[-2]] == ["Q99887766554433"] and found[texts[-1]] == found[texts[-3]] == []


def test_page_text_keeps_the_layout():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body hidden-x>
    <h1>Big &amp; <b>bold</b></h1><p>One<p>two<br>three <span style="display:none">gone</span><script>var a="</p>";</script>
    <ul><li>a<li>b<ol><li>c</ol></ul><div hidden>no</div><div>x</div><div>y</div>
    <table><tr><th>Name<th>N<tr><td>Al<td>10<tr><td>Barbara<td>2</table><pre>  kept
   as is</pre><!-- no --></i>end"""
    want = ["Big & bold", "", "One", "", "two", "three", "", "- a", "- b", "", "  1. c", "", "x", "y", "", "Name     N", "Al       10", "Barbara  2", "", "  kept", "   as is", "", "end"]
    lines = html_text.visible_text(page).split("\n")
    assert [x for x in lines if x] == [x for x in want if x]
    assert lines.index("two") - lines.index("One") == 2 and lines.index("y") - lines.index("x") == 1


@pytest.mark.parametrize("start", ["<head>", "<html><head>\n", "<!doctype html><head><meta charset=utf-8><script>x</script>"])
def test_the_head_ends_where_content_starts(start):
    assert html_text.visible_text(f"{start}<title>T</title><h1>A</h1><p>Text").split() == ["A", "Text"]
    assert html_text.visible_text(f"{start}<title>T</title> words <b>more</b>") == "words more"
    assert html_text.visible_text(f"{start}<title>T</title></head><body><p>A<head>B") == "AB"


@pytest.mark.parametrize(
    "table, want",
    [
        ("<table><form><tr><td>Text</form><td>b</table>", "Text b"),
        ("<form><table><tr><td>a</form><td>b</table>c</form>", "a b|c"),
        ("<table><td>Text<td>b<tr><td>c</table>", "Text b|c"),
        ("<table><tbody><td>a</tbody><tfoot><th>b</table>", "a|b"),
        ("<table>loose<tr><td>a</table>end", "loose|a|end"),
        ("x<table><tr><div>one</div><p>two<td>a</td>three<tr><td>b</table>", "x|one|two|three|a|b"),
        ("<table><tr><b>bold<tr><td>a<table><td>in</table>ner<td>z</table>", "bold|a|in|ner|z"),
        ("<table><caption>Name<td>a</table>", "Name|a"),
        ("<table><colgroup><col><tr><td>a</table>", "a"),
        ("<table><tr><td>a<table><tr><td>b</table></table><p>after", "a|b|after"),
        ("<table><tr><table><td>a</table>", "a"),
        ("<tr>no <td>table", "no table"),
    ],
)
def test_tables_lose_nothing(table, want):
    lines = [" ".join(x.split()) for x in html_text.visible_text(table).split("\n") if x]
    assert "|".join(lines) == want


@pytest.mark.parametrize(
    "table, want",
    [
        ("<tr><td><h2>Title</h2><p>One.<p>Two.<ul><li>a<li>b</ul><td><pre>x = 1\n  y</pre>", "Title||One.||Two.||- a|- b|x = 1|  y"),
        ("<tr><th colspan=2>Both<th>Last<tr><td>a<td>b<td>c<tr><td>long cell<td colspan=2>d", "Both          Last|a          b  c|long cell  d"),
        ("<tr><td rowspan=2>Side<td>b<tr><td>c<tr><td>d<td>e", "Side  b|      c|d     e"),
        ("<tr><td>a<td>b<tr><td>" + "w " * 60 + "<td>c<tr><td>aa<td>d", "a   b|" + " ".join("w" * 60) + "|c|aa  d"),
        ("<tr><td><td>b<tr><td colspan=x>a<td colspan=0>c", "   b|a  c"),
    ],
)
def test_cells_keep_their_lines_and_columns_align(table, want):
    assert html_text.visible_text(f"<table>{table}</table>") == want.replace("|", "\n")


def test_a_tag_whose_end_is_missing_takes_no_text_behind_it():
    pages = {"<a href=\"x>link</a>": "link", "<p title='a>b'>c": "c", "<p don't>a<b isn't>b": "ab", "<a href=x?y=\"z\">c</a>": "c", "a<b c": "a", "a < b": "a < b", "<p>a</p": "a", "<p class=>a": "a"}
    assert {page: html_text.visible_text(page) for page in pages} == pages


def test_hidden_text_stays_hidden_at_any_depth():
    deep = "<div>" * 20_000 + "<p hidden>secret</p><ul><li>a</ul><table><tr><td>b<td>c</table>"
    assert html_text.visible_text(deep) == "- a\n\nb  c"


@pytest.mark.parametrize(
    "part",
    ['<a "x', '<a b="x', "<a b='>\"", '<a b=">"', "<", "</a", "</script", "<script", "<!--", "<!", "<title>", "<div>", "<p>", "<ul><li>", "<ol><li>a", "<b><p>", "<table><tr><td>", "<table>", "<table>x", "<td colspan=1000 rowspan=9>a", "<pre>\n", "</b><b>", "<a b= "],
)
def test_long_broken_pages_take_time_in_proportion(part):
    def seconds(size: int) -> float:
        start = time.process_time()
        html_text.visible_text("<table><tr>" * part.startswith("<td") + part * (size // len(part)))
        return time.process_time() - start

    assert seconds(1_000_000) < 20 * max(seconds(100_000), 0.1)


def test_only_hiding_attributes_hide():
    shown = ["title='a hidden gem'", "class='nav hidden md:block'", "aria-hidden=true", "type=hidden", "data-x='display:none'", "style='color:red'"]
    gone = ["hidden", "HIDDEN=''", "class=a hidden", "style='color:red; display : none'", 'style="visibility:hidden"', "style=display:none"]
    assert [html_text.visible_text(f"<p {a}>Text</p>") for a in shown + gone] == ["Text"] * len(shown) + [""] * len(gone)


def test_any_markup_gives_text(spark):
    pages = [None, "", "plain  text", "<p", "<" * 5000, "<div>" * 5000 + "deep", "</div></p>x", "<script>never closed", "<li>a", "<td>b</table>", "<a href='>'>c</a>"]
    df = html_text.extract_text(spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "text int, html string"))
    found = [r.text for r in df.collect()]
    assert found[:3] == ["", "", "plain text"] and found[5:11] == ["deep", "x", "", "- a", "b", "c"]


def test_url_rules_equal_a_plain_lookup(spark):
    rng = random.Random(6)
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/x")]
    rules += [("block", f"h{i}.org/") for i in range(300)]
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "notexample.com", "net", "a.b.net", "", "org", *(f"h{i}.org" for i in range(0, 600, 7))]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/en/a?b#c', '?q=/en/', '#x', '/x1', '/EN/'])}" for _ in range(600)]
    urls += [None, "", "no scheme/en/", "://", "a://b://com/"]
    judged = url_filter.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), url_filter.rule_table(spark, rules)).collect()
    assert len(judged) == len(urls)
    for r in judged:
        rest = r.url.partition("://")[2] if r.url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(rule), rule, v) for v, rule in rules for h, _, p in [rule.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), r.url


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] * (i % 7 > 0) + rng.normal(size=8) * 0.05).tolist()) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(50)]  # ties
    odd = [(800, None), (None, rows[0][1]), (900, [float("nan")] * 8), (1000, [None] * 8), (1100, []), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk_search.nearest_vectors(df, F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64)
    want = []
    for q in range(0, 750, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(750), -scores)) if i != q][:10]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == want


def test_search_with_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (5, [2.0])], "vec_id long, embedding array<double>")
    assert topk_search.nearest_vectors(df, F.col("vec_id") == 0).collect() == [(0, 1, 5, 1024 * 2048)]
    assert topk_search.nearest_vectors(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_without_labels_the_grammar_knows_threats_alone(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    grammar = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.insults == {}
    assert grammar.score("I will kill you") > 0.3 > grammar.score("a b c")
