"""Finding personal data: fixed formats, and identifiers learned from context.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
formats. Other identifiers, such as keys, tokens and passwords, have none in
common, but recur in the same places and shapes. They are learned by
bootstrapping. Every token with a digit is an instance, seen under patterns:
the labelled field it stands in ("password="), the one to three words before
and after it ("passport number") and its shape ("hex 40"). Known
formats and telling field names are the seeds. Spark passes confidence back
and forth over the graph of patterns and instances: a pattern is as good as
its instances, an instance as good as its best patterns. Patterns that end up
with a high confidence find identifiers nobody listed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: groups of digits with separators, or letters and digits
TOKEN = re.compile(r"(?<![A-Za-z0-9])(?:[0-9]++(?:[-./][0-9]++){1,9}+(?![A-Za-z0-9])|[A-Za-z]*+[0-9][A-Za-z0-9]*+)")
WORD = re.compile(r"[^\W\d_]+")
NEAR = 60  # characters before and after a token in which its neighbours are looked for
FIELD = re.compile(r"([A-Za-z_]{2,30})\s?[=:]\s?[\"']?$")
KNOWN = re.compile(r"AKIA[0-9A-Z]{16}")  # the public format of cloud access keys
TELLING = {"password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "passport", "iban", "ssn", "account"}
SHORTEST = 4  # characters of an identifier; fewer tell nobody apart
TELLING_LENGTH = 8  # shorter tokens recur by chance: neither their shape nor their other places say anything
LEAST = 3  # different instances of a learned pattern
COMMON = 10  # neighbouring words say nothing if each occurs over so many times as often as they have instances


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed formats, by kind and start, in code points."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at - (len(part := text[done:at]) - len(part.rstrip(LOCAL)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def shape(token: str) -> str:
    """What the token's characters are, and how many."""
    kind = re.sub("[0-9]+", lambda m: str(len(m[0])), token) if not re.search("[A-Za-z]", token) else "hex" if re.fullmatch("[0-9a-f]+", token) else "upper" if token.isupper() else "lower" if token.islower() else "mixed"
    return f"{kind} {len(token)}"


def instances(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str, list[str]]]:
    """(start, end, name, patterns) of each token that may be an identifier, outside the spans `taken`.

    The name is the token, for a short one with the words before it.
    """
    covered = sorted((a, b) for _, a, b in taken)
    i = 0
    for m in TOKEN.finditer(text):
        a, b = m.span()
        if b - a < SHORTEST:
            continue
        while i < len(covered) and covered[i][1] <= a:
            i += 1
        if i < len(covered) and covered[i][0] < b:
            continue
        name = FIELD.search(text, max(0, a - 36), a)
        before = [w.lower() for w in WORD.findall(text, max(0, a - NEAR), a)[-3:]]
        after = [w.lower() for w in WORD.findall(text, b, b + NEAR)[:3]]
        patterns = [f"before {' '.join(before[-n:])}" for n in range(1, len(before) + 1)] + [f"after {' '.join(after[:n])}" for n in range(1, len(after) + 1)]
        if name:
            patterns.append(f"field {name[1].lower()}")
        if b - a >= TELLING_LENGTH:
            patterns.append(f"shape {shape(m[0])}")
        yield a, b, m[0] if b - a >= TELLING_LENGTH else " ".join([m[0], *before]), patterns


def learn_patterns(docs: DataFrame, text: str = "text", rounds: int = 3, trusted: float = 0.6) -> list[str]:
    """Patterns whose instances are identifiers with a confidence of `trusted` or more.

    A pattern needs `LEAST` different instances, however large the corpus is.
    Telling fields need none.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(p, token) for t in batch.column(0).to_pylist() if t for _, _, token, patterns in instances(t, fixed_spans(t)) for p in patterns}
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*found) if found else ([], []))], ["pattern", "token"])

    graph = stored(docs.select(text).mapInArrow(pairs, "pattern string, token string").distinct(), "personal_data")
    # words such as "the" stand next to identifiers by chance
    near = graph.where("pattern like 'before %' or pattern like 'after %'").groupBy("pattern").agg(F.count("*").alias("n"))
    near = near.withColumn("word", F.explode(F.expr("slice(split(pattern, ' '), 2, 3)")))
    counts = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).groupBy("word").agg(F.count("*").alias("all"))
    common = near.join(counts, "word").groupBy("pattern").agg(F.min(F.col("all") / F.col("n")).alias("often")).where(F.col("often") > COMMON)
    graph = stored(graph.join(common, "pattern", "left_anti"), "personal_data")
    known = F.col("token").rlike(f"^(?:{KNOWN.pattern})$").cast("double")
    telling = F.col("pattern").isin([f"field {word}" for word in sorted(TELLING)]).cast("double") * 0.9
    scores = graph.groupBy("token").agg(F.greatest(F.max(known), F.max(telling)).alias("score"))
    for _ in range(rounds):
        judged = graph.join(scores, "token").groupBy("pattern").agg(F.count("*").alias("n"), F.sum("score").alias("sum"))
        patterns = stored(judged.select("pattern", "n", F.greatest(telling, F.col("sum") / (F.col("n") + 1)).alias("confidence")), "personal_data")
        scores = graph.join(patterns, "pattern").groupBy("token").agg(F.greatest(F.max(known), F.max("confidence")).alias("score"))
    kept = patterns.where((F.col("confidence") >= trusted) & (F.col("n") >= LEAST))
    return sorted({f"field {word}" for word in TELLING}.union(r["pattern"] for r in kept.select("pattern").toLocalIterator()))


def spans(docs: DataFrame, text: str = "text") -> Callable[[str], Column]:
    """A function of a text column: array<struct<kind, start, end>> of all personal data in it.

    The patterns are learned from `docs` first. Spans are in code points, the
    end exclusive, ordered by kind and start. Spans of one fixed format never
    overlap; learned ones (kind "id") overlap no other. Null and empty texts
    have none.
    """
    trusted = frozenset(learn_patterns(docs, text))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for body in texts.to_pylist():
            found = fixed_spans(body or "")
            found += [("id", a, b) for a, b, token, patterns in instances(body or "", found) if KNOWN.fullmatch(token) or not trusted.isdisjoint(patterns)]
            rows.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find
