"""Removing passages of several lines that repeat across documents.

Texts are cut into lines, long lines also after each sentence. A rolling hash
over the latest two line hashes decides where a chunk ends. So the cuts
depend on nearby content alone: text put in before a passage doesn't shift
the cuts inside it. A line of `PASSAGE` words or more is a passage of its
own, and its chunks begin and end with it.

A chunk counts as repeated when another document has the same bytes. Its
first document, by id, keeps it; all others lose it. Cuts may fall outside a
passage's ends, so shared runs of `shared_runs.RUN` words or more are also
looked up word by word and go as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import free_name, row_key
from tillroll.llm.shared_runs import anchors, first_words, run_spans, windows
from tillroll.llm.shingles import Shingler
from tillroll.session import only_last_stored, stored

PASSAGE = 50  # words, counted by spaces, of a line that stands for itself
LEAST = 10  # words of a chunk, counted by spaces
SLICE = 500  # documents that a task takes at once
BLOCK = 50_000  # characters hashed at once, so that they stay in the processor's cache


def _cut(lines: list[str], first: int) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether it is long enough to be removed) of each chunk of consecutive lines."""
    start = at = first
    words = n = before = 0
    last = None
    for line in lines:
        at += len(line)
        words += line.count(" ") + 1
        n += 1
        value = crc32(line.strip().encode("utf-8", "surrogatepass"))
        if n >= 2 and words >= LEAST and (before * 0x9E3779B1 + value) >> 17 & 1:
            if last:
                yield last
            last = (start, at, True)
            start, words, n = at, 0, 0
        before = value
    if n and last and (n < 2 or words < LEAST):
        last = (last[0], at, True)  # too small to stand alone
        n = 0
    if last:
        yield last
    if n:
        yield start, at, words >= PASSAGE or (n >= 2 and words >= LEAST)


def chunks(text: str) -> list[tuple[int, int, bool]]:
    """Spans that make up the whole text, each with whether it may be removed."""
    found: list[tuple[int, int, bool]] = []
    short: list[str] = []
    at = 0
    for line in [x + "\n" for x in text.split("\n")]:
        long = line.count(" ") + 1 >= PASSAGE
        if long and short:
            found += _cut(short, at - sum(map(len, short)))
            short = []
        if long:
            parts = line.split(". ")
            found += _cut([p + ". " for p in parts[:-1]] + parts[-1:], at)
        else:
            short.append(line)
        at += len(line)
    if short:
        found += _cut(short, at - sum(map(len, short)))
    return [(a, min(b, len(text)), big) for a, b, big in found if a < len(text)]


def _number(chunk: str) -> int:
    """A signed 64-bit hash, without the white space around the chunk."""
    value = xxhash.xxh3_64_intdigest(chunk.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _removable(text: str) -> dict[int, str]:
    """Each different chunk of a text that may be removed, by its hash."""
    return {_number(c): c for a, b, big in chunks(text) if big and (c := text[a:b].strip())}


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Spans of neighbouring texts with at most `BLOCK` characters together; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield first, len(texts)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What documents may meet by: the hashes of their chunks (cut) and the anchors of their windows."""
    shingler = Shingler(fold=False)
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            part = batch.slice(i, SLICE)
            texts = part.column(2).to_pylist()
            own = [list(_removable(text or "")) for text in texts]
            rows, marks = [np.repeat(np.arange(len(own)), list(map(len, own)))], [np.array([x for numbers in own for x in numbers], np.int64)]
            n = len(marks[0])
            spans = [np.zeros(n, np.int64)]
            for a, b in _blocks(texts):
                row, found, hashes = anchors(*shingler.joined_hashes(texts[a:b]))
                rows.append(row + a)
                marks.append(found)
                spans.append(hashes)
            row, mark, span = map(np.concatenate, (rows, marks, spans))
            columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), *map(pa.array, (np.arange(len(row)) < n, mark, span))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "cut", "mark", "span"])


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document that have one of its `anchors`; then the texts of its `chunks`, each text once."""
    shingler = Shingler(fold=False)
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            part, ats, found, texts = batch.slice(i, SLICE), [], [], set()
            for text, wanted, cut in zip(part.column(2).to_pylist(), part.column(3), part.column(4).to_pylist()):
                if cut:
                    own = _removable(text)
                    texts.update((number, own[number]) for number in cut)
                if len(wanted):
                    mine, hashes = windows(shingler.word_hashes(text))
                    at = np.flatnonzero(np.isin(mine, wanted.values.to_numpy()))
                    found.append((mine[at], hashes[at]))
                else:
                    at = np.zeros(0, np.int64)
                ats.append(at)
            row = pa.array([*np.repeat(np.arange(len(ats)), list(map(len, ats))), *[None] * len(texts)], pa.int32())
            n = len(row) - len(texts)
            first, second = map(np.concatenate, zip(*found)) if found else np.zeros((2, 0), np.int64)
            columns = [
                part.column(0).take(row),
                part.column(1).take(row),
                pa.concat_arrays([pa.array(np.concatenate(ats).astype(np.int32)), pa.nulls(len(texts), pa.int32())]),
                pa.concat_arrays([pa.array(first), pa.array([number for number, _ in texts], pa.int64())]),
                pa.concat_arrays([pa.array(second), pa.nulls(len(texts), pa.int64())]),
                pa.concat_arrays([pa.nulls(n, pa.string()), pa.array([text for _, text in texts], pa.string())]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "at", "mark", "window", "text"])


def _shared(rows: DataFrame, *by: str) -> DataFrame:
    """The values of `by` that documents of several ids have, or one with an id and one without; the smallest id,
    and whether all have the same span.
    """
    met = rows.groupBy(*by).agg(
        F.min("id").alias("owner"), F.max("id").alias("last"), F.count("id").alias("named"), F.count("*").alias("n"),
        (F.min("span") == F.max("span")).alias("same"),
    )
    return met.where("owner != last or (named > 0 and named < n)").select(*by, "owner", "same")


def shared_passages(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """What each document loses to one with a smaller id, by row key.

    `chunks` has the hashes of chunks, `windows` the first words of single
    windows, and `anchors` those whose windows all go. Documents meet by
    hashes alone; texts are read again only to compare the bytes of chunks
    that have met, and windows where documents with the same anchor differ.
    """
    rows = docs.select(row_key(id_column, text).alias("key"), F.col(id_column).alias("id"), F.col(text).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    marks = stored(rows.mapInArrow(_marks, f"key binary, id {kind}, cut boolean, mark long, span long"), "line_dedup")
    met = stored(marks.join(_shared(marks, "cut", "mark"), ["cut", "mark"]).drop("span"), "line_dedup")
    of = lambda condition: F.collect_set(F.when(condition, F.col("mark")))
    wanted = met.where("cut or not same").groupBy("key").agg(of(~F.col("cut")).alias("anchors"), of(F.col("cut")).alias("chunks"))
    found = rows.join(wanted.hint("shuffle_hash"), "key")  # lists are small next to texts, which then needn't be sorted
    found = stored(found.mapInArrow(_looked_up, f"key binary, id {kind}, at int, mark long, window long, text string"), "line_dedup")

    lost = ~F.col("id").eqNullSafe(F.col("owner"))
    unlike = found.where("text is not null").groupBy("mark").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high")
    equal = met.where(F.col("same") & lost).join(unlike.select("mark", F.lit(True).alias("cut")), ["cut", "mark"], "left_anti")
    equal = equal.groupBy("key").agg(of(~F.col("cut")).alias("anchors"), of(F.col("cut")).alias("chunks"))
    found = found.where("text is null").withColumn("span", F.lit(0))
    single = found.join(_shared(found, "mark", "window"), ["mark", "window"]).where(lost)
    return equal.join(single.groupBy("key").agg(F.collect_set("at").alias("windows")), "key", "full")


def _without(texts: pa.Array, lost: pa.Array, single: pa.Array, whole: pa.Array) -> pa.Array:
    kept, removed, shingler = [], [], Shingler(fold=False)
    for text, gone, at, anchor in zip(texts, lost, single, whole):
        text, gone = text.as_py(), gone.as_py()
        firsts = first_words(text, at.as_py(), anchor.as_py(), shingler) if text else []
        seen, spans = set(gone or ()), []
        for a, b, big in chunks(text) if text else ():
            if big and (number := _number(text[a:b].strip())) in seen:
                spans.append((a, b))
            elif big:
                seen.add(number)
        n = len(spans)
        if text and firsts:
            runs = run_spans(text, firsts, shingler)
            n = sum(not any(a <= c and d <= b for a, b in runs) for c, d in spans) + len(runs)
            spans = sorted(spans + runs)
        if n:
            parts, at = [], 0
            for a, b in spans:
                parts.append(text[at:a])
                at = max(at, b)
            text = "".join(parts) + text[at:]
        kept.append(text)
        removed.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", count: str = "removed_chunks") -> DataFrame:
    """`docs` without repeated passages in `text`, and with the number of passages each row lost.

    Every row stays; a text that other documents cover wholly becomes empty.
    Within a document the first of equal chunks stays. Null and empty texts
    come back as they are. Documents that share an id count as one, and those
    without an id keep what no document with an id has. A column already
    called `count` is replaced.
    """
    docs = docs.drop(count)
    key, lost, runs, whole, cut = (free_name(docs, n) for n in ("row_key", "lost_chunks", "lost_windows", "lost_anchors", "cut_text"))
    with only_last_stored():
        gone = stored(shared_passages(docs, id_column, text), "line_dedup")
    gone = gone.select(F.col("key").alias(key), F.col("chunks").alias(lost), F.col("windows").alias(runs), F.col("anchors").alias(whole))
    joined = docs.withColumn(key, row_key(id_column, text)).join(gone.hint("shuffle_hash"), key, "left")
    # Called non-deterministic so that a filter on the result doesn't cut all texts a second time.
    without = F.arrow_udf(_without, "struct<text: string, removed: int>").asNondeterministic()
    done = joined.withColumn(cut, without(text, lost, runs, whole))
    return done.withColumns({text: F.col(cut)["text"], count: F.col(cut)["removed"]}).drop(key, lost, runs, whole, cut)
