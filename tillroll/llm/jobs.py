"""One function for each operation: it takes (spark, folder), reads the folder's tables and returns the result.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding) as
Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_dedup, fertility, html_text, line_dedup, mixing, near_copies, personal_data, token_alignment, topk_search, toxicity, url_filter
from tillroll.llm import vector_codes as codes
from tillroll.llm.rows import word_count

VOCABULARY = "word_bpe_49k.json"
HELD_OUT = 5  # one in so many documents is kept from learning
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has: doc_id, text, removed_chunks."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources at weights 5, 2, 1 takes."""
    sizes = _read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(sizes, F.col("words"), F.xxhash64("doc_id"))
    names = {"mix_size": "size", "mix_source_size": "source_size", "mix_target": "target", "mix_taken": "taken"}
    return mixed.select("doc_id", "source", *(F.col(a).alias(b) for a, b in names.items()))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens and digests of its ids and of the text decoded from them.

    `vocabulary` is a tokenizers file; by default the word BPE in the folder
    that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = _read(spark, folder, "documents").select("doc_id", bpe.round_trip(spark, path)("text").alias("both")).select("doc_id", "both.*")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a list of URL rules allows: page_id, host, path, rule, verdict."""
    judged = url_filter.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), url_filter.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT == 0, F.lit(False))


def toxicity_grammar(spark: SparkSession, folder: str) -> toxicity.Grammar:
    """The grammar learned from the folder's labelled documents that aren't held out."""
    labels = _read(spark, folder, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.learn(_read(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity: doc_id, held_out, score, predicted."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity.toxicity(docs, toxicity_grammar(spark, folder)))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page: page_id, url, text."""
    return html_text.extract_text(_read(spark, folder, "pages")).select("page_id", "url", "text")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the fixed formats, and all spans."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.spans(docs)("text").alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != "id")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: query_id, rank, vec_id, score."""
    return topk_search.nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(_read(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_copies.near_copy_groups(_read(spark, folder, "documents"))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents public vocabularies fit as well as others of their language, with the counts of plain rules."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    return fertility.judge_quality(docs, _vocabulary("piece_bpe_32k.model"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens of two vocabularies line up, and how common its links are in all documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return token_alignment.alignment_summary(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as sixteen entries of small codebooks, with its error."""
    return codes.vector_codes(_read(spark, folder, "embeddings"))
