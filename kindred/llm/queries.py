"""Predefined corpus queries. Each applies one operator to a full table with standard settings."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kindred.llm.alignment import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    align_tokens,
    count_links,
    score_links,
)
from kindred.llm.compression_classifier import fit_compression_classifier, score_quality
from kindred.llm.exact_dedup import DigestIndex
from kindred.llm.examples import in_fold
from kindred.llm.inner_products import top_inner_products
from kindred.llm.language import fit_language_model, identify_language
from kindred.llm.manifest import Manifest
from kindred.llm.mixing import assign_cyclic_weights, plan_mix
from kindred.llm.near_duplicates import find_near_duplicates
from kindred.llm.quality_rules import apply_quality_rules, fit_quality_rules
from kindred.llm.repeated_spans import remove_repeated_spans
from kindred.llm.tables import read_corpus_table, read_documents
from kindred.llm.tokenizer import PieceTokenizer, encode_and_decode
from kindred.llm.toxicity import fit_toxicity_model, score_toxicity
from kindred.llm.url_filter import apply_url_rules
from kindred.llm.words import WORD_PATTERN
from kindred.plans.scratch import measured, scratch_path
from kindred.sources.tables import create_small_dataframe

TOKENIZER_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
INDEX_STEPS = 3
SOURCE_WEIGHTS = (1, 2, 3)
# URL filter rules for crawled pages, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = read_documents(spark, sf_dir)
    rules = fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


# Computes the ``quality_verdicts`` columns that do not depend on the learned rules.
BASE_STATISTICS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
placed AS (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT serial, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS triple
    FROM placed WINDOW onwards AS (PARTITION BY serial ORDER BY place)),
repeats AS (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY serial, triple) > 1),
covered AS (
    SELECT serial, count(DISTINCT place) AS n
    FROM (SELECT serial, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY serial)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (serial)
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out one fifth for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = fit_compression_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
        "margin",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out one third for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold("doc_id", 3, 1)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.7D) AS predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the rest."""
    return remove_repeated_spans(
        read_documents(spark, sf_dir).select("doc_id", "text"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text using an incremental index, mapping each document to its retained copy."""
    index = DigestIndex(spark, scratch_path(spark, "digests"))
    return index.add(
        read_corpus_table(spark, sf_dir, "documents"),
        batch="documents",
        steps=INDEX_STEPS,
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        read_documents(spark, sf_dir), PieceTokenizer(TOKENIZER_MODEL)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_documents(spark, sf_dir)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold("doc_id", 4, 2)
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicates(read_documents(spark, sf_dir), width=4, threshold=0.85)


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_UPPER_TO_LOWER}), '{WORD_PATTERN}') AS words
    FROM documents),
placed AS (SELECT serial, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT serial, string_agg(word, ' ') OVER four AS shingle
    FROM placed WINDOW four AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT serial, count(*) AS n FROM shingles GROUP BY serial),
shared AS (
    SELECT x.serial AS a, y.serial AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.serial = a JOIN sizes y ON y.serial = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach(serial, other) AS (SELECT serial, serial FROM texts UNION SELECT serial, b FROM reach JOIN links ON other = a)
SELECT own.doc_id, coalesce(n, 0) AS n_shingles, min(reached.doc_id) AS component_id, count(*) AS component_size
FROM texts own JOIN reach USING (serial) LEFT JOIN sizes USING (serial) JOIN texts reached ON reached.serial = other
GROUP BY own.serial, own.doc_id, n
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT row_number() OVER () AS serial, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(rule) DESC) = 1
"""


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every 20th embedding, quantised in steps of 1/64."""
    quantise_expr = "transform(embedding, x -> IF(abs(x) < double('Infinity'), floor(64 * double(x)), NULL))"
    vectors = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", expr(quantise_expr)
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


BEST_MATCHES_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT DISTINCT vec_id, [try_cast(floor(64 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([z[1] * z[2] FOR z IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def manifest_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the corpus root digest."""
    return Manifest.write(
        read_documents(spark, sf_dir), scratch_path(spark, "manifest")
    ).entries()


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    vocabularies = ByteLevelVocabulary(BYTE_LEVEL_MODEL), SentencePieceVocabulary(
        TOKENIZER_MODEL
    )
    aligned = measured(
        align_tokens(
            docs, *vocabularies, results=["n_a", "n_b", "links", "groups"]
        ).selectExpr(
            "* EXCEPT (text, groups)",
            "bigint(size(links)) AS n_groups",
            "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256",
        )
    )
    return score_links(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
