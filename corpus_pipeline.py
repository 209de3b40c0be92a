"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the output of the previous one. All but the last return documents.
Every stage reads texts of any length without truncation, returns an empty table for empty input, and passes
extra columns through.
Run it as ``spark-submit corpus_pipeline.py <tables> <output>``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kindred.llm.exact_dedup import DigestIndex
from kindred.llm.language import fit_language_model, filter_by_language_score
from kindred.llm.mixing import assign_cyclic_weights, mix_sources
from kindred.llm.near_duplicates import drop_near_duplicates
from kindred.llm.queries import INDEX_STEPS, SOURCE_WEIGHTS, TOKENIZER_MODEL
from kindred.llm.rows import pack_rows, unpack_rows
from kindred.llm.tables import read_corpus_table
from kindred.llm.tokenizer import PieceTokenizer, encode_and_decode
from kindred.plans.layout import repartition_small_scan
from kindred.plans.scratch import ScratchScope, scratch_path
from kindred.session import build_session
from kindred.sources import files


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the tagged documents and drop documents that clearly match none of its languages.

    Null texts, empty texts and texts without letters are dropped. Untagged documents and duplicate rows are scored
    like any other. If no tagged text contains a letter, as in an empty table, there is nothing to train on and all
    documents are kept. Long texts are scored in full, and extra columns are preserved regardless of name.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language_score(docs, model, min_score=0.5)
        if model.languages
        else docs
    )


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by full text, keeping the one with the largest id.

    A null text equals an empty one, a null id sorts lowest, and duplicate rows collapse to one. Empty input gives
    empty output, and extra columns are preserved regardless of name.
    """
    return DigestIndex(spark, scratch_path(spark, "digests")).add_and_filter(
        docs, batch="documents", steps=INDEX_STEPS
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by full text, keeping the document with the smallest id in each group.

    Null and empty texts never match, non-null ids take precedence over null ones, and duplicate rows collapse to
    one. Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original id.

    Null counts as its own source, texts without words are dropped, and duplicate rows are separate documents. Only
    the text that exhausts a source's budget is truncated, whatever its length, and ``n_chars`` is updated to match.
    Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    mixed = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
        with_epoch=False,
    )
    return mixed.withColumn("n_chars", length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text, replacing ``text`` and ``n_chars`` with ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. A null or empty text has no ids. Duplicate rows are
    kept, empty input gives empty output, and extra columns are preserved unless they collide with the three new ones.
    """
    encoded = encode_and_decode(
        pack_rows(docs), PieceTokenizer(TOKENIZER_MODEL), "row.text"
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(row.text, '') AS lossless",
    )
    return unpack_rows(encoded, "ids", "n_tokens", "lossless").drop("text", "n_chars")


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("tokenize", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with ScratchScope(spark) as scope:
            docs = scope.keep(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result, which must not exist")
    args = parser.parse_args()
    spark = build_session()
    files.raise_if_exists(spark, args.output)
    with ScratchScope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
