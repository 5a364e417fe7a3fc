"""Corpus pipeline: language filtering, near-duplicate removal, substring dedup, decontamination, tokenization.

Each stage consumes the output of the previous one. All but the last preserve their input columns, regardless of
column names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.byte_bpe import ByteBpe, encode_documents
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.language import identify_language, train_language_model
from tallyflow.llm.near_duplicates import drop_near_duplicates
from tallyflow.llm.queries import BYTE_RANKS, read_table
from tallyflow.llm.substrings import remove_repeated_passages
from tallyflow.llm.tasks import materialize_result
from tallyflow.llm.vocabulary import tokenizer_file
from tallyflow.sources.scratch import ScratchTables

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring below `MIN_LANGUAGE_SCORE` and fill null `lang` values with the predicted language.

    The model is trained on rows with a non-null `lang`. Texts that are null, empty or contain no letters are
    always dropped; if no row has a `lang`, only those are dropped.
    """
    model = train_language_model(docs)
    scored_df = identify_language(_wrap_documents(docs), model)
    is_known = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return _unwrap_documents(
        docs, scored_df.filter(is_known), lang=F.coalesce("document.lang", "lang_pred")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% overlap of 5-word shingles) and one row per duplicate id.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return _unwrap_documents(docs, drop_near_duplicates(_wrap_documents(docs)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages that also occur in a document with a smaller id, and drop fully removed documents.

    `n_chars` is recomputed for modified texts. All other rows, including those with a null text or id, are unchanged.
    """
    deduped_df = remove_repeated_passages(_wrap_documents(docs))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("kept_text")
    )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return _unwrap_documents(
        docs, filtered_df, text=F.col("kept_text"), n_chars=n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words. Other rows are unchanged."""
    flagged_df = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(docs, flagged_df.filter(~F.col("contaminated")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and a round-trip check for each row. Null text is treated as empty."""
    encoded_df = encode_documents(
        docs, ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS)), decode=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each output is materialized as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = ScratchTables()
    for _, stage in STAGES:
        stage_tables = ScratchTables()
        with stage_tables.recording():
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        previous_tables.remove(spark)
        previous_tables = stage_tables
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in `document` so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("document")
    )


def _unwrap_documents(
    docs: DataFrame, wrapped_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the original columns of `docs`, applying any column overrides."""
    columns = {"text": F.col("text"), **overrides}
    return wrapped_df.select(
        *(
            columns.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )
