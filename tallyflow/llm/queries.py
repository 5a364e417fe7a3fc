"""Predefined jobs that apply one operator to a full table in a corpus folder and return a per-row report.

The folder contains `documents`, `benchmark`, `labels` and `embeddings`, each as `<name>.parquet`. Reports replace
long outputs with digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.byte_bpe import ByteBpe, encode_documents
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.language import identify_language, train_language_model
from tallyflow.llm.lm_scoring import score_documents, train_corpus_model
from tallyflow.llm.near_duplicates import near_duplicate_groups
from tallyflow.llm.nearest import top_inner_products
from tallyflow.llm.sharding import assign_shards
from tallyflow.llm.similarity import Similarity
from tallyflow.llm.substrings import remove_repeated_passages
from tallyflow.llm.token_files import (
    WORD_PUNCTUATION_PATTERN,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from tallyflow.llm.toxicity import score_toxicity, train_toxicity_model
from tallyflow.llm.vocabulary import tokenizer_file
from tallyflow.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a boolean column marking the fold held out from training. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by benchmark 13-grams, and which benchmark items match."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on 3-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), Similarity(shingle_words=3, percent=85)
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, read them back and report each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_folder)
    encoder = TextEncoder(
        tokenizer, end_id=2, by_word=True, plain_word=WORD_PUNCTUATION_PATTERN
    )
    write_token_files(read_table(spark, folder, "documents"), output, encoder)
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    bpe = ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS, tokenizer_folder))
    return encode_documents(
        read_table(spark, folder, "documents"), bpe, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_k(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top `k` inner products for every `query_every`-th id, quantizing embeddings to steps of 1/`scale`."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = read_table(spark, folder, "documents").withColumn(
        "text_crc32", checksum
    )
    return assign_shards(documents, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus, plus a unigram baseline."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = train_corpus_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored_df = score_documents(documents, model)
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    train_df = documents.filter(~held_out)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    language_model = train_language_model(
        train_df, documents_per_language=None, max_entries=200_000
    )
    scored_df = score_toxicity(
        documents, train_toxicity_model(train_df, labels, language_model)
    )
    return scored_df.select("doc_id", held_out, "score", "predicted")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and report the removed word count and a digest of the kept text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )
