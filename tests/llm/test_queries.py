"""Tests for the built-in corpus jobs, run against the sample tables."""

import base64
import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyflow.llm import queries
from tallyflow.llm.expected import expected_sql
from tallyflow.llm.pretokens import SPLIT_PATTERN
from tallyflow.llm.vocabulary import tokenizer_file
from tests.comparison import assert_matches_sql, explain_plan, rows_of
from tests.llm.test_near_duplicates import STRICT_SIMILARITY, brute_force


@pytest.fixture(scope="module")
def documents(sample):
    return (
        pq.read_table(f"{sample}/documents.parquet").to_pandas().sort_values("doc_id")
    )


def held_out(result_df, documents, num_folds: int, fold: int):
    rows = result_df.toPandas().merge(documents)
    assert len(rows) == len(documents)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in rows.doc_id
    ]
    return rows[rows.held_out]


@pytest.mark.parametrize(
    "name", ["benchmark_decontamination", "substring_dedup", "exact_top_k"]
)
def test_job_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample), sample, expected_sql(name)
    )


def test_near_duplicate_groups_match_brute_force(spark, sample, documents):
    expected = brute_force(
        list(zip(documents.doc_id, documents.text)), STRICT_SIMILARITY
    )
    assert rows_of(queries.minhash_near_dedup(spark, sample)) == expected


def test_stored_tokens_match_reference_tokenizer(spark, sample, documents):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in documents.text
    ]
    offsets = np.cumsum([0, *map(len, ids)])
    expected = zip(documents.doc_id, offsets, map(len, ids), map(zlib.crc32, ids))
    assert rows_of(queries.token_files(spark, sample)) == list(expected)


def test_byte_bpe_matches_tiktoken_without_shuffle(spark, sample, documents):
    lines = map(
        bytes.split, tokenizer_file(queries.BYTE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    result_df = queries.byte_bpe_round_trip(spark, sample)
    assert "Exchange" not in explain_plan(
        result_df
    ) and "ReadSchema: struct<doc_id:bigint,text:string>" in explain_plan(result_df)
    assert rows_of(result_df) == list(
        map(build_expected_row, documents.doc_id, documents.text)
    )


def test_shard_sizes_are_balanced(spark, sample, documents):
    assignments = queries.balanced_shards(spark, sample).toPandas().merge(documents)
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 40 and shard_sizes.max() < 1.001 * shard_sizes.min()


def test_identifies_language_of_held_out_texts(spark, sample, documents):
    rows = held_out(queries.language_id(spark, sample), documents, 4, 2)
    assert (rows.lang_pred == rows.lang).mean() > 0.99


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample, documents):
    rows = held_out(queries.lm_scoring(spark, sample), documents, 7, 2)
    assert (rows.score > rows.base_score).mean() > 0.9


def test_held_out_toxic_texts_score_higher(spark, sample, documents):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas()
    rows = held_out(queries.toxicity(spark, sample), documents, 3, 1).merge(labels)
    toxic_scores, clean_scores = (
        rows.score[rows.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85 and (
        rows.predicted == rows.toxic
    ).mean() > 0.92
