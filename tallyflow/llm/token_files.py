"""Read and write token ids as flat binary files that a training job can memory-map.

The output folder contains three little-endian files per part, plus a manifest:

    part-N.tokens    concatenated token ids of the part's documents, as uint16 or uint32
    part-N.offsets   start offset of each document in that file, plus the final end offset, as uint64
    part-N.ids       document ids, as int64; documents with a null id sort last and have no entry
    manifest/        Parquet: each part's name, dtype, counts and base (total tokens in all preceding parts)

The manifest is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyflow.llm.arrays import (
    is_run_start,
    build_binary_array,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
)
from tallyflow.llm.tasks import Columns, iter_blocks, map_partitions, store
from tallyflow.llm.vocabulary import BoundedCache, TransientCacheMixin
from tallyflow.llm.words import Words
from tallyflow.sources.files import HadoopFileSystem
from tallyflow.sources.scratch import temporary_steps

# Latin-1 letters and trailing punctuation, which a lowercasing word tokenizer splits into two pre-tokens.
WORD_PUNCTUATION_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)"

_FILE_KINDS = ("tokens", "offsets", "ids")
_PART_SCHEMA = "part string, dtype string, documents bigint, tokens bigint"
_TOKENS_PER_BATCH = 1 << 20


class TextEncoder(TransientCacheMixin):
    """An encoder that loads a `tokenizers` tokenizer file and appends `end_id` to every document.

    With `by_word`, each distinct word is encoded once, which is several times faster. This is only correct for
    tokenizers that discard whitespace and never use context across it. Words matching `plain_word` are also passed
    directly to the model. The pattern's lowercased groups must equal the word's pre-tokens, and it must only match
    characters that the tokenizer normalizes the same way in every context.
    """

    def __init__(
        self,
        path: str | Path,
        end_id: int,
        by_word: bool = False,
        plain_word: str | None = None,
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._plain_word = plain_word and re.compile(plain_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _known_words(self) -> BoundedCache:
        return BoundedCache(self._word_ids)

    @cached_property
    def dtype(self) -> str:
        """The smallest unsigned dtype that fits every token id."""
        return (
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words = Words(texts)
            encoded_vocab = list(
                map(
                    self._known_words.__getitem__,
                    words.vocabulary.to_numpy(zero_copy_only=False),
                )
            )
            packed, offsets = flatten_bytes(
                pa.array(encoded_vocab, pa.large_binary()).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
            packed, offsets = flatten_bytes(
                pa.array(map(self._packed_ids, raw_texts), pa.large_binary())
            )
        ids = np.insert(
            np.frombuffer(packed, np.uint32), offsets[1:] // 4, self._end_id
        )
        return ids.astype(self.dtype), np.diff(offsets) // 4 + 1

    @cached_property
    def _spellings(self) -> BoundedCache:
        """A `str.translate` table that maps each character to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return BoundedCache(
            lambda code_point: pre_tokenize(normalize(chr(code_point)))[0][0]
        )

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        if not (match := self._plain_word and self._plain_word.fullmatch(text)):
            return self._packed_ids(word)
        if match[1].lower() != text:
            return b"".join(
                [
                    self._known_words[group.lower().encode()]
                    for group in match.groups()
                    if group
                ]
            )
        return array(
            "I",
            [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ],
        ).tobytes()

    def _packed_ids(self, text: bytes) -> bytes:
        return array(
            "I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()


def write_token_files(documents: DataFrame, folder: str, encoder: TextEncoder) -> None:
    """Tokenize documents and write them in ascending `doc_id` order to a new folder shared by the executors.

    Null and empty texts encode to just the end id, and no text is truncated. Every row is written: duplicate ids are
    ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces no parts.
    """
    spark = documents.sparkSession
    if HadoopFileSystem(spark, folder).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_part,
        HadoopFileSystem(spark, folder).qualified(folder),
        spark.sparkContext.broadcast(encoder),
    )
    with temporary_steps(spark):
        parts = store(map_partitions(sorted_texts, write, _PART_SCHEMA))
        # All parts have the same dtype, so this is a single window with only one row per Spark partition.
        running_total = F.sum("tokens").over(
            Window.partitionBy("dtype").orderBy("part")
        )
        parts.withColumn("base", running_total - F.col("tokens")).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `token_ids` for every stored document.

    With `packed`, `token_ids` is a binary column of little-endian uint32 values instead of an array.
    """
    manifest = spark.read.schema(f"{_PART_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    return map_partitions(
        manifest.repartition(max(manifest.count(), 1)),
        partial(_read_parts, HadoopFileSystem(spark, folder).qualified(folder), packed),
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<bigint>'}",
    )


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if urlparse(uri).scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_part(
    uri: str, encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write one partition to temporary files and rename them, so task retries are idempotent."""
    blocks = iter_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    filesystem, folder = _open_folder(uri)
    filesystem.create_dir(folder)
    part = f"part-{TaskContext.get().partitionId():010d}"
    tmp_prefix = f"{folder}/.draft-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        files = {
            kind: stack.enter_context(
                filesystem.open_output_stream(f"{tmp_prefix}.{kind}")
            )
            for kind in _FILE_KINDS
        }
        files["offsets"].write(np.zeros(1, "<u8"))
        for block in chain([first_block], blocks):
            ids, lengths = encoder.value.encode(block["text"])
            files["tokens"].write(ids)
            files["offsets"].write(
                (n_tokens + lengths_to_offsets(lengths)[1:]).astype("<u8")
            )
            files["ids"].write(block["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
    for kind in _FILE_KINDS:
        filesystem.move(f"{tmp_prefix}.{kind}", f"{folder}/{part}.{kind}")
    yield [[part], [encoder.value.dtype], [n_documents], [n_tokens]]


def _read_parts(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filesystem, folder = _open_folder(uri)
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            tokens_file, offsets_file, ids_file = (
                stack.enter_context(
                    filesystem.open_input_file(f"{folder}/{part['part']}.{kind}")
                )
                for kind in _FILE_KINDS
            )
            offsets = _read_array_slice(
                offsets_file, "<u8", 0, part["documents"] + 1
            ).astype(np.int64)
            doc_ids = pa.array(
                _read_array_slice(ids_file, "<i8", 0, ids_file.size() // 8)
            )
            doc_ids = pa.concat_arrays(
                [doc_ids, pa.nulls(part["documents"] - len(doc_ids), pa.int64())]
            )
            batch_starts = np.flatnonzero(
                is_run_start(offsets[:-1] // _TOKENS_PER_BATCH)
            )
            for start, end in pairwise([*batch_starts, part["documents"]]):
                bounds = offsets[start : end + 1]
                ids, lengths = _read_array_slice(
                    tokens_file, part["dtype"], bounds[0], bounds[-1]
                ).astype("<u4"), np.diff(bounds)
                values = (
                    build_binary_array(ids, 4 * (bounds - bounds[0]))
                    if packed
                    else build_list_array(lengths, ids)
                )
                yield [doc_ids[start:end], part["base"] + bounds[:-1], lengths, values]


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read integers `start:end` from a file, using a memory-mapped view for local files and a range read otherwise."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((end - start) * itemsize), dtype, end - start)
