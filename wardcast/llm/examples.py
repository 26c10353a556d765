"""Tokenise documents or instruction data into training examples and pack them into sequences."""

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer

from wardcast.llm.arrays import (
    unflatten_lists,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
)
from wardcast.llm.packing import SequenceLimits, pack_examples
from wardcast.llm.word_cache import WordCache

EXAMPLES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
    "token_ids array<int>"
)

_BYTES_PER_CALL = 1 << 12


class ByteLevelTokenizer:
    """A wrapper around a ``tokenizers`` byte-level BPE tokenizer, loaded from its JSON file.

    Special-token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves text as it is."
            )

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode words in batches, then split the ids back into per-word lists by byte offset."""
        ids = np.fromiter(
            chain.from_iterable(
                map(self._ids, iter_text_batches(words, _BYTES_PER_CALL))
            ),
            np.int32,
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return unflatten_lists(
            ids, np.searchsorted(token_offsets, flatten_bytes(words)[1])
        )

    def _ids(self, words: pa.Array) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words.cast(pa.large_string()).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return encoding.ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def tokenise_documents(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Encode each ``text``, append ``eos_token_id``, and split the ids into examples that fit ``limits``.

    For instruction data, ``prompt`` names a column whose tokens are prepended and excluded from the loss.
    The result follows :data:`EXAMPLES_SCHEMA`: ``start`` is the example's token offset in the document,
    ``doc_tokens`` the document's token count, and ``ids_crc32`` the CRC-32 of the ids as little-endian int32.

    Null texts and prompts are treated as empty, so every row produces at least one example, including
    duplicates and rows with a null id. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        WordCache(tokenizer.encode_words)
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flat_lists(
                broadcast_cache.value.encode(batch["texts"].flatten())
            )
            n_prompt, n_text = np.diff(offsets).reshape(-1, 2).T
            n_tokens = n_prompt + n_text + 1
            row_index, start, length, n_loss = _split_into_pieces(
                n_prompt, n_tokens, limits
            )
            ids, offsets = np.insert(ids, offsets[2::2], eos_token_id).astype(
                "<i4"
            ), lengths_to_offsets(length)
            checksums = (
                zlib.crc32(ids[begin:end]) for begin, end in pairwise(offsets.tolist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "start": start,
                    "length": length,
                    "ids_crc32": np.fromiter(checksums, np.int64),
                    "doc_tokens": n_tokens[row_index],
                    "loss_tokens": n_loss,
                    "token_ids": unflatten_lists(ids, offsets),
                }
            )

    texts = array(make_valid_utf8(prompt or lit("")), make_valid_utf8("text"))
    texts_df = docs.select(col("doc_id").cast("long"), texts.alias("texts"))
    return texts_df.mapInArrow(tokenise_partition, EXAMPLES_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Run :func:`tokenise_documents` and assign each example a ``sequence_id`` and ``offset``.

    If ``with_ids`` is false, only the layout is returned and no token ids are shuffled. Empty input
    produces empty output.
    """
    examples = tokenise_documents(docs, tokenizer, eos_token_id, limits, prompt)
    examples = examples if with_ids else examples.drop("token_ids")
    key_cols = ["doc_id", "start", "ids_crc32"]
    packed_df = pack_examples(
        examples, key_cols, limits, _max_example_count(docs, limits, prompt)
    )
    return packed_df.select(
        *examples.columns[:5], "sequence_id", "offset", *examples.columns[5:]
    )


def _max_example_count(
    docs: DataFrame, limits: SequenceLimits, prompt: str | None
) -> int:
    """Return an upper bound on the rows from :func:`tokenise_documents`, given at least one byte per token."""
    n_bytes = sum(
        zeroifnull(octet_length(col_name))
        for col_name in filter(None, (prompt, "text"))
    )
    n_examples = floor(n_bytes / min(limits.tokens, limits.loss_tokens)) + 1
    return docs.agg(zeroifnull(F.sum(n_examples))).first()[0]


def _split_into_pieces(
    n_prompt: np.ndarray, n_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, ...]:
    """Return the source row index, start offset, length and loss token count of each example."""
    exceeds_loss_limit = n_tokens - n_prompt > limits.loss_tokens
    max_length = np.where(
        exceeds_loss_limit, min(limits.tokens, limits.loss_tokens), limits.tokens
    )
    n_examples = -(-n_tokens // max_length)
    row_index = np.repeat(np.arange(len(n_tokens)), n_examples)
    start = concat_ranges(np.zeros_like(n_examples), n_examples) * max_length[row_index]
    end = np.minimum(start + max_length[row_index], n_tokens[row_index])
    return row_index, start, end - start, end - np.clip(n_prompt[row_index], start, end)
