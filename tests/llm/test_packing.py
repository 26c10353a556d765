import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wardcast.llm import packing, queries
from wardcast.llm.examples import ByteLevelTokenizer, pack_documents
from wardcast.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_by_dot_product,
)
from wardcast.llm.word_cache import vocabulary_path

SIZES_SCHEMA = "n long, length long, loss_tokens long"


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def validate_and_group_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("folder", ["small_dir", "odd_text_dir"])
def test_packs_each_token_once_with_low_padding(spark, request, folder, ids_of):
    data_dir = request.getfixturevalue(folder)
    pieces = queries.packed_pieces(spark, data_dir).orderBy("start").collect()
    for row in read_sample_rows(data_dir):
        token_ids = np.array([*ids_of(row["text"]), 1], "<u4")
        position = 0
        for piece in (piece for piece in pieces if piece.doc_id == row["doc_id"]):
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(token_ids)
    min_sequences = sum(piece.length for piece in pieces) / 2048
    assert (
        len(validate_and_group_sequences(pieces, SequenceLimits()))
        <= 1.02 * min_sequences + 1
    )


def test_dot_product_placement_matches_reference_implementation():
    rng = np.random.default_rng(0)
    demands = np.column_stack(
        [rng.integers(*bounds, 150) for bounds in [(1, 90), (1, 2), (0, 41)]]
    )
    capacity = np.array([128, 5, 47])
    weights = (demands / capacity).sum(axis=0)
    expected, pending, bin_id, remaining = {}, list(range(150)), 0, capacity
    while pending:
        candidates = [item for item in pending if (demands[item] <= remaining).all()]
        if not candidates:
            bin_id, remaining = bin_id + 1, capacity
            continue
        item = max(
            candidates,
            key=lambda n: (weights * demands[n] * remaining / capacity**2).sum(),
        )
        expected[item] = (bin_id, capacity[0] - remaining[0])
        remaining = remaining - demands[item]
        pending.remove(item)
    assert dict(enumerate(zip(*place_by_dot_product(demands, capacity)))) == expected


def test_long_prompts_are_paired_with_long_answers():
    demands = np.array([[70, 1, 5]] * 10 + [[30, 1, 25]] * 10)
    bins, _ = place_by_dot_product(demands, np.array([100, 8, 30]))
    assert sorted(bins[:10]) == sorted(bins[10:]) == list(range(10))


def test_sharded_packing_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_EXAMPLES", 100)
    rng = random.Random(0)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    sizes = [(n, rng.randint(20, 60), rng.randint(0, 20)) for n in range(500)]
    examples_df = table(spark, SIZES_SCHEMA, sizes)
    assert (
        get_executed_plan(pack_examples(examples_df, ["n"], limits)).count("Exchange")
        == 1
    )
    packed_rows = pack_examples(examples_df, ["n"], limits).collect()
    assert sorted(row.n for row in packed_rows) == list(range(500))
    assert (
        len(validate_and_group_sequences(packed_rows, limits))
        < 1.15 * sum(row.length for row in packed_rows) / 100
    )
    assert sorted(
        pack_examples(examples_df.repartition(7), ["n"], limits).collect()
    ) == sorted(packed_rows)


def test_packing_handles_duplicates_nulls_and_out_of_range_sizes(spark):
    rows = [
        *[(1, 5, 5)] * 2,
        (None, 3, None),
        (2, None, None),
        (3, 11, 0),
        (4, 9, 9),
        (5, -1, 0),
    ]
    extra_columns_df = with_clashing_columns(table(spark, "n long", [])).drop("length")
    examples_df = table(spark, SIZES_SCHEMA, rows).unionByName(
        extra_columns_df, allowMissingColumns=True
    )
    packed_rows = pack_examples(examples_df, ["n"], SequenceLimits(10, 8, 8)).collect()
    assert len(packed_rows) == len(rows)
    assert {row.n for row in packed_rows if row.sequence_id is None} == {3, 4}
    assert len({row.sequence_id for row in packed_rows if row.n == 1}) == 2
    assert pack_examples(examples_df.limit(0), ["n"]).collect() == []


def test_loss_mask_excludes_prompt_tokens(spark, tokenizer, ids_of):
    # Prompts and answers are synthetic.
    rows = [
        (n, generate_text(n, n % 9), generate_text(-n, 2 * n)) for n in range(12)
    ] + [(12, None, None)]
    docs_df = table(spark, "doc_id long, question string, text string", rows)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    packed_df = pack_documents(
        with_clashing_columns(docs_df), tokenizer, 1, limits, prompt="question"
    )
    pieces = packed_df.orderBy("start").collect()
    validate_and_group_sequences(pieces, limits)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, limits).collect()
    }
    for doc_id, prompt, answer in rows:
        actual = []
        for piece in (piece for piece in pieces if piece.doc_id == doc_id):
            sequence = sequences[piece.sequence_id]
            span = slice(piece.offset, piece.offset + piece.length)
            assert (
                sequence.segment_ids.count(sequence.segment_ids[piece.offset])
                == piece.length
            )
            actual += zip(sequence.input_ids[span], sequence.loss_mask[span])
        prompt_ids, answer_ids = ids_of(prompt), [*ids_of(answer), 1]
        assert actual == [(n, False) for n in prompt_ids] + [
            (n, True) for n in answer_ids
        ]
    assert {len(values) for row in sequences.values() for values in row[2:]} == {64}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer, 1).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        ByteLevelTokenizer(vocabulary_path("word_bpe_49k.json"))
