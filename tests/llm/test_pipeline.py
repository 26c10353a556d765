import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from wardcast.llm.queries import TOKENIZER_FILE
from wardcast.llm.tables import SCHEMAS
from wardcast.llm.word_cache import vocabulary_path


def run_pipeline_and_decode(
    spark, data_dir, texts: dict[int, str | None]
) -> dict[int, str]:
    """Run the pipeline with the first 20 documents labelled high quality and decode the output."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa",
            "source": "test",
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    labels = {
        "quality": pa.array([1] * 20, pa.int32()),
        "toxic": pa.array([0] * 20, pa.int32()),
    }
    pq.write_table(
        pa.table({"doc_id": range(20), **labels}), data_dir / "labels.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(data_dir)).collect()
    decode = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE)).decode
    return {piece.doc_id: decode(piece.token_ids[:-1]) for piece in pieces}


def test_pipeline_applies_all_stages(spark, tmp_path):
    # All documents, including the low-quality ones, are synthetic.
    footer = generate_text(99, 12)
    texts = {
        n: generate_text(n, 150) + (f"\n{footer}" if n < 6 else "") for n in range(30)
    }
    rejected_texts = {
        30: "BUY!! NOW!! " * 60,
        31: "1984",
        32: texts[10],
        33: texts[11] + " ",
        34: None,
    }
    actual = run_pipeline_and_decode(spark, tmp_path, texts | rejected_texts)
    assert actual == texts | {n: generate_text(n, 150) for n in range(5)}


def test_deduplication_keeps_one_complete_document_per_group_and_no_fragments(
    spark, tmp_path
):
    def generate_lines(seed: int, n_lines: int, n_words: int) -> str:
        return "\n".join(
            generate_text(1_000 * seed + n, n_words) for n in range(n_lines)
        )

    texts = {n: generate_text(n, 150) for n in range(30)}
    # Near duplicates, exact duplicates whose short lines are retained, and two groups that get emptied.
    texts |= {
        n: f"{generate_lines(1, 12, 20)}\n{generate_text(n, 8)}" for n in range(30, 38)
    }
    texts |= dict.fromkeys(
        range(40, 46), f"{generate_lines(2, 6, 20)}\n{generate_lines(3, 30, 2)}"
    )
    texts |= dict.fromkeys(range(50, 56), generate_lines(4, 8, 20))
    texts |= dict.fromkeys(range(60, 66), generate_lines(5, 8, 20))
    actual = run_pipeline_and_decode(spark, tmp_path, texts)
    assert actual == {n: texts[n] for n in [*range(30), 37, 45, 55, 65]}


def test_pipeline_handles_edge_case_documents(spark, odd_text_dir):
    pieces = corpus_pipeline.run(spark, odd_text_dir).collect()
    assert pieces and all(
        len(piece.token_ids) == piece.length <= 2048 for piece in pieces
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_each_stage_handles_nulls_duplicates_and_extra_columns(
    spark, odd_text_dir, n_rows
):
    rows = [
        *[(1, generate_text(1, 40), "aa", None, None)] * 2,
        (None, generate_text(2, 40), None, "test", 1),
    ]
    rows += [(2, "", "aa", "test", 0), (None,) * 5]
    docs_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows[:n_rows]))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    stage_outputs = [
        assert_columns_preserved(stage(spark, docs_df, odd_text_dir), docs_df)
        for _, stage in filter_stages
    ]
    assert list(map(len, stage_outputs)) == ([3, 3, 5, 3] if n_rows else [0] * 4)
    assert pack(spark, docs_df, odd_text_dir).count() == n_rows
