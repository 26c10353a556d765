import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def odd_text_dir(tmp_path_factory) -> str:
    """Write a dataset with edge-case texts, uppercase copies and a line shared by six documents."""
    shared_line = "A line of forty or more code points, shared by six"
    texts = [
        *EDGE_CASE_TEXTS,
        *(text.upper() for text in EDGE_CASE_TEXTS if text),
        *(
            f"{generate_text(n, 9)}\n{' ' * n}{shared_line}\r\n\n{shared_line.upper()}"
            for n in range(6)
        ),
        generate_text(1, 30_000),
    ]
    columns = {
        "doc_id": [(n - 5) * 10**17 for n in range(len(texts))],
        "text": texts,
        "lang": [[None, "aa", "bb"][n % 3] for n in range(len(texts))],
        "source": ["made up"] * len(texts),
        "n_chars": [text and len(text) or None for text in texts],
    }
    data_dir = tmp_path_factory.mktemp("odd_text")
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    flags = pa.array([1, None, 1], pa.int32())
    labels = {
        "doc_id": columns["doc_id"][-3:],
        "quality": flags,
        "toxic": pa.nulls(3, pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    query_texts = [*EDGE_CASE_TEXTS, shared_line, generate_text(2, 20)]
    items = {"item_id": range(len(query_texts)), "text": query_texts}
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)
