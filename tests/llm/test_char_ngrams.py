import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    measure_peak_memory,
    generate_text,
)
from wardcast.llm import char_ngrams
from wardcast.llm.char_ngrams import N_FEATURES, inverse_document_frequencies, tf_idf


def vectorize_texts(texts: list[str | None]) -> list[tuple]:
    return [
        (rows.features[start:end].tolist(), rows.values[start:end].tolist(), flag)
        for rows, has_letter in tf_idf(pa.array(texts), np.ones(N_FEATURES, np.float32))
        for (start, end), flag in zip(pairwise(rows.offsets), has_letter, strict=True)
    ]


def test_tf_idf_weights_match_reference_implementation(spark):
    texts = ["Banana band", "an ÉCLAIR, 12 bananas!", "", "漢字漢字 ban"]
    cleaned = [
        "".join(c if c.isalpha() else " " for c in f"  {t.lower()}  ") for t in texts
    ]
    counts = [
        Counter(t[e - n : e + 1] for e in range(2, len(t)) for n in range(3))
        for t in cleaned
    ]
    doc_freqs = Counter(ngram for term_freqs in counts for ngram in term_freqs)

    ((rows, _),) = tf_idf(
        pa.array(texts), inverse_document_frequencies(create_documents_df(spark, texts))
    )
    for term_freqs, actual in zip(
        counts, np.split(rows.values, rows.offsets[1:-1]), strict=True
    ):
        weights = [
            (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freqs[g])))
            for g, n in term_freqs.items()
        ]
        assert np.sort(actual) == pytest.approx(
            np.sort(weights) / math.hypot(*weights), rel=1e-5
        )


@pytest.mark.parametrize("n_bytes", [2, 7, 100])
def test_slice_size_does_not_change_vectors(monkeypatch, n_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200),
        "1" * 300,
        "1" * 300 + "a",
        "a" + "1" * 300,
    ]
    expected = vectorize_texts(texts)
    monkeypatch.setattr(char_ngrams, "_SLICE_BYTES", n_bytes)
    assert vectorize_texts(texts) == expected


# Python allocates 12 bytes per character to lowercase a string that contains non-ASCII characters.
@pytest.mark.parametrize(("opening", "most_per_character"), [("E", 8), ("É", 20)])
def test_memory_overhead_is_bounded_for_long_text(opening, most_per_character):
    text = opening + generate_text(0, 20_000) * 50
    vectorize_texts(["This builds the table of characters beforehand."])
    assert measure_peak_memory(
        lambda: vectorize_texts([text])
    ) < most_per_character * len(text)
