import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm.arrays import softmax
from skyledger.llm.quality import (
    QualitySettings,
    compute_feature_frequencies,
    score_quality,
    train_quality,
)
from skyledger.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    by_id,
    documents,
    create_dataframe,
    get_executed_plan,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(text):
    """Corrupt the text to create a synthetic low-quality example."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 40) if seed % 3 else corrupt_text(generate_text(seed, 40))
        for seed in range(60)
    ] + [None, ""]
    edge_case_labels = [
        (60, 0),
        (61, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
        (999, 0),
    ]
    labels_df = create_dataframe(
        spark,
        [(seed, int(seed % 3 > 0)) for seed in range(60)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return train_quality(documents(spark, texts), labels_df)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = by_id(quality_scores(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(np.equal(predictions, label)) > 0.9

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    rows_without_metadata = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in read_rows(medium_dir, "documents")
    ]
    pq.write_table(
        pa.Table.from_pylist(rows_without_metadata), tmp_path / "documents.parquet"
    )
    assert by_id(quality_scores(spark, str(tmp_path))) == scores


def test_scores_match_softmax_of_mean_embedding_including_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 30),
        f"{generate_text(101, 30)} {corrupt_text(generate_text(102, 12))}",
    ]
    scored_df = score_quality(documents(spark, texts), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    features = compute_feature_frequencies(
        pa.array([text or "" for text in texts]), QualitySettings()
    )
    expected = [
        softmax(
            frequencies @ model.embeddings[feature_ids] @ model.weights + model.biases
        )[1]
        for feature_ids, frequencies in features
    ]
    assert [
        row["score"] for _, row in sorted(by_id(scored_df).items())
    ] == pytest.approx(expected, abs=1e-4)


def test_long_texts_are_not_truncated_and_duplicate_rows_score_equally(spark, model):
    text_with_corrupted_tail = (
        f"{VERY_LONG_TEXT[:200_000]} {corrupt_text(VERY_LONG_TEXT)}"
    )
    rows = score_quality(
        documents(
            spark,
            [text_with_corrupted_tail, VERY_LONG_TEXT, "ba de", "ba de"],
            [1, None, 3, 3],
        ),
        model,
    ).collect()
    assert rows[0].score < 0.5 < rows[1].score
    assert rows[2] == rows[3]


def test_untrained_model_scores_one_half_and_handles_empty_table(spark):
    untrained_model = train_quality(
        documents(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(
            documents(spark, [None, "ba de"]), untrained_model
        ).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), untrained_model).collect() == []
