import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm.tables import read_table
from skyledger.sources.scratch import materialize
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_multiset,
    by_id,
    documents,
    generate_text,
    label_connected_components,
    read_rows,
)
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_personal_data import compute_expected_spans
from tests.llm.test_simhash import find_pairs_within_hamming_distance, plain_simhash


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    stage_dfs = [read_table(spark, medium_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    mixed_df = stage_dfs.pop()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, non_toxic, deduplicated, decontaminated, redacted = map(by_id, stage_dfs)
    assert (
        len(raw)
        > len(non_toxic)
        > len(deduplicated)
        > len(decontaminated)
        == len(redacted)
    )

    labels = read_rows(medium_dir, "labels")
    assert sum(
        (row["doc_id"] in non_toxic) == bool(row["toxic"]) for row in labels
    ) <= 0.02 * len(labels)

    ids = list(non_toxic)
    edges = find_pairs_within_hamming_distance(
        [plain_simhash(row["text"]) for row in non_toxic.values()], 4
    )
    assert set(deduplicated) == set(
        label_connected_components(ids, [(ids[i], ids[j]) for i, j in edges]).values()
    )

    items = [tuple(row.values()) for row in read_rows(medium_dir, "benchmark")]
    contamination = zip(
        deduplicated,
        compute_expected_contamination(
            [row["text"] for row in deduplicated.values()], items
        ),
        strict=True,
    )
    assert decontaminated == {
        doc_id: raw[doc_id]
        for doc_id, (n_words, n_hit, _) in contamination
        if not n_hit or 20 * n_hit < n_words
    }

    for doc_id, row in redacted.items():
        assert row["n_chars"] == len(row["text"])
        assert row == decontaminated[doc_id] or any(
            character.isdigit() for character in decontaminated[doc_id]["text"]
        )
        assert not compute_expected_spans(row["text"])
    assert redacted != decontaminated

    mixed_rows = mixed_df.toArrow().to_pylist()
    assert {row.pop("epoch") for row in mixed_rows} >= {1, 2}
    assert all(row == redacted[row["doc_id"]] for row in mixed_rows)
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (redacted.values(), mixed_rows)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert collect_multiset(
        corpus_pipeline.run(spark, medium_dir), "*"
    ) == collect_multiset(mixed_df, "*")


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 30),
            generate_text(1, 30),
            generate_text(2, 30),
        ],
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_rows_and_column_name_collisions(
    spark, small_dir, tmp_path, texts
):
    ids = [*range(len(texts) - 3), 50, 50, None][: len(texts)]
    documents(spark, texts, ids, [None] * len(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"doc_id": [3, 4], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(read_rows(small_dir, "benchmark")),
        tmp_path / "benchmark.parquet",
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*DOCUMENT_SCHEMA.names, *CLASHING_COLUMNS, "epoch"]
    assert sorted(row.text for row in mixed_df.collect()) == sorted(set(texts[3:]))
    assert set(collect_multiset(mixed_df, *CLASHING_COLUMNS)) <= {
        tuple(CLASHING_COLUMNS)
    }
