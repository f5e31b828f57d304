import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_corpus,
    plan_mix,
    prose_quality,
)
from skyledger.llm.queries import source_mix
from skyledger.llm.samples import uniform
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    by_id,
    documents,
    create_dataframe,
    get_executed_plan,
    generate_text,
    read_rows,
)

WEIGHT_SCHEMA = "source string, weight double"


def size_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copy_counts = {row["taken"] / row["size"] for row in source_rows if row["size"]}
        assert all(
            count in (0, 1, 2, 3) and abs(count - target / sizes[source]) < 1
            for count in copy_counts
        )


def test_query_meets_targets_and_is_deterministic(spark, medium_dir):
    mix = by_id(source_mix(spark, medium_dir))
    sizes = {
        row["doc_id"]: size_of(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in mix.items()} == sizes
    assert_meets_targets(mix.values())
    assert by_id(source_mix(spark, medium_dir)) == mix


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_budget_above_cap_is_iteratively_redistributed_across_edge_case_sources(
    spark, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    counts = {"": 3, "B": 30, "a": 1, "b": 400, "\uffff": 34, "🙂": 50, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)] + [
        "void",
        "void",
    ]
    texts = [generate_text(seed, 1 + seed % 17) for seed in range(len(sources) - 2)] + [
        None,
        "",
    ]
    corpus_df = documents(spark, texts, sources=sources)
    assert_meets_targets(
        by_id(
            plan_mix(corpus_df.repartition(5), cyclic_weights(corpus_df, (1, 2, 3)))
        ).values()
    )


def test_weighted_sample_matches_prefix_of_full_sort_by_scaled_exponential_keys(spark):
    sizes = 1 + np.arange(3000) % 7
    corpus_df = documents(spark, ["w " * size for size in sizes]).withColumn(
        "score", 1 + 8 * (col("doc_id") % 2)
    )
    mix = by_id(
        plan_mix(
            corpus_df,
            create_dataframe(spark, [("web", 1.0)], WEIGHT_SCHEMA),
            MixSettings(share=1.1, quality="score"),
        )
    )
    uniform_draws = np.array(
        [
            row[0]
            for row in corpus_df.select(
                uniform(col("doc_id").cast("string"), 0)
            ).collect()
        ]
    )
    order = np.argsort(-np.log(uniform_draws) / (1 + 8 * (np.arange(3000) % 2)))
    sampled_ids = order[np.cumsum(sizes[order]) - sizes[order] / 2 < 0.1 * sizes.sum()]
    assert {doc_id: row["copies"] for doc_id, row in mix.items()} == {
        n: 1 + (n in sampled_ids) for n in range(3000)
    }
    assert 0.83 < (sampled_ids % 2).mean() < 0.95


def test_low_quality_text_scores_below_prose():
    # Synthetic texts, deliberately corrupted for this test.
    texts = [
        "A fine day, with little wind.",
        "FINE!! DAY!!",
        "fine%%% day###",
        "fine fine fine day day day",
        "",
    ]
    prose_score, *low_quality_scores = (
        prose_quality(pa.array(texts)).field("quality").to_pylist()
    )
    assert prose_score > 0.8 > 0.6 > max(low_quality_scores)


def test_mix_corpus_emits_planned_copies_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 9) for seed in range(40)),
        "ba de",
        "ba de",
        "ki",
        "unweighted",
    ]
    ids = [*range(len(texts) - 4), 70, 70, None, 71]
    corpus_df = documents(
        spark, texts, ids, ["long"] * len(EDGE_CASE_TEXTS) + [None] * 43 + ["other"]
    )
    corpus_df = corpus_df.withColumn(
        "score", lit([math.nan, math.inf, -1.0, None])[col("doc_id") % 4]
    )
    weights_df = create_dataframe(
        spark,
        [("long", 1000.0), (None, 1.0), (None, 1.0), ("other", None), ("absent", 5.0)],
        WEIGHT_SCHEMA,
    )
    settings = MixSettings(quality="score")
    plan_rows = plan_mix(corpus_df, weights_df, settings).collect()
    mixed_df = mix_corpus(corpus_df, weights_df, settings)
    assert Counter(row["size"] for row in plan_rows) == Counter(map(size_of, texts))
    assert {row.copies for row in plan_rows if row.source is None} == {1, 2}
    assert {row.copies for row in plan_rows if row.doc_id in (0, 1, 2, 71)} == {0}
    assert mixed_df.columns == [*corpus_df.columns, "epoch"]
    assert collect_multiset(mixed_df, "doc_id", "epoch") == Counter(
        (row.doc_id, n + 1) for row in plan_rows for n in range(row.copies)
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)


def test_empty_table_returns_empty_mix_plan(spark):
    assert (
        plan_mix(
            documents(spark, []), cyclic_weights(documents(spark, []), (1, 2))
        ).collect()
        == []
    )
