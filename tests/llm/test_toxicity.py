import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from skyledger.llm.logistic import SparseColumns, fit_logistic
from skyledger.llm.queries import toxicity_scores
from skyledger.llm.tables import read_table
from skyledger.llm.toxicity import (
    ChainSettings,
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_multiset,
    by_id,
    documents,
    create_dataframe,
    get_executed_plan,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int, threat int"

# The abusive phrases in this file are synthetic test data.
ABUSIVE_PHRASES = ("", "", "idiot moron", "grobnak grobnak")


@pytest.fixture(scope="module")
def chain(spark):
    texts = [
        f"{generate_text(seed, 20 + seed)} {ABUSIVE_PHRASES[seed % 4]}"
        for seed in range(200)
    ] + [None]
    labels = [
        (seed, int(seed % 4 > 1), int(seed % 4 == 3) if seed % 5 else None)
        for seed in range(201)
    ]
    labels += [(None, 1, 1), (4, None, None), (2, 1, 0), (999, 1, 0)]
    return train_toxicity(
        documents(spark, texts),
        create_dataframe(spark, labels, LABEL_SCHEMA),
        labelled_categories=["threat"],
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    corpus = read_table(spark, large_dir, "documents")
    model = train_toxicity(
        corpus, read_table(spark, large_dir, "labels").filter(col("doc_id") % 3 > 0)
    )
    scores = by_id(score_toxicity(corpus, model))
    held_out = [row for row in read_rows(large_dir, "labels") if row["doc_id"] % 3 == 0]
    false_positive_rate, recall = (
        np.mean(
            [scores[row["doc_id"]]["toxic"] for row in held_out if row["toxic"] == y]
        )
        for y in (0, 1)
    )
    assert false_positive_rate < 0.005
    assert recall > 0.93


@pytest.mark.parametrize("copies", [50, 300])
def test_per_language_recall_is_robust_to_duplicates_of_long_toxic_text(
    large_dir, copies
):
    corpus = {row["doc_id"]: row for row in read_rows(large_dir, "documents")}
    rows = [corpus[label["doc_id"]] | label for label in read_rows(large_dir, "labels")]
    train, held_out = [row for row in rows if row["doc_id"] % 3], [
        row for row in rows if row["doc_id"] % 3 == 0
    ]
    train += [
        max(
            (row for row in train if row["toxic"]),
            key=lambda row: len(set(row["text"].split())),
        )
    ] * copies
    targets = {"toxic": np.array([row["toxic"] for row in train], float)}
    model = fit_chain(
        pa.array([row["text"] for row in train]), targets, ChainSettings()
    )
    rejected = (
        model.probabilities(pa.array([row["text"] for row in held_out]))["toxic"] > 0.5
    )
    toxic, languages = (
        np.array([row[name] for row in held_out]) for name in ("toxic", "lang")
    )
    recalls = {
        lang: rejected[(toxic == 1) & (languages == lang)].mean()
        for lang in set(languages[toxic == 1])
    }
    assert min(recalls.values()) > 0.8, recalls
    assert rejected[toxic == 0].mean() < 0.005


def test_learns_rare_feature_among_thousands_of_more_frequent_features():
    matrix = np.zeros((300, 5001))
    matrix[:30, :5000] = matrix[30:40, 5000] = 1
    labels, (rows, cols) = np.arange(300) < 40, np.nonzero(matrix)
    sparse = SparseColumns.of(rows, cols, matrix[rows, cols])
    train_mask = np.ones(300, bool)
    model, probabilities = fit_logistic(
        sparse, np.ones((1, 300)), labels, train_mask, lasso=0.5, ridge=0
    )
    assert 5000 in model.names
    assert np.array_equal(probabilities > 0.5, labels)


def test_query_scores_every_document(spark, small_dir):
    scores = by_id(toxicity_scores(spark, small_dir))
    assert set(scores) == {row["doc_id"] for row in read_rows(small_dir, "documents")}
    assert all(row["toxic"] == (row["score"] > 0.5) for row in scores.values())


def test_distinguishes_toxicity_categories(spark, chain):
    assert list(chain.links) == [
        "threat",
        "insult",
        "belittling",
        "dehumanising",
        "toxic",
    ]
    texts = [
        f"{generate_text(500, 60)} {phrase.title()}!" for phrase in ABUSIVE_PHRASES[1:]
    ]
    rows = score_toxicity(documents(spark, texts), chain).collect()
    assert [(row.toxic, row.p_insult > 0.5, row.p_threat > 0.5) for row in rows] == [
        (False, False, False),
        (True, True, False),
        (True, False, True),
    ]


def test_chain_weights_earlier_classifier_by_out_of_sample_performance():
    labels = np.repeat(np.random.default_rng(0).random(120) < 0.3, 4).astype(float)
    predictive_texts = [
        f"{i // 4:04}x {'grobnak' * int(label)}" for i, label in enumerate(labels)
    ]
    id_only_texts = [text.split()[0] for text in predictive_texts]
    weights = []
    for texts in (pa.array(predictive_texts), pa.array(id_only_texts)):
        model = fit_chain(texts, {"first": labels, "toxic": labels}, ChainSettings())
        assert np.array_equal(model.probabilities(texts)["first"] > 0.5, labels)
        weights.append(model.links["toxic"].dense_weights[-1])
    assert weights[0] > 2 > 0.5 > abs(weights[1])


def test_fit_satisfies_lasso_optimality_conditions():
    rng = np.random.default_rng(1)
    matrix = (rng.random((2000, 5)) < 0.05).astype(float)
    labels = rng.random(2000) < 1 / (1 + np.exp(3 - matrix @ [5, 4, 3, 0, -3]))
    rows, cols = np.nonzero(matrix)
    sparse = SparseColumns.of(rows, cols, matrix[rows, cols])
    train_mask = np.ones(2000, bool)
    model, probabilities = fit_logistic(
        sparse, np.ones((1, 2000)), labels, train_mask, lasso=2, ridge=0
    )
    assert sorted(model.names) == [0, 1, 2]
    assert (labels - probabilities) @ matrix[:, :3] == pytest.approx([2, 2, 2], abs=0.3)


def test_preserves_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        "ba de",
        "ba de",
        "ba",
        "idiot moron",
        VERY_LONG_TEXT + " idiot moron grobnak" * 40,
    ]
    corpus = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None, 60]
    )
    assert [row.toxic for row in score_toxicity(corpus, chain).collect()] == [False] * (
        len(texts) - 2
    ) + [True, True]
    filtered_df = drop_toxic(corpus, chain)
    assert filtered_df.columns == corpus.columns
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert collect_multiset(filtered_df, "*") == collect_multiset(
        corpus.limit(len(texts) - 2), "*"
    )


@pytest.mark.parametrize("labels", [[], [(0, 0, 0)]])
def test_drops_nothing_when_trained_without_toxic_labels(spark, labels):
    corpus = documents(spark, ["ba de", "idiot"])
    model = train_toxicity(corpus, create_dataframe(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(corpus, model).count() == 2
    assert score_toxicity(documents(spark, []), model).collect() == []
