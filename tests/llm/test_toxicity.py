"""Tests for the compression-based toxicity classifier on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest

from clickledger.llm import queries, recipe, toxicity
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import column, rows

INSULTS = ("grumph", "snarkwit", "plonx", "übelkrax")


def generate_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(2 + num_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, input_rows: list[tuple]):
    return spark.createDataFrame(input_rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (n, generate_toxic_text(n, 120) if n % 5 == 0 else generate_text(n, 120))
        for n in range(600)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(602)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_cases = [(600, None), (601, ""), (None, "no id"), texts[0]]
    return with_clashing_columns(documents(spark, texts + edge_cases)), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


def test_classifies_unseen_texts(model):
    sizes = [10, 60, 300, 2000] * 10
    toxic_scores = model.probabilities(
        generate_toxic_text(1000 + n, size) for n, size in enumerate(sizes)
    )
    clean_scores = model.probabilities(
        generate_text(2000 + n, size) for n, size in enumerate(sizes)
    )
    assert (toxic_scores >= toxicity.REJECT_THRESHOLD).mean() >= 0.95
    assert clean_scores.max() < toxicity.REJECT_THRESHOLD


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    long_text = generate_text("long", 50_000)
    input_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (4, long_text),
        (None, "x"),
    ]
    input_rows += [
        (5, f"{long_text} {generate_toxic_text(5, 2000)}"),
        (6, generate_toxic_text(6, 100).upper()),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert column(filtered_df, "doc_id") == [1, 2, 3, 4, 4, None]
    assert rows(docs.filter("doc_id < 4").select(model.score("text"))) == [(0.0,)] * 3


def test_detects_short_toxic_passage_anywhere_in_long_text(model):
    filler = generate_text("half", 25_000)
    passage = " ".join(generate_toxic_text(n, 10) for n in range(8))
    texts = [
        f"{passage} {filler} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {filler} {passage}",
    ]
    assert model.probabilities(texts).min() >= toxicity.REJECT_THRESHOLD


def test_excess_accumulates_for_contiguous_but_not_scattered_windows():
    contiguous, scattered = np.zeros((2, 10_000), int)
    contiguous[5000:5020] = scattered[::500] = 3
    calibration = toxicity.Calibration(threshold=3, allowance=0.02)
    excess, _, window_counts = calibration.counts([contiguous, scattered, np.zeros(0)])
    assert excess[0] > 15 and excess[1:].tolist() == [0, 0]
    assert window_counts.tolist() == [10_000, 10_000, 0]


def test_training_depends_on_sample_limits_but_not_partitioning(examples, model):
    docs, labels_df = examples
    sample_limits = {"sample_rows": 60, "sample_bytes": 30_000}
    sampled_model = toxicity.train(docs, labels_df, **sample_limits)
    assert sampled_model == toxicity.train(
        docs.repartition(5), labels_df.repartition(2), **sample_limits
    )
    assert (
        sampled_model.weights != model.weights
        and sampled_model.toxic_share == model.toxic_share
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    docs = documents(spark, [(1, generate_text(1, 30))])
    untrained_model = toxicity.train(docs, labels(spark, marks))
    assert untrained_model.probabilities([generate_toxic_text(1, 30)]).tolist() == [0]
    assert toxicity.drop_toxic(documents(spark, []), untrained_model).isEmpty()


def test_spurious_matches_do_not_accumulate_in_long_clean_text(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    docs, labels_df = (
        recipe.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    clean_df = docs.join(
        labels_df.filter(recipe.is_held_out("doc_id")).filter("toxic = 0"), "doc_id"
    )
    long_text = " ".join(column(clean_df, "text"))
    assert (
        recipe.train_toxicity_model(spark, corpus).probabilities([long_text])[0]
        < toxicity.REJECT_THRESHOLD
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    corpus = data_dir / "sf0.1"
    scores = queries.toxicity_scores(spark, str(corpus)).filter("held_out")
    labeled_df = scores.join(
        spark.read.parquet(str(corpus / "labels.parquet")), "doc_id"
    )
    score, predicted, toxic = np.array(
        rows(labeled_df, "score", "predicted", "toxic")
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.02
