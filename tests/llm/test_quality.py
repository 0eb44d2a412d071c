"""Tests for the byte-level CNN classifier: gradients, input coverage and held-out accuracy."""

from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import quality
from dugout.llm.batches import flatten_to_bytes
from dugout.llm.byte_cnn import (
    ByteCnn,
    TrainingConfig,
    sample_chunks,
    fit,
    encode_symbols,
)
from dugout.llm.jobs import is_held_out, quality_classifier, quality_scores
from dugout.llm.quality import filter_by_quality, quality_score, train_classifier
from dugout.llm.tables import DOCUMENTS, LABELS
from tests.llm.texts import make_documents_df, random_text, with_clashing_columns
from tests.support import dicts, collect_sorted_tuples

SHORT_TRAINING = TrainingConfig(steps=60)
HIGH_QUALITY_TEXTS = [random_text(30, seed) for seed in range(20)]
# Synthetic text, deliberately corrupted to serve as negative examples.
LOW_QUALITY_TEXTS = [text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS]


def scores(network, texts):
    return network.probabilities(*flatten_to_bytes(pa.array(texts, pa.string())))


def fit_model(texts, labels, config):
    def sample_training_chunks(counts):
        return (
            sample_chunks(text.encode(), counts[n], [n]) for n, text in enumerate(texts)
        )

    return fit(labels, sample_training_chunks, config)


@pytest.fixture(scope="module")
def network():
    return fit_model(
        HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS, [1] * 20 + [0] * 20, SHORT_TRAINING
    )


def reference_score(network, text):
    """Score a text with a reference forward pass, one byte and one chunk at a time."""
    data, chunk_logits = text.encode(), []

    def embed_byte(position):
        if position >= len(data):
            return network.embedding[256]
        ngram = data[position : position + 8]
        is_repeated = (
            len(ngram) == 8 and ngram in data[max(position - 32, 0) : position + 7]
        )
        return network.embedding[data[position]] + is_repeated * network.echo

    last_start = max(len(data) - 96, 0)
    for start in [*range(0, last_start, 88), last_start]:
        chunk = [embed_byte(start + offset) for offset in range(96)]
        conv_outputs = [
            sum(map(np.matmul, chunk[n : n + 4], network.filters)) for n in range(93)
        ]
        features = np.max(conv_outputs, axis=0) @ network.hidden + network.hidden_bias
        chunk_logits.append(np.maximum(features, 0) @ network.output)
    return 1 / (1 + np.exp(-np.mean(chunk_logits) - network.output_bias[0]))


def test_scores_match_reference_forward_pass():
    network = fit_model(
        HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS,
        [1] * 20 + [0] * 20,
        TrainingConfig(steps=3),
    )
    texts = [
        "",
        "é",
        "ab " * 40,
        "x" * 96,
        "x" * 97,
        random_text(100, 1),
        LOW_QUALITY_TEXTS[0],
    ]
    assert scores(network, texts) == pytest.approx(
        [reference_score(network, t) for t in texts], 1e-4
    )


def test_training_samples_cover_entire_long_text(spark, monkeypatch):
    text = "".join(f"{number:07d} " for number in range(2000))
    monkeypatch.setattr(
        quality, "fit", lambda labels, sampler, training: sampler([5000])
    )
    docs_df = make_documents_df(spark, [(1, text)])
    (symbols,) = train_classifier(docs_df, docs_df.selectExpr("doc_id", "1 AS label"))
    sampled_text = bytes((symbols % 257).astype(np.uint8)).decode()
    assert len(symbols) == 5000 * 96 and set(text.split()[3:-3]) <= set(
        sampled_text.split()
    )


def test_gradient_matches_finite_differences():
    texts = ["so so so so so so so so on", "Quite another text."]
    labels = np.array([0, 1])
    network = fit_model(texts, labels, TrainingConfig(steps=1))
    network = ByteCnn(
        **{name: weight.astype(float) for name, weight in asdict(network).items()}
    )
    data, offsets = flatten_to_bytes(pa.array(texts))
    gradient = network.gradient(
        encode_symbols(data, offsets), offsets[:-1, None], offsets[1:], labels
    )

    def compute_loss(**weights):
        return -np.log(
            np.abs(1 - labels - scores(replace(network, **weights), texts))
        ).mean()

    for name, weight in asdict(network).items():
        step = np.random.default_rng(0).normal(0, 1e-6, weight.shape)
        loss_delta = (
            compute_loss(**{name: weight + step})
            - compute_loss(**{name: weight - step})
        ) / 2
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-4
        )


def test_corruption_anywhere_in_long_text_lowers_score(network):
    text = random_text(3000, seed=50)
    positions = (0, len(text) // 2, len(text) - 9)
    corrupted_texts = [f"{text[:n]}A!! B!! C{text[n + 9 :]}" for n in positions]
    assert all(scores(network, corrupted_texts) < scores(network, [text]))


def test_scores_are_unchanged_by_batching_and_serialization(network):
    texts = ["ab ab ab ab", "ab ab ab ab", None, "", HIGH_QUALITY_TEXTS[0]]
    batch_scores = scores(ByteCnn.from_bytes(network.to_bytes()), texts)
    assert batch_scores == pytest.approx(
        [scores(network, [text])[0] for text in texts], abs=1e-5
    )


def test_held_out_documents_are_classified_correctly(spark, medium_tables):
    scored_df = quality_scores(spark, medium_tables).join(
        LABELS.read(spark, medium_tables), "doc_id"
    )
    outcomes = np.array(
        collect_sorted_tuples(scored_df.filter("held_out"), "quality predicted")
    )
    for label in (0, 1):
        assert np.mean(outcomes[outcomes[:, 0] == label, 1] == label) >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs_df = make_documents_df(
        spark, enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    )
    docs_df.write.parquet(DOCUMENTS.path(tmp_path))
    labels_df = docs_df.filter(is_held_out()).selectExpr(
        "doc_id", "int(doc_id < 20) AS quality"
    )
    labels_df.write.parquet(LABELS.path(tmp_path))
    assert set(
        scores(
            quality_classifier(spark, str(tmp_path)),
            HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS,
        )
    ) == {0.5}


def test_training_scoring_and_filtering_handle_edge_case_rows(spark):
    edge_case_rows = [
        (40, None),
        (41, ""),
        (None, HIGH_QUALITY_TEXTS[0]),
        (0, HIGH_QUALITY_TEXTS[0]),
        (42, random_text(200_000, seed=1)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), *edge_case_rows]
        )
    )
    label_rows = [(n, int(n < 20)) for n in range(42)]
    label_rows += [(42, 1), (42, 1), (None, 0), (3, None), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    network = train_classifier(
        docs_df, labels_df, max_examples=43, training=SHORT_TRAINING
    )
    score_rows = collect_sorted_tuples(
        docs_df.select(quality_score("text", network).alias("p")), "p"
    )
    assert len(score_rows) == 45 and all(0 <= score <= 1 for (score,) in score_rows)
    filtered_df = filter_by_quality(docs_df, network)
    assert filtered_df.schema == docs_df.schema
    assert collect_sorted_tuples(filtered_df.filter("length(text) > 0"), "doc_id") == [
        (n,) for n in (None, 0, *range(20), 42)
    ]


def test_empty_table_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        dicts(
            filter_by_quality(
                docs_df,
                train_classifier(docs_df, docs_df.selectExpr("*", "1 AS label")),
            )
        )
        == []
    )
