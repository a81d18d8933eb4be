import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    sorted_tuples,
    make_prose,
    read_sample_rows,
    table,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.chain_field import ChainField, ChainBatch
from tillwatch.llm.line_features import FEATURE_COUNT, extract_line_features
from tillwatch.llm.quality import drop_low_quality, fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id long, quality int"
TEXTS = [
    b"One line.",
    b"",
    b"A b.\n\n## ## x\nGood, again.\nNO!! NO!!",
    b" \n",
    b"a | b\nc c c",
]


def make_corrupted_line(seed: int) -> str:
    """Generate a synthetic, deliberately corrupted line of text."""
    tokens = words(seed, 30)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 15)][
        seed % 3
    ]


def labelled(seeds) -> list[tuple[int, str, int]]:
    rows = []
    for seed in seeds:
        rng, is_high_quality = random.Random(seed), seed % 4 > 0
        lines = [
            (
                make_prose(rng.random(), rng.randint(8, 50))
                if is_high_quality
                else make_corrupted_line(rng.randrange(10**6))
            )
            for _ in range(rng.randint(1, 6))
        ]
        lines.insert(rng.randint(0, len(lines)), make_prose(seed, 4))
        rows.append((seed, "\n".join(lines), int(is_high_quality)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled(range(200))
    docs_df = documents(
        spark, [row[:2] for row in rows] + [(900, None), (None, "x"), rows[0][:2]]
    )
    edge_case_labels = [(900, 1), (None, 1), (1, None), (2, 1), (901, 0)]
    return fit_quality_model(
        docs_df,
        table(spark, LABEL_SCHEMA, [row[::2] for row in rows] + edge_case_labels),
    )


@pytest.fixture
def random_field():
    return ChainField(
        np.append(np.random.default_rng(0).normal(size=3 * FEATURE_COUNT + 1), 1.3)
    )


def test_marginals_match_brute_force_enumeration(random_field):
    chains = ChainBatch(extract_line_features(TEXTS))
    assert chains.counts.tolist() == [1, 0, 4, 0, 2]
    expected = []
    for unary_scores in np.split(chains.inputs @ random_field.parameters[:-1], [1, 5]):
        labellings = np.array(list(product((0, 1), repeat=len(unary_scores))))
        potentials = np.exp(
            labellings @ unary_scores + 1.3 * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected.extend(potentials @ labellings / potentials.sum())
    assert random_field.marginals(chains) == pytest.approx(expected)


def test_gradients_match_finite_differences(random_field):
    chains = ChainBatch(extract_line_features(TEXTS))
    scores, gradients = random_field._scores_and_slopes(chains)
    for i, step in enumerate(1e-7 * np.eye(len(random_field.parameters))):
        perturbed_scores, _ = ChainField(
            random_field.parameters + step
        )._scores_and_slopes(chains)
        assert (perturbed_scores - scores) / 1e-7 == pytest.approx(
            gradients[:, i], abs=1e-5
        )


def test_classifies_held_out_documents_accurately(spark, model):
    rows = labelled(range(1000, 1200))
    docs_df = documents(spark, [row[:2] for row in rows])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        len(
            {row.doc_id for row in filtered_df.collect()}
            ^ {doc_id for doc_id, _, label in rows if label}
        )
        <= 2
    )


def test_long_document_score_is_length_weighted_over_all_lines(spark, model):
    lines = [make_prose(seed, 30) for seed in range(1500)] + [
        make_corrupted_line(seed) for seed in range(1500)
    ]
    [row] = score_quality(documents(spark, [(1, "\n".join(lines))]), model).collect()
    assert np.mean(row.line_scores[:1500]) > 0.9 > 0.1 > np.mean(row.line_scores[1500:])
    lengths = [len(line.encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, " \n "), (None, "Some."), (None, "Some.")]
    )
    untrained_model = fit_quality_model(
        docs_df.limit(0), table(spark, LABEL_SCHEMA, [])
    )
    scored_df = score_quality(docs_df, untrained_model).select(
        "doc_id", "score", "line_scores"
    )
    blank_rows = [(doc_id, 0.0, []) for doc_id in (1, 2, 3)]
    assert sorted_tuples(scored_df.collect()) == blank_rows + [(None, 0.5, [0.5])] * 2
    assert score_quality(docs_df.limit(0), untrained_model).collect() == []


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    # The smallest sample has only nine low-quality documents to train on.
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = queries.quality_scores(spark, data_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.97
