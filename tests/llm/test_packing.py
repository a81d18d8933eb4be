"""Test that sequence packing preserves all tokens and wastes little space. Texts are synthetic."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    sorted_tuples,
    make_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillwatch.llm import configurations, queries
from tillwatch.llm.configurations import (
    Knapsack,
    find_bounded_plan,
    count_packed_tokens,
    fractional_cover,
    plan_sequences,
)
from tillwatch.llm.packing import (
    PackingSettings,
    split_into_pieces,
    pack_sequences,
    assign_pieces_to_sequences,
)
from tillwatch.llm.token_ids import read_tokenizer, shared_encoder

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    "  It's 12,5°C \n\n\t in  Köln   x 日本語 😀\x00 ",
    "before <|endoftext|> after",
    make_prose(1, 9000).replace("ba ", "ba  \n "),
    "ab" * 20_000 + " " * 40_000 + "end",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(BYTE_BPE_FILE))


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def held(plan: dict, capacity: int) -> np.ndarray:
    piece_counts = np.zeros(capacity + 1)
    for configuration, n_sequences in plan.items():
        assert 0 < count_packed_tokens(configuration) <= capacity and n_sequences > 0
        for length, copies in configuration:
            piece_counts[length] += n_sequences * copies
    return piece_counts


def make_hard_to_pack_demand(seed: int) -> np.ndarray:
    """Generate high demand for 12 piece lengths, few of which sum to the capacity of 100."""
    rng = np.random.default_rng(seed)
    demand = np.zeros(101, np.int64)
    demand[rng.choice(np.arange(15, 70), 12, replace=False)] = rng.integers(
        10**3, 10**5, 12
    )
    return demand


def feasible_configurations(lengths: list[int], capacity: int) -> list[list[int]]:
    """Enumerate all combinations of per-length piece counts that fit within the capacity."""
    if not lengths:
        return [[]]
    counts = range(capacity // lengths[0] + 1)
    return [
        [n, *rest]
        for n in counts
        for rest in feasible_configurations(lengths[1:], capacity - n * lengths[0])
    ]


def optimum_by_simplex(demand: np.ndarray) -> float:
    """Return the minimum sequence count of the LP relaxation, enumerating all configurations."""
    lengths = np.flatnonzero(demand)
    columns = np.array(feasible_configurations(lengths.tolist(), len(demand) - 1))
    basis = np.eye(len(lengths))
    while True:
        solution = np.linalg.solve(basis, demand[lengths])
        column_values = columns @ np.linalg.solve(basis.T, np.ones(len(lengths)))
        if column_values.max() <= 1 + 1e-9:
            return solution.sum()
        entering = columns[column_values.argmax()]
        direction = np.linalg.solve(basis, entering)
        pivot_rows = np.flatnonzero(direction > 1e-9)
        basis[
            :, pivot_rows[(solution[pivot_rows] / direction[pivot_rows]).argmin()]
        ] = entering


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_edge_case_texts(name):
    tokenizer_json = read_tokenizer(name)
    reference = Tokenizer.from_str(tokenizer_json)
    for text in EDGE_CASE_TEXTS[1:]:
        assert shared_encoder(tokenizer_json).encode(
            text, 0
        ).tolist() == encode_with_eos(reference, text)


def test_encoder_matches_tokenizer_on_arbitrary_text(tokenizer):
    encoder = shared_encoder(read_tokenizer(BYTE_BPE_FILE))

    @given(st.text() | st.text(" \n'stle1.é"))
    @settings(max_examples=500, deadline=None, database=None)
    def assert_token_ids_match(text: str) -> None:
        assert encoder.encode(text, 0).tolist() == encode_with_eos(tokenizer, text)

    assert_token_ids_match()


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_highest_value_configurations(seed):
    rng = np.random.default_rng(seed)
    max_counts = np.array([0, *rng.integers(0, 4, 7), *[0] * 8, 1])
    prices = rng.random(17) * np.arange(17) * (max_counts > 0)
    best_values = np.zeros(17)
    for copies in map(np.array, product(*(range(limit + 1) for limit in max_counts))):
        if 0 < copies @ np.arange(17) <= 16:
            longest = np.flatnonzero(copies)[-1]
            best_values[longest] = max(best_values[longest], copies @ prices)

    knapsack = Knapsack(prices, max_counts)

    np.testing.assert_allclose(knapsack.worth, best_values)
    for longest in np.flatnonzero(max_counts).tolist():
        counts = held({knapsack.opened_by(longest): 1}, 16)
        assert (counts <= max_counts).all() and counts @ prices == pytest.approx(
            best_values[longest]
        )


@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12 + 1]), min_size=1, max_size=40
    )
)
@settings(deadline=None, database=None)
def test_plan_covers_demand_exactly_for_any_histogram(counts):
    demand = np.array([0, *counts])
    np.testing.assert_allclose(held(fractional_cover(demand), len(counts)), demand)
    assert (held(plan_sequences(demand), len(counts)) == demand).all()


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert plan_sequences(demand).total() == 9000


@pytest.mark.parametrize("seed", range(20))
def test_plan_and_lower_bound_are_close_to_lp_optimum(seed):
    demand = make_hard_to_pack_demand(seed)
    sequences, lower_bound = find_bounded_plan(demand)
    optimum = optimum_by_simplex(demand)
    assert 0.999 * optimum <= lower_bound <= np.ceil(optimum)
    assert sequences.total() <= 1.0002 * optimum
    assert (held(sequences, 100) == demand).all()


def test_disabling_price_updates_increases_sequence_count(monkeypatch):
    demands = [make_hard_to_pack_demand(seed) for seed in range(3)]
    baseline = sum(plan_sequences(demand).total() for demand in demands)
    monkeypatch.setattr(configurations, "PRICE_RATE", 0)
    monkeypatch.setattr(configurations, "MAX_PHASES", 10)
    assert sum(plan_sequences(demand).total() for demand in demands) > 1.005 * baseline


def test_plan_converges_for_pieces_near_quarter_capacity():
    lengths = np.random.default_rng(0).normal(70, 8, 500_000).astype(int)
    plan = find_bounded_plan(np.bincount(lengths, minlength=257))
    assert plan.is_final and plan.lower_bound > 1.02 * lengths.sum() / 256


def test_lognormal_lengths_pack_within_one_sequence_of_lower_bound():
    lengths = np.random.default_rng(0).lognormal(4.5, 1, 20_000).astype(int) % 256 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    assert plan.total() <= np.ceil(lengths.sum() / 256) + 1


def test_packed_pieces_query_assigns_all_pieces_without_gaps(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        pieces = np.split(ids, range((len(ids) - 1) % 2048 + 1, len(ids), 2048))
        starts = accumulate(map(len, pieces), initial=0)
        for piece_index, (start, piece) in enumerate(zip(starts, pieces)):
            expected.append(
                (doc_id, piece_index, start, len(piece), crc32(piece.tobytes()))
            )

    result = queries.packed_pieces(spark, sample_dir).orderBy("offset").collect()

    assert sorted_tuples(row[:5] for row in result) == sorted_tuples(expected)
    seq_lengths: Counter[int] = Counter()
    for row in result:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 2048
        and len(seq_lengths) <= np.ceil(seq_lengths.total() / 2048) + 1
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, "the same row")] * 200]

    sequences = pack_sequences(
        documents(spark, rows), PackingSettings(BYTE_BPE_FILE, capacity=64)
    ).collect()

    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 64
        for offset, length, doc_id, start in sequence.pieces:
            tokens_by_doc[doc_id] += enumerate(ids[offset : offset + length], start)
    assert {doc_id: sorted(tokens) for doc_id, tokens in tokens_by_doc.items()} == {
        doc_id: sorted([*enumerate(encode_with_eos(tokenizer, text))] * copies)
        for (doc_id, text), copies in Counter(rows).items()
    }
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_assignment_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = split_into_pieces(
        documents(spark, [(1, "one two three")]), PackingSettings(BYTE_BPE_FILE)
    )
    pieces_df = with_conflicting_columns(pieces_df).selectExpr(
        "*", "1 AS place", "2 AS copy"
    )
    [assigned_row] = assign_pieces_to_sequences(pieces_df, 4).collect()
    assert assigned_row == (*pieces_df.first(), 0, 0)
    with pytest.raises(ValueError, match="between 1 and 3"):
        assign_pieces_to_sequences(pieces_df, 3)


def test_empty_input_yields_no_sequences(spark):
    assert (
        pack_sequences(documents(spark, []), PackingSettings(BYTE_BPE_FILE)).collect()
        == []
    )
