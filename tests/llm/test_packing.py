"""Test that packing plans are valid and near-optimal, and that sequence packing is lossless."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from filmloom.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    assign_pieces_to_sequences,
)
from filmloom.llm.packing_plan import solve_knapsack, plan_packing, solve_fractional
from filmloom.llm.tokens import SharedTokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_text,
)


def make_demand_array(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def test_knapsack_matches_brute_force():
    prices = make_demand_array({3: 0.2, 4: 0.33, 7: 0.5, 9: 0.76}, 20)
    values, solutions = solve_knapsack(prices)
    candidates = list(itertools.combinations_with_replacement([0, 3, 4, 7, 9], 6))
    for capacity, (value, solution) in enumerate(zip(values, solutions)):
        best_value = max(
            prices[list(candidate)].sum()
            for candidate in candidates
            if sum(candidate) <= capacity
        )
        assert sum(solution) <= capacity
        assert value == pytest.approx(best_value) == prices[list(solution)].sum()


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 30) | st.integers(1, 10**11)))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for configuration, n_sequences in plan_packing(
        make_demand_array(counts, 12)
    ).items():
        assert n_sequences > 0 and 0 < sum(configuration) <= 12
        for length in configuration:
            assigned_counts[length] += n_sequences
    assert assigned_counts == counts


def test_linear_program_outperforms_greedy_packing():
    # First-fit decreasing needs 11,000 sequences for these pieces; the optimum is 9,000.
    demand = make_demand_array({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert solve_fractional(demand).total() == pytest.approx(9000, rel=0.02)
    assert plan_packing(demand).total() <= 9200


def test_lognormal_lengths_pack_near_optimally():
    lengths = np.random.default_rng(1).lognormal(5, 0.9, 200_000).astype(int) % 256 + 1
    plan = plan_packing(np.bincount(lengths, minlength=257))
    assert plan.total() <= 1.002 * math.ceil(lengths.sum() / 256)


def test_sequences_contain_each_piece_once_without_gaps(spark, large_inputs):
    rng = random.Random(10)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(60))) for n in range(200)
    ]
    rows += [(200 + n, "a" + " a" * (n - 2)) for n in (63, 64, 65, 128)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encode_text(text), 2]
        boundaries = [0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            token_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            expected[doc_id, piece, start, end - start, token_bytes] += 1

    pieces_df = split_into_pieces(
        make_documents_df(spark, rows), SharedTokenizer.load(spark, 2), 64
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumns(dict.fromkeys(["offset", "row"], lit("x"))), 64
    )
    assigned_rows = assigned_df.collect()
    assert Counter(row[:5] for row in assigned_rows) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(row.length for row in assigned_rows) / 64 + 8
    for row in assigned_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, []), SharedTokenizer.load(spark, 2)
    )
    assert assign_pieces_to_sequences(pieces_df).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(spark.range(6).toDF("length"), 4)
