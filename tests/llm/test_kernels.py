"""The array algorithms that run inside tasks, against plain Python."""

from __future__ import annotations

from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from knotwork.llm import perfect_hash
from knotwork.llm.arrays import counts_to_bounds
from knotwork.llm.binary_codes import Quantizer, estimate_cosines, cosine_candidate_mask
from knotwork.llm.decision_tree import fit_tree, predict
from knotwork.llm.deep_shallow import Suffixes
from knotwork.llm.maxent import (
    FAN_OUT,
    FEATURES,
    ClassTree,
    Predictor,
    FeatureCounts,
    Tokens,
)
from knotwork.llm.packing import pack_sum_of_squares
from knotwork.llm.quality import extract_features
from knotwork.llm.set_relations import SetCluster, probe_posting_lists
from knotwork.llm.suffix_automaton import SuffixAutomaton
from knotwork.llm.text import ALPHANUMERIC, NON_SPACE, Texts
from knotwork.llm.tokens import Encoder
from knotwork.llm.toxicity import Sentences
from tests.llm.corpus import (
    split_alphanumeric_words,
    split_on_whitespace,
    get_tokenizer_path,
)

no_deadline_settings = settings(deadline=None, derandomize=True)
FRAGMENTS = [
    *"aAzΣé19'.,!<| \n\t\r\x00\x1c\x85\xa0́　😀",
    "'s",
    "<|endoftext|>",
    "x" * 50,
]
edge_case_texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def make_text_batch(texts) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


@no_deadline_settings
@given(edge_case_texts_strategy)
def test_equal_words_and_only_those_share_a_fingerprint(texts):
    for alphabet, split in (
        (NON_SPACE, split_on_whitespace),
        (ALPHANUMERIC, split_alphanumeric_words),
    ):
        words, expected = make_text_batch(texts).words(alphabet), [
            split(text) for text in texts
        ]
        assert np.diff(words.bounds).tolist() == list(map(len, expected))
        flat = [word for text in expected for word in text]
        assert (
            len(set(zip(flat, words.hashes)))
            == len(set(flat))
            == len(set(words.hashes))
        )


@no_deadline_settings
@given(edge_case_texts_strategy)
def test_a_text_is_measured_alike_whatever_shares_its_block(texts):
    measured = extract_features(make_text_batch(texts))
    together = Sentences.of(make_text_batch(texts))
    for index, text in enumerate(texts):
        assert np.allclose(
            measured[index], extract_features(make_text_batch([text]))[0]
        )
        alone = Sentences.of(make_text_batch([text]))
        assert (together.doc == index).sum() == len(alone.doc)
        assert sorted(
            together.term[together.doc[together.sentence] == index]
        ) == sorted(alone.term)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(name):
    encoder = Encoder(get_tokenizer_path(name), end_id=7, cache_ids=500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(no_deadline_settings, max_examples=400)
    @given(edge_case_texts_strategy)
    @example(["ends in a blank line\n\n", "next"])
    @example(["a blank line\n\n<|endoftext|>"])
    def check(texts):
        ids, bounds = encoder.encode(make_text_batch(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    check()


@no_deadline_settings
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), min_size=1).map(
        b"".join
    )
)
def test_deep_shallow_sorting_gives_the_suffix_array(data):
    starts = np.arange(len(data) + 1)
    suffixes = Suffixes(data, starts, np.full(len(starts), len(data)))
    order = suffixes.sort(starts, np.array([0, len(starts)]))
    assert order.tolist() == sorted(starts, key=lambda start: data[start:])
    common = [len(commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
    assert suffixes.common(order[:-1], order[1:]).tolist() == common


phrases = st.lists(
    st.lists(st.sampled_from(["a", "b", "c", "a " * 40])).map(" ".join), max_size=5
)


@no_deadline_settings
@given(phrases, phrases)
def test_the_automaton_tracks_the_longest_match(items, texts):
    automaton = SuffixAutomaton(make_text_batch(items).words(ALPHANUMERIC), window=3)
    items, expected = [item.replace(" ", "") for item in items], []
    for text in texts:
        run = ""
        for word in text.split():
            run += word
            while run and not any(run in item for item in items):
                run = run[1:]
            expected.append(len(run))
    assert (
        automaton.walk(make_text_batch(texts).words(ALPHANUMERIC))[1].tolist()
        == expected
    )


@no_deadline_settings
@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 9), st.integers(0, 12)), min_size=1),
        min_size=1,
    )
)
def test_block_skipping_loses_no_pair_within_reach(lists):
    entries = sorted(
        (n, size, -reach) for n, each in enumerate(lists) for size, reach in each
    )
    owner, size, reach = np.abs(entries).T
    probed = probe_posting_lists(counts_to_bounds(list(map(len, lists))), size, reach)
    assert sorted(pair for batch in probed for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(entries)), 2)
        if owner[a] == owner[b] and size[a] <= reach[b] and size[b] <= reach[a]
    ]


set_family_strategy = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=8
)


@no_deadline_settings
@given(set_family_strategy, set_family_strategy, st.integers(1, 100))
def test_answers_derived_from_pivots_are_exact(these, those, percent):
    def bundle(sets):
        sizes = np.array(list(map(len, sets)))
        elements = np.concatenate(list(map(list, sets)))
        return SetCluster.of(sizes, sizes, sizes, counts_to_bounds(sizes), elements)

    assert list(zip(*bundle(these).links(bundle(those), percent))) == [
        (i, j)
        for i, a in enumerate(these)
        for j, b in enumerate(those)
        if 100 * len(a & b) >= percent * len(a | b)
    ]


@no_deadline_settings
@given(st.lists(st.integers(1, 12)))
def test_each_piece_goes_where_the_sum_of_squares_is_smallest(lengths):
    def squares_after(sequence, length):
        left = [gap - length * (index == sequence) for index, gap in enumerate(gaps)]
        return sum(left.count(gap) ** 2 for gap in range(1, 12))

    gaps = []
    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        if options := [
            squares_after(n, length) for n, gap in enumerate(gaps) if gap >= length
        ]:
            assert squares_after(sequence, length) == min(options)
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence] <= 12 - length
        gaps[sequence] -= length


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_the_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(3)
    words, levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup_slots(keys, levels, words.take)) == list(
        range(count)
    )
    assert words.nbytes <= 12 + count * 6 / 8


@pytest.fixture
def small_model():
    keys = Tokens.of(make_text_batch([" ".join(f"w{n}" for n in range(60))])).keys
    weights = np.random.default_rng(0).normal(size=(len(FEATURES), 64, FAN_OUT))
    return ClassTree.of(keys, np.arange(1, 63) ** 2), weights.astype(np.float32)


def test_next_token_probabilities_add_up_to_one(small_model):
    tokens = Tokens.of(
        make_text_batch(
            [f"w1 w2 {w}" for w in [*(f"w{n}" for n in range(60)), "rare", ""]]
        )
    )
    found = Predictor(*small_model).log10_probabilities(
        tokens, small_model[0].leaves(tokens.keys)
    )
    assert (10 ** found[tokens.bounds[:-1] + 2]).sum() == pytest.approx(1, abs=1e-5)


def test_the_tally_is_the_gradient_of_the_likelihood(small_model):
    classes, weights = small_model
    tokens = Tokens.of(make_text_batch(["w1 w59 w59 rare w7", "w58 w1"]))
    leaves = classes.leaves(tokens.keys)
    tally = FeatureCounts(Predictor(classes, weights))
    tally.add(tokens)
    nudge = np.random.default_rng(1).normal(size=weights.shape).astype(np.float32) / 100
    below, above = (
        Predictor(classes, moved).log10_probabilities(tokens, leaves).sum() * np.log(10)
        for moved in (weights - nudge, weights + nudge)
    )
    observed, expected = np.moveaxis(tally.counts, 2, 0)
    slope = ((observed - expected) * nudge).sum()
    assert (above - below) / 2 == pytest.approx(slope, rel=0.01)


def test_code_estimates_are_unbiased_and_their_bounds_separate():
    cosines = np.array([0.0, 0.4, 0.98])
    units = np.zeros((4, 64))
    units[0, 0], units[1:, 0], units[1:, 1] = 1, cosines, np.sqrt(1 - cosines**2)
    codes = [Quantizer(64, seed).encode(units) for seed in range(300)]
    mean = np.mean([estimate_cosines(code[:1], code[1:])[0] for code in codes], axis=0)
    assert mean == pytest.approx(cosines, abs=0.02)
    assert all(
        cosine_candidate_mask(code[:1], code[1:], 0.98, 5).tolist() == [[0, 0, 1]]
        for code in codes
    )


def test_the_tree_learns_a_rule_over_two_features():
    points = np.random.default_rng(0).integers(10, size=(600, 3)).astype(float)
    labels = (points[:, 0] > 6) | (points[:, 2] < 2)
    tree = fit_tree(points[:400], labels[:400], max_depth=2, min_leaf=2)
    assert (predict(tree, points[400:]) == labels[400:]).all()
