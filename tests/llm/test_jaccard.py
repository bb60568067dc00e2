import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm import queries
from reelwright.llm.components import connected_components
from reelwright.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelwright.llm.signature_trees import SignatureTree
from reelwright.runtime import create_literal_df
from tests.helpers import read_records, collect_sorted_tuples
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    random_words,
    random_text,
    split_words,
)


def reference_components(sets, threshold_pct):
    labels = {set_id: set_id for set_id in sets}
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        passes_size_filter = 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        )
        if passes_size_filter and 100 * (
            overlap := len(left & right)
        ) >= threshold_pct * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                set_id: low if label == high else label
                for set_id, label in labels.items()
            }
    return labels


def reference_shingle_sets(rows, shingle_size):
    sets = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        sets[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    return sets


def reference_similarity_join(rows, shingle_size, threshold_pct):
    sets = reference_shingle_sets(rows, shingle_size)
    return sorted(
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in reference_components(sets, threshold_pct).items()
    )


def make_near_duplicate_corpus(seed):
    """Generate chains of near-duplicates, many close to the threshold, plus texts that share only a prefix."""
    rng = random.Random(seed)
    texts = [random_words(size, size) for size in (12, 40, 150, 400)]
    for _ in range(200):
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(parent, rng.randrange(2 + len(parent) // 30), rng)
        )
    texts += [random_words(0, 60) + random_words(size, size) for size in range(1, 60)]
    return list(zip(rng.sample(range(-900, 900), len(texts)), map(" ".join, texts)))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = reference_similarity_join(
        [(doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")],
        3,
        90,
    )
    assert collect_sorted_tuples(queries.jaccard_join(spark, sample_dir)) == expected


def test_near_duplicate_clusters_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("reelwright.llm.jaccard._CHUNK_LOAD", 15_000)
    rows = [*make_near_duplicate_corpus(1), (1000, None), (1001, "")]
    sets = reference_shingle_sets(rows, 5)
    link_counts = collect_sorted_tuples(count_links(frame(spark, rows)))
    assert [row[:3] for row in link_counts] == reference_similarity_join(rows, 5, 80)
    for doc_id, _, _, n_links in link_counts:
        shingles, other_sets = sets[doc_id], (
            other for other_id, other in sets.items() if other_id != doc_id and other
        )
        assert n_links == sum(
            5 * len(shingles & other) >= 4 * len(shingles | other)
            for other in other_sets
        )


@pytest.mark.parametrize("either_plan", ["shuffled"], indirect=True)
def test_finds_links_across_chunks_of_skewed_block(spark, either_plan, monkeypatch):
    monkeypatch.setattr("reelwright.llm.jaccard._CHUNK_LOAD", 3000)
    assert collect_sorted_tuples(
        find_near_duplicates(frame(spark, make_near_duplicate_corpus(2)), 3, 0.9)
    ) == reference_similarity_join(make_near_duplicate_corpus(2), 3, 90)


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.sampled_from([50, 80, 90, 100]),
)
def test_signature_tree_components_match_brute_force(sets, threshold_pct):
    tree = SignatureTree([np.array(sorted(tokens)) for tokens in sets])
    labels = tree.connect(np.arange(len(sets)), Fraction(threshold_pct, 100))
    assert dict(enumerate(labels)) == reference_components(
        dict(enumerate(sets)), threshold_pct
    )


def test_signature_tree_with_bit_collisions_finds_all_links_and_verifies_few_pairs(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    base_sets = [rng.choice(10**9, 19, replace=False) for _ in range(300)]
    sets = [
        np.sort(np.append(tokens[1:], unique_token))
        for tokens in base_sets
        for unique_token in (tokens[0], -tokens[0])
    ]
    intersect_calls = []
    original_intersect = np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **kwargs: intersect_calls.append(1)
        or original_intersect(*args, **kwargs),
    )
    tree = SignatureTree(sets)
    assert tree.connect(np.arange(600), Fraction(9, 10)).tolist() == [
        i - i % 2 for i in range(600)
    ]
    assert tree.levels[0].hidden.any() and len(intersect_calls) == 300


def test_connected_components_handles_long_chains(spark):
    chains = [random.Random(0).sample(range(60), 60), range(100, 130)]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    components = connected_components(
        create_literal_df(spark, edges, "doc_id bigint, parent_id bigint")
    )
    assert collect_sorted_tuples(components) == sorted(
        (doc_id, min(chain)) for chain in chains for doc_id in chain
    )


def test_handles_threshold_ties_nulls_duplicate_rows_and_extreme_lengths(spark):
    long_text = random_text(1, 120_000)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A B C D E F G H"),
        (3, "Hi there"),
        (4, "hi\nTHERE"),
        (5, "é"),
        (6, "É"),
    ]
    rows += [(7, None), (8, ""), (9, " "), (10, long_text), (11, long_text + " more")]
    docs = frame(spark, [*rows, (3, "Hi there"), (5, "a"), (None, "Hi there")])
    assert collect_sorted_tuples(
        find_near_duplicates(docs)
    ) == reference_similarity_join(rows, 5, 80)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for doc_id, in collect_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [1, 3, 5, 6, 7, 8, 9, 10, None]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(frame(spark, []), threshold=0)
