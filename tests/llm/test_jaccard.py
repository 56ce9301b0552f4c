"""Test the Jaccard similarity join against brute force, and the pigeonhole guarantee it relies on."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from foliolake.llm import jaccard
from foliolake.llm.segments import (
    WHOLE_BAND,
    JaccardSimilarity,
    build_index_entries,
    distance_lower_bounds,
)
from tests.builders import collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows, threshold_pct=75):
    shingle_ids, labels = {}, list(range(len(rows)))
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text)
        }
        for _, text in rows
    ]
    bitsets = [
        sum(1 << shingle_id for shingle_id in shingle_set)
        for shingle_set in shingle_sets
    ]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            shingle_sets[a]
            and 100 * (bitsets[a] & bitsets[b]).bit_count()
            >= threshold_pct * (bitsets[a] | bitsets[b]).bit_count()
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    return sort_rows(
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"x{rng.randrange(50)}"]]
        )
    return " ".join(words)


def adversarial_rows():
    """Return clusters of edits on both sides of the threshold, a transitive chain, and prefixes across size bands."""
    rng, texts = random.Random(1), []
    for seed, n_words in enumerate([12, 37, 70, 135, 260]):
        texts += [
            apply_random_edits(
                random_text(seed, n_words), rng, rng.randint(0, 2 + n_words // 22)
            )
            for _ in range(40)
        ]
    chain_words = random_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(random_text(60, 200).split()[:end])
        for end in (7, 8, 49, 52, 68, 100, 101, 132, 175)
    ]
    texts += ["a b c", "A  B\nC", "a b", "É b", "é b"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "leader_samples", [4, 0], ids=["with leaders", "by the pigeonhole alone"]
)
def test_components_match_brute_force(spark, monkeypatch, leader_samples):
    monkeypatch.setattr(jaccard, "_LEADER_SAMPLES", leader_samples)
    rows = adversarial_rows() + edge_case_rows()
    groups_df = jaccard.near_duplicate_groups(documents(spark, rows))
    expected = reference_near_duplicates(rows)
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == expected
    assert 30 < len({component for *_, component in expected}) < len(rows) - 100


def template_pages(n_pages):
    """Generate long pages that share a template but have enough unique content that few are near-duplicates."""
    rng = random.Random(2)
    template = random_text(70, 2800)
    return [
        f"{template} " + " ".join(f"p{page}w{n}" for n in range(rng.randint(450, 800)))
        for page in range(n_pages)
    ]


def rewritten_pages(n_pages):
    """Generate variants of one long text, each with enough random edits that few are near-duplicates."""
    rng = random.Random(3)
    text = random_text(71, 3400)
    return [apply_random_edits(text, rng, rng.randint(66, 130)) for _ in range(n_pages)]


def spy_on_pair_counts(monkeypatch, step):
    """Patch a step of the join and return a list that records the number of input pairs in each call."""
    original, counts = getattr(jaccard, step), []

    def spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(jaccard, step, spy)
    return counts


@pytest.mark.parametrize(
    ("crowd", "step"), [(template_pages, "_unrefuted"), (rewritten_pages, "_verified")]
)
def test_prunes_most_candidate_pairs_among_similar_long_texts(
    spark, monkeypatch, crowd, step
):
    rows = list(enumerate(crowd(200)))
    counts = spy_on_pair_counts(monkeypatch, step)
    groups_df = jaccard.near_duplicate_groups(documents(spark, rows))
    expected = reference_near_duplicates(rows)
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == expected
    assert 100 < len({component for *_, component in expected}) < 200
    assert sum(counts) < 19_900 / 10


def test_sketches_give_tight_distance_lower_bounds_at_all_lengths():
    similarity = JaccardSimilarity(shingle_words=1)
    lengths = [0, 1, 100, 1100, 4200, 40_000]
    full, truncated = (
        similarity.sets(
            pa.array(
                [
                    " ".join(f"w{n}" for n in range(length * quarters // 4))
                    for length in lengths
                ]
            )
        )
        for quarters in (4, 3)
    )
    distances = full.sizes - truncated.sizes
    bounds = distance_lower_bounds(full.sketches(), truncated.sketches())
    assert (bounds <= distances).all() and (bounds >= 0.85 * distances).all()
    assert (
        distance_lower_bounds(truncated.sketches()[2:], full.sketches()[2:])
        == bounds[2:]
    ).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 60)
    rows = [
        (3, text),
        (2, text + " more"),
        (None, text),
        (4, random_text(2, 60)),
        (4, random_text(2, 60)),
        (5, None),
        (6, None),
    ]
    deduped_df = jaccard.drop_near_duplicates(documents(spark, rows))
    assert collect_sorted(deduped_df, "doc_id", "component_id") == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]


def test_empty_input_has_no_groups(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_sets_share_band_with_sufficient_max_distance(percent):
    sizes = np.arange(1, 300)
    memberships = JaccardSimilarity(percent=percent).memberships(sizes)
    max_distances = dict(
        zip(
            zip(sizes[memberships.row].tolist(), memberships.band.tolist()),
            memberships.max_distance.tolist(),
        )
    )
    for small, large in itertools.combinations_with_replacement(sizes.tolist(), 2):
        if 100 * small >= percent * large:
            distance = (
                small + large - 2 * -(-percent * (small + large) // (100 + percent))
            )
            assert (
                min(
                    max_distances[small, small.bit_length() - 1],
                    max_distances[large, small.bit_length() - 1],
                )
                >= distance
            )


def test_deletion_neighbour_matches_segment_missing_that_shingle():
    similarity = JaccardSimilarity(shingle_words=1)
    words = [f"w{n}" for n in range(400)]
    shingle_sets = similarity.sets(pa.array([" ".join(words), " ".join(words[:-20])]))
    memberships = similarity.memberships(shingle_sets.sizes)
    entries = build_index_entries(
        similarity.segments(shingle_sets, memberships), memberships
    )
    is_segment = entries["segment"] != WHOLE_BAND
    neighbour_signatures = entries["signature"][
        (entries["row"] == 0) & entries["deleted"]
    ]
    subset_signatures = entries["signature"][
        (entries["row"] == 1) & ~entries["deleted"] & is_segment
    ]
    assert 10 <= np.isin(subset_signatures, neighbour_signatures).sum() <= 20
    full_parities, subset_parities = shingle_sets.parities().reshape(2, -1)
    assert (
        0
        < np.bitwise_count((full_parities ^ subset_parities).view(np.uint64)).sum()
        <= 20
    )
