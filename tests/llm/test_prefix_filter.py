import random
from collections import defaultdict
from itertools import combinations

import pytest

from lumenfold.llm import linking
from lumenfold.llm.line_dedup import remove_repeated_lines
from lumenfold.llm.minhash import Shingles
from lumenfold.llm.near_duplicates import near_duplicate_classes
from lumenfold.llm.prefix_filter import PrefixFilter, build_prefix_groups
from lumenfold.sources.local import from_rows
from tests.llm import brute_force
from tests.llm.prose import edited, random_text
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_pairs_include_every_similar_pair(spark, percent):
    rng = random.Random(percent)
    token_sets = {
        item_id: set(rng.choices(range(16), range(1, 17), k=rng.randint(1, 24)))
        for item_id in range(-20, 280)
    }
    items_df = from_rows(
        spark,
        [
            (item_id, " ".join(map(str, tokens)))
            for item_id, tokens in token_sets.items()
        ],
        "id bigint, payload string",
    )
    prefix_filter = PrefixFilter(
        lambda texts: Shingles.of_words(texts, 1).as_sets(), percent / 100
    )
    groups = defaultdict(dict)
    for group, item_id, is_leader in rows(
        build_prefix_groups(items_df.repartition(5), prefix_filter)
    ):
        groups[group][item_id] = is_leader
    candidate_pairs = {
        (a, b)
        for members in groups.values()
        for a, b in combinations(sorted(members), 2)
        if members[a] or members[b]
    }
    all_pairs = list(combinations(token_sets, 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 100 * len(token_sets[a] & token_sets[b])
        >= percent * len(token_sets[a] | token_sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 0.8 * len(all_pairs)


def make_template_pages() -> dict:
    """Build templated pages below the similarity threshold, plus some near duplicates and a truncated copy of page 0."""
    template = random_text(90, 1)
    pages = {i: f"{template} {random_text(16, 100 + i)}" for i in range(300)}
    pages |= {1_000 + i: f"{pages[i]} {random_text(2, i)}" for i in range(0, 300, 15)}
    pages |= {2_000 + i: edited(pages[7], 1, i) for i in range(10)}
    return pages | {3_000: pages[0].rsplit(" ", 6)[0]}


@pytest.fixture
def seat_counts(monkeypatch) -> list[int]:
    """Record the number of probe assignments generated by each comparison of unresolved groups."""
    counts = []
    build_probe_assignments = linking._probing_seats

    def spy_probe_assignments(unresolved_df):
        counts.append(build_probe_assignments(unresolved_df).count())
        return build_probe_assignments(unresolved_df)

    monkeypatch.setattr(linking, "_probing_seats", spy_probe_assignments)
    return counts


@pytest.mark.parametrize("bare_template", [{}, {4_000: random_text(90, 1)}])
def test_template_pages_match_brute_force_without_quadratic_blowup(
    make_docs, seat_counts, bare_template
):
    texts = make_template_pages() | bare_template
    assert_rows_equal(
        near_duplicate_classes(make_docs(texts), block_bytes=12_000),
        brute_force.near_duplicates(texts, 5),
    )
    assert seat_counts[-1] < 5 * len(texts)


def test_template_lines_match_brute_force_without_quadratic_blowup(
    make_docs, without_broadcasts, seat_counts
):
    texts = make_template_pages()
    assert_rows_equal(
        remove_repeated_lines(make_docs(texts), block_bytes=12_000),
        brute_force.line_dedup(texts),
    )
    assert seat_counts[-1] < 5 * len(texts)
