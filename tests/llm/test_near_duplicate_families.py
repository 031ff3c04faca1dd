"""Large families of texts that are somewhat alike, made up for these tests."""

import random

import pytest

from larder.llm import near_duplicates


def family(members, length, changed, name):
    rng = random.Random(name)
    base = [f"{name}{n}" for n in range(length)]
    texts = []
    for member in range(members):
        words = list(base)
        for place in rng.sample(range(length), changed):
            words[place] = f"{name}m{member}x{place}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("members", [250, 500, 1000])
def test_pairs_stay_few_in_families_that_are_not_linked(make_docs, monkeypatch, members):
    """Five changed words of 200 leave about 60% of the shingles in common: below the limit, yet in shared buckets."""
    verified = []
    original = near_duplicates._verified

    def counted(pairs, *others):
        verified.append(pairs.count())
        return original(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    groups = near_duplicates.near_duplicate_groups(make_docs(family(members, 200, 5, "f")))
    assert groups.filter("kept").count() > 0.9 * members
    assert sum(verified) < 20 * members


def test_links_of_long_texts_are_found_through_samples(make_docs):
    """Chains of small changes: the ends are not alike, so most members are not linked with the smallest id."""
    texts = []
    for chain in range(4):
        words = [f"c{chain}w{n}" for n in range(6000)]
        for step in range(12):
            texts.append(" ".join(words))
            for place in range(150 * step, 150 * step + 120):
                words[place * 40 % 6000] = f"c{chain}s{step}p{place}"
    found = near_duplicates.near_duplicate_groups(make_docs(texts)).collect()
    assert {row.doc_id: row.component_id for row in found} == {n: n - n % 12 for n in range(48)}
