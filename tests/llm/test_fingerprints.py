"""Fingerprint groups against plain comparisons of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest
import xxhash

from larder.llm import fingerprints


def plain_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    runs = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest place reachable over pairs within the radius, for each place."""
    root = list(range(len(values)))
    for _ in values:
        before = list(root)
        for a, x in enumerate(values):
            for b, y in enumerate(values[:a]):
                if (x ^ y).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_fingerprints_and_groups_against_all_pairs(make_docs):
    random.seed(8)
    texts = [None, "", " \n", "One", "one", "ONE two", "É é\x0bÉ", "one two three\x1cfour five"]
    for group in range(25):
        base = [f"g{group}w{n}" for n in range(random.choice((4, 40, 3000)))]
        for _ in range(random.randrange(1, 6)):
            base[random.randrange(len(base))] = f"new{random.random()}"
            texts.append(" ".join(base))
    found = {row.doc_id: row for row in fingerprints.fingerprint_groups(make_docs(texts)).collect()}
    values = [plain_fingerprint(text) for text in texts]
    assert [found[n].fingerprint for n in range(len(texts))] == [f"{value:016x}" for value in values]
    assert [found[n].component_id for n in range(len(texts))] == plain_groups(values, 2)
    assert len(set(plain_groups(values, 2))) < len(texts) - 10


def test_long_texts_are_read_in_parts():
    text = " ".join(f"w{n}" for n in range(500))
    whole = [run for runs in fingerprints._shingles(text.encode(), 3) for run in runs]
    parts = [run for runs in fingerprints._shingles(text.encode(), 3, most_bytes=10) for run in runs]
    assert parts == whole
    assert len(whole) == 498


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_against_plain_distances(radius):
    random_bits = np.random.default_rng(radius)
    values = random_bits.integers(0, 2**63, (4, 1), dtype=np.uint64).repeat(24, axis=1)
    for _ in range(4):
        values ^= np.uint64(1) << random_bits.integers(0, 64, values.shape, dtype=np.uint64)
    sizes = np.array([24, 2, 17, 9])
    near = fingerprints.within_radius(values, sizes, radius)
    for block, size in enumerate(sizes):
        for a in range(24):
            for b in range(24):
                distance = int(values[block, a] ^ values[block, b]).bit_count()
                assert near[block, a, b] == (a != b and max(a, b) < size and distance <= radius)


def test_crowded_buckets_lose_no_link_and_stay_small(spark, monkeypatch):
    """One centre with many fingerprints around it fills a bucket beyond the limit."""
    monkeypatch.setattr(fingerprints, "MOST_IN_BUCKET", 32)
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    values = sorted({centre ^ sum(1 << bit for bit in rng.sample(range(40), rng.randrange(7))) for _ in range(400)})
    heads = spark.createDataFrame(list(enumerate(values)), "id long, fingerprint long")
    buckets = fingerprints._bucketed(heads, 2).collect()
    assert max(len(bucket.members) for bucket in buckets) <= 32
    together = {(a.id, b.id) for bucket in buckets for a in bucket.members for b in bucket.members}
    for a, x in enumerate(values):
        for b, y in enumerate(values):
            if (x ^ y).bit_count() <= 2 and a != b:
                assert (a, b) in together


def test_odd_and_missing_rows(odd_docs):
    rows = fingerprints.fingerprint_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 6, None: None}
    assert fingerprints.fingerprint_groups(odd_docs.limit(0)).count() == 0
