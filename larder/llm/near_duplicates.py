"""Near-duplicate documents by HyperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.storage import stored
from larder.llm.word_hashes import BETWEEN_SPACES, mixed, slices, window_hashes, word_hashes

MANTISSA_BITS = 10
# Sets of fewer than twice as many shingles are compared whole, larger ones by samples of at least about this size.
EXACT_SHINGLES = 512
# Members of a star that one task compares with as many others.
STAR_BLOCK = 4096


@dataclass(frozen=True)
class Matching:
    """What counts as a near duplicate, and how candidates are found.

    shingle: words in a shingle.
    similarity: smallest share of common shingles (intersection over union), in percent.
    bands, rows: the signature has ``bands * rows`` registers; documents that agree
        in all ``rows`` registers of a band are candidates. A pair at exactly 75%
        is missed with a chance of 2 in 10,000.
    slack: how far below the similarity, as a share, an estimate may lie and still be verified.
    """

    shingle: int = 5
    similarity: int = 75
    bands: int = 32
    rows: int = 5
    slack: float = 0.25

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def _shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than a shingle are one shingle."""
    words, bounds = word_hashes(texts, BETWEEN_SPACES)
    windows = window_hashes(words, shingle)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= shingle:
            yield np.unique(windows[start : end - shingle + 1])
        elif end > start:
            yield window_hashes(words[start:end], end - start)
        else:
            yield np.empty(0, np.uint64)


def _registers(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a shingle set: leading zeros and first bits of each bucket's minimum.

    The high bits of a shingle choose its bucket. An empty bucket borrows from
    the first filled one in its own fixed order (``probes``), the same for all
    documents, so registers of small sets agree as often as those of large ones.
    """
    count = np.uint64(len(probes))
    bucket = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket, prepend=count))
    lowest = np.minimum.reduceat(mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
    zeros = 64 - np.frexp((lowest >> np.uint64(11)).astype(float))[1] - 11
    mantissa = (lowest << (np.minimum(zeros, 62) + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    filled = np.full(len(probes), -1)
    filled[bucket[starts].astype(np.int64)] = np.arange(len(starts))
    choices = filled[probes]
    source = choices[np.arange(len(probes)), np.argmax(choices >= 0, axis=1)]
    return ((zeros << MANTISSA_BITS) | mantissa.astype(np.int64)).astype(">u2")[source]


def _signatures(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(11)
    probes = np.argsort(random.random((matching.registers, matching.registers)), axis=1)
    probes = np.concatenate([np.arange(matching.registers)[:, None], probes], axis=1)
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = []
            for shingles in _shingle_sets(batch.column("text"), matching.shingle):
                if len(shingles):
                    total = int(np.add.reduce(shingles).view(np.int64))
                    other = int(np.add.reduce(mixed(shingles)).view(np.int64))
                    rows.append((len(shingles), total, other, _registers(shingles, probes).tobytes()))
                else:
                    rows.append((0, 0, 0, None))
            counts, totals, others, signatures = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(others, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                ["id", "n_shingles", "set_sum", "set_mix", "signature"],
            )


def _similar(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets reach the similarity."""
    for whole in batches:
        for batch in slices(whole, "text_b"):
            first = _shingle_sets(batch.column("text_a"), matching.shingle)
            second = _shingle_sets(batch.column("text_b"), matching.shingle)
            linked = []
            for x, y in zip(first, second, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= matching.similarity * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))


def _estimate(first: str, second: str, matching: Matching):
    """Similarity from the share of equal registers, less what equal registers by chance add."""
    places = F.sequence(F.lit(1), F.lit(2 * matching.registers - 1), F.lit(2))
    equal = F.filter(places, lambda i: F.substring(first, i, F.lit(2)) == F.substring(second, i, F.lit(2)))
    by_chance = 0.17 / 2**MANTISSA_BITS
    return (F.size(equal) / matching.registers - by_chance) / (1 - by_chance)


def _verified(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, matching: Matching) -> DataFrame:
    """The candidate pairs (``a``, ``b``) that are near duplicates: first by estimate, then by their full sets."""
    share = matching.similarity / 100

    def side(name: str) -> DataFrame:
        return signatures.select(
            F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"signature_{name}")
        )

    near = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(F.least("n_a", "n_b") >= share * F.greatest("n_a", "n_b"))
        .filter(_estimate("signature_a", "signature_b", matching) >= share - matching.slack)
        .select("a", "b")
    )
    with_texts = near.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _similar(batches, matching), "a long, b long"
    )


def _sampled(n_shingles: int) -> int:
    """How many leading bits of a shingle's hash are zero in the sample that stands for a set of this size."""
    return max((n_shingles // EXACT_SHINGLES).bit_length() - 1, 0)


def _samples(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    """Each text's shingles if they are few, else a sample of one or two thousand of them, chosen by hash."""
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = list(_shingle_sets(batch.column("text"), matching.shingle))
            # One bit more is kept than the set's own sample needs, for comparison with slightly smaller sets.
            kept = [found[found >> np.uint64(64 - zeros) == 0] if (zeros := _sampled(len(found)) - 1) > 0 else found for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array([k.view(np.int64) for k in kept], pa.list_(pa.int64()))],
                ["id", "n_shingles", "sample"],
            )


def _between_components(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    """Pairs of each star's members that seem near duplicates but lie in different components.

    Where whole sets are compared, one pair for each document and component is
    enough. Where samples are, all that may reach the similarity are given.
    """
    share = matching.similarity / 100
    for batch in batches:
        members, found = batch.column("members"), []
        for start, end in zip(members.offsets[:-1].to_pylist(), members.offsets[1:].to_pylist(), strict=True):
            star = members.values.slice(start, end - start)
            ids, components, counts = (pc.struct_field(star, name).to_numpy() for name in ("id", "component", "n_shingles"))
            samples = pc.struct_field(star, "sample")
            hashes = pc.list_flatten(samples).to_numpy().view(np.uint64)
            edges = np.concatenate([[0], np.cumsum(pc.list_value_length(samples).to_numpy())])
            owner = np.repeat(np.arange(len(ids)), np.diff(edges))
            values, codes = np.unique(hashes, return_inverse=True)
            wanted = np.zeros(len(values), bool)
            names, sizes = np.unique(components, return_counts=True)
            inside = {}
            for x in np.flatnonzero(components != names[np.argmax(sizes)]):
                zeros = _sampled(int(counts[x]))
                if zeros not in inside:
                    used = np.flatnonzero(hashes >> np.uint64(64 - zeros) == 0) if zeros else np.arange(len(hashes))
                    inside[zeros] = codes[used], owner[used], np.bincount(owner[used], minlength=len(ids))
                of_level, owners, total = inside[zeros]
                own = codes[edges[x] : edges[x + 1]]
                wanted[own] = True
                common = np.bincount(owners[wanted[of_level]], minlength=len(ids))
                wanted[own] = False
                least = share - (0.1 if zeros else 0)
                near = common >= least * (total[x] + total - common) - 1e-9
                near &= (components != components[x]) & (np.minimum(counts, counts[x]) >= share * np.maximum(counts, counts[x]))
                near = np.flatnonzero(near)
                if not zeros:
                    near = near[np.unique(components[near], return_index=True)[1]]
                found += [(min(ids[x], ids[y]), max(ids[x], ids[y])) for y in near]
        first, second = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])


def _left_over(buckets: DataFrame, components: DataFrame, texts: DataFrame, matching: Matching) -> DataFrame:
    """Pairs of documents that share a bucket and seem alike, but still lie in different components.

    All documents that share a bucket with the same smallest id are its star.
    The members of a star are compared inside a task by their shingles, so the
    many pairs of a family that is only somewhat alike never become rows. A
    large star is cut into blocks, and each task compares two of them.
    """
    labelled = buckets.join(components, F.col("id") == F.col("node"), "left").select(
        "band", "key", "hub", "id", F.coalesce("component", "id").alias("component")
    )
    several = (
        labelled.groupBy("band", "key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter(F.col("low") != F.col("high"))
    )
    stars = stored(labelled.join(several, ["band", "key"], "left_semi").select("hub", "id", "component").distinct(), "stars")
    samples = texts.join(stars.select("id").distinct(), "id", "left_semi").mapInArrow(
        lambda batches: _samples(batches, matching), "id long, n_shingles long, sample array<long>"
    )
    blocks = stars.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / STAR_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return (
        stars.join(blocks, "hub")
        .select("hub", "id", "component", F.explode(pairs).alias("pair"))
        .join(samples.dropDuplicates(["id"]), "id")
        .groupBy("hub", "pair")
        .agg(F.collect_list(F.struct("id", "component", "n_shingles", "sample")).alias("members"))
        .select("members")
        .mapInArrow(lambda batches: _between_components(batches, matching), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, matching: Matching = Matching(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's group of near duplicates: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of distinct shingles overlap by at
    least ``matching.similarity`` percent; a group is all that links reach. Its
    ``component_id`` is its smallest id, and only that document is ``kept``.

    1. Documents with equal shingle sets become one class.
    2. Classes that agree in a band of their signatures share a bucket. Each is
       compared with the bucket's smallest id, not with every member.
    3. Members of a bucket that are still in different components are compared
       by their shingles too, so no link that joins two groups is lost. Only
       pairs that seem near duplicates leave the task.

    Ids are whole numbers. Repeated rows give repeated, equal results; rows with
    a null id are left out. Null texts and texts without words have no shingles
    and are groups of their own. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        F.col("id").isNotNull()
    )
    signatures = stored(
        texts.mapInArrow(
            lambda batches: _signatures(batches, matching),
            "id long, n_shingles long, set_sum long, set_mix long, signature binary",
        ),
        "signatures",
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    filled = signatures.filter(F.col("n_shingles") > 0)
    classes = stored(filled.groupBy(*same_set).agg(F.min("id").alias("class_id")), "shingle_classes")
    heads = signatures.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")

    width = 2 * matching.rows
    band_keys = F.array(*[F.xxhash64(F.substring("signature", i * width + 1, width)) for i in range(matching.bands)])
    banded = heads.select("id", F.posexplode(band_keys).alias("band", "key"))
    shared = (
        banded.groupBy("band", "key")
        .agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members"))
        .filter(F.col("members") > 1)
        .select("band", "key", "hub")
    )
    buckets = stored(banded.join(shared, ["band", "key"]), "signature_buckets")
    to_hub = buckets.filter(F.col("id") != F.col("hub")).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(to_hub, signatures, texts, matching), "near_duplicate_links")
    components = connected_components(links)
    rest = stored(_left_over(buckets, components, texts, matching), "candidates_between_groups")
    if not rest.isEmpty():
        components = connected_components(links.union(_verified(rest, signatures, texts, matching)))

    members = signatures.join(classes, same_set, "left")
    return (
        members.join(components, F.col("class_id") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "class_id", "id").alias("component_id"))
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )
