"""Near-duplicate documents by SimHash fingerprints that are compared as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.storage import stored
from larder.llm.word_hashes import slices

BITS = 64
SEED = 42
# A bucket with more fingerprints than this is divided again, by more of their bits.
MOST_IN_BUCKET = 1024


def _shingles(text: bytes, size: int, most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The space-joined runs of ``size`` words of a text, in lists of bounded length.

    A text with fewer words is one run; a text without words has none.
    """
    words, start, short = [], 0, True
    while start < len(text):
        end = start + most_bytes
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words += text[start:end].lower().split()
        if len(words) >= size:
            yield list(map(b" ".join, zip(*(words[place:] for place in range(size)), strict=False)))
            words, short = words[len(words) - size + 1 :], False
        start = end
    if short and words:
        yield [b" ".join(words)]


def _bit_counts(runs: list[bytes]) -> np.ndarray:
    """For each of the 64 bits, in how many of the runs' hashes it is set."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(runs))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if over half of the shingles' hashes have it.

    A-Z count as lower case; words lie between ASCII white space. Text without
    words has fingerprint 0.
    """
    counts, total = np.zeros(BITS, np.int64), 0
    for runs in _shingles((text or "").encode(errors="replace"), shingle):
        counts += _bit_counts(runs)
        total += len(runs)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            found = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])


def masks(free: Sequence[int], parts: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius``, equal outside the ``free`` bits, agree under one of them.

    The free bits are cut into ``parts``. At most ``radius`` parts differ, so
    the masks are all choices of the other parts, with all bits that aren't free.
    """
    fixed = sum(1 << bit for bit in range(BITS) if bit not in free)
    pieces = [sum(1 << int(bit) for bit in piece) for piece in np.array_split(free, parts)]
    chosen = [fixed + sum(kept) for kept in combinations(pieces, parts - radius)]
    return [mask - (mask >> 63 << 64) for mask in chosen]


def within_radius(fingerprints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Which members of each block lie within ``radius`` of each member, as flags (block, member, member).

    ``fingerprints`` has one row of unsigned numbers per block, of which the
    first ``sizes`` count; the row length is a multiple of 8. The block is
    turned into 64 bit planes, so one operation compares a bit of a member with
    that bit of eight others per byte. Carry-save counters, also held as planes, add up the
    differing bits. A block is abandoned as soon as no pair in it can be near.
    """
    blocks, length = fingerprints.shape
    bits = np.unpackbits(fingerprints.view(np.uint8).reshape(blocks, length, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    flipped = np.ascontiguousarray(bits.transpose(2, 0, 1)) * np.uint8(255)
    member = np.arange(length)
    absent = member >= sizes[:, None]
    # Counted as too far from the start: a member and itself, and places beyond the block's size.
    ignored = absent[:, None, :] | absent[:, :, None] | (member[:, None] == member)
    far = np.packbits(ignored, axis=2, bitorder="little")
    counter = [np.zeros_like(far) for _ in range(radius.bit_length())]
    near = np.zeros((blocks, length, length), bool)
    active = np.arange(blocks)
    for bit in range(BITS):
        carry = planes[bit][active, None, :] ^ flipped[bit][active, :, None]
        for place, digit in enumerate(counter):
            counter[place], carry = digit ^ carry, digit & carry
        far |= carry
        if bit % 8 == 7:
            more, same = np.zeros_like(far), np.full_like(far, 255)
            for place in reversed(range(len(counter))):
                if radius >> place & 1:
                    same &= counter[place]
                else:
                    more |= same & counter[place]
                    same &= ~counter[place]
            far |= more
            alive = (far != 255).any(axis=(1, 2))
            if not alive.all():
                active, far, counter = active[alive], far[alive], [digit[alive] for digit in counter]
            if not len(active):
                break
    near[active] = np.unpackbits(~far, axis=2, bitorder="little").astype(bool)
    return near


def _roots(near: np.ndarray) -> np.ndarray:
    """For each member of each block the first member that links lead to."""
    length = near.shape[1]
    near = near | np.eye(length, dtype=bool)
    roots = np.broadcast_to(np.arange(length, dtype=np.int16), near.shape[:2])
    while True:
        lower = np.where(near, roots[:, None, :], np.int16(length)).min(axis=2)
        if np.array_equal(lower, roots):
            return roots
        roots = lower


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join all members of a bucket that lie within the radius of each other, directly or by others."""
    for batch in batches:
        members = batch.column("members")
        starts, values = members.offsets.to_numpy(), members.values
        prints, ids = (values.field(name).to_numpy().view(np.uint64) for name in ("fingerprint", "id"))
        sizes = np.diff(starts)
        lengths = 8 << np.ceil(np.log2(np.maximum(sizes, 8) / 8)).astype(int)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for blocks in np.array_split(same, -(-len(same) * int(length) ** 2 // (1 << 22))):
                places = starts[blocks, None] + np.minimum(np.arange(length), sizes[blocks, None] - 1)
                roots = _roots(within_radius(prints[places], sizes[blocks], radius))
                block, member = np.nonzero(roots != np.arange(length))
                pairs = ids[places[block, roots[block, member]]], ids[places[block, member]]
                yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in pairs], ["a", "b"])


def _bucketed(heads: DataFrame, radius: int) -> DataFrame:
    """Buckets of at most ``MOST_IN_BUCKET`` fingerprints (``members``) that hold every pair within the radius together."""
    coarse = masks(range(BITS), radius + 3, radius)
    under = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in coarse])
    keyed = heads.select("id", "fingerprint", F.posexplode(under).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
    shared = stored(keyed.join(sizes, ["mask", "key"]), "fingerprint_buckets")
    member = F.struct("id", "fingerprint")
    small = shared.filter(F.col("size") <= MOST_IN_BUCKET).groupBy("mask", "key").agg(F.collect_list(member).alias("members"))

    # Members of a crowded bucket differ in few bits. More of those are fixed, until only that many values are possible.
    def free_bits(mask: int) -> list[int]:
        return [bit for bit in range(BITS) if not mask >> bit & 1]

    parts = next(n for n in range(radius + 1, BITS) if radius * -(-len(free_bits(coarse[0])) // n) <= MOST_IN_BUCKET.bit_length() - 1)
    fine = F.array(*[F.array(*map(F.lit, masks(free_bits(mask), parts, radius))) for mask in coarse])
    crowded = (
        shared.filter(F.col("size") > MOST_IN_BUCKET)
        .select("id", "fingerprint", "mask", F.posexplode(F.get(fine, F.col("mask"))).alias("part", "bits"))
        .groupBy("mask", "part", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"))
        .agg(F.collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
    )
    return small.select("members").union(crowded.select("members"))


def fingerprint_groups(
    docs: DataFrame, radius: int = 2, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's SimHash ``fingerprint`` (16 hex digits) and group (``component_id``).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits (1 to 3); a group is all that links reach, named by its smallest id.

    1. Equal fingerprints are taken together, so copies are compared once.
    2. Fingerprints that agree in all but a few of their bits share a bucket.
       Every pair within the radius shares at least one.
    3. Each bucket is compared as bit planes. It returns links that join its
       members, not all pairs.

    A bucket never holds more than ``MOST_IN_BUCKET`` fingerprints, however
    alike the documents are: crowded ones are divided by more of the bits.
    Texts that are null or without words have fingerprint 0 and are linked like
    any other. Repeated rows give repeated, equal results. A row with a null id
    joins the group of its own fingerprint but links no others; its group is
    null if no other row has it. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(
        texts.mapInArrow(lambda batches: _fingerprints(batches, shingle), "id long, fingerprint long"), "fingerprints"
    )
    heads = stored(prints.filter(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    links = _bucketed(heads, radius).mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    components = connected_components(links)
    groups = heads.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
