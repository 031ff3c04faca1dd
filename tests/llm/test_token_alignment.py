"""Aligned tokens against a plain count over the original tokenizers. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from larder.llm import token_alignment
from larder.llm.token_ids import Encoder, PieceEncoder

FIRST, SECOND = Encoder(), PieceEncoder()
PARTS = ["the ", "Aligned", "é", "日本", " ", "  ", "\n", "\t", "1234", "!?", "<|endoftext|>", "<s>", "<0x41>", "naïve ", "\x00", "🙂"]


def plain_tokens(text):
    """Ids and the byte where each token ends, from the tokenizer files themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    decoded = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(decoded[letter] for letter in byte_level.id_to_token(token)) for token in a]
    b_bytes = [
        bytes([int(pieces.id_to_piece(token)[1:-1], 16)]) if pieces.is_byte(token) else pieces.id_to_piece(token).replace("▁", " ").encode()
        for token in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], [], []
    return a, b, list(np.cumsum(list(map(len, a_bytes)))), list(np.cumsum(list(map(len, b_bytes))))


def plain_rows(texts):
    tokens = [plain_tokens(text) if text else ([], [], [], []) for text in texts]
    links = [[(a, b) for a, x in zip(ids, a_ends) for b, y in zip(others, b_ends) if x == y] for ids, others, a_ends, b_ends in tokens]
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    for (a, b, a_ends, b_ends), pairs in zip(tokens, links, strict=True):
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[str(t) for t, e in zip(*side) if start < e <= end] for side in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        best = sum(counts[pair] == highest[pair[1]] for pair in pairs)
        yield len(a), len(b), len(groups), len(pairs), best, sum(counts[pair] for pair in pairs), digest


def test_aligned_tokens_against_plain_counts(make_docs):
    random.seed(9)
    texts = [None, "", " ", "a", "kept▁mark", *PARTS]
    texts += ["".join(random.choices(PARTS, k=random.randrange(1, 40))) for _ in range(60)]
    found = {row.doc_id: row for row in token_alignment.align_tokens(make_docs(texts), FIRST, SECOND).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for number, wanted in enumerate(plain_rows(texts)):
        assert tuple(found[number][name] for name in names) == wanted, texts[number]


@pytest.mark.parametrize("most", [1, 7, 1 << 21])
def test_products_in_blocks_against_plain_pairs(monkeypatch, most):
    monkeypatch.setattr(token_alignment, "MOST_ONES", most)
    random.seed(most)
    for _ in range(50):
        size = random.randrange(2, 40)
        a, b = (np.array(sorted({*random.sample(range(1, size), random.randrange(size - 1)), size})) for _ in range(2))
        spans = [list(zip([0, *ends[:-1]], ends, strict=True)) for ends in (a, b)]
        shared = {
            (i, j): min(x[1], y[1]) - max(x[0], y[0])
            for i, x in enumerate(spans[0])
            for j, y in enumerate(spans[1])
            if min(x[1], y[1]) > max(x[0], y[0])
        }
        found = [entry for block in token_alignment.overlaps(a, b) for entry in zip(*map(np.ndarray.tolist, block), strict=True)]
        assert sorted(found) == sorted((*pair, value) for pair, value in shared.items())
        common = np.intersect1d(a, b)
        groups = [np.searchsorted(common, ends) for ends in (a, b)]
        found = [entry for block in token_alignment.shared_groups(*groups) for entry in zip(*map(np.ndarray.tolist, block), strict=True)]
        assert sorted(found) == [(i, j) for i, x in enumerate(groups[0]) for j, y in enumerate(groups[1]) if x == y]


def test_link_rows(make_docs):
    docs = make_docs(["aligned tokens", None])
    together = {(r.a_place, r.b_place) for r in token_alignment.token_links(docs, FIRST, SECOND, grouped=True).collect()}
    overlapping = {(r.a_place, r.b_place) for r in token_alignment.token_links(docs, FIRST, SECOND).collect()}
    assert overlapping
    assert overlapping <= together


def test_odd_and_missing_rows(odd_docs):
    rows = token_alignment.align_tokens(odd_docs, FIRST, SECOND).collect()
    assert len(rows) == odd_docs.count()
    assert all((row.n_a > 0) == (row.doc_id not in (1, 2)) for row in rows)
    assert token_alignment.align_tokens(odd_docs.limit(0), FIRST, SECOND).count() == 0
