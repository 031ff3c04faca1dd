"""Token ids from the vocabulary files of existing tokenizers: byte-level BPE and SentencePiece."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Runs of white space too long for the pattern's backtracking.
LONG_SPACE = re.compile("[ \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{50000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "bpe", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: len(vocabulary)}
    )


class Encoder:
    """Turns texts into token ids inside Spark tasks.

    The vocabulary (about a megabyte) is read once where the job starts and
    travels with the tasks, so executors need no copy of the file.
    """

    def __init__(self, tokenizer_dir: str | None = None, file: str = "byte_bpe_50k.tiktoken"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as ranks:
            self.ranks = ranks.read()

    def ids(self, text: str | None, special: bool = True) -> np.ndarray:
        """Ids of the whole text; null text has none.

        ``<|endoftext|>`` in a text is its own token, or plain text without ``special``.
        """
        encoding, text, parts = _encoding(self.ranks), text or "", []
        allowed = "all" if special else set()
        while len(text) >= 50_000 and (run := LONG_SPACE.search(text)):
            # The pattern takes a run as one piece, but leaves its last character to a word that follows.
            end = run.end() - (run.end() < len(text))
            parts.append(encoding.encode_to_numpy(text[: run.start()], allowed_special=allowed, disallowed_special=()))
            parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            text = text[end:]
        last = encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        return np.concatenate([*parts, last]) if parts else last

    def count(self, text: str) -> int:
        return len(self.ids(text))

    @property
    def id_type(self) -> str:
        """The smallest little-endian unsigned type that holds every id."""
        return "<u2" if _encoding(self.ranks).n_vocab <= 1 << 16 else "<u4"

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id."""
        encoding = _encoding(self.ranks)
        return [encoding.decode_single_token_bytes(token) for token in range(encoding.n_vocab)]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class PieceEncoder:
    """Turns texts into ids of a SentencePiece model, which travels with the tasks as in ``Encoder``."""

    def __init__(self, tokenizer_dir: str | None = None, file: str = "piece_bpe_32k.model"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as model:
            self.model = model.read()

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of the whole text, with the space that the model puts before it; null text has none."""
        return np.array(_pieces(self.model).encode(text or "", num_threads=1), np.uint32)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id: its piece with a space for U+2581, or the one byte that it stands for."""
        pieces = _pieces(self.model)
        names = [pieces.id_to_piece(token) for token in range(pieces.get_piece_size())]
        return [
            bytes([int(name[1:-1], 16)]) if pieces.is_byte(token) else name.replace("\u2581", " ").encode()
            for token, name in enumerate(names)
        ]
