"""Public tokenizer files inside Spark tasks.

The file's bytes travel with the task, so executors need no copy of their own.  A byte-level BPE
vocabulary whose ids follow the order of its merges is the same thing as a table of ranks; tiktoken
encodes with such a table several times faster than tokenizers does, and gives the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Longer texts, in characters, go to the tokenizers library: tiktoken gives up on white space of a million characters.
LONG_TEXT = 500_000

#: How byte-level BPE splits a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenizerFile:
    """A tokenizer file: its kind, bytes and digest."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = f.read()
        self.kind = os.path.splitext(path)[1]
        self.digest = hashlib.sha256(self.data).hexdigest()

    def encoder(self) -> Callable[[str], bytes]:
        """A function from a text to its ids as little-endian unsigned 32-bit integers."""
        return _encoder(self)

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenizerFile) and (other.digest, other.kind) == (self.digest, self.kind)


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(file: TokenizerFile) -> Callable[[str], bytes]:
    if file.kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=file.data)
        return lambda text: _packed(model.encode(text))
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(file.data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(text: str) -> bytes:
        return _packed(tokenizer.encode(text, add_special_tokens=False).ids)

    spec = json.loads(file.data)
    ranks = byte_ranks(spec)
    if ranks is None:
        return whole
    import tiktoken

    ranked = tiktoken.Encoding(file.digest, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    specials = [t["content"] for t in spec.get("added_tokens", [])]

    def encode(text: str) -> bytes:
        if len(text) > LONG_TEXT or any(s in text for s in specials):
            return whole(text)
        return _packed(ranked.encode_ordinary(text))

    return encode


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids by token bytes of a plain byte-level BPE whose ids follow its merges; None for any other tokenizer."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    by_byte = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
    if not plain or not by_byte or spec.get("normalizer"):
        return None
    vocab = model["vocab"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [vocab[m] for m in merged]
    letters = _byte_letters()
    specials = {t["content"] for t in spec.get("added_tokens", [])}
    tokens = {t: i for t, i in vocab.items() if t not in specials}
    if order != sorted(set(order)) or tokens.keys() != {*letters, *merged} or max(tokens[c] for c in letters) > min(order, default=len(vocab)):
        return None
    return {bytes(letters[c] for c in token): i for token, i in tokens.items()}


def _byte_letters() -> dict[str, int]:
    """The byte that each visible character stands for in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
