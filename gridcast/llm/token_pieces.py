"""Byte-pair encoding of whole texts through a cache of space-delimited chunks.

A byte-level tokenizer never merges across a space that has a visible
character on either side, so text can be cut there and every distinct chunk
encoded once. Most chunks are a word that is a single token.
"""

from __future__ import annotations

import json
import re

# How a byte-level tokenizer cuts text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space between blanks, or after a blank at the end, belongs to a longer run of blanks.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
CUTS = re.compile(r" (?=\S)|(?<=\S) ")
# Below this character, the pattern library and the tokenizer agree on what is a letter, digit or blank.
AGREED = "\u0530"
# Longer chunks, such as pages of blanks, are left to the tokenizer itself: the merger's pattern may give up on them.
LONG_CHUNK = 10_000
# Characters outside the agreed ones and common typographic marks, or very long runs of blanks.
UNSURE = re.compile(r"[^\0-\u052f\u2010-\u2027\u20ac]|\s{1000}")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def whole_tokens(spec: str) -> dict[str, int]:
    """Vocabulary strings that alone encode to exactly their own token, proved with the tokenizer itself."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    to_byte = {letter: b for b, letter in byte_letters().items()}
    strings = {}
    for token, number in json.loads(spec)["model"]["vocab"].items():
        if all(letter in to_byte for letter in token):
            try:
                strings[bytes(to_byte[letter] for letter in token).decode()] = number
            except UnicodeDecodeError:
                continue
    encoded = tokenizer.encode_batch(list(strings), add_special_tokens=False)
    return {text: number for (text, number), e in zip(strings.items(), encoded) if e.ids == [number]}


def merger(spec: str):
    """The function from text to its merged token ids, for text whose characters are all ``AGREED``."""
    import tiktoken

    model, to_byte = json.loads(spec)["model"], {letter: b for b, letter in byte_letters().items()}
    merges = [m if isinstance(m, str) else "".join(m) for m in model["merges"]]
    order = [*to_byte, *(m.replace(" ", "") for m in merges)]
    ranks = {bytes(to_byte[letter] for letter in token): rank for rank, token in enumerate(order)}
    ids = [model["vocab"][token] for token in order]
    encoding = tiktoken.Encoding("merges", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return lambda text: [ids[rank] for rank in encoding.encode_ordinary(text)]


def encoder(spec: str):
    """The function from a whole text to its token ids, exactly as the tokenizer gives them.

    The faster merger serves every text on which it is sure to agree with the tokenizer.
    """
    from tokenizers import Tokenizer

    tokenizer, merge = Tokenizer.from_str(spec), merger(spec)
    special = [t["content"] for t in json.loads(spec)["added_tokens"]]

    def encode(text: str) -> list[int]:
        if UNSURE.search(text) or any(s in text for s in special):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return merge(text)

    return encode


class ChunkCache(dict):
    """Chunk to what ``found`` makes of its token ids; chunks are computed when first asked for."""

    def __init__(self, spec: str, whole: dict[str, int], found, most: int = 300_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.merge = Tokenizer.from_str(spec), merger(spec)
        self.special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.whole, self.found, self.most = whole, found, most

    def __missing__(self, chunk: str):
        if chunk in self.whole:
            ids = [self.whole[chunk]]
        elif len(chunk) < LONG_CHUNK and chunk and max(chunk) < AGREED:
            ids = self.merge(chunk)
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        value = self[chunk] = self.found(ids)
        return value

    def plain(self, text: str) -> list:
        """The values of a text's chunks, for text without special tokens."""
        if not text:
            return []
        chunks = CUTS.split(text) if INNER_SPACE.search(text) else text.split(" ")
        values = [self[" " + chunk] for chunk in chunks[1:]]
        return [self[chunks[0]], *values] if chunks[0] else values

    def values_of(self, text: str) -> list:
        """The values of a text's chunks in order; special tokens' strings become their tokens."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                value = self.found([self.tokenizer.token_to_id(special)])
                joined = self.values_of(parts[0])
                for part in parts[1:]:
                    joined += [value, *self.values_of(part)]
                return joined
        return self.plain(text)
