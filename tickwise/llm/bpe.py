"""Byte-level BPE from a tokenizer file: token ids, and exact token counts of every prefix."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# How byte-level BPE splits a text before it merges bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space; Python's own \s has four control characters more.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A run of white space with the word after it.  No token spans such a piece's ends.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING = re.compile(f"[{SPACE}]*")
LONGEST_REMEMBERED = 48


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the file: printable bytes for themselves, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids of texts; special strings inside a text become their own token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_letters()
        self.rank = {bytes(byte_of[c] for c in token): i
                     for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.bpe = tiktoken.Encoding("file", pat_str=SPLIT.pattern, mergeable_ranks=self.rank, special_tokens=self.special)

    def ids(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")


class PrefixBpe(ByteBpe):
    """Exact token counts of every prefix of a text.

    Every prefix of a word ends in exactly one token that may follow the tokens before it.  So the
    count at a place is one more than the count where that token starts, and a single pass over a
    word gives the counts of all its prefixes.  Results of frequent words are remembered, at most
    ``remember`` of them.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        super().__init__(path)
        self.longest = max(map(len, self.rank))
        self.token = {i: t for t, i in self.rank.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}

    def _may_follow(self, before: int, after: int) -> bool:
        pair = before << 32 | after
        found = self.follows.get(pair)
        if found is None:
            found = self.bpe._encode_single_piece(self.token[before] + self.token[after]) == [before, after]
            if len(self.follows) < self.remember:
                self.follows[pair] = found
        return found

    def _counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a string that is merged as a whole, one count per character."""
        data = word.encode()
        token_at, counts, last, longest, may_follow = self.rank.get, [0], [-1], self.longest, self._may_follow
        near = 0  # where the last token started: most often it just grows
        for end in range(1, len(data) + 1):
            token = token_at(data[near:end])
            if token is None or near and not may_follow(last[near], token):
                for near in range(end - longest if end > longest else 0, end):
                    token = token_at(data[near:end])
                    if token is not None and (not near or may_follow(last[near], token)):
                        break
            counts.append(counts[near] + 1)
            last.append(token)
        if len(data) == len(word):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of white space with the word after it."""
        if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():
            return self._counts(piece)
        space = LEADING.match(piece).end()
        counts, total, at = self._counts(piece[:space]), 0, 0
        for word in SPLIT.findall(piece):
            own = self._counts(word)
            if len(word) == 3 and word[0] == "'" and word[1:].isalpha():
                own[1] = 2  # 're, 've and 'll are cut behind the ' until they are complete
            # Up to the word, a prefix ends in one run of white space, which is merged as a whole.
            counts += [total + c for c in own[max(0, len(counts) - at):]]
            total += own[-1]
            at += len(word)
        counts[-1] = total
        return counts

    def _learn(self, piece: str) -> bytes:
        counts = self._piece_counts(piece)
        steps = bytes([b - a & 255 for a, b in zip([0, *counts], counts)])
        if len(piece) <= LONGEST_REMEMBERED and len(self.known) < self.remember:
            self.known[piece] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """One signed byte per character: how the token count changes with it."""
        known, learn, out, tail = self.known.get, self._learn, [], ""
        segments = self.cut.split(text) if any(s in text for s in self.special) else [text]
        for i, segment in enumerate(segments):
            if i % 2:  # until it is complete, a special string is ordinary text after the last piece
                plain = self.bpe.encode_ordinary
                counts = [0, *(len(plain(tail + segment[:k])) - len(plain(tail)) for k in range(1, len(segment))), 1]
                out.append(bytes([b - a & 255 for a, b in zip(counts, counts[1:])]))
                tail = ""
            elif segment:
                pieces = PIECE.findall(segment)
                out += [known(p) or learn(p) for p in pieces]
                tail = pieces[-1]
        return b"".join(out)


@lru_cache(maxsize=1)
def id_encoder(path: str) -> ByteBpe:
    """One encoder per Python worker, kept from task to task."""
    return ByteBpe(path)


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixBpe:
    return PrefixBpe(path)
