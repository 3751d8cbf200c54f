"""Token ids of whole texts for a byte-level BPE tokenizer file, with each word encoded once.

Such tokenizers cut a text before every single space that stands between two other
characters, so the pieces between those spaces have ids of their own that can be remembered.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

#: How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: White space of a length that the pattern can't match; its characters are those of ``\\s`` above.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class _Spaced(Exception):
    """A piece touches more white space than the single space that cut it off."""


class TokenEncoder(dict):
    """Maps a text's pieces to ids; ``encode`` gives a text's ids as little-endian uint32.

    ``most`` bounds the pieces remembered; when it is reached, they are forgotten.
    """

    def __init__(self, tokenizer_file: str, most: int = 600_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Bytes that print stand for themselves in the vocabulary, the others for 256, 257, ...
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._most = most

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Spaced
        if len(self) >= self._most:
            self.clear()
        ids = self[piece] = array("I", self._bpe.encode_ordinary(" " + piece)).tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        ids, at = [], 0
        for gap in LONG_SPACE.finditer(text):
            # One piece up to the last character, which goes with the text that follows, if any.
            alone = gap.end() == len(text) or text.startswith(tuple(self._special), gap.end())
            end = gap.end() - (not alone)
            ids += self._bpe.encode(text[at : gap.start()], allowed_special="all")
            ids += self._bpe._encode_single_piece(text[gap.start() : end])
            at = end
        return array("I", ids + self._bpe.encode(text[at:], allowed_special="all")).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, special tokens' strings included; none for null."""
        if not text:
            return b""
        head, *pieces = text.split(" ")
        if not pieces or not head or head[-1].isspace() or any(s in text for s in self._special):
            return self._whole(text)
        try:
            return self._whole(head) + b"".join(map(self.__getitem__, pieces))
        except _Spaced:
            return self._whole(text)


_encoders: dict[str, TokenEncoder] = {}


def encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this Python worker for a file that every machine has at that path."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TokenEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
