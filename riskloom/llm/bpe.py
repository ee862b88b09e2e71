"""Exact, fast token ids of byte-pair vocabularies.

The files are those of the ``tokenizers`` library. Words are merged with
``tiktoken``'s merge loop over the same vocabulary, which is about seven
times faster, and kept in a cache. Text that the two could treat differently
(special strings, rare code points) goes through the file's own library.
Loaded encoders are kept for the life of a Python worker.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import regex
import tiktoken
from tokenizers import Tokenizer

#: Words kept per worker: the first ones met, which are the frequent ones.
CACHE_WORDS = 600_000
#: Code points whose class (letter, number, space) all Unicode versions in use agree on.
_STABLE = "\t\n\r -~\u00a1-\u0377\u0400-\u052f\u1e00-\u1eff\u2010-\u2027\u2030-\u205e\u20a0-\u20b9\u2100-\u2189\u3001-\u3029\u3041-\u3096\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3"
_UNUSUAL = re.compile(f"[^{_STABLE}]")
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokens:
    """Token ids of a lower-casing vocabulary whose last symbol of a word is marked.

    White space separates words and leaves no token, so a text's ids are the
    ids of its words one after another.
    """

    #: Stands for the end-of-word mark; this byte never occurs in UTF-8 text.
    _END = b"\xff"
    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        alphabet, mark = _byte_alphabet(), "</w>"
        ranks = {}
        for piece, number in vocab.items():
            ends = piece.endswith(mark) and piece != mark
            body = bytes(alphabet[c] for c in (piece[: -len(mark)] if ends else piece))
            ranks[body + self._END * ends] = number
        self._merge = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self._bytes = [i.to_bytes(4, "little") for i in range(self.library.get_vocab_size())]
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self._merge(word.lower().encode() + self._END)
        elif word[-1] in ",." and word[:-1].isascii() and word[:-1].isalpha():
            ids = [*self._merge(word[:-1].lower().encode() + self._END), *self._merge(word[-1].encode() + self._END)]
        elif "<|" in word or "\u03a3" in word or not word.isascii() and _UNUSUAL.search(word):
            ids = self.library.encode(word, add_special_tokens=False).ids
        else:
            lowered = (word if word.isascii() else unicodedata.normalize("NFC", word)).lower()
            ids = [i for part in self._PARTS.findall(lowered) for i in self._merge(part.encode() + self._END)]
        found = b"".join([self._bytes[i] for i in ids])
        if len(self._known) < CACHE_WORDS:
            self._known[word] = found
        return found

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``; nothing for null."""
        if not text:
            return b""
        if text.isascii() and "<|" not in text:  # special strings count only as they are written
            text = text.lower()
        control = re.search("[\x1c-\x1f]", text)  # str.split takes these for white space, the vocabulary doesn't
        words = filter(None, re.split(f"[{_SPACES}]+", text)) if control else text.split()
        known = self._known.get
        return b"".join([found if (found := known(word)) is not None else self._word(word) for word in words])


class TokenCounts:
    """Token counts of a byte-level vocabulary, most of them without merging.

    A vocabulary string that the split pattern keeps whole and whose own
    encoding is one token is proven once, when the file is loaded. A
    pre-token of a text that is among them counts one; only the others are
    merged.
    """

    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    #: White space with the word after it: text can be cut before each without changing its tokens.
    _UNITS = regex.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        alphabet = _byte_alphabet()
        self.special = [t["content"] for t in content["added_tokens"]]
        ranks = {bytes(alphabet[c] for c in piece): number for piece, number in content["model"]["vocab"].items() if piece not in self.special}
        self._merge = tiktoken.Encoding("bytes", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.whole = self._proven(ranks)
        self._known: dict[str, int] = {}

    def _proven(self, ranks: dict[bytes, int]) -> frozenset[str]:
        found = set()
        for piece in ranks:
            try:
                text = piece.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if self._PARTS.fullmatch(text) and len(self._merge(piece)) == 1:
                found.add(text)
        return frozenset(found)

    def _part(self, part: str) -> int:
        n = len(self._merge(part.encode()))
        if len(self._known) < CACHE_WORDS:
            self._known[part] = n
        return n

    def _plain(self, text: str) -> int:
        if _UNUSUAL.search(text):
            return sum(len(self.library.encode(unit, add_special_tokens=False).ids) for unit in self._UNITS.findall(text))
        parts = self._PARTS.findall(text)
        whole, known = self.whole, self._known.get
        rest = [part for part in parts if part not in whole]
        return len(parts) - len(rest) + sum([known(part) or self._part(part) for part in rest])

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special string inside it is one token."""
        segments = [text] if text else []
        for special in self.special:
            segments = [x for segment in segments for part in segment.split(special) for x in (special, part)][1:] if segments else []
        total = 0
        for segment in segments:
            total += 1 if segment in self.special else self._plain(segment) if segment else 0
        return total


@functools.lru_cache(maxsize=4)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


@functools.lru_cache(maxsize=4)
def token_counts(path: str) -> TokenCounts:
    return TokenCounts(path)
