"""Byte-level BPE vocabularies: reading the file, counting tokens, encoding texts.

The file's content travels to the executors as a broadcast value of fixed
size, so they need no copy of the file.  Both `TokenCounter` and `TokenEncoder`
remember the stretches between single spaces that they have seen: byte-level
BPE never merges across such a boundary, so a stretch always gives the same
tokens.  A text where white space touches a space is handled whole instead.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array

import regex

# White space as the vocabulary's own pattern understands it (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# Stretches remembered by one Python worker; a full memory starts afresh.
MEMORY = 250_000
# Longer stretches are encoded by the library that handles them in n log n.
LONG_STRETCH = 400


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Bpe:
    """Merge ranks and added tokens of one byte-level BPE file (its JSON text)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.content = content
        self.vocab: dict[str, int] = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        number = self.vocab
        self.merges = {(number[a], number[b]): (rank, number[a + b]) for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [number[x] for x in byte_letters()]
        self.added = [t["content"] for t in spec.get("added_tokens", [])]


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many tokens remain of `symbols` once no ranked pair is left.

    Neighbours are kept in a linked list and ranked pairs in a heap.  The pair
    of lowest rank (leftmost on ties) merges first; entries whose symbols have
    changed since are skipped.  The count is the initial symbols minus merges.
    """
    size = left = len(symbols)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = []
    for i in range(size - 1):
        found = merges.get((symbols[i], symbols[i + 1]))
        if found:
            heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
    heapq.heapify(heap)
    while heap:
        _, i, a, b, merged = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= size or symbols[j] != b:
            continue
        symbols[i], symbols[j] = merged, -1
        k = after[i] = after[j]
        left -= 1
        if k < size:
            before[k] = i
            found = merges.get((merged, symbols[k]))
            if found:
                heapq.heappush(heap, (found[0], i, merged, symbols[k], found[1]))
        h = before[i]
        if h >= 0:
            found = merges.get((symbols[h], merged))
            if found:
                heapq.heappush(heap, (found[0], h, symbols[h], merged, found[1]))
    return left


class Stretches(dict):
    """Values by stretch, computed when first asked for; None where white space touches a space."""

    def __init__(self, value, size: int = MEMORY):
        super().__init__()
        self.value, self.size = value, size

    def __missing__(self, stretch: str):
        if len(self) >= self.size:
            self.clear()
        odd = not stretch or stretch[0].isspace() or stretch[-1].isspace()
        found = self[stretch] = None if odd else self.value(" " + stretch)
        return found


class TokenCounter:
    """Counts the tokens of whole texts; added tokens inside a text count as one each."""

    def __init__(self, content: str):
        self.bpe = Bpe(content)
        self.pieces = regex.compile(PIECES)
        self.split_added = regex.compile("|".join(map(regex.escape, self.bpe.added))) if self.bpe.added else None
        self.piece_sizes: dict[str, int] = {}
        self.stretches = Stretches(self.whole)

    def piece(self, piece: str) -> int:
        found = self.piece_sizes.get(piece)
        if found is None:
            if len(self.piece_sizes) >= MEMORY:
                self.piece_sizes.clear()
            ids = self.bpe.byte_ids
            found = merged_length([ids[b] for b in piece.encode()], self.bpe.merges)
            if len(piece) <= LONG_STRETCH:
                self.piece_sizes[piece] = found
        return found

    def whole(self, text: str) -> int:
        parts = self.split_added.split(text) if self.split_added else [text]
        return len(parts) - 1 + sum(sum(map(self.piece, self.pieces.findall(part))) for part in parts)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + sum(map(self.stretches.__getitem__, rest))
        except TypeError:  # white space beside a space: its split depends on what follows
            return self.whole(text)


class TokenEncoder:
    """Encodes whole texts to ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one worker per core
        bpe = Bpe(content)
        self.library = Tokenizer.from_str(content)
        # The same vocabulary in the encoder that is quicker on short strings; ids there are merge ranks.
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        added = {t: bpe.vocab.get(t, self.library.token_to_id(t)) for t in bpe.added}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in bpe.vocab.items() if token not in added}
        ordered = [merged for _, merged in bpe.merges.values()]
        if ordered != sorted(ordered):
            raise ValueError("this vocabulary does not number its tokens in merge order")
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.short = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
        self.added = set(added)
        self.stretches = Stretches(self.stretch)

    def stretch(self, text: str) -> bytes:
        if len(text) > LONG_STRETCH:
            return self.whole(text)
        return array("I", self.short.encode(text, allowed_special=self.added)).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self.stretch(first) + b"".join(map(self.stretches.__getitem__, rest))
        except TypeError:  # white space beside a space: its split depends on what follows
            return self.whole(text)
