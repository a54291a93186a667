"""Byte-level BPE as a transducer and as a prefix table.

Both classes rest on one property of BPE: a token sequence is the encoding of
its bytes exactly when every two neighbours in it are the encoding of *their*
bytes. So the encoding of a prefix never has to be redone: it is the encoding
of a shorter prefix plus one token that agrees with that prefix's last token.
"""

from __future__ import annotations

import base64
import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import regex

from stratus.llm.memos import droppable

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries after which a memo starts anew, so that a worker's memory stays bounded.
MEMO_ENTRIES = 200_000

#: Priority of a merge that does not happen.
NEVER = float("inf")


class Vocabulary:
    """Token ids by bytes, and the priority in which neighbours merge (lower first)."""

    def __init__(self, ids: dict[bytes, int], priority: Callable[[bytes, bytes], int | None], whole_pieces: bool, special: dict[str, int]):
        self.ids = ids
        self.priority = priority
        self.whole_pieces = whole_pieces
        self.special = special
        self.bytes_of = {i: b for b, i in ids.items()}
        self.openings = {b[:n] for b in ids for n in range(1, len(b))}
        self._fits: dict[tuple[int, int], bool] = {}
        self._grown: dict[int, tuple[list, list] | None] = {}
        self._split: dict[bytes, tuple[bytes, bytes]] = {}

    def merge(self, piece: bytes, stop: int = 1) -> list[bytes]:
        """The definition of BPE: merge the best-ranked neighbours, leftmost first, until none merge or `stop` parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [self.priority(a, b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for i, rank in enumerate(ranks):
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None or len(parts) <= stop:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.priority(parts[at - 1], parts[at])
            if at < len(ranks):
                ranks[at] = self.priority(parts[at], parts[at + 1])

    def _spines(self, token: int) -> tuple[list, list] | None:
        """How a token's first and last part grow while it is merged: parts with the priority of the merge that takes them.

        None for a token that merging its own bytes does not give.
        """
        if token not in self._grown:
            whole, first, last = self.bytes_of[token], [], []
            if self.merge(whole) != [whole]:
                self._grown[token] = None
            else:
                for spine, side in ((first, 0), (last, 1)):
                    part, taken = whole, NEVER
                    while True:
                        spine.append((part, taken))
                        if len(part) == 1:
                            break
                        halves = self._halves(part)
                        taken, part = self.priority(*halves), halves[side]
                    spine.reverse()
                self._grown[token] = (first, last)
        return self._grown[token]

    def _halves(self, part: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge completes a token."""
        if part not in self._split:
            self._split[part] = tuple(self.merge(part, 2))
        return self._split[part]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding (left < 0: the start).

        They can unless, at some time of their merging, the parts at the border
        would rather merge with each other than with their own neighbours.
        """
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= 4 * MEMO_ENTRIES:
                self._fits.clear()
            known = self._fits[left, right] = self._agree(left, right)
        return known

    def _agree(self, left: int, right: int) -> bool:
        after = self._spines(right)
        if left < 0 or after is None:
            return after is not None
        lefts, rights, i, j = self._spines(left)[1], after[0], 0, 0
        while True:
            (a, a_taken), (b, b_taken) = lefts[i], rights[j]
            across = self.priority(a, b)
            if across is not None and across < a_taken and across <= b_taken:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1


@droppable
@lru_cache(maxsize=2)
def rank_file(content: bytes) -> Vocabulary:
    """A vocabulary of lines ``base64(token) rank``; neighbours merge by the rank of their union."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return Vocabulary(ids, lambda a, b: ids.get(a + b), True, {})


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in JSON vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@droppable
@lru_cache(maxsize=2)
def merges_file(content: bytes) -> Vocabulary:
    """A vocabulary of a JSON tokenizer file with a byte-level BPE model; neighbours merge by the listed merges."""
    parsed, alphabet = json.loads(content), _byte_alphabet()
    raw = lambda token: bytes(alphabet[c] for c in token)
    special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
    ids = {raw(t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
    order = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
    return Vocabulary(ids, lambda a, b: order.get((a, b)), bool(parsed["model"].get("ignore_merges")), special)


class Memo(dict):
    """Results by piece. When full, it keeps the last generation's entries that are still asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self._older: dict = {}

    def __missing__(self, piece: str):
        if len(self) >= MEMO_ENTRIES:
            self._older = dict(self)
            self.clear()
        found = self._older.get(piece)
        if found is None:
            found = self.compute(piece, piece.encode())
        if len(piece) < 64:
            self[piece] = found
        return found


class Transducer(Memo):
    """Encodes pieces with a finite-state transducer that is determinised as it is used.

    A state is the set of places where the token now being read may have begun.
    Each place holds the bytes read since, the token before it, and the tokens
    decided up to it but not emitted. Tokens on which all places agree are
    emitted; how long that takes is bounded by the longest token. As a mapping,
    it gives the token ids of a piece of text.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self._reset()

    def _reset(self) -> None:
        start = ((b"", -1, ()),)
        self.numbers, self.places, self.arcs = {start: 0}, [start], [{}]

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Determinise one transition: the next state and the tokens it emits."""
        ids, fits, openings = self.vocabulary.ids, self.vocabulary.fits, self.vocabulary.openings
        after, decided = [], None
        for begun, last, waiting in self.places[state]:
            grown = begun + bytes((byte,))
            token = ids.get(grown)
            if decided is None and token is not None and fits(last, token):
                decided = (b"", token, (*waiting, token))
            if grown in openings:
                after.append((grown, last, waiting))
        after.append(decided)
        first, n = after[0][2], 0
        while n < len(first) and all(p[2][n : n + 1] == first[n : n + 1] for p in after):
            n += 1
        key = tuple((b, last, waiting[n:]) for b, last, waiting in after)
        to = self.numbers.setdefault(key, len(self.places))
        if to == len(self.places):
            self.places.append(key)
            self.arcs.append({})
        arc = self.arcs[state][byte] = (to, first[:n])
        return arc

    def compute(self, piece: str, raw: bytes) -> tuple[int, ...]:
        if len(self.places) >= MEMO_ENTRIES:
            self._reset()
        if self.vocabulary.whole_pieces and raw in self.vocabulary.ids:
            return (self.vocabulary.ids[raw],)
        state, out, arcs = 0, [], self.arcs
        for byte in raw:
            state, emitted = arcs[state].get(byte) or self._arc(state, byte)
            out += emitted
        return (*out, *self.places[state][-1][2])


class PrefixTable(Memo):
    """Token counts of every prefix of a piece, by dynamic programming over its bytes.

    As a mapping, it gives the number of tokens of a piece of text.
    """

    def prefixes(self, raw: bytes) -> list[int]:
        """counts[n] is the exact number of tokens of the first n bytes."""
        ids, fits, openings = self.vocabulary.ids, self.vocabulary.fits, self.vocabulary.openings
        last, counts, begins = [-1], [0], []
        for end in range(1, len(raw) + 1):
            begins.append(end - 1)
            found, still = False, []
            for begin in begins:
                part = raw[begin:end]
                if not found and (token := ids.get(part)) is not None and fits(last[begin], token):
                    last.append(token)
                    counts.append(counts[begin] + 1)
                    found = True
                if part in openings:
                    still.append(begin)
            begins = still
        return counts

    def compute(self, piece: str, raw: bytes) -> int:
        if piece in self.vocabulary.special or self.vocabulary.whole_pieces and raw in self.vocabulary.ids:
            return 1
        return self.prefixes(raw)[-1]


def _latin_split() -> tuple[Callable, Callable]:
    """The split pattern for texts of Latin letters only, in the faster standard module, and the test for such texts."""
    letters, numbers = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1", "0-9\xb2\xb3\xb9\xbc-\xbe"
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]").replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return re.compile(pattern).findall, re.compile("[\x00-\x1b\x20-\u02c1]*").fullmatch


def splitter(vocabulary: Vocabulary) -> Callable[[str], list[str]]:
    """Splits a text into pieces; special tokens' strings are pieces of their own."""
    anything = regex.compile(SPLIT_PATTERN).findall
    latin, is_latin = _latin_split()
    split = lambda text: latin(text) if is_latin(text) else anything(text)
    if not vocabulary.special:
        return split
    apart = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")

    def pieces(text: str) -> list[str]:
        if not any(s in text for s in vocabulary.special):
            return split(text)
        return [p for part in apart.split(text) for p in ([part] if part in vocabulary.special else split(part))]

    return pieces


def decode_stream(ids: Iterable[int], vocabulary: Vocabulary, chunk: int = 65_536) -> Iterator[str]:
    """Text of a token stream, chunk by chunk.

    A character may be spread over tokens of two chunks, so an incremental
    UTF-8 state machine carries its first bytes over. Bytes that are no UTF-8
    become U+FFFD.
    """
    ids, bytes_of, machine = iter(ids), vocabulary.bytes_of, codecs.getincrementaldecoder("utf-8")("replace")
    while part := b"".join(map(bytes_of.__getitem__, islice(ids, chunk))):
        yield machine.decode(part)
    yield machine.decode(b"", final=True)
