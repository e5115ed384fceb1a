"""Byte-pair-encoding vocabularies as finite-state transducers over arrays of text.

Two transducers work in cascade, both on whole batches of texts at once:

* The *splitter* cuts text into the words that merges never cross. It has nine
  states. Each chunk of text is reduced to a map from every start state to its
  end state; the maps are composed by a parallel prefix scan, and a second pass
  marks where words start.
* The *merge transducer* reads the bytes of a word. A transition carries the
  number of tokens that it adds to (or takes from) the count so far, so a word's
  token count is the sum along its path. States are compiled when first met.

A state of the merge transducer is the set of token beginnings that are still
open at the current byte, each with the token that ended just before it. That is
all that later bytes can depend on: a sequence of tokens is the encoding of its
bytes exactly when no two neighbours would have been merged across their border.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

from fleetlens.llm.workers import keep_between_tasks

END_OF_WORD = 256  # added to the last byte of a word when the vocabulary marks word ends
SYMBOLS = 512
NEVER = 1 << 60

# Characters as the splitter sees them. A space or other blank has a class of
# its own when a non-blank follows; an apostrophe when it opens a contraction.
BLANK, LAST_SPACE, LAST_BLANK, LETTER, NUMBER, OTHER, SHORT_FORM, LONG_FORM, BORDER = range(9)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8
CHUNK = 128
BATCH_CHARS = 250_000
CLASS_BLOCK = 1 << 14
# Longer words are walked one by one instead of in step with the others.
LONG_WORD = 4096
ONE_LETTER_FORMS = "stmd"
TWO_LETTER_FORMS = ("re", "ve", "ll")


@dataclass
class Vocabulary:
    """What the tasks need of a tokenizer file; small and of fixed size."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    special: dict[str, int]
    name: str
    char_classes: bytes = field(repr=False)

    @property
    def marks_word_ends(self) -> bool:
        return bool(self.word_end)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library.

    Supported are the two public layouts: one that keeps white space in front of
    words, and one that drops it, lower-cases and marks word ends.
    """
    with open(path, "rb") as file:
        content = file.read()
    spec = json.loads(content)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return Vocabulary(
        ids=model["vocab"],
        merges=merges,
        word_end=model.get("end_of_word_suffix") or "",
        special=special,
        name=hashlib.sha256(content).hexdigest(),
        char_classes=_char_classes(),
    )


def _char_classes() -> bytes:
    """Class of every code point, asked of the tokenizer library's own patterns."""
    from tokenizers import Regex, pre_tokenizers

    table = np.full(0x110000, OTHER, dtype=np.uint8)
    patterns = [(r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)]
    splitters = [
        (pre_tokenizers.Split(Regex(pattern), "removed", invert=True), kind)
        for pattern, kind in patterns
    ]
    for first in range(0, len(table), CLASS_BLOCK):  # the library needs much memory a character
        block = range(first, first + CLASS_BLOCK)
        every = "".join(chr(c) for c in block if not 0xD800 <= c < 0xE000)
        for splitter, kind in splitters:
            for run, _ in splitter.pre_tokenize_str(every):
                table[np.frombuffer(run.encode("utf-32-le"), dtype=np.uint32)] = kind
    return table.tobytes()


def _byte_chars() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _splitter_tables(keeps_blanks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Next state and 'a word starts here' for each state and character class."""
    step = np.zeros((16, 16), dtype=np.uint8)
    starts = np.ones((16, 16), dtype=bool)
    own = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    for state in range(STATES):
        step[state, BLANK] = IN_BLANKS
        starts[state, BLANK] = state != IN_BLANKS
        step[state, LAST_SPACE] = AFTER_SPACE if keeps_blanks else FRESH
        step[state, LAST_BLANK] = step[state, BORDER] = FRESH
        for kind, inside in own.items():
            joins = state in (inside, AFTER_SPACE)
            if kind == NUMBER and not keeps_blanks:
                inside, joins = FRESH, False  # digits stand alone
            if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
                inside, joins = (FRESH, ONE_LEFT)[state == TWO_LEFT], True
            step[state, kind], starts[state, kind] = inside, not joins
        for kind, left in ((SHORT_FORM, ONE_LEFT), (LONG_FORM, TWO_LEFT)):
            joins = state in (IN_OTHERS, AFTER_SPACE)
            step[state, kind] = IN_OTHERS if joins else left
            starts[state, kind] = not joins
    return step, starts


def _pack(node: int, before: int, count: int) -> int:
    """An open token beginning as one number, since there are very many of them."""
    return (node << 44) | ((before + 1) << 16) | (count + (1 << 15))


def _unpack(packed: int) -> tuple[int, int, int]:
    return packed >> 44, (packed >> 16 & 0xFFFFFFF) - 1, (packed & 0xFFFF) - (1 << 15)


class _Transitions:
    """Open-addressing hash table from (state, symbol) to (next state, tokens added)."""

    def __init__(self) -> None:
        self._resize(1 << 16)
        self.size = 0

    def _resize(self, capacity: int) -> None:
        self.keys = np.full(capacity, -1, dtype=np.int64)
        self.values = np.zeros(capacity, dtype=np.int64)
        self.shift = np.uint64(64 - capacity.bit_length() + 1)
        self.mask = capacity - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and the positions of keys that the table lacks."""
        slots = self._slots(keys)
        there = self.keys[slots]
        values = self.values[slots]
        open_ = np.flatnonzero(there != keys)
        missing = []
        while len(open_):
            absent = there[open_] == -1
            missing.append(open_[absent])
            open_ = open_[~absent]
            slots[open_] = (slots[open_] + 1) & self.mask
            there[open_] = self.keys[slots[open_]]
            values[open_] = self.values[slots[open_]]
            open_ = open_[there[open_] != keys[open_]]
        return values, np.concatenate(missing) if missing else open_

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 2 * (self.size + len(keys)) > len(self.keys):
            old = self.keys != -1
            keys = np.concatenate([self.keys[old], keys])
            values = np.concatenate([self.values[old], values])
            self._resize(1 << (3 * len(keys)).bit_length())
            self.size = 0
        self.size += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of keys that want one slot, one wins
            self.values[slots[free]] = values[free]
            lost = self.keys[slots] != keys
            keys, values, slots = keys[lost], values[lost], (slots[lost] + 1) & self.mask


class BpeTransducer:
    """Counts and ids of tokens for many texts at a time.

    ``max_states`` bounds the memory of compiled states; beyond it they are dropped
    and compiled again as texts need them.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int = 220_000) -> None:
        self.vocabulary = vocabulary
        self.max_states = max_states
        self.classes = np.frombuffer(vocabulary.char_classes, dtype=np.uint8)
        self.step, self.starts = _splitter_tables(not vocabulary.marks_word_ends)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self._read_merges()
        self._forget()

    def _read_merges(self) -> None:
        """Each token's symbols, and the tokens that it passes through at either edge."""
        vocabulary, end = self.vocabulary, self.vocabulary.word_end
        spelled: dict[int, tuple[int, ...]] = {}
        for char, byte in _byte_chars().items():
            if char in vocabulary.ids:
                spelled[vocabulary.ids[char]] = (byte,)
            if end and char + end in vocabulary.ids:
                spelled[vocabulary.ids[char + end]] = (byte + END_OF_WORD,)
        self.rank: dict[tuple[int, int], int] = {}
        self.made_at = dict.fromkeys(spelled, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            pair = vocabulary.ids[left], vocabulary.ids[right]
            token = vocabulary.ids[left + right]
            self.rank.setdefault(pair, rank)
            if token not in self.made_at:
                self.made_at[token], self.parts[token] = rank, pair
                spelled[token] = spelled[pair[0]] + spelled[pair[1]]
        self.child: dict[int, int] = {}  # node * SYMBOLS + symbol
        self.token_of, self.grows = [-1], [True]
        self.token_length = np.ones(max(vocabulary.ids.values()) + 1, dtype=np.int64)
        for token, symbols in spelled.items():
            self.token_length[token] = len(symbols)
            node = 0
            for symbol in symbols:
                self.grows[node] = True
                key = node * SYMBOLS + symbol
                if key not in self.child:
                    self.child[key] = len(self.token_of)
                    self.token_of.append(-1)
                    self.grows.append(False)
                node = self.child[key]
            self.token_of[node] = token
        self.edges: tuple[dict, dict] = ({}, {})

    def _forget(self) -> None:
        start = array("Q", [_pack(0, -1, 0)]).tobytes()
        self.pending, self.state_of = [start], {start: 0}
        self.last_token = [-1]
        self.table = _Transitions()
        self.single: dict[int, int] = {}
        self.borders: dict[int, bool] = {}  # left token * 2**32 + right token

    def _edge(self, token: int, side: int) -> list[int]:
        """Tokens that stand at one edge of ``token`` while it is being merged."""
        known = self.edges[side].get(token)
        if known is None:
            known = [token]
            while known[-1] in self.parts:
                known.append(self.parts[known[-1]][side])
            self.edges[side][token] = known = known[::-1]
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone."""
        border = left << 32 | right
        known = self.borders.get(border)
        if known is not None:
            return known
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            next_a = self.made_at[a[i + 1]] if i + 1 < len(a) else NEVER
            next_b = self.made_at[b[j + 1]] if j + 1 < len(b) else NEVER
            across = self.rank.get((a[i], b[j]), NEVER)
            # Equal merges go from left to right.
            if across < next_a and across <= next_b and across != NEVER:
                apart = False
                break
            if next_a == next_b == NEVER:
                apart = True
                break
            if next_a <= next_b:
                i += 1
            else:
                j += 1
        self.borders[border] = apart
        return apart

    def _compile(self, key: int) -> int:
        """Work out one transition: next state * 256 + tokens added + 128."""
        state, symbol = divmod(key, SYMBOLS)
        token, added, still_open = -1, 0, []
        for packed in array("Q", self.pending[state]):  # the longest beginning first
            node, before, count = _unpack(packed)
            child = self.child.get(node * SYMBOLS + symbol)
            if child is None:
                continue
            ended = self.token_of[child]
            if token < 0 <= ended and (before < 0 or self._stay_apart(before, ended)):
                token, added = ended, count + 1
            if self.grows[child]:
                still_open.append((child, before, count))
        beginnings = [_pack(n, t, c - added) for n, t, c in still_open]
        pending = array("Q", [*beginnings, _pack(0, token, 0)]).tobytes()
        target = self.state_of.setdefault(pending, len(self.pending))
        if target == len(self.pending):
            self.pending.append(pending)
            self.last_token.append(token)
        return target * 256 + added + 128

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        values, missing = self.table.get(keys)
        if len(missing):
            new, where = np.unique(keys[missing], return_inverse=True)
            compiled = np.array([self._compile(k) for k in new.tolist()], dtype=np.int64)
            self.table.put(new, compiled)
            values[missing] = compiled[where]
        return values

    def _words(self, text: str, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each word in ``text`` and its first character's class."""
        code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kind = self.classes[code]
        kind[borders] = BORDER
        n = len(kind)
        blank = kind == BLANK
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kind[1:] != BORDER))
        kind[last] = np.where(code[last] == 32, LAST_SPACE, LAST_BLANK)
        for at in np.flatnonzero(code == 39).tolist():
            if kind[at] != BORDER:
                if text[at + 1 : at + 2] and text[at + 1] in ONE_LETTER_FORMS:
                    kind[at] = SHORT_FORM
                elif text[at + 1 : at + 3] in TWO_LETTER_FORMS:
                    kind[at] = LONG_FORM
        chunks = -(-n // CHUNK)
        padded = np.full(chunks * CHUNK, BORDER, dtype=np.uint8)
        padded[:n] = kind
        columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        table = self.step.reshape(-1)
        maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], chunks, axis=1)
        for column in columns:
            maps = table[(maps << 4) | column]
        maps = maps.T
        reach = 1
        while reach < chunks:  # compose each chunk's map with those before it
            maps = np.concatenate(
                [maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)]
            )
            reach *= 2
        state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
        begins = np.empty((CHUNK, chunks), dtype=bool)
        flags = self.starts.reshape(-1)
        for i, column in enumerate(columns):
            at = (state << 4) | column
            begins[i] = flags[at]
            state = table[at]
        starts = np.flatnonzero(begins.T.reshape(-1)[:n])
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000).astype(np.int64)
        self._offsets = np.concatenate([[0], np.cumsum(width)])
        return starts, kind[starts]

    def _encode(
        self, texts: list[str], want_ids: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Token count of each text, and all ids in order."""
        if len(self.pending) > self.max_states or self.table.size > 4 * self.max_states:
            self._forget()
        text = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts, kinds = self._words(text, ends)
        symbols = np.frombuffer(text.encode("utf-8"), dtype=np.uint8).astype(np.int64)
        first = self._offsets[starts]
        lengths = np.diff(np.append(first, len(symbols)))
        keep = kinds != BORDER
        if self.vocabulary.marks_word_ends:
            keep &= kinds > LAST_BLANK
            symbols[(first + lengths - 1)[keep]] += END_OF_WORD
        first, lengths, starts = first[keep], lengths[keep], starts[keep]
        counts = np.zeros(len(first), dtype=np.int64)
        path = np.zeros(len(symbols), dtype=np.int64) if want_ids else None

        long = lengths >= LONG_WORD
        for word in np.flatnonzero(long).tolist():
            counts[word] = self._walk(symbols, int(first[word]), int(lengths[word]), path)
        short = np.flatnonzero(~long)
        order = short[np.argsort(lengths[short].astype(np.uint16), kind="stable")[::-1]]
        at, size = first[order], lengths[order]
        state = np.zeros(len(order), dtype=np.int64)
        total = np.zeros(len(order), dtype=np.int64)
        active = len(order)
        for k in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size[:active], -k, side="left"))
            here = at[:active] + k
            value = self._follow(state[:active] * SYMBOLS + symbols[here])
            state[:active] = value >> 8
            total[:active] += (value & 255) - 128
            if path is not None:
                path[here] = state[:active]
        counts[order] = total

        upto = np.concatenate([[0], np.cumsum(counts)])
        per_text = np.diff(upto[np.searchsorted(starts, np.concatenate([[0], ends]))])
        return per_text, None if path is None else self._ids(path, first + lengths, counts, upto)

    def _walk(self, symbols: np.ndarray, first: int, length: int, path: np.ndarray | None) -> int:
        state = count = 0
        for i, symbol in enumerate(symbols[first : first + length].tolist(), first):
            key = state * SYMBOLS + symbol
            value = self.single.get(key)
            if value is None:
                value = self.single[key] = self._compile(key)
            state = value >> 8
            count += (value & 255) - 128
            if path is not None:
                path[i] = state
        return count

    def _ids(
        self, path: np.ndarray, ends: np.ndarray, counts: np.ndarray, upto: np.ndarray
    ) -> np.ndarray:
        """Read the tokens back from each word's end."""
        last = np.array(self.last_token, dtype=np.int64)
        ids = np.empty(int(upto[-1]), dtype=np.uint32)
        at, slot, left = ends - 1, upto[1:] - 1, counts
        while len(at):
            token = last[path[at]]
            ids[slot] = token
            more = left > 1
            at, slot, left = (at - self.token_length[token])[more], slot[more] - 1, left[more] - 1
        return ids

    def _prepared(self, text: str) -> str:
        if self.vocabulary.marks_word_ends:
            # Letter by letter, so without the special case of a final sigma.
            return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text

    def _segments(self, texts: Iterable[str]) -> Iterator[tuple[int, str, int]]:
        """(text number, ordinary text, special token after it or -1)."""
        for i, text in enumerate(texts):
            begin = 0
            for found in self.special.finditer(text):
                special = self.vocabulary.special[found.group()]
                yield i, self._prepared(text[begin : found.start()]), special
                begin = found.end()
            yield i, self._prepared(text[begin:]), -1

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(texts), dtype=np.int64)
        for owner, special, counts, _ in self._batches(texts, False):
            np.add.at(total, owner, counts + (special >= 0))
        return total

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit numbers."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for owner, special, counts, ids in self._batches(texts, True):
            for i, s, part in zip(
                owner.tolist(), special.tolist(), np.split(ids, np.cumsum(counts)[:-1]), strict=True
            ):
                found[i].append(part)
                if s >= 0:
                    found[i].append(np.array([s], dtype=np.uint32))
        return [parts[0] if len(parts) == 1 else np.concatenate(parts) for parts in found]

    def _batches(self, texts: list[str], want_ids: bool) -> Iterator[tuple]:
        batch: list[tuple[int, str, int]] = []
        chars = 0
        for segment in self._segments(texts):
            batch.append(segment)
            chars += len(segment[1])
            if chars >= BATCH_CHARS:
                yield self._batch(batch, want_ids)
                batch, chars = [], 0
        if batch:
            yield self._batch(batch, want_ids)

    def _batch(self, batch: list[tuple[int, str, int]], want_ids: bool) -> tuple:
        owner, texts, special = zip(*batch, strict=True)
        counts, ids = self._encode(list(texts), want_ids)
        return np.array(owner), np.array(special), counts, ids


def transducer(vocabulary: Vocabulary) -> BpeTransducer:
    """This process's transducer for a vocabulary; tasks of one worker share it."""
    return keep_between_tasks(vocabulary.name, lambda: BpeTransducer(vocabulary))
