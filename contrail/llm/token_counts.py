"""Token counts of byte-level BPE vocabularies from a compiled finite-state transducer.

Byte-level BPE is a deterministic transduction: after reading a prefix of a word, everything that
later bytes can change is the last token of the encoding at each of the few preceding positions that
a longer token could still reach.  ``TokenTransducer`` numbers those situations as states and stores,
on every transition, how many tokens the byte adds (or takes back when a longer token replaces
shorter ones).  States are compiled the first time that a text reaches them.

Texts are counted in bulk.  The bytes of a batch are cut into chunks of equal length.  Words restart
the transducer, so a chunk maps any entry state to the same exit state from its first word start on;
only the bytes before it depend on the entry.  All chunks run side by side; a parallel prefix scan
composes the maps of chunks inside long words, and the heads run from their true entry states.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from contrail.session import ship_library

CHUNK = 128              # bytes that one lane of a bulk run reads
MAX_STATES = 250_000     # compiled states kept before the table starts afresh (half a KiB each)
RUN_BYTES = CHUNK << 15  # bytes read side by side, to bound memory
BATCH_CHARS = 2_000_000  # characters counted in one bulk run, to bound memory

_DEAD, _START = 0, 1
_BIAS = 32               # transitions hold next_state * 64 + emitted + 32; 0 means not compiled
_LETTER, _NUMBER, _SPACE, _END = 1, 2, 3, 4
# Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def char_classes(block: int = 1 << 10) -> np.ndarray:
    """Letter, number, white space or other (0) for every code point, as the tokenizers library has them.

    The library may know an older Unicode version than ``regex``, so it confirms each letter and number:
    a letter doesn't start a new word after a letter, nor a number after a number.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.zeros(0x110000, np.uint8)
    for kind, before, pattern in ((_LETTER, "a", r"\p{L}"), (_NUMBER, "1", r"\p{N}")):
        found = regex.findall(pattern, text)
        for low in range(0, len(found), block):
            points = found[low:low + block]
            joined = np.ones(3 * len(points), bool)
            joined[[at for _, (at, _) in split("".join(f"!{before}{c}" for c in points))]] = False
            classes[np.array([ord(c) for c in points])[joined[2::3]]] = kind
    classes[WHITE_SPACE] = _SPACE
    return classes


def word_starts(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """True at each code point where the vocabulary's split pattern starts a new word.

    ``ends`` are the positions of the terminators after each text.  The pattern needs no memory beyond
    the neighbouring characters: a word is a run of one class with at most one space before it, a run
    of white space leaves its last character to what follows, and 's 't 're 've 'm 'll 'd stand alone.
    """
    kind = classes[points]
    kind[ends] = _END
    n = len(points)
    before = np.concatenate(([_END], kind[:-1]))
    after = np.concatenate((kind[1:], [_END]))
    spaced = np.concatenate(([False], (points[:-1] == 32) & (kind[:-1] == _SPACE)))
    space = kind == _SPACE
    starts = np.where(space, (before != _SPACE) | (after < _SPACE), (kind != before) & ~spaced)
    starts |= kind == _END
    heads = np.flatnonzero((points == 39) & (before != 0) & ~spaced & (kind == 0))
    padded = np.concatenate((points, [0, 0]))
    first, second = padded[heads + 1], padded[heads + 2]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(heads), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    for found, length in ((heads[short], 2), (heads[long & ~short], 3)):
        for inside in range(1, length):
            starts[found + inside] = False
        starts[np.minimum(found + length, n - 1)] = True
    return starts


class TokenTransducer:
    """Counts the tokens that a byte-level BPE vocabulary gives, without making them."""

    def __init__(self, vocabulary: str, classes: bytes):
        self.classes = np.frombuffer(zlib.decompress(classes), np.uint8)
        spec = json.loads(vocabulary)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in self.special}
        self.beginnings = {t[:i] for t in self.tokens for i in range(len(t))}   # of longer tokens
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}
        self.columns, self.bytes = np.zeros(256, np.int64), []      # the table's columns: bytes met so far
        self.width = 128
        self.clear()

    def _to_columns(self, data: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(np.flatnonzero(np.bincount(data, minlength=256)), self.bytes)
        self.columns[new] = np.arange(len(self.bytes), len(self.bytes) + len(new))
        self.bytes += new.tolist()
        if len(self.bytes) > self.width:
            self.width = 256
            self.clear()
        return self.columns[data]

    def clear(self) -> None:
        """Forget all compiled states but the start; they are compiled again when needed."""
        self.table = np.zeros((MAX_STATES + 4096) * self.width, np.int32)
        self.table[:self.width] = _BIAS                  # the dead state stays dead and emits nothing
        start = (b"", (None,), (0,))
        self.states, self.numbers = [None, start], {start: _START}

    def encode(self, word: bytes) -> list[bytes]:
        """The tokens of one word by merging in rank order."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: bytes | None, token: bytes) -> bool:
        """Whether ``token`` can stand after ``last`` (None: at the start of a word) in an encoding."""
        known = self.pairs.get((last, token))
        if known is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.encode((last or b"") + token) == ([token] if last is None else [last, token])
            self.pairs[last, token] = known
        return known

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _compile(self, at: int) -> None:
        state, column = divmod(at, self.width)
        # A state: the longest end of the word so far that begins a longer token and, for each start that a
        # token still to come may have, the last token before it and the count there relative to now.
        seen, last, counts = self.states[state]
        seen += bytes((self.bytes[column],))
        for size in range(1, len(seen) + 1):
            token = seen[-size:]
            if token in self.tokens and self._follows(last[size - 1], token):
                break
        else:
            raise ValueError("the vocabulary lacks a token for a byte")
        emitted = counts[size - 1] + 1
        while seen not in self.beginnings:
            seen = seen[1:]
        live = [i for i in range(len(seen)) if seen[-i - 1:] in self.beginnings]
        after = (seen, (token, *(last[i] if i in live else b"" for i in range(len(seen)))),
                 (0, *(counts[i] - emitted if i in live else 0 for i in range(len(seen)))))
        number = self._number(after)
        if not -_BIAS <= emitted < _BIAS:
            raise ValueError("a byte changes the count by more than a transition can hold")
        self.table[at] = number * 64 + emitted + _BIAS

    def _step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = states * self.width + data
        found = self.table[at]
        if not found.all():
            for missing in np.unique(at[found == 0]).tolist():
                self._compile(missing)
                if len(self.states) >= MAX_STATES + 4096:
                    raise _TableFull
            found = self.table[at]
        return found >> 6, (found & 63) - _BIAS

    def _run(self, data: np.ndarray, starts: np.ndarray, entry: tuple) -> tuple[np.ndarray, tuple]:
        """Tokens emitted at each byte, and the state after the last whole chunk.

        ``starts`` marks the first byte of each word; ``entry`` is the state before the first byte.
        """
        lanes = -(-len(data) // CHUNK)
        size = lanes * CHUNK
        grid = np.zeros(size, np.int64)
        grid[:len(data)] = self._to_columns(data)
        first = np.ones(size, bool)
        first[:len(data)] = starts
        grid = np.ascontiguousarray(grid.reshape(lanes, CHUNK).T)
        first = np.ascontiguousarray(first.reshape(lanes, CHUNK).T)
        emitted = np.zeros((CHUNK, lanes), np.int8)
        state = np.zeros(lanes, np.int64)
        state[0] = self._number(entry)
        for i in range(CHUNK):
            state[first[i]] = _START
            state, emitted[i] = self._step(state, grid[i])
        # Bytes before a chunk's first word start need the exit state of the chunk before.
        heads = np.where(first.any(0), first.argmax(0), CHUNK)
        heads[0] = 0
        self._scan(grid, heads == CHUNK, state)
        waiting = np.argsort(-heads, kind="stable")[:np.count_nonzero(heads)]
        now, lengths = state[waiting - 1], heads[waiting]
        for i in range(int(heads.max())):
            k = int(np.searchsorted(-lengths, -i))       # lanes whose head is longer than i
            now[:k], emitted[i, waiting[:k]] = self._step(now[:k], grid[i, waiting[:k]])
        return emitted.T.reshape(-1)[:len(data)], self.states[state[-1]]

    def _scan(self, grid: np.ndarray, inside: np.ndarray, state: np.ndarray) -> None:
        """Set the exit ``state`` of each chunk that lies wholly ``inside`` a word.

        Every distinct chunk gets a map from the entry states that it may meet to exit states.  The maps grow
        side by side: each starts from the known entries and a guess, and every exit becomes an entry of the
        chunks that follow somewhere.  Few are ever added, since encodings soon fall into step whatever came
        before, unless the text repeats itself, and then its chunks do too.  A parallel prefix scan composes
        the maps along each word.
        """
        rows = np.flatnonzero(inside)
        if not len(rows):
            return
        known = ~inside[rows - 1]
        entry = np.where(known, state[rows - 1], _START)
        chunks = np.ascontiguousarray(grid[:, rows].T.astype(np.uint8)).view(f"V{CHUNK}").ravel()
        _, sample, chunk = np.unique(chunks, return_index=True, return_inverse=True)
        linked = np.flatnonzero(np.diff(rows) == 1)
        before, after = np.unique(np.stack((chunk[linked], chunk[linked + 1])), axis=1)

        base = 1 << 32                                   # a key is a chunk and an entry state
        new = np.unique(chunk * base + entry)
        entries, exits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(new):
            which, now = np.divmod(new, base)
            for i in range(CHUNK):
                now, _ = self._step(now, grid[i, rows[sample[which]]])
            entries, exits = np.append(entries, new), np.append(exits, now)
            low, high = np.searchsorted(before, which), np.searchsorted(before, which, "right")
            ends = np.cumsum(high - low)
            links = np.arange(ends[-1]) + np.repeat(high - ends, high - low)
            new = np.setdiff1d(after[links] * base + np.repeat(now, high - low), entries)
        order = np.argsort(entries)
        entries, exits = entries[order], exits[order]

        # maps[r, k]: the number of the next row's entry that follows from entry k of row r.
        offsets = np.searchsorted(entries, np.arange(len(sample)) * base)
        width = int(np.diff(np.append(offsets, len(entries))).max())
        first, following = offsets[chunk], np.append(chunk[1:], 0)
        left = exits[np.minimum(first[:, None] + np.arange(width), len(exits) - 1)]
        maps = np.searchsorted(entries, following[:, None] * base + left) - offsets[following][:, None]
        maps = np.clip(maps, 0, width - 1)               # places without an entry are never looked up
        number = np.searchsorted(entries, chunk * base + entry) - first
        maps[known] = np.take_along_axis(maps[known], number[known, None], 1)     # whatever came before
        reach = 1
        while reach < len(rows):
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
            reach *= 2
        state[rows] = exits[first + np.where(known, number, np.append(0, maps[:-1, 0]))]

    def _emitted(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens emitted at each byte, in runs that fit memory and the table of states."""
        out, entry = np.empty(len(data), np.int8), self.states[_START]
        at, size = 0, RUN_BYTES
        while at < len(data):
            part = slice(at, at + size)
            try:
                out[part], entry = self._run(data[part], starts[part], entry)
                at, size = at + size, min(2 * size, RUN_BYTES)
            except _TableFull:
                self.clear()
                size = max(min(size, len(data) - at) // CHUNK // 2, 1) * CHUNK
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Token count of each text; special strings inside texts count as one token each."""
        counts = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            pieces = [text]
            for special in self.special:
                if special in text:
                    pieces = [p for piece in pieces for p in piece.split(special)]
            counts[i] += len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        if not parts:
            return counts
        joined = "\0".join(parts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        data = np.frombuffer(joined.encode(), np.uint8)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        starts = np.zeros(len(data), bool)
        starts[leads[word_starts(points, ends, self.classes)]] = True
        if len(self.states) >= MAX_STATES:
            self.clear()
        emitted = self._emitted(data, starts)
        emitted[leads[ends]] = 0
        np.add.at(counts, owner, np.add.reduceat(emitted.astype(np.int64), np.concatenate(([0], leads[ends][:-1]))))
        return counts


class _TableFull(Exception):
    pass


@lru_cache(maxsize=2)
def transducer(vocabulary: str, classes: bytes) -> TokenTransducer:
    """The transducer of a vocabulary's JSON text, one for each Python worker."""
    return TokenTransducer(vocabulary, classes)


@lru_cache(maxsize=1)
def packed_classes() -> bytes:
    """``char_classes`` compressed to a few kilobytes, to send along with tasks."""
    return zlib.compress(char_classes().tobytes())


def bounded_runs(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, as many at a time as stay within ``limit`` characters (one at least)."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with column ``out``: the number of tokens that ``vocabulary`` gives for each whole text.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer file.  A null text counts as empty and
    has 0 tokens; repeated rows are counted each on their own; an empty table stays empty.  An existing
    column named ``out`` is replaced.
    """
    ship_library(docs.sparkSession)
    classes = packed_classes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(vocabulary, classes)
        for batch in batches:
            runs = [machine.count(run) for run in bounded_runs(batch.fillna("").tolist())]
            yield pd.Series(np.concatenate(runs) if runs else np.zeros(0, np.int64))

    return docs.withColumn(out, count(F.col(text)))
