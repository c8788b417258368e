"""Encode and decode whole corpora with a word-level BPE vocabulary, reusing work on repeated text.

Texts are cut where a rolling hash of the last characters says so, which puts the cuts of copied
passages at the same places in every document.  Each distinct chunk is encoded once in a task.  A cut
may split a word, so a chunk keeps only its inner words encoded; across a join, the text between the
nearest white space on both sides is encoded anew.  There the encodings agree exactly, since the
vocabulary drops white space and never joins what stands on either side of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from contrail.llm.token_counts import byte_symbols
from contrail.llm.words import mix
from contrail.session import ship_library

WINDOW = 8                # characters that decide about a cut
CUT_MASK = 0x1FF          # a cut every 512 characters on average
CACHED_WORDS = 100_000    # bounds of the worker's caches
CACHED_CHARS = 4_000_000
ROWS = 200                # documents encoded before they are handed on

# Words of visible ASCII and accented Latin characters without "<|", and the vocabulary's split pattern
# for them in lower case.  These characters have no other normal form.
PLAIN = re.compile(r"(?:(?!<\|)[!-~À-ÖØ-öø-ſ])*")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
BYTE_SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}


# Consecutive words: the number of tokens, their ids and their decoded text, both written out.
Encoded = tuple[int, str, str]


def cut_points(text: str) -> list[int]:
    """Where the rolling hash cuts the text, its start and end included."""
    if len(text) <= WINDOW:
        return [0, len(text)]
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    rolling = np.zeros(len(points) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        rolling = rolling * np.uint64(0x100000001B3) + points[i:i + len(rolling)]
    cuts = np.flatnonzero((mix(rolling) & np.uint64(CUT_MASK)) == 0) + WINDOW
    return [0, *cuts[cuts < len(text)].tolist(), len(text)]


class Codec:
    """Encodes texts with a vocabulary's JSON, as the tokenizers library does on each whole text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words: dict[str, Encoded] = {}
        self.chunks: dict[str, tuple[str, Encoded, str] | None] = {}
        self.cached = 0

    def rest(self) -> None:
        """Give back what an idle worker would hold: its caches, and memory that Arrow keeps for later batches."""
        self.words.clear()
        self.chunks.clear()
        self.cached = 0
        pa.default_memory_pool().release_unused()

    def _encode_new(self, word: str) -> Encoded:
        if PLAIN.fullmatch(word):      # nothing to normalise and no special string: merge its parts directly
            parts = PLAIN_PARTS.findall(word.lower())
            if not word.isascii():
                parts = [part.encode().decode("latin-1").translate(BYTE_SYMBOLS) for part in parts]
            tokens = [t for part in parts for t in self.model.tokenize(part)]
            return (len(tokens), " ".join([str(t.id) for t in tokens]), " ".join([t.value for t in tokens]))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return (len(ids), " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False))

    def encode_words(self, words: list[str]) -> Encoded:
        """Encode pieces of text that white space separates, each distinct one once."""
        known = self.words
        missing = [w for w in dict.fromkeys(words) if w not in known]
        if missing:
            if len(known) > CACHED_WORDS:
                known.clear()
                missing = list(dict.fromkeys(words))
            for word in missing:
                known[word] = self._encode_new(word)
        return join_encoded([known[w] for w in words])

    def _chunk(self, chunk: str) -> tuple[str, Encoded, str] | None:
        """The unfinished word at the start, the encoded inner words and the unfinished word at the end.

        None if the chunk has no white space, and so lies within one word.
        """
        if chunk not in self.chunks:
            self.cached += len(chunk)
            if self.cached > CACHED_CHARS:
                self.chunks.clear()
                self.cached = len(chunk)
            head, *inner = chunk.replace("\n", " ").split(" ")
            self.chunks[chunk] = (head, self.encode_words(inner[:-1]), inner[-1]) if inner else None
        return self.chunks[chunk]

    def encode(self, text: str) -> Encoded:
        cuts, parts, open_word = cut_points(text), [], ""
        for start, end in zip(cuts, cuts[1:]):
            found = self._chunk(text[start:end])
            if found is None:
                open_word += text[start:end]
                continue
            head, inner, tail = found
            parts += [self.encode_words([open_word + head]), inner]
            open_word = tail
        return join_encoded([*parts, self.encode_words([open_word])])


def join_encoded(parts: list[Encoded]) -> Encoded:
    sizes, ids, decoded = zip(*parts) if parts else ((), (), ())
    if 0 in sizes:
        ids, decoded = [i for i in ids if i], [d for n, d in zip(sizes, decoded) if n]
    return sum(sizes), " ".join(ids), " ".join(decoded)


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary's JSON text, one for each Python worker."""
    return Codec(vocabulary)


def encode_decode(docs: DataFrame, vocabulary: str, text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` (the token ids) and ``decoded`` (their text) for each whole text.

    ``vocabulary`` is the JSON text of a tokenizer file whose split drops white space and that has no
    decoder, so that decoded tokens are joined by spaces.  With ``digests``, the SHA-256 of the ids (in
    decimal, joined by spaces) and of the decoded text come instead, as ``ids_sha256`` and
    ``decoded_sha256``, and the ids never leave the worker.

    A null text counts as empty: no ids and "" as its decoded text.  Repeated rows are encoded each, an
    empty table stays empty, and existing columns with the added names are replaced.
    """
    ship_library(docs.sparkSession)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]
    kinds = [pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string()]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):       # ids and decoded texts are larger than their texts
                part = batch.slice(start, ROWS)
                rows = [own.encode(t or "") for t in part.column(text).to_pylist()]
                if digests:
                    rows = [(n, sha256(i.encode()).hexdigest(), sha256(d.encode()).hexdigest()) for n, i, d in rows]
                else:
                    rows = [(n, np.array(i.split(), np.int32), d) for n, i, d in rows]
                new = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *names])
        own.rest()

    schema = StructType([*kept.schema.fields, StructField(names[0], LongType()),
                         StructField(names[1], StringType() if digests else ArrayType(IntegerType())), StructField(names[2], StringType())])
    return kept.mapInArrow(run, schema)
