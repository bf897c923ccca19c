"""Byte-pair encoding and decoding with a public tokenizer file.

A word is encoded by dynamic programming over its prefixes. Every prefix of a
word has exactly one last token, because the encoding of a prefix that ends at
a token border is the beginning of the whole encoding. An automaton over the
vocabulary lists the tokens that end at each position; the one that is
compatible with the last token before it is stored, and following these tokens
back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tradeshare.llm.text import columns_of

END = 0x1000  # added to the last character of a word, whose symbols differ from inner ones
NONE = -1
CACHED = 400_000  # entries that a cache may hold before it starts anew
# Characters on which Unicode versions or definitions of white space differ.
UNSETTLED = re.compile("[\x1c-\x1f\u0558-\U0010ffff]")


class Codec:
    """Encoder and decoder for a tokenizer file whose model is BPE with an end-of-word suffix."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.library = Tokenizer.from_str(definition)
        suffix = model["end_of_word_suffix"]
        self.names = {i: s for s, i in model["vocab"].items()}
        self.added = {a["content"]: a["id"] for a in parsed["added_tokens"]}
        self.names |= {i: s for s, i in self.added.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.byte_names = dict(enumerate(_byte_names()))

        vocab = model["vocab"]
        self.rank = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for k, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocab[left], vocab[right])
            made = vocab[left + right]
            self.merged[pair], self.parts[made], self.rank[made] = made, pair, k
        self.pairs: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

        self.automaton = ahocorasick.Automaton()
        reachable: dict[int, bool] = {}
        for name, token in sorted(vocab.items(), key=lambda x: self.rank[x[1]]):
            pair = self.parts.get(token)
            reachable[token] = pair is None or reachable[pair[0]] and reachable[pair[1]] and self._compatible(*pair, self.rank[token])
            if reachable[token]:
                symbols = name[: -len(suffix) - 1] + chr(ord(name[-len(suffix) - 1]) + END) if name.endswith(suffix) and name != suffix else name
                self.automaton.add_word(symbols, (token, len(symbols)))
        self.automaton.make_automaton()

    def _compatible(self, left: int, right: int, bound: int) -> bool:
        """Whether no merge ranked below ``bound`` joins what meets at the border of two tokens.

        The merges that built both tokens are undone, latest first. Before each
        of them, the parts at the border must not have been a better merge. Of
        equal merges the leftmost comes first.
        """
        while True:
            made = self.merged.get((left, right))
            if made is not None and self.rank[made] < bound:
                return False
            if self.rank[left] > self.rank[right]:
                bound, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                bound, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.byte_names)
        size = len(symbols)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + END)
        last, starts = [NONE] * (size + 1), [0] * (size + 1)
        for end, (token, length) in self.automaton.iter(symbols):
            end += 1
            if last[end] == NONE and (length == end or last[end - length] != NONE and self._fits(last[end - length], token)):
                last[end], starts[end] = token, end - length
        ids = []
        while size:
            ids.append(last[size])
            size = starts[size]
        return array("I", reversed(ids)).tobytes()

    def _fits(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._compatible(left, right, len(self.rank))
        return known

    def _joined(self, words: list[str]) -> bytes:
        for word in words:
            if word not in self.cache:
                self.cache[word] = self._encode_word(word)
        return b"".join(map(self.cache.__getitem__, words))

    def _encode_piece(self, text: str) -> bytes:
        if UNSETTLED.search(text):
            normal = self.library.normalizer.normalize_str(text)
            return self._joined([normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)])
        # No word crosses white space, so what stands between is looked up as a whole.
        chunks = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        for chunk in set(chunks).difference(self.chunks):
            self.chunks[chunk] = self._joined(self.words.findall(chunk))
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as unsigned 32-bit integers."""
        for held in (self.cache, self.chunks, self.pairs):
            if len(held) > CACHED:
                held.clear()
        pieces = self.specials.split(text) if self.specials else [text]
        packed = [self.added[p].to_bytes(4, "little") if p in self.added else self._encode_piece(p) for p in pieces]
        return np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids joined by one space, as a file without a decoder section asks for."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class SharedCodec:
    """A codec that workers build once from the broadcast text of the tokenizer file."""

    built: dict[str, Codec] = {}

    def __init__(self, docs: DataFrame, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self.key = hashlib.sha256(definition.encode()).hexdigest()
        self.definition = docs.sparkSession.sparkContext.broadcast(definition)

    @cached_property
    def codec(self) -> Codec:
        if self.key not in self.built:
            self.built[self.key] = Codec(self.definition.value)
        return self.built[self.key]

    def __getstate__(self) -> dict:
        return {"key": self.key, "definition": self.definition}


def _per_text(docs: DataFrame, path: str, schema: str, row: Callable[[Codec, str], tuple], *carry: str) -> DataFrame:
    shared = SharedCodec(docs, path)
    types = docs.select(*carry).schema
    full = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in types), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.codec
        for *carried, texts in columns_of(batches, *carry, "text"):
            for k in range(0, len(texts), 500):
                made = zip(*[row(codec, t or "") for t in texts[k : k + 500].to_pylist()], strict=True)
                yield pa.RecordBatch.from_arrays([*(c[k : k + 500] for c in carried), *map(pa.array, made)], names)

    names = [*carry, *(part.split()[0] for part in schema.split(", "))]
    return docs.select(*carry, "text").mapInArrow(run, full)


def encode_documents(docs: DataFrame, path: str, *carry: str) -> DataFrame:
    """Encode every whole text: the ``carry`` columns, ``n_tokens`` and ``ids``.

    ``path`` is a tokenizer file with a BPE model. The ids are those of its own
    library without added special tokens; special tokens written in a text keep
    their id. Null and empty texts have no tokens. Each row is encoded by
    itself, so repeated rows and ids do no harm.
    """
    return _per_text(docs, path, "n_tokens long, ids array<int>", lambda codec, t: (len(ids := codec.encode(t)), ids.view("<i4")), *carry)


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Per row: ``doc_id, n_tokens, ids_sha256`` of the ids as little-endian
    unsigned 32-bit integers, and ``decoded_sha256`` of the decoded UTF-8 text.
    Rows are treated as by ``encode_documents``.
    """

    def row(codec: Codec, text: str) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return _per_text(docs, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", row, "doc_id")
