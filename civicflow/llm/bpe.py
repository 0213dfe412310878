"""Byte-pair encoding as a streaming transducer, and its decoder.

A byte-pair encoder applies the merge of lowest rank first, so what happens at
one place depends on text to its right only through merges of ever lower rank.
``MergeTable.lookahead`` follows those chains through the merge list and gives
the number of symbols after which no later input can change a token. Long
pretokens are therefore encoded in a sliding buffer: tokens further than that
from the buffer's end are emitted, the rest waits. Memory does not grow with
the text; short pretokens fit the buffer and are encoded in one go and cached.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import DataFrame

from civicflow.llm.common import map_batches, texts_of

BYTE_PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Single blanks between visible characters: no pretoken reaches across them.
BLANK_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
IRREGULAR_BLANKS = re.compile(r"\s | \s|^ | $")

#: Bytes of a pretoken that is merged without a heap, and the rank of pairs that never merge.
SHORT, NEVER = 48, 1 << 30

#: Separators that ``str.split`` takes for white space and the vocabularies do not.
SEPARATORS = re.compile("[\x1c-\x1f]")

#: Entries of a worker's cache; it starts anew when full.
CACHE_ENTRIES = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and ranked merges of a tokenizer file, keyed by token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.first = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        pairs = []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
            pairs.append((left, right))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of_symbol = {s: b for b, s in enumerate(symbols)}
        self.bytes_of = {i: bytes(of_symbol[c] for c in t.removesuffix(suffix)) if t not in self.special else t.encode()
                         for t, i in vocab.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(pairs)

    def encode(self, data: bytes) -> Iterable[int]:
        """Token ids of one pretoken, each emitted once no later byte can change it."""
        return self._merge(data) if len(data) <= SHORT else self._stream(data)

    def _stream(self, data: bytes) -> Iterator[int]:
        window, start = 8 * self.lookahead, 0
        while len(data) - start > window:
            done = start
            for token in self._merge_long(data[start:start + window], ended=False):
                size = len(self.bytes_of[token])
                if done + size > start + window - self.lookahead:
                    break
                done += size
                yield token
            start = done
        yield from self._merge_long(data[start:], ended=True)

    def _merge(self, data: bytes) -> list[int]:
        """Merge a short pretoken by scanning its pairs for the lowest rank."""
        rank_of, tokens = self.ranks.get, [self.first[b] for b in data]
        tokens[-1:] = [self.last[b] for b in data[-1:]]
        ranks = [rank_of(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            tokens[at:at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), NEVER)
        return tokens

    def _merge_long(self, data: bytes, ended: bool) -> list[int]:
        """The same with a heap of pairs and linked tokens."""
        rank_of, tokens, n = self.ranks.get, [self.first[b] for b in data], len(data)
        if ended and data:
            tokens[-1] = self.last[data[-1]]
        after, before, gone = list(range(1, n + 1)), list(range(-1, n - 1)), -1
        heap = [(rank, i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (rank := rank_of(pair, NEVER)) != NEVER]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if tokens[at] == gone or right >= n or rank_of((tokens[at], tokens[right])) != rank:
                continue
            tokens[at], tokens[right], after[at] = self.merged[rank], gone, after[right]
            for left in (before[at], at):
                if left >= 0 and after[left] < n:
                    before[after[left]] = left
                    if (rank := rank_of((tokens[left], tokens[after[left]]), NEVER)) != NEVER:
                        heapq.heappush(heap, (rank, left))
        return [t for t in tokens if t != gone]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols right of a token that can still decide whether it forms.

    A merge can only be pre-empted by one of lower rank that starts with a
    suffix of its text; what that one needs on its right depends again on
    merges of still lower rank. The longest such chain bounds the influence.
    The longest token is added for the token that is still growing.
    """
    reach: dict[str, int] = {}
    most = longest = 1
    for left, right in merges:
        text = left + right
        chain = len(right) + max((reach.get(text[i:], 0) for i in range(len(text))), default=0)
        reach[left] = max(reach.get(left, 0), chain)
        most, longest = max(most, chain), max(longest, len(text))
    return most + longest


class Encoder(dict):
    """Whole texts to packed ids; maps a stretch of text to its ids.

    Stretches are what lies between blanks, so that a text is split fast and
    most of it is looked up. Their pretokens are remembered too.
    """

    pattern = BYTE_PRETOKENS

    def __init__(self, path: str):
        super().__init__()
        self.table = MergeTable(path)
        self.pretokens: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")")
        self.marks = [t[:2] for t in self.table.special]

    def __missing__(self, stretch: str) -> bytes:
        packed = self._pack(self._whole(stretch))
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = packed
        return packed

    def forget(self) -> None:
        """Empty the cache, so that an idle worker holds no more than the vocabulary."""
        self.clear()
        self.pretokens.clear()

    def _whole(self, stretch: str) -> str:
        return stretch

    def _pack(self, text: str) -> bytes:
        known, out, tokens = self.pretokens, [], self.pattern.findall(text)
        if len(tokens) == 1 and len(text) <= 64:  # the stretch itself is remembered
            return known.get(tokens[0]) or array("I", self.table.encode(tokens[0].encode())).tobytes()
        for token in tokens:
            ids = known.get(token)
            if ids is None:
                ids = array("I", self.table.encode(token.encode())).tobytes()
                if len(known) >= CACHE_ENTRIES:
                    known.clear()
                if len(token) <= 64:
                    known[token] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids as packed unsigned 32-bit integers; special tokens in the text are kept whole."""
        if any(m in text for m in self.marks):
            parts = self.special.split(text)
            return b"".join(struct.pack("=I", self.table.special[p]) if i % 2 else self._encode(p)
                            for i, p in enumerate(parts))
        return self._encode(text)


class ByteEncoder(Encoder):
    """For byte-level vocabularies, where a word's blank belongs to it; also decodes."""

    def _whole(self, stretch: str) -> str:
        return " " + stretch

    def _encode(self, text: str) -> bytes:
        first, *rest = BLANK_BETWEEN.split(text) if IRREGULAR_BLANKS.search(text) else text.split(" ")
        return self._pack(first) + b"".join(map(self.__getitem__, rest))

    def decode(self, packed: bytes, step: int = 65_536) -> Iterator[str]:
        """Text of packed ids, piece by piece; a character may span tokens and pieces."""
        state, ids = codecs.getincrementaldecoder("utf-8")("replace"), memoryview(packed).cast("I")
        for at in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.table.bytes_of.__getitem__, ids[at:at + step])))
        yield state.decode(b"", True)


class WordEncoder(Encoder):
    """For lower-case vocabularies with word ends, where white space only separates."""

    pattern = WORD_PRETOKENS

    def _encode(self, text: str) -> bytes:
        if not text.isascii():
            # The vocabulary's rule lower-cases character by character, also a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if SEPARATORS.search(text):
            return self._pack(text)
        return b"".join(map(self.__getitem__, text.split()))


_ENCODERS: dict[tuple[type, str], object] = {}


def encoder(kind: type, path: str):
    """The worker's encoder for a vocabulary file. Tasks ``forget`` its cache at their end, the vocabulary stays."""
    if (kind, path) not in _ENCODERS:
        _ENCODERS[kind, path] = kind(path)
    return _ENCODERS[kind, path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned
    32-bit) and ``decoded``. A null text counts as empty and gives no ids and
    an empty text; repeated rows and null ids are returned as they come.
    ``vocabulary`` is a byte-level tokenizer file that every executor can open.
    """
    def start():
        bpe = encoder(ByteEncoder, vocabulary)

        def work(batch):
            if batch is None:
                return bpe.forget()
            for part in slices(batch):
                ids = [bpe.encode(t) for t in texts_of(part)]
                yield {"doc_id": part.column("doc_id"), "n_tokens": [len(i) // 4 for i in ids], "ids": ids,
                       "decoded": ["".join(bpe.decode(i)) for i in ids]}
        return work

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, n_tokens long, ids binary, decoded string", at_end=True)


def slices(batch, rows: int = 256):
    """Pieces of a batch, so that results of long texts do not pile up."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``encode_documents`` with SHA-256 digests in place of ids and decoded text."""
    def start():
        bpe = encoder(ByteEncoder, vocabulary)

        def work(batch):
            if batch is None:
                return bpe.forget()
            rows = []
            for text in texts_of(batch):
                ids, decoded = bpe.encode(text), hashlib.sha256()
                for piece in bpe.decode(ids):
                    decoded.update(piece.encode())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            n, ids, decoded = zip(*rows)
            yield {"doc_id": batch.column("doc_id"), "n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}
        return work

    return map_batches(docs.select("doc_id", "text"), start,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", at_end=True)
