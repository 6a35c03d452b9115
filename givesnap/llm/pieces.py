"""Encode texts with a SentencePiece BPE model by matching pieces in a suffix array.

The different words of a batch are written one after the other and indexed by a
suffix array. A binary search for each piece of the vocabulary gives the range
of its occurrences; each occurrence is an edge from its first to its last
character. Edges are relaxed by position: a piece may follow the last piece of
the text before it only if merging would have kept the two apart. Exactly one
path to each position passes, and it is what merging pairs step by step gives.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.tables import read

SPACE = "▁"
#: Characters of text that are split into words at a time.
BATCH = 1 << 20
#: Characters of different words in one suffix array.
INDEXED = 1 << 18
#: Different words that a task remembers before it starts anew.
REMEMBERED = 250_000
ID_BITS = 20
CACHE_BITS = 20


def merge_pairs(text: str, ranks: dict[str, tuple[int, int]]) -> tuple[list[str], tuple[str, str] | None]:
    """The pieces that greedy merging leaves of a text, and the last pair merged.

    The pair whose union has the best rank merges first, the leftmost of equals.
    """
    parts: list[str | None] = list(text)
    before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
    heap: list[tuple[int, int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j >= 0 and (both := parts[i] + parts[j]) in ranks:
            heapq.heappush(heap, (ranks[both][1], i, j, both))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    last = None
    while heap:
        _, i, j, both = heapq.heappop(heap)
        if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != both:
            continue
        last = (parts[i], parts[j])
        parts[i], parts[j], after[i] = both, None, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [p for p in parts if p is not None], last


@dataclass
class Vocabulary:
    """The pieces of a model and how merging builds them."""

    ranks: dict[str, tuple[int, int]]  # piece: id and merge rank
    bytes_from: int  # id of the byte 0
    spelled: list[bytes]  # what each id stands for
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)
    time: np.ndarray = field(init=False)  # the latest rank needed to build a piece
    pairs: np.ndarray = field(init=False)
    pair_ranks: np.ndarray = field(init=False)
    built: list[str] = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.spelled)
        self.left, self.right, self.time = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        self.built = []
        for piece in sorted(self.ranks, key=len):
            own, rank = self.ranks[piece]
            parts, last = merge_pairs(piece, self.ranks)
            if len(parts) > 1:
                continue  # merging never arrives at this piece
            self.built.append(piece)
            if last:
                a, b = (self.ranks[p][0] for p in last)
                self.left[own], self.right[own], self.time[own] = a, b, max(rank, self.time[a], self.time[b])
        whole = set(self.built)
        pairs = {
            self.ranks[p[:i]][0] << ID_BITS | self.ranks[p[i:]][0]: rank
            for p, (_, rank) in self.ranks.items()
            for i in range(1, len(p))
            if p[:i] in whole and p[i:] in whole
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], np.int64)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps piece a and the piece b after it apart.

        Both are taken apart again, the later built first. They would have
        merged across their border if at some time the parts next to it form a
        pair that ranks before the merge that took one of them up.
        """
        apart = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            key = a << ID_BITS | b
            found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            when = np.maximum(self.pair_ranks[found], np.maximum(self.time[a], self.time[b]))
            merged = (self.pairs[found] == key) & (2 * when < limit)
            apart[at[merged]] = False
            first = self.time[a] > self.time[b]  # of equals the left one is older
            limit = np.where(first, 2 * self.time[a], 2 * self.time[b] + 1)  # of equal merges the left one goes first
            go = ~merged & (limit >= 0)
            a, b = np.where(first, self.right[a], a)[go], np.where(first, b, self.left[b])[go]
            at, limit = at[go], limit[go]
        return apart


def load_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a BPE model that marks spaces and leaves texts as they are otherwise."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    order = {s: r for r, s in enumerate(sorted({-model.get_score(i) for i in plain}))}
    spelled = [names[i].replace(SPACE, " ").encode() for i in ids]
    for i in ids:
        if model.is_byte(i):
            spelled[i] = bytes([int(names[i][1:-1], 16)])
        elif model.is_control(i):
            spelled[i] = b""
    return Vocabulary({names[i]: (i, order[-model.get_score(i)]) for i in plain}, model.piece_to_id("<0x00>"), spelled)


class Encoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = v = vocabulary
        known = sorted({c for p in v.ranks for c in p})
        self.codes = np.zeros(0x110000, np.uint16)  # 0: ends a word
        self.codes[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        inside = "".join(re.escape(c) for c in known if c != SPACE)
        #: No piece goes on after a character that isn't in the vocabulary or before a space.
        self.words = re.compile(f"{SPACE}+[{inside}]*|[{inside}]+|.", re.DOTALL)
        self.piece_ids = np.array([v.ranks[p][0] for p in v.built])
        self.lengths = np.zeros(len(v.spelled), np.int64)
        self.lengths[self.piece_ids] = [len(p) for p in v.built]
        self.reach = -(-max(map(len, v.built)) // 4) * 4
        letters = np.zeros((len(v.built), self.reach), ">u2")
        for row, piece in zip(letters, v.built, strict=True):
            row[: len(piece)] = self.codes[[ord(c) for c in piece]]
        self.lowest = letters.view(f"S{2 * self.reach}").ravel()
        self.highest = np.where(letters == 0, 0xFFFF, letters).astype(">u2").view(f"S{2 * self.reach}").ravel()
        self.seen_pairs, self.seen_apart = np.full(1 << CACHE_BITS, -1), np.zeros(1 << CACHE_BITS, bool)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.tokens = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << ID_BITS | b
        slot = (key * 0x9E3779B97F4A7C1 >> 24) & ((1 << CACHE_BITS) - 1)
        out = self.seen_apart[slot]
        new = np.flatnonzero(self.seen_pairs[slot] != key)
        if len(new):
            out[new] = self.vocabulary.stay_apart(a[new], b[new])
            self.seen_pairs[slot[new]] = -1
            once = slot[new]
            self.seen_pairs[once] = key[new]
            kept = self.seen_pairs[once] == key[new]  # of keys that share a slot, the last stays
            self.seen_apart[once[kept]] = out[new[kept]]
        return out

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of every piece, by suffix array and binary search."""
        padded = np.r_[codes, np.zeros(self.reach, np.uint16)].astype(np.uint64)
        pair = padded[:-1] << np.uint64(16) | padded[1:]
        four = pair[:-2] << np.uint64(32) | pair[2:]
        n = len(codes)
        keys = [four[i : i + n] for i in range(0, self.reach, 4)]
        suffixes = np.lexsort(keys[::-1])
        ordered = np.stack([k[suffixes] for k in keys], axis=1).astype(">u8").view(f"S{2 * self.reach}").ravel()
        first, stop = np.searchsorted(ordered, self.lowest), np.searchsorted(ordered, self.highest, "right")
        counts = stop - first
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[np.repeat(first, counts) + nth], np.repeat(self.piece_ids, counts)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words made of known characters, one after the other, and their number by word."""
        codes = self.codes[np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)]
        ends = np.flatnonzero(codes == 0)
        starts = np.r_[0, ends[:-1] + 1]
        place = np.arange(len(codes)) - np.repeat(starts, ends - starts + 1)
        at, piece = self._edges(codes)
        order = np.argsort(place[at] * len(codes) + at)
        at, piece = at[order], piece[order]
        last = np.full(len(codes), -2)
        last[starts] = -1
        steps = np.r_[0, np.cumsum(np.bincount(place[at]))] if len(at) else [0]
        for i, j in zip(steps[:-1], steps[1:], strict=True):
            before, now = last[at[i:j]], piece[i:j]
            good = before == -1
            rest = np.flatnonzero(before >= 0)
            good[rest] = self._apart(before[rest], now[rest])
            last[at[i:j][good] + self.lengths[now[good]]] = now[good]
        word, here, found = np.arange(len(words)), ends, []
        while len(word):
            now = last[here]
            found.append((word, now))
            here = here - self.lengths[now]
            more = here > starts[word]
            word, here = word[more], here[more]
        word, tokens = (np.concatenate([f[i] for f in found[::-1]]) for i in (0, 1))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        v = self.vocabulary
        known = [w for w in words if not w.startswith(SPACE * 2) and self.codes[ord(w[0])]]
        found = [self.encode_words(known[i:j]) for i, j in _slices(known, INDEXED)]
        tokens, counts = (np.concatenate([np.zeros(0, int), *(f[i] for f in found)]) for i in (0, 1))
        other = []  # runs of spaces, whose pieces all rank the same, and characters spelled in bytes
        for w in set(words).difference(known):
            if w[0] == SPACE:
                other.append([v.ranks[p][0] for p in merge_pairs(w, v.ranks)[0]])
            else:
                other.append([v.bytes_from + b for b in w.encode("utf-8", "replace")])
            known.append(w)
        self.index.update(zip(known, range(len(self.index), len(self.index) + len(known)), strict=True))
        self.tokens = np.concatenate([self.tokens, tokens, *other]).astype(np.int32)
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.r_[counts, [len(o) for o in other]].astype(np.int64))]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; none for an empty text or a null."""
        if len(self.index) > REMEMBERED:
            self.forget()
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if new := {w for words in split for w in words if w not in self.index}:
            self._learn(list(new))
        sizes = np.array([len(words) for words in split], np.int64)
        number = np.fromiter((self.index[w] for words in split for w in words), np.int64, sizes.sum())
        begin, count = self.starts[number], self.starts[number + 1] - self.starts[number]
        stops = np.r_[0, np.cumsum(count)]
        flat = self.tokens[np.arange(stops[-1]) + np.repeat(begin - stops[:-1], count)]
        return pa.ListArray.from_arrays(pa.array(stops[np.r_[0, np.cumsum(sizes)]], pa.int32()), pa.array(flat, pa.int32()))


def decode(ids: list[int] | np.ndarray, spelled: list[bytes]) -> str:
    """The text that ids spell, without the space that encoding puts first."""
    text = b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace")
    return text.removeprefix(" ")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _slices(texts: list[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about `most` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every document.

    ids are those of the model's own encoder; decoded is what they spell. It is
    the text, but for the character U+2581, which the model reads as a space.
    A null or empty text has no ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file or default_model()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(shared.value)
            texts = batch.column(1).to_pylist()
            for i, j in _slices(texts, BATCH):
                ids = encoder.encode(texts[i:j])
                flat, stops = ids.values.to_numpy(), ids.offsets.to_numpy()
                spelled = encoder.vocabulary.spelled
                back = [decode(flat[a:b].tolist(), spelled) for a, b in zip(stops[:-1], stops[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), ids, pa.array(back, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, their number, and a checksum of the text they decode to."""
    return with_checksum(read(spark, data_dir, "documents"))


def with_checksum(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, decoded_crc32, ids) of every document."""
    found = encode_texts(docs)
    return found.select("doc_id", F.size("ids").alias("n_tokens"), F.crc32("decoded").alias("decoded_crc32"), "ids")
