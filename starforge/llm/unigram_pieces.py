"""Encode texts into vocabulary pieces and decode them again.

Encoding finds the segmentation with the highest sum of log scores (Viterbi) over a
double-array trie of the pieces.  A space counts as the first character of the piece that
follows it, so pieces never reach across a word's end, and each distinct word of a batch
is segmented once.  Long words, as in texts without spaces, are first cut between characters
that stand side by side in no piece.  Characters outside the vocabulary become one piece per UTF-8 byte.
One space is put in front of every text; decoding takes it away, so that decoding an
encoded text gives back exactly its characters, line breaks and runs of spaces included.

Null texts have null pieces, empty texts none; decoding null gives null; no rows give none.  Repeated rows and
texts of any length are encoded alike, and all other columns are kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from starforge.llm.text_arrays import gathered, list_column, slices, span_hashes
from starforge.llm.text_columns import map_record_batches
from starforge.session import read_input

SPACE_MARK = "▁"
#: How far below the lowest score a character outside the vocabulary lies.
UNKNOWN_PENALTY = 10.0
#: Words are segmented once per this many bytes of text.
ENCODED_BYTES = 1_000_000
#: Words of more bytes are cut where no piece can reach across; what is longer still afterwards is segmented alone.
LONG_WORD, ALONE = 48, 4096


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, as bytes with a plain space for the marker, their log scores, and the byte pieces' ids."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray

    def __len__(self) -> int:
        return len(self.pieces)


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a piece model file.

    Models built by merging store each piece's rank instead of a log score; its log score is
    then taken from Zipf's law, by which the piece of rank r has a probability near 1 / r.
    """
    from sentencepiece import sentencepiece_model_pb2 as model_format

    model = model_format.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    kinds = model_format.ModelProto.SentencePiece
    pieces, usable = [], np.zeros(len(model.pieces), bool)
    scores, byte_ids = np.zeros(len(model.pieces)), np.full(256, -1, np.int32)
    for i, p in enumerate(model.pieces):
        usable[i] = p.type in (kinds.NORMAL, kinds.USER_DEFINED)
        scores[i] = p.score
        if p.type == kinds.BYTE:
            byte_ids[int(p.piece[3:5], 16)] = i
            pieces.append(bytes([int(p.piece[3:5], 16)]))
        else:
            pieces.append(p.piece.replace(SPACE_MARK, " ").encode() if usable[i] else b"")
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no piece for some bytes; texts could not be restored")
    if model.trainer_spec.model_type == model_format.TrainerSpec.BPE:
        ranks = np.zeros(len(scores))
        ranks[np.flatnonzero(usable)[np.argsort(-scores[usable], kind="stable")]] = np.arange(1, usable.sum() + 1)
        scores = np.where(usable, -np.log(np.maximum(ranks, 1)) - np.log(np.log(usable.sum()) + 0.5772), 0.0)
    return Vocabulary(tuple(pieces), scores, usable, byte_ids)


class DoubleArrayTrie:
    """The child of state s by byte c is base[s] + c, if check there names s; piece holds the id that ends in a state."""

    def __init__(self, vocabulary: Vocabulary):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i in np.flatnonzero(vocabulary.usable):
            node = 0
            for c in vocabulary.pieces[i]:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = i
        size = 4 * len(children) + 8192
        self.base, self.check, self.piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free = np.ones(size, bool)
        free[0] = False
        slot, waiting, low, single = {0: 0}, [0], 1, 256
        while waiting:
            following = []
            for node in waiting:
                if not children[node]:
                    continue
                if len(children[node]) == 1:
                    (code, child), = children[node].items()
                    while not free[single]:
                        single += 1
                    free[single] = False
                    self.base[slot[node]], self.check[single], self.piece[single] = single - code, slot[node], ends.get(child, -1)
                    slot[child] = single
                    following.append(child)
                    continue
                codes = np.array(sorted(children[node]))
                at = self._room(free, codes, low)
                low = max(low, at + int(codes[0]) - 8192)  # leave crowded stretches behind
                self.base[slot[node]] = at
                free[at + codes] = False
                self.check[at + codes] = slot[node]
                for c in codes:
                    child = children[node][int(c)]
                    slot[child] = at + c
                    self.piece[at + c] = ends.get(child, -1)
                    following.append(child)
            waiting = following

    @staticmethod
    def _room(free: np.ndarray, codes: np.ndarray, low: int) -> int:
        """The lowest state from which all the codes reach free places."""
        width = 4096
        while True:
            window = low + np.flatnonzero(free[low:low + width]) - codes[0]
            window = window[(window > 0) & (window + codes[-1] < len(free))]
            for c in codes[1:]:
                window = window[free[window + c]]
            if window.size:
                return int(window[0])
            low += width


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _neighbour_codes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What tells the characters before and at each place apart from most others: their two nearest bytes, or one if that is all."""
    wide = np.concatenate([[0, 0], data, [0]]).astype(np.uint32)
    far, near, first, second = (wide[places + i] for i in range(4))
    return np.where(near < 128, 0, far) << 24 | near << 16 | first << 8 | np.where(first < 128, 0, second)


class Segmenter:
    """Best segmentations of many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.trie = vocabulary, DoubleArrayTrie(vocabulary)
        self.lengths = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.unknown = vocabulary.scores[vocabulary.usable].min() - UNKNOWN_PENALTY
        self.char_bytes = np.ones(256, np.int64)
        self.char_bytes[0xC0:0xE0], self.char_bytes[0xE0:0xF0], self.char_bytes[0xF0:] = 2, 3, 4
        pieces = np.flatnonzero(vocabulary.usable & (self.lengths > 1))
        spelled = np.frombuffer(b"".join(vocabulary.pieces[i] for i in pieces), np.uint8)
        inside = np.ones(len(spelled), bool)
        inside[np.cumsum(self.lengths[pieces]) - self.lengths[pieces]] = False
        self.neighbours = np.unique(_neighbour_codes(spelled, np.flatnonzero(inside & _starts_character(spelled))))

    def cuts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in long words that no piece can reach across."""
        long = ends - starts > LONG_WORD
        change = np.zeros(len(data) + 1, np.int8)
        change[starts[long] + 1] += 1
        change[ends[long]] -= 1
        places = np.flatnonzero((np.cumsum(change[:-1]) > 0) & _starts_character(data))
        return places[~np.isin(_neighbour_codes(data, places), self.neighbours)]

    def segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, one after the other, and the number of pieces of each word."""
        found = []
        group = np.ceil(np.log2(np.maximum(lengths, 8))).astype(np.int64)
        for g in np.unique(group):
            rows = np.flatnonzero(group == g)
            if 1 << int(g) > ALONE:
                found += [self._best_alone(data[starts[i]:starts[i] + lengths[i]].tobytes(), i) for i in rows]
                continue
            step = max(1, (1 << 19) >> int(g))
            for k in range(0, len(rows), step):
                found.append(self._best(data, starts, lengths, rows[k:k + step]))
        word, at, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((at, word))
        word, at, piece = word[order], at[order], piece[order]
        spelled = piece < 0
        repeats = np.where(spelled, -piece, 1)
        ids = np.repeat(piece, repeats)
        where = np.flatnonzero(np.repeat(spelled, repeats))
        raw, _ = gathered(data, (starts[word] + at)[spelled], -piece[spelled])
        ids[where] = self.v.byte_ids[raw]
        return ids.astype(np.int32), np.bincount(word, repeats, len(starts)).astype(np.int64)

    def _best(self, data, starts, lengths, rows):
        """(word, byte position, piece) of the best path; -n stands for a character of n bytes to be spelled."""
        starts, lengths = starts[rows], lengths[rows]
        width = int(lengths.max())
        best, back = np.full((len(rows), width + 1), -np.inf), np.zeros((len(rows), width + 1), np.int32)
        best[:, 0] = 0
        t = self.trie
        for s in range(width):
            word = np.flatnonzero((lengths > s) & (best[:, s] > -np.inf))
            if not word.size:
                continue
            score = best[word, s]
            char = np.minimum(self.char_bytes[data[starts[word] + s]], lengths[word] - s)
            single = np.zeros(len(rows), bool)
            now, state, k = word, np.zeros(len(word), np.int32), s
            so_far = score
            while now.size:
                to = t.base[state] + data[starts[now] + k]
                ok = t.check[to] == state
                now, state, so_far, k = now[ok], to[ok], so_far[ok], k + 1
                piece = t.piece[state]
                ends = piece >= 0
                if ends.any():
                    i, p = now[ends], piece[ends]
                    total = so_far[ends] + self.v.scores[p]
                    better = total > best[i, k]
                    best[i[better], k], back[i[better], k] = total[better], p[better]
                    single[i[self.char_bytes[data[starts[i] + s]] == k - s]] = True
                more = lengths[now] > k
                now, state, so_far = now[more], state[more], so_far[more]
            for i, n, x in [(word[m], char[m], score[m]) for m in [~single[word]] if m.any()]:
                better = x + self.unknown > best[i, s + n]
                i, n, x = i[better], n[better], x[better]
                best[i, s + n], back[i, s + n] = x + self.unknown, -n
        words, places, pieces = [], [], []
        word, end = np.flatnonzero(lengths > 0), lengths[lengths > 0].copy()
        while word.size:
            piece = back[word, end]
            end = end - np.where(piece < 0, -piece, self.lengths[piece])
            words.append(rows[word]), places.append(end), pieces.append(piece.astype(np.int64))
            word, end = word[end > 0], end[end > 0]
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (words, places, pieces))

    def _best_alone(self, word: bytes, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same as _best for one long word, where steps over many words at once do not pay."""
        t, n = self.trie, len(word)
        base, check, piece, scores, sizes = (memoryview(x) for x in (t.base, t.check, t.piece, self.v.scores, self.char_bytes))
        best, back = [float("-inf")] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for s, score in enumerate(best):
            if s == n or score == float("-inf"):
                continue
            char, state, k, single = min(sizes[word[s]], n - s), 0, s, False
            while k < n and check[to := base[state] + word[k]] == state:
                state, k = to, k + 1
                if (p := piece[state]) >= 0:
                    single = single or k - s == char
                    if score + scores[p] > best[k]:
                        best[k], back[k] = score + scores[p], p
            if not single and score + self.unknown > best[s + char]:
                best[s + char], back[s + char] = score + self.unknown, -char
        places, pieces = [], []
        while n:
            pieces.append(back[n])
            n -= -back[n] if back[n] < 0 else int(self.lengths[back[n]])
            places.append(n)
        return np.full(len(places), row), np.array(places), np.array(pieces, np.int64)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(piece ids, number of pieces of each text) of one slice of texts after the other."""
        for _, _, texts in slices(column, ENCODED_BYTES):
            filled = np.diff(texts.offsets) > 0
            data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
            offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
            space = data == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[offsets[:-1][filled]] = True
            starts = np.flatnonzero(begins)
            begins[self.cuts(data, starts, np.append(starts[1:], len(data))[:len(starts)])] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            _, first, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            ids, counts = self.segment(data, starts[first], (ends - starts)[first])
            at = np.concatenate([[0], np.cumsum(counts)])
            out, out_offsets = gathered(ids, at[same], counts[same])
            yield out, np.diff(out_offsets[np.searchsorted(starts, offsets)])


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", pieces: str = "pieces") -> DataFrame:
    """Add the column `pieces` (array of int), the ids of the text's best segmentation."""
    return map_record_batches(df, _encoder(vocabulary, text, pieces), _with_column(df.schema, pieces, ArrayType(IntegerType(), False)))


def _with_column(schema: StructType, name: str, kind: DataType) -> StructType:
    return StructType([f for f in schema if f.name != name] + [StructField(name, kind)])


def _encoder(vocabulary: Vocabulary, text: str, pieces: str) -> Callable:
    segmenter = Segmenter(vocabulary)

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            parts = list(segmenter.encode(column))
            ids = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
            counts = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
            new = list_column(np.concatenate([[0], np.cumsum(counts)]), pa.array(ids, pa.int32()), column.is_null().to_numpy(False))
            kept = [i for i, name in enumerate(batch.schema.names) if name != pieces]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), new], [*(batch.schema.names[i] for i in kept), pieces])

    return run


def decode_pieces(df: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Put the text that the piece ids spell into the column `text`, replacing one of that name."""
    return map_record_batches(df, _decoder(vocabulary, pieces, text), _with_column(df.schema, text, StringType()))


def _decoder(vocabulary: Vocabulary, pieces: str, text: str) -> Callable:
    spelled = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    lengths = np.array([len(p) for p in vocabulary.pieces], np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(pieces))
            lists = column.fill_null(pa.scalar([], column.type))
            ids, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            ends = ends.astype(np.int64)
            parts, sizes = [], []
            low = 0
            while low < len(lists):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + 1_000_000, "right")) - 1)
                own = ids[ends[low]:ends[high]]
                data, offsets = gathered(spelled, begins[own], lengths[own])
                offsets = offsets[ends[low:high + 1] - ends[low]]
                first = offsets[:-1][np.diff(offsets) > 0]
                parts.append(np.delete(data, first))
                sizes.append(np.diff(offsets) - (np.diff(offsets) > 0))
                low = high
            data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
            offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int64)
            new = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(offsets), pa.py_buffer(data))
            new = pa.compute.if_else(column.is_null(), pa.scalar(None, pa.large_string()), new).cast(pa.string())
            kept = [i for i, name in enumerate(batch.schema.names) if name != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), new], [*(batch.schema.names[i] for i in kept), text])

    return run


def encoded_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pieces of every document and whether they spell its text again: (doc_id, pieces, n_pieces, restored).

    Texts are encoded and decoded in one pass, so a task needs one Python process.
    """
    encode, decode = _encoder(vocabulary, "text", "pieces"), _decoder(vocabulary, "pieces", "decoded")
    rows = documents.select("doc_id", "text")
    schema = _with_column(_with_column(rows.schema, "pieces", ArrayType(IntegerType(), False)), "decoded", StringType())
    return map_record_batches(rows, lambda batches: decode(encode(batches)), schema).select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def run_piece_encoding(spark, sf_dir: str) -> DataFrame:
    """The pieces of every document, and whether they restore its text."""
    return encoded_documents(read_input(spark, sf_dir, "documents"), read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
