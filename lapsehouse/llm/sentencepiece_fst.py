"""SentencePiece encoding and decoding as the shortest path through a weighted transducer.

A byte-pair model is compiled to three transducers, composed with each input as
far as the input needs:

* the normaliser, which puts a space before the text and writes spaces as U+2581;
* the pieces, which read a run of characters and write its id at weight 1, and
  byte fallback, which reads one character outside the vocabulary;
* the grammar, which gives two neighbouring pieces an infinite weight when the
  model would have merged across their border before either was complete.

The tropical shortest path is the model's own encoding: every prefix of an input
has exactly one path of finite weight. So a position is one state of the search, which
goes depth first and adds no weights up. Other kinds of models are refused.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_SPACE = "▁"
#: Encoded words that a worker remembers before it starts afresh.
WORD_CACHE = 1 << 19
#: Tokens decoded together.
DECODE_TOKENS = 1 << 20


class Transducer:
    """A compiled byte-pair SentencePiece model with the identity normaliser."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normaliser = spec.normalizer_spec
        kinds = spec.SentencePiece
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE
            or spec.trainer_spec.treat_whitespace_as_suffix
            or normaliser.precompiled_charsmap
            or normaliser.remove_extra_whitespaces
            or not normaliser.escape_whitespaces
            or any(p.type == kinds.USER_DEFINED for p in spec.pieces)
        ):
            raise ValueError("only byte-pair models with the identity normaliser and without own symbols are supported")
        self.prefix = _SPACE if normaliser.add_dummy_prefix else ""
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in normal):
            raise ValueError("a piece goes over the start of a word or line")
        #: Merges are tried from the highest score, that is the lowest rank.
        self.ranks = {p: -spec.pieces[i].score for p, i in normal.items()}
        self.ids = normal
        self.longest = max(map(len, normal))
        self.byte_ids = [0] * 256
        self.fallback = spec.trainer_spec.byte_fallback
        self.unknown = spec.trainer_spec.unk_id
        surfaces = [b""] * len(spec.pieces)
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                byte = int(p.piece[3:5], 16)
                self.byte_ids[byte], surfaces[i] = i, bytes([byte])
            elif p.type == kinds.NORMAL:
                surfaces[i] = p.piece.replace(_SPACE, " ").encode()
            elif p.type == kinds.UNKNOWN:
                surfaces[i] = spec.trainer_spec.unk_surface.encode()
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(x) for x in surfaces])
        self.places = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self._edges: dict[str, tuple | None] = {}
        self._joins: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at a piece's left and right edge while it is merged: ``(symbol, rank that ends it)``.

        None if the model never builds the piece.
        """
        if piece not in self._edges:
            parts, now = list(piece), -np.inf
            left, right = [], []
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank == np.inf:
                    break
                at, now = ranks.index(rank), max(now, rank)
                if at == 0:
                    left.append((parts[0], now))
                if at == len(parts) - 2:
                    right.append((parts[-1], now))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (piece, np.inf)
            self._edges[piece] = (left + [whole], right + [whole]) if len(parts) == 1 else None
        return self._edges[piece]

    def stays_apart(self, a: str, b: str) -> bool:
        """Whether no merge over the border of two neighbours comes before they are complete."""
        left, right = self.edges(a)[1], self.edges(b)[0]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.ranks.get(x + y, np.inf)
            # Of equal merges the leftmost comes first.
            if rank < x_ends and rank <= y_ends and rank < np.inf:
                return False
            if x_ends == y_ends == np.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _follows(self, before: str, piece: str) -> bool:
        """Whether the grammar lets ``piece`` come after ``before``; a character outside the vocabulary merges with nothing."""
        known = self.edges(piece) is not None and (before not in self.ids or self.stays_apart(before, piece))
        self._joins[before, piece] = known
        return known

    def shortest_path(self, word: str) -> list[int]:
        """The ids on the path of finite weight through one word with its leading spaces.

        The search goes depth first, by the longest piece. A position has one
        state, so one that leads nowhere is never tried again.
        """
        ids, joins, length = self.ids, self._joins, len(word)
        path, nowhere, before, at, size = [], set(), "", 0, min(self.longest, length)
        while at < length:
            while size:
                piece = word[at : at + size]
                if piece in ids:
                    known = joins.get((before, piece))
                    if (self._follows(before, piece) if known is None else known) and at + size not in nowhere:
                        break
                elif size == 1:
                    break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = min(self.longest, length - at)
            else:
                nowhere.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
            before = path[-1] if path else ""
        if all(piece in ids for piece in path):
            return [ids[piece] for piece in path]
        out = []
        for piece in path:
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()] if self.fallback else [self.unknown]
        return out

    def _word(self, word: str) -> bytes:
        found = self._words.get(word)
        if found is None:
            if len(self._words) >= WORD_CACHE:
                self._words.clear()
                self._joins.clear()
            found = self._words[word] = array("i", self.shortest_path(word)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers. No piece goes over the start of a word or line, so these are looked up."""
        if not text:
            return b""
        out, known, line_end = [], self._words, self._word("\n")
        for n, line in enumerate((self.prefix + text.replace(" ", _SPACE)).split("\n")):
            if n:
                out.append(line_end)
            first, *words = line.split(_SPACE)
            if first:
                out.append(known.get(first) or self._word(first))
            spaces = _SPACE
            for word in words[:-1] if words and not words[-1] else words:
                if word:
                    word = spaces + word
                    out.append(known.get(word) or self._word(word))
                    spaces = _SPACE
                else:
                    spaces += _SPACE
            if words and not words[-1]:
                out.append(self._word(spaces))
        return b"".join(out)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts whose ids ``offsets`` delimit."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.surfaces[np.repeat(self.places[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        texts = [data[ends[i] : ends[j]].decode("utf-8", "replace") for i, j in zip(offsets[:-1], offsets[1:])]
        return [x.removeprefix(" ") for x in texts] if self.prefix else texts


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model file's bytes, once for each process."""
    return Transducer(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file on the machine that plans the job."""
    return sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()


def _encoded(column: pa.Array, model: bytes) -> pa.Array:
    transducer = compiled(model)
    found = [transducer.encode(x.as_py() or "") for x in column]
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(column: pa.Array, model: bytes) -> pa.Array:
    transducer = compiled(model)
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    offsets, values = np.concatenate([[0], np.cumsum(sizes)]), column.flatten().to_numpy(zero_copy_only=False)
    out, first = [], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + DECODE_TOKENS, "right")) - 1)
        last = min(last, len(column))
        out += transducer.decode(values[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    return pa.array(out, pa.string())


def encode(text: Column, model: bytes) -> Column:
    """The piece ids of each text, without start and end marks; null and empty texts have none."""
    return F.arrow_udf(lambda column: _encoded(column, model), "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null is empty."""
    return F.arrow_udf(lambda column: _decoded(column, model), "string")(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """Both at once, ``struct(token_ids, decoded)``; :func:`decode` of :func:`encode` would encode twice where both are used."""

    def both(column: pa.Array) -> pa.Array:
        ids = _encoded(column, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["token_ids", "decoded"])

    return F.arrow_udf(both, "struct<token_ids: array<int>, decoded: string>")(text)
