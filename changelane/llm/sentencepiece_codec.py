"""SentencePiece encoding and decoding with the ``tokenizers`` library as the engine.

``parse_model`` parses the fields of the model protobuf that encoding needs. ``build_tokenizer``
rebuilds from them the normaliser (character map, space handling), the metaspace marker, the
vocabulary with its scores and the byte fallback: a unigram model keeps its scores, a BPE model gets
its merges in score order. ``encode`` runs batches of Arrow columns through it on several threads,
decodes them again and verifies the parity of every text with the SentencePiece library.

Defined results for odd input: a null text has null ids, 0 tokens and a null ``roundtrip``; an empty
text has no ids; repeated rows get equal ids each; an empty table gives an empty result; further
columns pass through ``encode`` unless they bear the name of an output column.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Values of the model's enumerations: kinds of pieces, and kinds of models.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class Model:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True

    @property
    def unknown(self) -> int:
        return next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; messages, texts and floats come as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> Model:
    """The parts of a SentencePiece model file that encoding and decoding need."""
    out = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
            score = memoryview(piece[2]).cast("f")[0]
            out.pieces.append((piece[1].decode(), score, piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            out.model_type = trainer.get(3, UNIGRAM)
            out.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            norm = dict(_fields(value))
            out.charsmap = norm.get(2, b"")
            out.add_dummy_prefix = bool(norm.get(3, 1))
            out.remove_extra_spaces = bool(norm.get(4, 1))
    return out


def _merges(model: Model, vocab: dict[str, int]) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, the best piece first, as BPE merge rules."""
    plain = {p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for piece, score, kind in model.pieces:
        if kind in (NORMAL, UNUSED):
            for k in range(1, len(piece)):
                if piece[:k] in plain and piece[k:] in plain:
                    found.append((-score, vocab[piece[:k]], vocab[piece[k:]], piece[:k], piece[k:]))
    return [x[3:] for x in sorted(found)]


def build_tokenizer(model: Model):
    """A ``tokenizers.Tokenizer`` that encodes as the model does."""
    from tokenizers import Regex, Tokenizer, models, normalizers

    vocab = {p: i for i, (p, _, _) in enumerate(model.pieces)}
    if model.model_type == BPE:
        core = models.BPE(vocab, _merges(model, vocab), unk_token=model.pieces[model.unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.model_type == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown, model.byte_fallback)
    else:
        raise ValueError(f"models of type {model.model_type} are neither unigram nor BPE")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    out = Tokenizer(core)
    out.normalizer = normalizers.Sequence(steps)
    return out


def encode(docs: DataFrame, model_path: str, text: str = "text", threads: int = 2,
           batch_chars: int = 2_000_000) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens``, ``decoded``, ``roundtrip`` (the decoded ids give the
    normalised text) and ``parity``.

    ``parity`` tells for every text whether its ids are those of the SentencePiece library. Texts of a
    batch are encoded in groups of about ``batch_chars`` characters, which bounds what a worker holds.
    """
    with open(model_path, "rb") as f:
        content = f.read()  # under 10 MB; sent along, as executors may lack the file
    shared = docs.sparkSession.sparkContext.broadcast(content)
    made = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                         T.StructField("n_tokens", T.LongType(), False),
                         T.StructField("decoded", T.StringType()),
                         T.StructField("roundtrip", T.BooleanType()),
                         T.StructField("parity", T.BooleanType())])
    kept = docs.drop(*made.names)
    schema = T.StructType([*kept.schema.fields, *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"], os.environ["RAYON_NUM_THREADS"] = "true", str(threads)
        codec = Codec(shared.value)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_pylist()
            start = size = 0
            for k, length in enumerate(lengths):
                size += length
                if size >= batch_chars or k == len(lengths) - 1:
                    part = batch.slice(start, k + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, *codec.columns(part.column(text).to_pylist())],
                                                     names=schema.names)
                    start, size = k + 1, 0

    return kept.mapInArrow(run, schema)


class Codec:
    """The tokenizer and the SentencePiece processor of one worker.

    If no piece of the model goes on past the end of a word, the ids of a text are those of its words
    one after the other, in both libraries. Then only words not met before are encoded and compared, and a
    text has parity if all its words do. Words are kept until they have ``WORD_BYTES`` in all, counting
    ``ENTRY_BYTES`` for each beside its text. A decoding is kept only if it is not the word itself. Texts are
    split ``GROUP_CHARS`` characters at a time, as their words take many times the room of the texts.
    """

    WORD_BYTES = 150_000_000
    ENTRY_BYTES = 300
    GROUP_CHARS = 250_000

    def __init__(self, content: bytes):
        import sentencepiece
        from tokenizers import normalizers

        self.model = parse_model(content)
        self.tokenizer = build_tokenizer(self.model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.by_word = not any(MARK in p.lstrip(MARK) for p, _, _ in self.model.pieces)
        # Without a character map and with all spaces kept, a word alone is normalised as within its text.
        self.plain = not self.model.charsmap and not self.model.remove_extra_spaces
        self.ids: dict[str, bytes] = {}
        self.altered: dict[str, bytes] = {}  # decodings that are not the word
        self.size = 0
        self.differing: set[str] = set()
        self.normalizer = self.tokenizer.normalizer
        if self.by_word:
            self.tokenizer.normalizer = normalizers.Sequence([])
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode()
                      for p, _, kind in self.model.pieces]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, str, bool]]:
        """The ids of each text, their decoding and their parity. An empty text gets no marker and so no ids."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = [e.ids if t else [] for t, e in zip(texts, found, strict=True)]
            return [(np.array(i, np.int32), self.decode(i), self.reference.encode(t) == i) for t, i in zip(texts, ids, strict=True)]
        out, start, size = [], 0, 0
        for k, t in enumerate(texts):
            size += len(t)
            if size >= self.GROUP_CHARS or k == len(texts) - 1:
                out += self._encode_words(texts[start:k + 1])
                start, size = k + 1, 0
        return out

    def _encode_words(self, texts: list[str]) -> list[tuple[np.ndarray, str, bool]]:
        split = [self.split(t) if t else [] for t in texts]
        if self.size > self.WORD_BYTES:
            self.ids, self.altered, self.size = {}, {}, 0
        new = list(set(chain.from_iterable(split)).difference(self.ids))
        expected = self._reference_ids(new) if self.plain else {}
        for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.ids[w] = np.array(e.ids, np.int32).tobytes()
            decoded = b"".join(map(self.bytes.__getitem__, e.ids))
            if decoded != self._spaced(w):
                self.altered[w] = decoded
            # A character takes up to 4 bytes in the word, in its ids for each of up to 4 bytes, and in its decoding.
            self.size += 3 * len(w) + len(self.ids[w]) + self.ENTRY_BYTES
            if self.plain and expected[w] != e.ids:
                self.differing.add(w)
        return [(np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32),
                 self._unmarked(self._decoded(words)),
                 self._parity(text, words)) for text, words in zip(texts, split, strict=True)]

    @staticmethod
    def _spaced(word: str) -> bytes:
        return word.replace(MARK, " ").encode()

    def _decoded(self, words: list[str]) -> bytes:
        if not self.altered or self.altered.keys().isdisjoint(words):
            return self._spaced("".join(words))
        return b"".join(self.altered[w] if w in self.altered else self._spaced(w) for w in words)

    def _reference_ids(self, words: list[str]) -> dict[str, list[int]]:
        """The ids that the SentencePiece library gives each word within a text."""
        found = self.reference.encode([w[self.model.add_dummy_prefix:] for w in words], num_threads=1)
        # Nothing is left of a lone marker, so it is encoded after another word.
        lone = self.reference.encode("a" + MARK)[len(self.reference.encode("a")):]
        return {w: ids or lone for w, ids in zip(words, found, strict=True)}

    def _parity(self, text: str, words: list[str]) -> bool:
        if self.plain:
            return not self.differing or self.differing.isdisjoint(words)
        return self.reference.encode(text) == [i for w in words for i in np.frombuffer(self.ids[w], np.int32).tolist()]

    def split(self, text: str) -> list[str]:
        """Words with the markers before them."""
        if not self.plain:
            return WORD.findall(self.normalizer.normalize_str(text))
        # The same steps without the alignments that the library keeps for each character.
        return WORD.findall(MARK * self.model.add_dummy_prefix + text.replace(" ", MARK))

    def decode(self, ids: list[int]) -> str:
        return self._unmarked(b"".join(map(self.bytes.__getitem__, ids)))

    def _unmarked(self, data: bytes) -> str:
        text = data.decode(errors="replace")
        return text[1:] if self.model.add_dummy_prefix and text[:1] == " " else text

    def columns(self, texts: list[str | None]) -> list[pa.Array]:
        known = [t for t in texts if t is not None]
        made = iter(self.encode(known))
        rows = [None if t is None else next(made) for t in texts]
        sizes = np.array([0 if r is None else len(r[0]) for r in rows], np.int64)
        missing = np.array([r is None for r in rows], bool)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        flat = np.concatenate([np.zeros(0, np.int32), *[r[0] for r in rows if r is not None]])
        ids = pa.ListArray.from_arrays(ends, pa.array(flat), mask=pa.array(missing))
        return [ids.cast(pa.list_(pa.field("element", pa.int32(), False))), pa.array(sizes),
                pa.array([r and r[1] for r in rows], pa.string()),
                pa.array([r and self._same(t, r[1]) for t, r in zip(texts, rows, strict=True)], pa.bool_()),
                pa.array([r and r[2] for r in rows], pa.bool_())]

    def _same(self, text: str, decoded: str) -> bool:
        if not self.plain or MARK in text:
            text = self.reference.decode(self.reference.encode(text))
        return decoded == text
