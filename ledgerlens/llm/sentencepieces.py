"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for, and decoding.

The library `sentencepiece` chooses the pieces. Its model file also says how a text is normalised first: the longest
prefix found in the compiled character map is replaced, white space is folded as the model asks and written as U+2581.
Following the same steps here while recording where each normalised byte came from turns piece lengths into spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ROWS_AT_ONCE = 128
SPACE_BYTES = 3  # U+2581 in UTF-8


class CharacterMap:
    """The compiled character map: a double-array trie of byte prefixes, then the texts that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]
        first = bytes(b for b in range(256) if self.units and self._child(self._below(0), b) is not None)
        self.unmapped = re.compile(b"[^" + re.escape(first) + b"]+" if first else b"(?s:.+)")

    def _below(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of data[start:], and its replacement."""
        found, base = None, self._below(0)
        for end in range(start, len(data)):
            node = self._child(base, data[end])
            if node is None:
                break
            base = self._below(node)
            if self.units[node] & 0x100:
                found = end + 1 - start, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.texts[at:self.texts.index(b"\0", at)]

    def apply(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The mapped bytes, and for each the position in `data` it came from."""
        parts, sources, at = [b""], [np.zeros(0, np.int64)], 0
        while at < len(data):
            if run := self.unmapped.match(data, at):
                length = run.end() - at
                part, source = run[0], np.arange(at, run.end())
            elif mapped := self.longest(data, at):
                length, part = mapped
                source = np.full(len(part), at)
            else:
                length = 1 + sum(data[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                part, source = data[at:at + length], np.arange(at, min(at + length, len(data)))
            parts.append(part)
            sources.append(source)
            at += length
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(sources)


class WordIds(dict):
    """Ids of a word with the spaces or the line feed before it, as bytes of int32, remembered up to a bound."""

    words = re.compile(" +[^ \n]*|\n[^ \n]*")
    most = 200_000

    def __init__(self, processor):
        super().__init__()
        self.encode = processor.encode
        self[" "] = self.mark = np.array([processor.piece_to_id("\u2581")], np.int32).tobytes()

    def of(self, text: str) -> np.ndarray:
        words = self.words.findall(" " + text)
        if new := [word for word in set(words) if word not in self]:
            # The model itself puts a space before each text, so one is taken away; before a line feed it is cut off.
            found = self.encode([word if word[0] == "\n" else word[1:] for word in new], num_threads=1)
            self.update((word, np.array(ids[word[0] == "\n":], np.int32).tobytes()) for word, ids in zip(new, found))
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        if len(self) > self.most:
            self.forget()
        return ids

    def forget(self) -> None:
        """Frees the memory."""
        self.clear()
        self[" "] = self.mark


class OffsetEncoder:
    """Encodes and decodes with one model file; adds the end id, no other special id."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.lengths = np.array([{piece.BYTE: 1, piece.CONTROL: 0}.get(piece.type, len(piece.piece.encode()))
                                 for piece in model.pieces])
        self.processor = SentencePieceProcessor(model_file=model_file)
        self.end = np.array([self.processor.eos_id()], np.int32)
        # No piece reaches from one word into the next: then words can be encoded one by one, with the same ids.
        rules, pieces = self.rules, [piece.piece for piece in model.pieces if piece.type == piece.NORMAL]
        self.by_word = (not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                        and rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.model_type == 2
                        and not any("\u2581" in piece.lstrip("\u2581") or "\n" in piece for piece in pieces))
        self.word_ids = WordIds(self.processor)

    def aligned(self, data: bytes) -> np.ndarray:
        """For each byte of the normalised text, and for its end, the byte of `data` where its source starts."""
        letters, sources = self.map.apply(data)
        space, end = letters == 0x20, len(data)
        if self.rules.remove_extra_whitespaces:
            kept = ~(space & np.concatenate(([True], space[:-1])))
            last = np.flatnonzero(~space)[-1:] + 1
            if last.size and last[0] < len(sources):
                end = sources[last[0]]
            kept[(last[0] if last.size else 0):] = False
            space, sources = space[kept], sources[kept]
        if len(sources) and self.rules.add_dummy_prefix:
            space, sources = np.concatenate(([True], space)), np.concatenate((sources[:1], sources))
        widths = np.where(space, SPACE_BYTES if self.rules.escape_whitespaces else 1, 1)
        return np.append(np.repeat(sources, widths), end)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the first byte and the byte after the last of each piece in the UTF-8 text."""
        if text and self.by_word and "\u2581" not in text:
            ids = np.concatenate((self.word_ids.of(text), self.end))
        else:
            ids = np.array(self.processor.encode(text or "", add_eos=True), np.int32)
        lengths = self.lengths[ids]
        if (ids == self.processor.unk_id()).any():
            lengths = np.array([len(piece.encode()) for piece in self.processor.encode(text, out_type=str)] + [0])
        source = self.aligned((text or "").encode())
        ends = np.cumsum(lengths)
        if ends[-1] != len(source) - 1:
            raise ValueError("the pieces do not cover the normalised text; the model normalises in a way unknown here")
        return ids, source[ends - lengths].astype(np.int32), source[ends].astype(np.int32)


@lru_cache(2)
def encoder(model_file: str) -> OffsetEncoder:
    """One encoder per Python worker and file."""
    return OffsetEncoder(model_file)


_LISTS = StructType([StructField(name, ArrayType(IntegerType())) for name in ("ids", "starts", "ends")])


def encode(model_file: str) -> Callable[..., Column]:
    """A column function: text to a struct of `ids`, `starts` and `ends` (byte spans); null counts as empty."""

    @F.arrow_udf(_LISTS)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = [encoder(model_file).encode(text.as_py()) for text in batch.slice(start, ROWS_AT_ONCE)]
                offsets = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in rows]), pa.int32())
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in zip(*rows)], _LISTS.names)
        encoder(model_file).word_ids.forget()  # the worker may idle while others need the memory

    return pieces


def decode(model_file: str) -> Callable[..., Column]:
    """A column function: ids to the text they stand for; null stays null."""

    @F.arrow_udf(StringType())
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = encoder(model_file).processor
        for batch in batches:
            ids, bounds, known = batch.values.to_numpy(), batch.offsets.to_numpy(), batch.is_valid().to_pylist()
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array([decoder.decode(ids[bounds[row]:bounds[row + 1]].tolist()) if known[row] else None
                                for row in range(start, min(start + ROWS_AT_ONCE, len(batch)))], pa.string())

    return text
