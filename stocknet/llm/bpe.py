"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

A merge at the end of what has been read can still be undone by bytes to come,
but only through a chain of ever earlier merges, each overlapping the one
before. The longest such chain in the merge list bounds how far ahead one must
read; tokens that end before that margin are final. So words of any length are
encoded within constant memory. Decoding feeds the tokens' bytes to an
incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space with the word behind it: the encoding of one does not depend on its neighbours.
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The end of a unit.
GAP = re.compile(f"[^{SPACE}](?=[{SPACE}])")
#: The public split pattern of the byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                       rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Encodings that a worker remembers, of units and of pieces, and the longest text (characters) among them.
MEMORY, SHORT = 100_000, 64
#: Characters split at a time, bytes merged at a time beside the lookahead, tokens decoded at a time.
SPLIT_CHARS, STRETCH, DECODED = 1 << 20, 512, 1 << 16
NO_MERGE = 1 << 63
#: Documents per output batch.
BATCH_ROWS = 256


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    rest = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes beyond a token's end that can still change it, for merges in order of priority.

    A merge of (a, b) is prevented only if an earlier merge takes the end of b
    together with something to its right, which in turn must not be prevented.
    """
    made: dict[bytes, tuple[bytes, bytes]] = {}
    reach: dict[bytes, int] = {}  # by left part: the farthest that merges seen so far look
    most = 0
    for left, right in merges:
        end, ahead = right, 0
        while True:
            ahead = max(ahead, reach.get(end, 0))
            if end not in made:
                break
            end = made[end][1]
        made.setdefault(left + right, (left, right))
        reach[left] = max(reach.get(left, 0), len(right) + ahead)
        most = max(most, reach[left])
    return most


class _Memory(dict):
    """Results of ``compute`` by text, in two generations: what was not asked for in the last one is forgotten."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.compute(text)
        if len(text) <= SHORT:
            if len(self) >= MEMORY // 2:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for the content of a byte-level vocabulary file of the tokenizers format.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        letters = _byte_letters()
        self.special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        ids = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
               if token not in self.special}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        # By pair of ids: the merge's priority above, the new id in the low 32 bits.
        self.single = [ids[bytes([b])] for b in range(256)]
        self.merged = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.bytes = {i: token for token, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.ordinary = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pieces = _Memory(lambda piece: b"".join(self._stream(piece.encode("utf-8", "replace"))))
        self.units = _Memory(lambda unit: b"".join([self.pieces[m[0]] for m in PIECES.finditer(unit)]))

    def _merge(self, stretch: bytes) -> list[int]:
        """Tokens of a stretch of bytes: always the earliest merge, the leftmost first."""
        ids, find = [self.single[b] for b in stretch], self.merged.get
        costs = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while costs and (least := min(costs)) != NO_MERGE:
            at = costs.index(least)
            ids[at:at + 2] = [least & 0xFFFFFFFF]
            del costs[at]
            if at:
                costs[at - 1] = find((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(costs):
                costs[at] = find((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def _stream(self, piece: bytes) -> Iterator[bytes]:
        """Tokens of a piece of any length, each emitted once no later byte can change it."""
        start = 0
        while start < len(piece):
            stretch = piece[start:start + STRETCH + self.lookahead]
            ids = self._merge(stretch)
            if start + len(stretch) < len(piece):
                ends = list(accumulate(len(self.bytes[i]) for i in ids))
                stable = bisect_right(ends, STRETCH)
                ids, start = ids[:stable], start + ends[stable - 1]
            else:
                start = len(piece)
            yield array("I", ids).tobytes()

    def _ordinary(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            gap = GAP.search(text, at + SPLIT_CHARS)
            end = gap.end() if gap else len(text)
            yield b"".join(map(self.units.__getitem__, UNITS.findall(text, at, end)))
            at = end

    def encode(self, text: str) -> bytes:
        """Ids of a text; strings of special tokens in it give those tokens."""
        out, at = [], 0
        for special in self.ordinary.finditer(text):
            out += [*self._ordinary(text[at:special.start()]), self.special[special[0]].to_bytes(4, "little")]
            at = special.end()
        out += self._ordinary(text[at:] if at else text)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
        state, token = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes.__getitem__
        numbers = memoryview(ids).cast("I")
        return "".join([*(state.decode(b"".join(map(token, numbers[at:at + DECODED])))
                          for at in range(0, len(numbers), DECODED)), state.decode(b"", True)])


#: One codec per vocabulary in each worker, by the vocabulary's digest.
_CODECS: dict[str, BytePairCodec] = {}


def transcode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded_text`` of each whole text.

    ``token_ids`` holds little-endian unsigned 32-bit integers; the text decoded
    from them is the text itself unless it holds broken Unicode. A null text
    counts as empty. The driver reads the vocabulary file (a few megabytes) and
    broadcasts it. Columns of the result's names are replaced.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded_text")
    with open(vocabulary_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    digest = hashlib.sha256(content.value.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _CODECS:
            _CODECS[digest] = BytePairCodec(content.value)
        codec = _CODECS[digest]
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                added = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                         pa.array([codec.decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added],
                                                 [*part.schema.names, "token_ids", "n_tokens", "decoded_text"])

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("decoded_text", T.StringType())])
    return docs.mapInArrow(run, schema)
