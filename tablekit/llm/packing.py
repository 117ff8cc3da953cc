"""Packing documents' tokens into training sequences of one length.

Documents are cut only where they are longer than a sequence. All that the
packing of the pieces depends on is how many there are of each length, so it
is worked out on those counts, of which there are at most as many as a
sequence has tokens, and Spark then deals the pieces to the planned places.

The plan first takes what can't be improved on (Martello and Toth's dominance):
a piece with the longest partner that fits goes with it for good if that fills
the sequence, or if no two other pieces would fit beside it. What remains is
packed best-fit, longest first.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit import tables
from tablekit.llm.settings import prepare
from tablekit.llm.words import SPACE, Texts, steps

LENGTH = 4096
#: Ends every document.
END = 1
#: Shares into which pieces of one length are numbered side by side.
SHARES = 64
#: Words whose ids a Python worker keeps, about 30 bytes each; beyond that it starts anew.
MOST_WORDS = 3_000_000


def dominant_pairs(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Takes from ``counts`` (pieces by length) the sequences no packing can improve on, as (number, lengths)."""
    size = len(counts) - 1
    fixed = []
    if counts[size]:
        fixed.append((int(counts[size]), [size]))
        counts[size] = 0
    for long in range(size - 1, 0, -1):
        while counts[long]:
            present = np.flatnonzero(counts)
            room = size - long
            own = counts[long] - 1
            fitting = present[(present <= room) & ((present != long) | (own > 0))]
            if not len(fitting):
                fixed.append((int(counts[long]), [long]))
                counts[long] = 0
                break
            best = int(fitting[-1])
            least = int(present[0])
            # The two shortest others; if they don't fit together, one partner is all there can be.
            second = least if counts[least] - (least == long) > 1 else int(present[1]) if len(present) > 1 else size
            if best != room and least + second <= room:
                break
            times = int(counts[long] // 2 if best == long else min(counts[long], counts[best]))
            fixed.append((times, [long, best]))
            counts[long] -= times
            counts[best] -= times
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Packs what ``counts`` still has, longest first, each piece where it leaves the least room."""
    size = len(counts) - 1
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    for length in range(size, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in by_room if r >= length):
            # A sequence may take several pieces of this length one after another.
            while left and by_room.get(room):
                times, held = by_room[room].pop()
                each = min(room // length, max(left // times, 1))
                used = min(times, left // each)
                if used < times:
                    by_room[room].append((times - used, held))
                by_room.setdefault(room - each * length, []).append((used, held + [length] * each))
                left -= used * each
        each = size // length
        if left >= each:
            by_room.setdefault(size - each * length, []).append((left // each, [length] * each))
        if left % each:
            by_room.setdefault(size - left % each * length, []).append((1, [length] * (left % each)))
    return [x for room in by_room.values() for x in room]


def places(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """A row per run of places: pieces of ``length`` from number ``first`` on go to sequences from ``sequence`` on, at ``offset``."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, size: int = LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset; its column ``length`` is from 1 to ``size``.

    ``pieces`` is read twice and must be the same each time, so give a stored
    or checkpointed table. Pieces of equal length are interchangeable.
    """
    share = F.pmod(F.xxhash64(*[f"`{c}`" for c in pieces.columns]), F.lit(SHARES))
    dealt = pieces.withColumn("share", share)
    counted = dealt.groupBy("length", "share").count()
    by_length = counted.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_length:
        counts[length] = n
    plan = dominant_pairs(counts) + best_fit(counts)
    table = places(plan)
    # One ascending key for length and number finds a piece's run of places.
    keys = (table["length"].to_numpy(np.int64) << 44) + table["first"].to_numpy(np.int64)
    first, sequence, offset = (table[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    in_share = Window.partitionBy("length", "share").orderBy(*[f"`{c}`" for c in pieces.columns])
    numbered = (
        dealt.withColumn("nth", F.row_number().over(in_share) - 1)
        .join(counted.select("length", "share", before.alias("before")), ["length", "share"])
        .withColumn("number", (F.col("before") + F.col("nth")).cast("long"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy(np.int64) - first[at], "offset": offset[at]})

    return numbered.withColumn("place", place("length", "number")).select(*[f"`{c}`" for c in pieces.columns], "place.sequence_id", "place.offset")


def token_pieces(docs: DataFrame, tokenizer: str, size: int = LENGTH) -> DataFrame:
    """doc_id, piece, start, length and ids of each piece of each document.

    ``tokenizer`` is the content of a file of the tokenizers library, whose
    words must not reach over white space. ``ids`` are little-endian unsigned
    32-bit numbers. A null or empty text is the end token alone.

    A Python worker encodes a word once and puts its ids in place for all its
    occurrences.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in steps(batches):
            ids, bounds = encode(tokenizer, texts)
            lengths = np.diff(bounds)
            n = -(-lengths // size)
            doc = np.repeat(np.arange(len(texts)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * size
            length = np.minimum(lengths[doc] - start, size)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), packed], names=schema.names
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class WordIds:
    """Token ids of the words met so far, in flat arrays; a Python worker keeps them from task to task."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([END], np.uint32)

    def look_up(self, hashes: np.ndarray, spelled: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Place and number of the ids of each word; ``hashes`` ascends, and ``spelled`` gives the words at some places of it."""
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            words = spelled(new)
            # A few at a time, as an encoding takes far more room than its ids.
            found = [e.ids for k in range(0, len(words), 2000) for e in self.encoder.encode_batch_fast(words[k : k + 2000], add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.begin, self.size = np.insert(self.begin, at[new], begin), np.insert(self.size, at[new], size)
            at = np.searchsorted(self.hashes, hashes)
        return self.begin[at], self.size[at]


_known: dict[str, WordIds] = {}


def encode(tokenizer: str, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each closed by the end token, and where each begins."""
    if tokenizer not in _known:
        _known.clear()
        _known[tokenizer] = WordIds(tokenizer)
    known = _known[tokenizer]
    starts, ends, first = texts.runs(~SPACE[texts.data])
    distinct, sample, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
    whole = texts.data.tobytes()
    begin, size = known.look_up(distinct, lambda new: [whole[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
    # The end token, which has place 0, follows the last word of each text.
    begins = np.insert(begin[which], first[1:], 0)
    sizes = np.insert(size[which], first[1:], 1)
    total = np.cumsum(sizes)
    ids = known.ids[np.repeat(begins - (total - sizes), sizes) + np.arange(total[-1])]
    return ids, np.concatenate([[0], total[first[1:] + np.arange(len(texts))]])


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = LENGTH) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of ``docs``.

    ``tokenizer_path`` defaults to the lower-case word vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint(), size)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document of a folder of tables."""
    return pack_documents(tables.load(spark, base_dir, "documents"))
