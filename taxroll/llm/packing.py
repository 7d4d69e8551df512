"""Packs tokenised documents into training sequences of one length with little padding.

A document is cut into full sequences and a rest.  The rests are dealt out evenly to lanes, and
each lane is packed on its own: all ways to fill a sequence with two or three rests are enumerated
over length classes, non-negative least squares finds how often to use each way so that the
lane's histogram of lengths is used up, the counts are rounded down, and what is left over is
packed greedily, the longer ones cut in two so that they fit together.

Text is tokenised once.  Checksums of the pieces are taken then, also for the two parts of a rest
that may be cut later, so token ids are never stored or shuffled.
"""

import os
import re
from array import array
from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces packed together in one task.
LANE_PIECES = 50_000
#: Length classes of a sequence.
CLASSES = 128

#: A word of Latin letters with marks behind it: any tokeniser that splits letters from marks
#: gives both parts the ids they have alone.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")
REMEMBERED_WORDS = 1_000_000


class TokenIds(dict):
    """Token ids of words as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        parts = WORD_AND_MARKS.fullmatch(word)
        if parts and (parts[2] or not word.islower()):
            ids = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            ids = array("I", self.encoder.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text: no token reaches over a space, so words are looked up one by one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


#: By path, so that a worker's later tasks find the words of its earlier ones.
TOKEN_IDS: dict[str, TokenIds] = {}


def cut_at(tokens: int, size: int) -> int:
    """Where a rest may be cut later: at half a sequence or a quarter.  Short ones stay whole."""
    return next((part for part in (size // 2, size // 4) if tokens > part), tokens)


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """Full sequences and one rest per document, with checksums.

    ``head_crc32`` and ``tail_crc32`` are those of the two parts of a rest if it is cut.
    """
    def cut(batches):
        known = TOKEN_IDS.get(tokenizer) or TOKEN_IDS.setdefault(tokenizer, TokenIds(tokenizer))
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = memoryview(known.of_text(text) + end)
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    head = 4 * cut_at(len(piece) // 4, size)
                    rows.append((doc, start, len(piece) // 4, crc32(piece), crc32(piece[:head]),
                                 crc32(piece[head:]), total))
            frame = pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "head_crc32",
                                                "tail_crc32", "doc_tokens"])
            yield frame.assign(id=frame["id"].astype("Int64"))

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(cut, "id long, start long, length long, ids_crc32 long, head_crc32 long,"
                              "tail_crc32 long, doc_tokens long"))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least squared error of ``a @ x - b``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        slope = a.T @ (b - a @ x)
        slope[active] = 0
        if slope.max(initial=0) <= 1e-6 * max(1, b.max(initial=0)):
            break
        active[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 0)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - best[below], 1e-12))
            x += step * (best - x)
            active &= x > 1e-9
            x[~active] = 0
        x = best
    return x


def fillings() -> np.ndarray:
    """All ways to fill a sequence with two or three length classes, as rows of three classes."""
    first, second = np.meshgrid(np.arange(CLASSES + 1), np.arange(CLASSES + 1), indexing="ij")
    ways = np.stack([first, second, CLASSES - first - second], axis=-1).reshape(-1, 3)
    return ways[(ways[:, 0] <= ways[:, 1]) & (ways[:, 1] <= ways[:, 2]) & (ways[:, 1] > 0)]


def pack_lengths(lengths: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(piece, start in it, length)`` that hold all pieces, none over ``size``."""
    classes = -(-lengths * CLASSES // size)
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 2))
    stock = [order[a:b].tolist() for a, b in zip(edges, edges[1:])]  # pieces by class; 0 stays empty
    sequences = [[(piece, 0, int(lengths[piece]))] for piece in stock[CLASSES] if lengths[piece] == size]
    stock[CLASSES] = [piece for piece in stock[CLASSES] if lengths[piece] < size]

    ways = fillings()
    uses = np.zeros((CLASSES + 1, len(ways)))
    for part in ways.T:
        np.add.at(uses, (part, np.arange(len(ways))), 1)
    histogram = np.array([len(s) for s in stock], float)
    for way, times in zip(ways, non_negative_least_squares(uses[1:], histogram[1:])):
        parts = way[way > 0]
        for _ in range(int(times + 1e-6)):
            if any(len(stock[p]) < (parts == p).sum() for p in parts):
                break
            sequences.append([(piece, 0, int(lengths[piece])) for piece in (stock[p].pop() for p in parts)])

    rest = []
    for piece in (piece for pieces in stock for piece in pieces):
        n = int(lengths[piece])
        head = cut_at(n, size)
        rest += [(head, piece, 0)] + [(n - head, piece, head)] * (n > head)
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, ascending
    for n, piece, start in sorted(rest, reverse=True):
        at = bisect_left(room, (n, -1))
        free, number = room.pop(at) if at < len(room) else (size, len(sequences))
        if number == len(sequences):
            sequences.append([])
        sequences[number].append((piece, start, n))
        if free > n:
            insort(room, (free - n, number))
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokeniser file that every executor can read.  A document is its
    text's token ids and the end mark; a NULL or empty text is the end mark alone.  ``start`` counts the
    document's tokens before the piece, ``offset`` those before it in its sequence, ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit numbers.  Repeated rows are packed each time.
    """
    pieces = stored(cut_documents(docs, tokenizer, id_col, text_col, size), "token-pieces")
    lanes = pieces.count() // LANE_PIECES + 1
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(lane: pd.DataFrame) -> pd.DataFrame:
        lane = lane.sort_values(["id", "start", "ids_crc32"], ignore_index=True)
        rows = [(piece, start, length, number, offset)
                for number, parts in enumerate(pack_lengths(lane["length"].to_numpy(), size))
                for (piece, start, length), offset in zip(
                    parts, np.cumsum([0] + [length for _, _, length in parts]).tolist())]
        piece, start, length, number, offset = np.array(rows, np.int64).reshape(-1, 5).T
        found = lane.iloc[piece].reset_index(drop=True)
        whole = length == found["length"]
        checksum = np.where(whole, found["ids_crc32"],
                            np.where(start == 0, found["head_crc32"], found["tail_crc32"]))
        return found.assign(start=found["start"] + start, length=length, ids_crc32=checksum, offset=offset,
                            sequence_id=lane["lane"].iloc[0] * (1 << 32) + number)[columns]

    lane = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(lanes))
    return (pieces.withColumn("lane", lane).groupBy("lane")
            .applyInPandas(pack, "id long, start long, length long, ids_crc32 long, doc_tokens long,"
                                 "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def default_tokenizer() -> str:
    """The word tokeniser in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_raw(spark, root, "documents"), default_tokenizer())
