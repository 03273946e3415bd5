"""Shared helpers for operators that read document texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def map_rows(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to Arrow batches; it returns the result's columns by name.

    Batches are cut to about ``CHUNK_BYTES`` of text, so a task's memory follows its longest
    text and not its number of rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut_batch(batch):
                columns = work(part)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


def cut_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``CHUNK_BYTES`` each, one row at least."""
    rows = max(1, int(batch.num_rows * CHUNK_BYTES / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


class PieceIds:
    """Token ids of text pieces, remembered for pieces that recur.

    ``encode`` turns a list of pieces into their id lists. At most ``most`` pieces are
    remembered; then the memory starts anew, which changes the speed and never the ids.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = 400_000):
        self.encode, self.most, self.known = encode, most, {}

    def __call__(self, pieces: list[str]) -> np.ndarray:
        """The ids of all pieces in a row, as unsigned 32-bit integers."""
        known = self.known
        new = list(set(pieces).difference(known))
        if new:
            if len(known) + len(new) > self.most:
                known.clear()
                new = list(set(pieces))
            known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self.encode(new)), strict=True))
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit integers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE_VALUES = constants(256, 1)
_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
_STEP = constants(1, 2)


def word_hashes(texts: list[bytes], stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and where each text's words begin.

    The second array has one more entry than there are texts: text i has the words from
    entry i to entry i + 1. With ``stems``, the first array has a row for the whole words and one for
    the words' first bytes, as many as each entry of ``stems`` says.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    bounds = np.concatenate(([0], np.searchsorted(starts, ends_of_texts)))
    if not len(starts):
        return np.zeros((1 + len(stems), 0) if stems else 0, np.uint64), bounds
    inside = data[~blank]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = np.cumprod(np.broadcast_to(_STEP, int(lengths.max())), dtype=np.uint64)
    values = _BYTE_VALUES[inside] * powers[place]
    whole = mix(np.add.reduceat(values, first))
    if not stems:
        return whole, bounds
    return np.stack([whole, *(mix(np.add.reduceat(np.where(place < n, values, 0), first) + np.uint64(n)) for n in stems)]), bounds
