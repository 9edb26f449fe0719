"""Stretches of text that repeat with a period (boilerplate loops, stuck generators), by string synchronising sets.

A run is a stretch of words that repeats at least ``LEAST_REPEATS`` times with its smallest period
and cannot be extended. Runs are found in order of their period, at scales t = 4, 8, 16, ...:

1. Periods below six words are found directly, by comparing each word with the one a period on.
2. At scale t, every window of t words has a hash. A position is selected when the smallest hash
   within the next t windows is that of the first or last window. The choice depends on 2t words
   alone, so equal passages select equal positions, and at least one in every t words.
3. Windows with a period up to t/3 would be selected too often and are left out. Runs found at
   smaller scales say where they lie, and supply their periods.
4. Two neighbouring selected positions with an equal context of 2t or 3t words propose their
   distance, from 1.5t to 3t words, as a period. It is kept if the words repeat for long enough.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.words import mix

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Smallest scale; periods below 1.5 times it are looked for directly.
FIRST_SCALE = 4
#: Bytes of text that are searched together (a longer text alone).
SEARCHED_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.uint64).max
_SHAPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the passages that begin with ``left`` and go on with ``right``."""
    return mix(left * _FACTOR + right)


def _shared(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """For how many words, at most ``room``, the passages after (step 1) or before (step -1) positions ``a`` and ``b`` agree."""
    size = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        width = 1 << level
        shift = size if step > 0 else -size - width
        fits = size + width <= room
        same = np.zeros(len(a), bool)
        same[fits] = names[level][(a + shift)[fits]] == names[level][(b + shift)[fits]]
        size += same * width
    return size


def _short_periods(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = []
    for period in range(1, FIRST_SCALE * 3 // 2):
        same = np.zeros(len(words) + 1, np.int8)
        same[: -period - 1] = (words[:-period] == words[period:]) & (np.arange(period, len(words)) < ends[:-period])
        starts, stops = (np.flatnonzero(np.diff(same, prepend=0) == way) for way in (1, -1))
        long = stops - starts >= (LEAST_REPEATS - 1) * period
        found.append(np.c_[starts, stops + period, np.full(len(starts), period)][long])
    return _smallest_periods(np.concatenate(found))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row (start, end, period) for each stretch: multiples of its period describe the same one."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs


def _selected(names: np.ndarray, scale: int, runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The synchronising positions at a scale."""
    dense = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.bincount(dense[:, 0], minlength=len(names) + 1) - np.bincount(dense[:, 1] - scale + 1, minlength=len(names) + 1)
    hashes = np.where(change.cumsum()[:-1] > 0, _LAST, names)
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    count = len(names) - 2 * scale + 1
    first, last = hashes[:count], hashes[scale : scale + count]
    least = np.minimum(least[:count], last)
    inside = np.arange(2 * scale, 2 * scale + count) <= ends[:count]
    return np.flatnonzero(((least == first) | (least == last)) & (least != _LAST) & inside)


def periodic_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The runs (start, end, period) of several texts, given as one array of word hashes; a text lies between two offsets."""
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    if longest < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    starts, ends = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    names = [words]
    while 2 << (len(names) - 1) <= longest:
        half = 1 << (len(names) - 1)
        names.append(_joined(names[-1], np.r_[names[-1][half:], np.zeros(half, np.uint64)]))

    runs = _short_periods(words, ends)
    level = FIRST_SCALE.bit_length() - 1
    while (scale := 1 << level) * 3 * LEAST_REPEATS <= 2 * longest:
        places = _selected(names[level], scale, runs, ends)
        far = places[places + 3 * scale <= ends[places]]
        pairs = []
        for place, context, low, high in (
            (places, names[level + 1][places], scale * 3 // 2, 2 * scale),
            (far, _joined(names[level + 1][far], names[level][far + 2 * scale]), 2 * scale, 3 * scale),
        ):
            order = np.argsort(context, kind="stable")
            place, context = place[order], context[order]
            a, b = place[:-1], place[1:]
            near = (context[:-1] == context[1:]) & (b - a >= low) & (b - a <= high) & (b < ends[a])
            pairs.append((a[near], b[near]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        begin = a - _shared(names, a, b, a - starts[a], -1)
        end = b + _shared(names, a, b, ends[a] - b, 1)
        found = np.c_[begin, end, b - a][end - begin >= LEAST_REPEATS * (b - a)]
        runs = _smallest_periods(np.concatenate([runs, found]))
        level += 1
    return runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]


def _searched(doc_ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    words = [text.split() for text in texts]  # bytes are split at the six ASCII spaces only
    offsets = np.cumsum([0, *map(len, words)])
    hashes = np.fromiter(map(hash, itertools.chain.from_iterable(words)), np.int64, offsets[-1]).view(np.uint64)
    runs = periodic_runs(hashes, offsets)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=offsets[-1] + 1) - np.bincount(runs[:, 1], minlength=offsets[-1] + 1)
    once = change.cumsum() == 0
    rows = np.searchsorted(runs[:, 0], offsets)
    collapsed = [b" ".join(w if a == b else itertools.compress(w, once[at : at + len(w)].tolist())) for w, a, b, at in zip(words, rows, rows[1:], offsets)]
    starts = runs[:, 0] - np.repeat(offsets[:-1], np.diff(rows))
    parts = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1] - runs[:, 0], runs[:, 2])], fields=list(_SHAPE.value_type))
    lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), parts)
    return pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def _search(batches):
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        size = np.cumsum([0, *map(len, texts)])
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(size, size[at] + SEARCHED_BYTES, side="right")) - 1)
            yield _searched(batch["doc_id"].slice(at, end - at), texts[at:end])
            at = end


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and the text with each run cut down to its first period.

    Takes the columns doc_id and text of ``docs``; other columns are ignored. Words lie between ASCII white
    space and are compared exactly. Returns, for each row, doc_id, runs (start, the number of the first word
    from 0; length in words; period; ordered by start, then period) and collapsed: the words that no run
    repeats, joined by spaces. Runs may overlap. A null or blank text has no runs and an empty ``collapsed``.
    Repeated rows and texts are searched each; an empty table gives an empty result."""
    shape = f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_search, shape)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, how many runs it has, the one that repeats most often (ties: the first), and digests of its runs and collapsed text."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return find_periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
