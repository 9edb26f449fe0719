"""Near-duplicate lines across a corpus: all but the first occurrence of a line are removed.

Lines are compared without case, punctuation and repeated space. Equal ones are one line, however
short. Unlike ones meet through a SimHash fingerprint: the distinct words of a line stand in the
order of their hashes, and each block of the fingerprint is the SimHash of a few neighbouring
words. A changed word alters only the blocks around it, so by the pigeonhole principle similar lines
keep a block in common. All lines that share a block are compared by their edit similarity, and linked
lines form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.columns import with_value
from aeflow.llm.components import connected_components
from aeflow.llm.storage import stored
from aeflow.llm.words import _powers, mix, text_slices, word_hashes
from aeflow.sources.tables import read_table

#: Least edit similarity of linked lines.
LEAST_SIMILARITY = 0.9
#: Words of a block. In a line of up to ALL_BUT_ONE words, a block leaves out one word instead.
BLOCK_WORDS, ALL_BUT_ONE = 4, 7
#: A line of more than EVERY_WORD distinct words has a block from each of SPREAD places of the hash order on, a shorter one from each word on.
EVERY_WORD, SPREAD = 12, 8
#: Lines of a block that are compared in one task, at most, and lines of smaller blocks that a task group has on average.
GROUP_LINES, TASK_LINES = 4000, 16_000
#: Pairs of lines that are looked at together, bits of those whose edits are counted together, and how many are worth it.
PAIRS_AT_ONCE, LANE_BITS, FEW_PAIRS = 1 << 18, 1 << 16, 8

#: Normalised bytes: letters in lower case, ASCII punctuation as space.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[:48] = _NORMAL[58:65] = _NORMAL[91:97] = _NORMAL[123:128] = 32
_NORMAL[65:91] += 32

_LINES = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("line_id", pa.int64()), ("blocks", pa.list_(pa.int64()))])
_SCHEMA = "doc_id long, line int, line_id long, blocks array<long>"
_WORD_BITS = np.uint64(36)


def _split_characters(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``text`` with a space around each character of three or more bytes, which makes it a word: many scripts set no spaces."""
    wide = text >= 0xE0
    if not wide.any():
        return text, offsets
    at = np.flatnonzero(wide)
    at = np.sort(np.r_[at, at + np.where(text[at] < 0xF0, 3, 4)])
    split = np.insert(text, np.minimum(at, len(text)), 32)
    return split, np.r_[offsets[:-1] + np.searchsorted(at, offsets[:-1]), len(split)]


def simhash_blocks(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of each line's fingerprint, and how many each line has. ``counts`` has the words of each line.

    A line with one distinct word has none."""
    lines = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    words = np.sort(lines << _WORD_BITS | hashes >> (np.uint64(64) - _WORD_BITS))
    words = words[np.r_[True, words[1:] != words[:-1]]]
    line = (words >> _WORD_BITS).astype(np.int64)
    words &= (np.uint64(1) << _WORD_BITS) - np.uint64(1)
    distinct = np.bincount(line, minlength=len(counts))
    first = np.cumsum(distinct) - distinct
    place = words * np.uint64(SPREAD) >> _WORD_BITS
    begins = np.r_[True, (place[1:] != place[:-1]) | (line[1:] != line[:-1])]
    at = np.flatnonzero((distinct[line] > 1) & (begins | (distinct[line] <= EVERY_WORD)))
    line, words = line[at], mix(words + np.uint64(1))
    n, first = distinct[line], first[line]
    size = np.where(n <= ALL_BUT_ONE, n - 1, BLOCK_WORDS)

    # For each of the 64 bits, count the words that set it: one, two and four are the digits of these counts.
    one = two = four = np.zeros(len(at), np.uint64)
    for k in range(max(BLOCK_WORDS, ALL_BUT_ONE - 1)):
        word = np.where(k < size, words[first + (at - first + k) % n], np.uint64(0))
        one, carry = one ^ word, one & word
        two, carry = two ^ carry, two & carry
        four = four | carry
    half = (size + 1) // 2
    bits = np.where(half == 1, one | two | four, np.where(half == 2, two | four, four | two & one))
    return mix(bits + size.astype(np.uint64)), np.bincount(line, minlength=len(counts))


def _describe_lines(batches):
    """Each line with a word: its place, a hash of its normalised words in order, and its blocks, once for equal lines of a batch."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        parts = []
        for row, data, offsets in text_slices(batch["text"]):
            starts = np.unique(np.r_[offsets[:-1], np.flatnonzero(data == 10) + 1])
            starts = starts[starts < len(data)]
            if not len(starts):
                continue
            hashes, _, firsts = word_hashes(*_split_characters(_NORMAL[data], np.r_[starts, len(data)]))
            counts = np.diff(firsts)
            line = np.flatnonzero(counts)
            if not len(line):
                continue
            doc = np.searchsorted(offsets, starts, side="right") - 1
            number = np.arange(len(starts)) - np.searchsorted(doc, doc)
            firsts, counts = firsts[:-1][line], counts[line]
            place = np.arange(len(hashes)) - np.repeat(firsts, counts)
            line_ids = mix(np.add.reduceat(hashes * _powers(int(counts.max()))[place], firsts))
            parts.append((doc_ids[row + doc[line]], number[line].astype(np.int32), line_ids.view(np.int64), *simhash_blocks(hashes, counts)))
        if not parts:
            continue
        docs, numbers, line_ids, blocks, counts = map(np.concatenate, zip(*parts))
        new = np.zeros(len(line_ids), bool)
        new[np.unique(line_ids, return_index=True)[1]] = True
        blocks, counts = blocks[np.repeat(new, counts)], counts * new
        blocks = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(blocks.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(numbers), pa.array(line_ids), blocks], schema=_LINES)


def _common_start(a: str, b: str) -> int:
    """How many first letters of ``a``, the shorter text, ``b`` shares."""
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """1 - edits / length of the longer text, by bit-parallel dynamic programming; 0 as soon as ``least`` is out of reach."""
    if len(a) > len(b):
        a, b = b, a
    if not b:
        return 1.0
    if not a or len(a) < least * len(b):
        return 0.0
    longest = len(b)
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a:
        return 1 - len(b) / longest
    where: dict[str, int] = {}
    for k, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << k
    allowed = (1 - least) * longest + len(b) - len(a) + 1e-6  # edits between beginnings of the same length
    full, last = (1 << len(a)) - 1, len(a) - 1
    more, less, edits = full, 0, len(a)  # where the column grows or falls from one letter of ``a`` to the next
    for k, c in enumerate(b, 1):
        same = where.get(c, 0)
        level = (((same & more) + more) ^ more) | same | less
        grows, falls = less | ~(level | more) & full, more & level
        edits += (grows >> last & 1) - (falls >> last & 1)
        grows, falls = grows << 1 | 1, falls << 1
        more, less = (falls | ~(level | grows)) & full, grows & level & full
        if not k & 31 and k <= len(a):
            start = (1 << k) - 1
            if k + (more & start).bit_count() - (less & start).bit_count() > allowed:
                return 0.0
    return 1 - edits / longest


def _letter_pairs(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each text has neighbouring letters of each of 256 kinds; its last letter counts as a pair too."""
    letters = (letters & 31).astype(np.uint16)
    kinds = letters * np.uint16(37)
    kinds[:-1] += letters[1:] * np.uint16(101)
    ends = np.cumsum(sizes[sizes > 0]) - 1
    kinds[ends] = letters[ends] * np.uint16(37)
    kinds = np.repeat(np.arange(len(sizes)) * 256, sizes) + (kinds >> 1 & 255)
    return np.bincount(kinds, minlength=256 * len(sizes)).reshape(-1, 256).astype(np.int32)


def _lanes(bits: np.ndarray) -> int:
    """The rows of ``bits`` as one number, the first row lowest. A row has a whole number of bytes."""
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _few_edits(letters: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which pairs of texts ``a`` and ``b`` are at most ``most`` edits apart; ``a`` is the longer one, by ``most`` letters at most.

    Text k has ``sizes[k]`` letters from ``firsts[k]`` on, all of them 2 or more. This is the dynamic programming of
    ``edit_similarity``, for all pairs at once: each has a lane of bits in the same long numbers, with an empty bit on top. A
    lane has only the diagonals that an alignment with so few edits can touch, and moves down by one letter of ``a`` with each one of ``b``."""
    gap = sizes[a] - sizes[b]
    ending = int((most + gap).max()) // 2  # the bit of the diagonal on which both texts end
    width = (ending + int((most - gap).max()) // 2 + 9) // 8 * 8
    columns, bit = int(sizes[b].max()), np.arange(width)
    before = (ending - gap)[:, None]
    at = np.arange(columns + width) - before
    long = letters.take(firsts[a][:, None] + at, mode="clip")
    long[at < 0], long[at >= sizes[a][:, None]] = 1, 0  # nothing equals what stands before a text, and what follows both is equal
    at = np.arange(columns) + np.zeros_like(before)
    short = letters.take(firsts[b][:, None] + at, mode="clip")
    short[at >= sizes[b][:, None]] = 0

    left, pairs = most - gap, np.arange(len(a))
    more, less, free = _lanes((bit >= before) & (bit < width - 1)), 0, 0  # free: steps along the last diagonal without an edit
    first, full = (_lanes(np.tile(bits, (len(a), 1))) for bits in (bit == 0, bit < width - 1))
    for k in range(columns):
        same = _lanes(long[:, k : k + width] == short[:, k : k + 1])
        level = (((same & more) + more ^ more) | same | less) & full
        grows, falls = less | full ^ (level | more), level & more
        free += level >> ending & first
        level = level >> 1 & full
        more, less = falls | full ^ (level | grows), level & grows
        if k % 32 == 31 or k == columns - 1:
            lanes = [np.frombuffer(x.to_bytes(len(pairs) * width // 8, "little"), np.uint8).reshape(len(pairs), -1) for x in (more, less, free)]
            steps = lanes[2][:, :4].astype(np.int64) @ (1 << 8 * np.arange(min(4, width // 8)))
            near = k + 1 - steps <= left
            if not near.all():
                pairs, left, long, short = pairs[near], left[near], long[near], short[near]
                more, less, free = (int.from_bytes(lane[near].tobytes(), "little") for lane in lanes)
                first, full = (x & (1 << len(pairs) * width) - 1 for x in (first, full))
            if not len(pairs):
                break
    return np.isin(np.arange(len(a)), pairs)


class _Texts:
    """Texts to compare with each other, many pairs at a time."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.sizes = np.array([len(t) for t in texts])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.most = ((1 - LEAST_SIMILARITY) * self.sizes + 1e-6).astype(np.int64)  # edits of a similar text that is no longer
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts = range(0, len(texts), 256)
        self.pairs = np.concatenate([_letter_pairs(letters[self.firsts[k] :][: self.sizes[k : k + 256].sum()], self.sizes[k : k + 256]) for k in starts])
        used = np.zeros(int(letters.max()) + 1, bool)
        used[letters] = True
        codes = np.cumsum(used) + 1
        self.letters = codes.astype(np.min_scalar_type(codes[-1]))[letters]

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the edit similarity of each text of ``a`` and the one of ``b`` beside it is at least LEAST_SIMILARITY."""
        shorter = self.sizes[a] < self.sizes[b]
        a, b = np.where(shorter, b, a), np.where(shorter, a, b)
        similar = self.sizes[a] - self.sizes[b] <= self.most[a]
        for start in range(0, len(a), 4096):
            k = start + np.flatnonzero(similar[start : start + 4096])
            apart = np.abs(self.pairs[a[k]] - self.pairs[b[k]]).sum(axis=1)
            similar[k] = apart <= 4 * self.most[a[k]]  # an edit takes away two pairs of letters and adds two, at most
        rest = np.flatnonzero(similar)
        rest = rest[np.argsort(self.sizes[a[rest]], kind="stable")]
        sizes = self.sizes[a[rest]]
        while len(rest):
            n = min(LANE_BITS // (int(self.most[a[rest[0]]]) + 8) + 1, int(np.searchsorted(sizes, 1.3 * sizes[0] + 8)))
            now, rest, sizes = rest[:n], rest[n:], sizes[n:]
            if n < FEW_PAIRS:
                similar[now] = [edit_similarity(self.texts[x], self.texts[y], LEAST_SIMILARITY) >= LEAST_SIMILARITY for x, y in zip(a[now], b[now])]
            else:
                similar[now] = _few_edits(self.letters, self.firsts, self.sizes, a[now], b[now], self.most[a[now]])
        return similar


def _linked_lines(table: pa.Table) -> pa.Table:
    """Links between similar lines that share a block, at most one fewer than lines: pairs that are connected already are skipped."""
    table = table.sort_by("block")
    blocks = table["block"].to_numpy()
    ids, firsts, items = np.unique(table["line_id"].to_numpy(), return_index=True, return_inverse=True)
    texts = _Texts([" ".join(_normal_text(t or "").split()) for t in table["text"].take(pa.array(firsts)).to_pylist()])
    parent = list(range(len(ids)))

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    links, group, compared = [], np.arange(len(ids)), np.empty(0, np.int64)
    ends = np.searchsorted(blocks, blocks, side="right")
    near, at = 1, np.flatnonzero(np.arange(len(blocks)) + 1 < ends)
    while len(at):  # neighbours in a block first, then lines ever further apart, so large groups of copies take few comparisons
        far = near + min(near**3, PAIRS_AT_ONCE // len(at) + 1)
        counts = np.minimum(ends[at] - at, far) - near
        a = np.repeat(at, counts)
        b = a + near + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        a, b = items[a], items[b]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        pairs = np.setdiff1d(np.minimum(a, b) * len(ids) + np.maximum(a, b), compared)
        compared = np.r_[compared, pairs]
        a, b = np.divmod(pairs, len(ids))
        similar = texts.are_similar(a, b)
        for x, y in zip(a[similar].tolist(), b[similar].tolist()):
            if top(x) != top(y):
                parent[top(y)] = top(x)
                links.append((ids[x], ids[y]))
        group = np.array([top(k) for k in parent])
        near, at = far, at[at + far < ends[at]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _normal_text(text: str) -> str:
    return text.encode().translate(_NORMAL.tobytes()).decode()


def _meetings(lines: DataFrame) -> DataFrame:
    """(line_id, meetings): for each line that shares a block, the blocks to compare it in and the task group of each.

    Of blocks with the same lines one is enough, and those with the same first line share a task group, so that two lines are compared once. The lines of a common block are cut into parts, and every two parts meet in a task group."""
    same = Window.partitionBy("block")
    over = {"low": F.min("line_id"), "high": F.max("line_id"), "n": F.count("*"), "members": F.sum(F.shiftright(F.xxhash64("line_id"), 32))}
    entries = lines.select("line_id", F.explode("blocks").alias("block")).withColumns({name: value.over(same) for name, value in over.items()})
    entries = stored(entries.where("low != high"), "shared-blocks")
    shared = stored(entries.groupBy("low", "high", "n", "members").agg(F.min("block").alias("block")).select("block", "low", "n"), "blocks-to-compare")
    groups = max(1, (shared.where(F.col("n") <= GROUP_LINES // 2).agg(F.sum("n")).first()[0] or 0) // TASK_LINES)
    parts = F.ceil(F.col("n") / (GROUP_LINES // 2)).alias("parts")
    met = entries.select("line_id", "block").join(shared.select("block", "low", parts), "block").withColumn("part", F.pmod(F.xxhash64("line_id"), "parts"))
    others = F.expr("filter(sequence(0L, parts - 1), x -> x != part)")
    cut = F.transform(others, lambda other: F.xxhash64("block", F.least("part", other), F.greatest("part", other)))
    tasks = F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("low"), F.lit(groups)))).otherwise(cut)
    return met.groupBy("line_id").agg(F.collect_set(F.struct("block", tasks.alias("tasks"))).alias("meetings"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, a unique long, and text) that repeat an earlier one, exactly or nearly.

    Returns doc_id, line (from 0, between newlines), first_doc and first_line: the first occurrence,
    by doc_id and line, of the group. A line without a word is never a repeated one. A null
    or empty text has none. Other columns are ignored."""
    lines = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_describe_lines, _SCHEMA), "lines")
    distinct = stored(lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")), "distinct-lines")
    wanted = _meetings(lines).join(distinct, "line_id")
    wanted = wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "line_id", "meetings")).alias("wanted"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    texts = texts.select(F.explode(with_value(F.split("text", "\n"), lambda t: F.transform("wanted", lambda w: F.struct(w.alias("w"), F.get(t, w["line"]).alias("text"))))).alias("x"))
    met = texts.select("x.w.line_id", "x.text", F.explode("x.w.meetings").alias("m")).select("line_id", "text", "m.block", F.explode("m.tasks").alias("task"))
    links = met.groupBy("task").applyInArrow(_linked_lines, "a long, b long")

    linked = connected_components(links).withColumnRenamed("node", "line_id")
    grouped = distinct.join(linked, "line_id", "left").where("n > 1 or component is not null").withColumn("group", F.coalesce("component", "line_id"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where("all > 1")
    repeated = grouped.join(firsts, "group").select("line_id", "kept")
    found = lines.join(repeated, "line_id").where(F.struct("doc_id", "line") != F.col("kept"))
    return found.select("doc_id", "line", F.col("kept.doc_id").alias("first_doc"), F.col("kept.line").alias("first_line"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the numbers of its lines that repeat earlier ones, and the documents that keep these."""
    docs = read_table(spark, data_dir, "documents")
    found = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("removed_lines"), F.array_sort(F.collect_set("first_doc")).alias("kept_in"))
    none = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", none("removed_lines", "int"), none("kept_in", "bigint"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document with no word left is dropped, one that had none before stays."""
    lines = max(docs.columns, key=len) + "_lines"  # a name that no column has
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias(lines))
    rest = with_value(
        F.split("text", "\n"),
        lambda t: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(t) - 1), lines), lambda k: F.get(t, k)), "\n"),
    )
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(rest)
    cut = docs.join(removed, "doc_id", "left").withColumn("text", text)
    cut = cut.where(F.col(lines).isNull() | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))
