"""Exact removal of repeated passages: every byte that a repeated 200-byte string covers.

The work is a suffix sort that compares by hashes: binary search over prefix
hashes finds how far two suffixes agree, and the next byte orders them.  Sorting
all suffixes of a corpus would move each byte many times, so only suffixes that
can matter meet.

1. In each 200-byte window the 64-byte gram with the smallest hash is its anchor.
   Equal windows have equal anchors at equal places, so a repeated window's anchor
   gram occurs twice.  About one place in 69 is an anchor.
2. Around an anchor lies its zone: all windows that hold it.  A zone that
   occurs twice as a whole is repeated throughout, which settles the inside of
   long passages.
3. At the ends of passages only part of a zone repeats.  There the suffixes that
   begin at anchors are merge-sorted; the order of those that begin one byte
   earlier follows from it, and so on to the edge of the zone.  In each order,
   neighbours with equal hashes over 200 bytes are compared byte by byte, and the
   first and last window with a partner give the removed range.
4. An anchor with very many different surroundings is too much for one task.
   All windows around it are counted by digest instead.

Anchors are counted before they are joined, so frequent passages and large groups
of copies cost one row for each distinct surrounding, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import cut_lineage

#: Bytes of a string whose repetition counts, and of the grams that anchor it.
SPAN, GRAM = 200, 64
MARGIN = SPAN - GRAM
#: Bytes of text hashed at a time, and zones compared at a time.
BLOCK_BYTES, BLOCK_ZONES = 500_000, 8_000
#: Zones of one anchor that a task may sort; the windows of more are counted across all tasks.
CROWD = 20_000

#: Slots that text keys are hashed to where a few texts are picked from all.
KEY_SLOTS = 1 << 19

BASE = 0x9E3779B97F4A7C15 | 1
U = np.uint64


def power(n: int) -> U:
    return U(pow(BASE, n, 2**64))


def scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every substring of ``length`` bytes, by joining halves."""
    part, size = scatter(data.astype(U) + U(0x1234567)), 1
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out, done = part, size
            else:
                n = len(part) - done
                out = out[:n] * power(size) + part[done:]
                done += size
        if done == length:
            return out
        part = part[:len(part) - size] * power(size) + part[size:]
        size *= 2


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text: its anchors' places, gram hashes and zone hashes.

    Texts shorter than a window have none.  Texts longer than a block are hashed
    in sections, which overlap so that each zone lies within one.
    """
    found = block_anchors([t for t in texts if len(t) <= BLOCK_BYTES])
    for text in texts:
        yield next(found) if len(text) <= BLOCK_BYTES else section_anchors(text)


def section_anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """The anchors of one long text."""
    zone, parts = 2 * MARGIN + GRAM, []
    for start in range(0, len(text) - zone, BLOCK_BYTES - zone):
        section = text[start:start + BLOCK_BYTES]
        at, gram, hashed = next(block_anchors([section]))
        # Zones that the section cuts off are whole in the next or the last one.
        whole = (((at >= MARGIN) | (start == 0))
                 & ((at + GRAM + MARGIN <= len(section)) | (start + len(section) == len(text))))
        parts.append((at[whole] + start, gram[whole], hashed[whole]))
    at, gram, hashed = map(np.concatenate, zip(*parts))
    at, first = np.unique(at, return_index=True)
    return at, gram[first], hashed[first]


def block_anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """:func:`anchors` of texts that together have fewer than 2**26 bytes, gaps included."""
    long = [t for t in texts if len(t) >= SPAN]
    if long:
        # Margins of zeros keep zones at the ends of texts in range.
        gap = bytes(SPAN)
        data = np.frombuffer(gap + gap.join(long) + gap, np.uint8)
        sizes = np.array([len(t) for t in long])
        starts = np.cumsum(sizes + SPAN) - sizes
        grams = scatter(string_hashes(data, GRAM))
        # Order by hash, then the last place first.
        order = (grams & ~U((1 << 26) - 1)) | (U((1 << 26) - 1) - np.arange(len(grams), dtype=U))
        least, size = order, 1
        while size * 2 <= MARGIN + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = MARGIN + 1 - size
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        zones = string_hashes(data, 2 * MARGIN + GRAM)
    at = 0
    for text in texts:
        if len(text) < SPAN:
            yield np.empty(0, np.int64), np.empty(0, U), np.empty(0, U)
            continue
        start, n = starts[at], len(text)
        at += 1
        inner = np.unique(least[start:start + n - SPAN + 1]) & U((1 << 26) - 1)
        places = np.sort(((1 << 26) - 1) - inner.astype(np.int64))
        # Where a text ends inside a zone, how far the zone reaches is part of its hash.
        edge = np.minimum(places - start, MARGIN) * (MARGIN + 1) + np.minimum(start + n - GRAM - places, MARGIN)
        yield places - start, grams[places], scatter(zones[places - MARGIN] + edge.astype(U) * power(3))


def zone_range(at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(at - MARGIN, 0), np.minimum(at + GRAM + MARGIN, size)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as ranges that don't touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.concatenate([new[1:], [True]])]


def in_blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """The first row and the texts (null as empty) of successive blocks of bounded size."""
    texts, size, first = [], 0, 0
    for value in batch.column(column):
        texts.append((value.as_py() or "").encode())
        size += len(texts[-1]) + SPAN
        if size >= BLOCK_BYTES:
            yield first, texts
            first, texts, size = first + len(texts), [], 0
    if texts:
        yield first, texts


def mark_texts(texts: DataFrame) -> DataFrame:
    """Each text's distinct zones (``gram, zone, at, again``), and in ``inner`` the ranges of those it holds twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in in_blocks(batch, 1):
                marks, inner = [], []
                for text, (at, gram, zone) in zip(block, anchors(block)):
                    _, index, which, count = np.unique(zone, return_index=True, return_inverse=True, return_counts=True)
                    again = at[count[which] > 1]
                    low, high = merged(*zone_range(again, np.full(len(again), len(text))))
                    inner.append(np.column_stack([low, high]).astype(np.int32).reshape(-1).tobytes())
                    marks.append((at[index], gram[index], zone[index], count))
                ends = np.concatenate([[0], np.cumsum([len(m[0]) for m in marks])]).astype(np.int32)
                at, gram, zone, count = (np.concatenate([m[i] for m in marks]) for i in range(4))
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (
                    gram.view(np.int64), zone.view(np.int64), at.astype(np.int32), count > 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array([len(t) for t in block], pa.int32()),
                     *lists, pa.array(inner, pa.binary())], ["text_key", "n_bytes", "gram", "zone", "at", "again", "inner"])

    # One array for each column takes half the room of one array of structs.
    return texts.mapInArrow(run, "text_key long, n_bytes int, gram array<long>, zone array<long>, at array<int>, "
                                 "again array<boolean>, inner binary")


def surroundings(texts: DataFrame) -> DataFrame:
    """``gram, text_key, at, before, after`` for the wanted places of ``text_key, text, wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, text, wanted in zip(*batch.columns):
                key, data = key.as_py(), text.as_py().encode()
                for w in wanted.as_py():
                    at = w["at"]
                    out.append((w["gram"], key, at, data[max(0, at - MARGIN):at], data[at + GRAM:at + GRAM + MARGIN]))
            columns = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                ["gram", "text_key", "at", "before", "after"])

    return texts.mapInArrow(run, "gram long, text_key long, at int, before binary, after binary")


def as_matrix(strings: list[bytes], nearest_last: bool) -> tuple[np.ndarray, np.ndarray]:
    """The strings as rows of bytes that begin next to the anchor, and their lengths."""
    pad = bytes.rjust if nearest_last else bytes.ljust
    rows = np.frombuffer(b"".join(pad(s, MARGIN, b"\0") for s in strings), np.uint8).reshape(-1, MARGIN)
    return rows[:, ::-1] if nearest_last else rows, np.array([len(s) for s in strings])


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Column ``k`` holds the hash of the first ``k`` bytes of each row."""
    out = np.zeros((rows.shape[1] + 1, len(rows)), U)
    for k in range(rows.shape[1]):
        out[k + 1] = out[k] * U(BASE) + scatter(rows[:, k].astype(U) + U(0x1234567))
    return out


def common_extensions(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes the strings ``a`` and ``b`` share, by binary search over their prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), len(hashes) - 1)
    for _ in range(len(hashes).bit_length()):
        middle = (low + high + 1) // 2
        same = hashes[middle, a] == hashes[middle, b]
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def suffix_order(gram: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mergesort of the suffixes that begin at the anchors: by gram, then by the bytes after it.

    Each level merges all pairs of runs at once: an item's new place is its place
    in its own run plus the number of items of the other run that go before it.
    """
    n, width = len(gram), 1
    order, place = np.arange(n), np.arange(n)

    def precedes(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        out = gram[a] < gram[b]
        tied = np.flatnonzero(gram[a] == gram[b])
        x, y = a[tied], b[tied]
        shared = common_extensions(hashes, x, y)
        at = np.minimum(shared, rows.shape[1] - 1)
        out[tied] = np.where(shared == rows.shape[1], or_equal[tied], rows[x, at] < rows[y, at])
        return out

    while width < n:
        run = place // width
        first = np.minimum((run ^ 1) * width, n)
        low, high = first.copy(), np.minimum(first + width, n)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = precedes(order[middle], order[open_], run[open_] % 2 == 1)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged_order = np.empty_like(order)
        merged_order[run // 2 * 2 * width + place % width + low - first] = order
        order, width = merged_order, 2 * width
    return order


def repeated_ranges(gram: np.ndarray, before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each zone, the most and fewest bytes before the anchor with which a window has an equal elsewhere.

    Zones without such a window get -1.
    """
    left, n_left = as_matrix(before, True)
    right, n_right = as_matrix(after, False)
    from_left, from_right = prefix_hashes(left), prefix_hashes(right)
    most, fewest = np.full(len(gram), -1), np.full(len(gram), -1)
    order = suffix_order(gram, right, from_right)
    for shift in range(MARGIN + 1):
        if shift:
            # Suffixes that begin one byte earlier: sorted by that byte, ties stay in order.
            order = order[n_left[order] >= shift]
            order = order[np.argsort(left[order, shift - 1], kind="stable")]
        fits = order[n_right[order] >= MARGIN - shift]
        a, b = fits[:-1], fits[1:]
        same = ((gram[a] == gram[b]) & (from_left[shift, a] == from_left[shift, b])
                & (from_right[MARGIN - shift, a] == from_right[MARGIN - shift, b]))
        a, b = a[same], b[same]
        true = (left[a, :shift] == left[b, :shift]).all(1) & (right[a, :MARGIN - shift] == right[b, :MARGIN - shift]).all(1)
        found = np.concatenate([a[true], b[true]])
        most[found] = shift
        fewest[found] = np.where(fewest[found] < 0, shift, fewest[found])
    return most, fewest


def compare_zones(zones: DataFrame) -> DataFrame:
    """``text_key, start, end``: what repeats in zones that share an anchor, one range for each zone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            if len(kept) >= BLOCK_ZONES:
                # Rows come sorted by gram; the last gram may go on in the next batch.
                gram = kept["gram"].to_numpy()
                whole = int(np.searchsorted(gram, gram[-1]))
                if whole:
                    yield ranges(kept.slice(0, whole))
                    kept = kept.slice(whole)
        if kept is not None and len(kept):
            yield ranges(kept)

    def ranges(zones: pa.Table) -> pa.RecordBatch:
        at = zones["at"].to_numpy().astype(np.int64)
        most, fewest = repeated_ranges(zones["gram"].to_numpy().view(U), zones["before"].to_pylist(), zones["after"].to_pylist())
        found = most >= 0
        return pa.RecordBatch.from_arrays(
            [pa.array(zones["text_key"].to_numpy()[found]), pa.array((at - most)[found].astype(np.int32)),
             pa.array((at - fewest + SPAN)[found].astype(np.int32))], ["text_key", "start", "end"])

    return zones.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "text_key long, start int, end int")


def count_windows(zones: DataFrame) -> DataFrame:
    """What :func:`compare_zones` finds, without bringing the zones of an anchor together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = MARGIN + 8  # the anchor's hash stands for its bytes
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = []
                for gram, key, at, before, after in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns)):
                    zone = before + gram.to_bytes(8, "little", signed=True) + after
                    rows += [(key, at, at - len(before) + i, xxhash.xxh3_128_digest(zone[i:i + size]))
                             for i in range(min(len(before), len(zone) - size) + 1)]
                columns = zip(*rows) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["text_key", "at", "start", "digest"])

    windows = zones.select("gram", "text_key", "at", "before", "after").mapInArrow(
        run, "text_key long, at int, start int, digest binary")
    twice = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (windows.join(twice, "digest").groupBy("text_key", "at")
            .agg(F.min("start").alias("start"), (F.max("start") + SPAN).alias("end")).select("text_key", "start", "end"))


def zones_around(texts: DataFrame, wanted: DataFrame, crowded: bool) -> DataFrame:
    """The surroundings of the places in ``wanted`` (``text_key, wanted``) whose anchors are, or aren't, crowded."""
    wanted = wanted.select("text_key", F.filter("wanted", lambda place: place["crowded"] == crowded).alias("wanted")).where(
        "size(wanted) > 0")
    # A broadcast of at most KEY_SLOTS numbers keeps most other texts out of the shuffle.
    slots = wanted.select(F.pmod("text_key", F.lit(KEY_SLOTS)).alias("slot")).distinct()
    likely = texts.join(F.broadcast(slots), F.pmod("text_key", F.lit(KEY_SLOTS)) == F.col("slot"), "left_semi")
    around = surroundings(likely.join(wanted, "text_key").select("text_key", "text", "wanted"))
    return around.dropDuplicates(["gram", "text_key", "at"])


def repeated_in(docs: DataFrame) -> DataFrame:
    """``text_key, ranges``: the byte ranges to remove, packed as pairs of 32-bit integers, for texts that have any."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    marked = cut_lineage(mark_texts(texts).where("size(gram) > 0"))
    marks = marked.select("text_key", "n_bytes", F.inline(F.arrays_zip("gram", "zone", "at", "again")))
    twice = marks.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    known = cut_lineage(marks.join(twice.select("gram"), "gram"))
    # Copies of a text give the same rows; they count, and are then taken once.
    zones = known.groupBy("gram", "zone").agg(
        F.count(F.lit(1)).alias("n"), F.max("again").alias("again"), F.min(F.struct("text_key", "at")).alias("first"))
    zones = cut_lineage(zones.select("gram", "zone", "first", (F.col("again") | (F.col("n") > 1)).alias("whole")))
    whole = (known.join(zones.where("whole").select("gram", "zone"), ["gram", "zone"])
             .select("text_key", F.greatest(F.col("at") - MARGIN, F.lit(0)).alias("start"),
                     F.least(F.col("at") + GRAM + MARGIN, F.col("n_bytes")).alias("end")))
    open_ = zones.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("settled")).where("n > 1 and not settled")
    open_ = open_.select("gram", (F.col("n") > CROWD).alias("crowded"))
    wanted = (zones.join(open_, "gram").select("first.text_key", F.struct("gram", "first.at", "crowded").alias("place"))
              .groupBy("text_key").agg(F.collect_list("place").alias("wanted")))
    wanted = cut_lineage(wanted)
    partly = compare_zones(zones_around(texts, wanted, crowded=False))
    if not wanted.where(F.exists("wanted", lambda place: place["crowded"])).isEmpty():
        partly = partly.unionByName(count_windows(zones_around(texts, wanted, crowded=True)))
    inner = marked.where("length(inner) > 0").groupBy("text_key").agg(F.first("inner").alias("inner"))
    ranges = whole.unionByName(partly).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return ranges.join(inner, "text_key", "full")


def cut_texts(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``row`` (the carried columns), ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                kept, sizes, removed, spans = [], [], [], []
                for text, ranges, inner in zip(*part.columns[1:]):
                    data = (text.as_py() or "").encode()
                    pairs = np.frombuffer(inner.as_py() or b"", np.int32).reshape(-1, 2)
                    if ranges.is_valid:
                        own = ranges.values
                        pairs = np.concatenate([pairs, np.column_stack([own.field(0).to_numpy(), own.field(1).to_numpy()])])
                    low, high = merged(pairs[:, 0], pairs[:, 1])
                    edges = [0, *np.column_stack([low, high]).reshape(-1).tolist(), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    sizes.append(len(data))
                    removed.append(len(data) - len(kept[-1]))
                    spans.append(len(low))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                    ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    rows = docs.select(F.struct(*carried).alias("row"), "text", F.xxhash64("text").alias("text_key"))
    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return rows.join(repeated_in(docs), "text_key", "left").select("row", "text", "ranges", "inner").mapInArrow(run, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    ``kept`` holds the bytes of the UTF-8 text that no string of 200 bytes
    covers which also starts anywhere else, in the same or another document.
    ``n_spans`` counts the removed ranges.  Null texts count as empty, and
    documents that repeat lose all their long copies.  Extra columns are ignored.
    """
    return cut_texts(docs, ["doc_id"]).select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; a character that a cut splits goes with the passage.

    ``n_chars``, where there is such a column, follows the new text.
    """
    cut = cut_texts(docs, docs.columns)
    # Cuts leave at most parts of characters, which become replacement characters next to intact ones.
    valid = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("row.text").isNull() | (F.col("n_removed") == 0), F.col("row.text")).otherwise(valid)
    out = cut.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return out.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
