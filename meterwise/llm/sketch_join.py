"""Near-duplicate texts by parity sketches of their word shingles.

Two sets of a and b shingles with a Jaccard similarity of at least 3/4 differ in
at most (a + b) / 7 of them.  A set's shingles are dealt into blocks, and each
block keeps the exclusive-or of its shingles' hashes.  Every differing shingle
spoils at most one block, so similar sets agree on most blocks: they are joined on
blocks, within bands of similar sizes, and compared in full afterwards.

Of a set's blocks only the first few in one common order are joined: as many as can
be spoiled, and a twentieth of its size more, a share of which must then agree.
Any order finds all similar sets.  Frequent blocks come last in it, so that texts
which only share a common passage seldom meet; how frequent blocks are is
tallied over all texts in a table of fixed size.

Where many sets share a block all the same, as many different copies of one text do,
they form a family.  Its sets are compared in blocks, many at once, and only as
many links as join them up are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.embedding_links import local_roots, runs
from meterwise.llm.hashing import mix64
from meterwise.llm.tables import saved

SHINGLE = 5

# Sets below this size are joined on single shingles; from it on, each band is four times as wide as the last.
FIRST_BAND = 64
BLOCKS_PER_SMALLEST = 1.9
BAND_BITS = 32

# Counters of the table that tallies blocks, as a power of two, and the parts in which tasks report it.
TALLY_BITS = 20
TALLY_PARTS = 64

# Sets that may meet pair by pair on a block; where more share one, they are compared as a family, in blocks of sets and tables of shingles.
FEW = 32
FAMILY_BLOCK = 1024
TABLE_WIDTH = 2048

# Bits, as a power of two, of the filter that tells tasks which texts may be candidates.
FILTER_BITS = 25

LETTER_CODES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]))


class WordHasher:
    """64-bit hashes of the words of a text, by differences of running sums."""

    def __init__(self):
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)  # lower() changes A-Z only
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTER_CODES[data] * self.up[:len(data)], dtype=np.uint64)])
        return mix64((sums[ends] - sums[starts]) * self.down[starts])


def shingle_set(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; of the whole text if it has fewer words."""
    words = hasher(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    span = min(SHINGLE, len(words))
    found = words[:len(words) - span + 1]
    for i in range(1, span):
        found = mix64(found, i) + words[i:len(words) - span + 1 + i]
    return np.unique(mix64(found, span))


def fingerprint(shingles: np.ndarray) -> int:
    return int(mix64(mix64(shingles, 9).sum(dtype=np.uint64, keepdims=True), len(shingles)).view(np.int64)[0])


def smallest_of_band(band: int) -> int:
    return FIRST_BAND * 4 ** (band - 1) if band else 0


def parity_blocks(shingles: np.ndarray, band: int) -> np.ndarray:
    """Keys of a set's non-empty blocks in a band: the exclusive-or of their shingles and the block's place."""
    if not band:
        return mix64(shingles, 20)
    blocks = np.uint64(BLOCKS_PER_SMALLEST * smallest_of_band(band))
    places = (shingles >> np.uint64(32)) * blocks >> np.uint64(32)
    firsts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return mix64(np.bitwise_xor.reduceat(shingles, firsts) ^ mix64(places[firsts], 21), 20 + band)


def blocks_by_band(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bands in which a set can meet a similar one, each with the set's blocks there."""
    size = len(shingles)
    band = 0
    while smallest_of_band(band + 1) <= size:
        band += 1
    bands = [band, band + 1] if 4 * size >= 3 * smallest_of_band(band + 1) else [band]
    found = [(band, parity_blocks(shingles, band)) for band in bands]
    if 0 not in bands and any(len(keys) < joined_blocks(size) for _, keys in found):
        found.append((0, parity_blocks(shingles, 0)))  # too few blocks to be sure of one in common: single shingles as well
    return found


def joined_blocks(size: int) -> int:
    return size // 3 + 1 + size // 20


def agreeing_blocks(size: Column) -> Column:
    """On how many of its joined blocks a set agrees with every similar one that is not greater."""
    return F.floor(3 * size / 80) + 1


def tally_places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - TALLY_BITS)).view(np.int64)


def join_keys(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The keys on which a set meets every similar one: frequency in the high bits, the band in the low ones."""
    if not len(shingles):
        return shingles
    ranked = [(band, frequency[tally_places(keys)].astype(np.uint64) << np.uint64(58) | keys >> np.uint64(6))
              for band, keys in blocks_by_band(shingles)]
    return np.concatenate([np.sort(keys)[:joined_blocks(len(shingles))] & ~np.uint64(BAND_BITS - 1) | np.uint64(band)
                           for band, keys in ranked])


def marked_texts(docs: DataFrame) -> DataFrame:
    """Each text's id, number of shingles and fingerprint, and a task's tally of blocks as rows with a ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, tally = WordHasher(), set(), np.zeros(1 << TALLY_BITS, np.uint32)
        names = ["doc_id", "n_shingles", "mark", "part", "tally"]
        for batch in batches:
            sizes, marks = [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), hasher)
                sizes.append(len(shingles))
                marks.append(fingerprint(shingles))
                if len(shingles) and marks[-1] not in seen:
                    seen.add(marks[-1])
                    for _, keys in blocks_by_band(shingles):
                        np.add.at(tally, tally_places(keys), 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()),
                                              pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
        if seen:
            none = pa.nulls(TALLY_PARTS, pa.int64())
            parts = [part.tobytes() for part in np.split(tally, TALLY_PARTS)]
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(TALLY_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, mark long, part int, tally binary")


def block_frequency(marked: DataFrame) -> np.ndarray:
    """How much each counter of the summed tally stands out, in steps of the square root of two; 0 if it does not."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, tally in zip(batch["part"].to_pylist(), batch["tally"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(tally.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "tally": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    tallies = marked.where("part IS NOT NULL").select("part", "tally").repartition("part")
    total = np.zeros((TALLY_PARTS, (1 << TALLY_BITS) // TALLY_PARTS), np.int64)
    for row in tallies.mapInArrow(add_up, "part int, tally binary").toArrow().to_pylist():
        total[row["part"]] = np.frombuffer(row["tally"], np.int64)
    # What unrelated blocks put into a counter, and chance on top.
    usual = np.median(total)
    above = total.ravel() - usual - 4 * np.sqrt(usual) - 2
    return np.minimum(63, 2 * np.log2(np.maximum(above, 1))).astype(np.uint8)


def filter_place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(1 << FILTER_BITS)) + 1


def id_filter(frame: DataFrame) -> np.ndarray:
    """Bits at the places of all ids (``doc_id``) of ``frame``, in a table of fixed size however many there are."""
    bits = frame.select(filter_place("doc_id").alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in bits.toArrow().to_pylist():
        part = np.frombuffer(row["bits"], np.uint8)
        found[(row["bucket"] - 1) * len(part):][:len(part)] = part
    return found


def _per_text(docs: DataFrame, schema: str, rows: Callable[[int | None, np.ndarray, int], dict], chosen: np.ndarray | None = None) -> DataFrame:
    """Columns made from each text's id, shingles and fingerprint; empty sets and those a task has seen are left out.

    With ``chosen``, an ``id_filter``, only texts whose ids pass it are used: all those in it, and a few others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        for batch in batches:
            if chosen is not None:
                places = batch["place"].to_numpy() - 1
                batch = batch.filter(pa.array((chosen[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)))
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py(), hasher)
                mark = fingerprint(shingles)
                if mark in seen or not len(shingles):
                    continue
                seen.add(mark)
                parts.append(rows(doc_id, shingles, mark))
            if parts:
                yield pa.RecordBatch.from_pydict({
                    name: pa.array(np.concatenate([p[name] for p in parts])) if isinstance(parts[0][name], np.ndarray)
                    else pa.array([p[name] for p in parts], pa.binary() if isinstance(parts[0][name], bytes) else pa.int64())
                    for name in parts[0]})

    return docs.select(F.col("doc_id").cast("long"), "text", filter_place("doc_id").alias("place")).mapInArrow(run, schema)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are at least ``percent`` similar, compared in full."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"], batch["other"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("mark").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("mark").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join up all similar sets of each family; ``members`` has ``mark`` and ``family``.

    A family is cut into blocks of bounded size and every two blocks meet in a
    task, where the common shingles of all their sets are counted at once.
    """
    blocks = (members.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("long").alias("blocks")))
    own = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    met = (members.join(blocks.hint("merge"), "family").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("mark", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(sets.hint("merge"), "mark"))
    keys = ["family", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            marks = group["mark"].to_numpy()
            found = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
            sizes = np.array([len(s) for s in found])
            linked = 100 * (common := common_counts(found, sizes)) >= percent * (sizes[:, None] + sizes - common)
            roots = local_roots(linked)
            moved = roots != np.arange(len(roots))
            yield pa.RecordBatch.from_pydict({"a": marks[moved], "b": marks[roots[moved]]})

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def common_counts(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two sets have in common, by products of membership tables for some shingles at a time."""
    shingles, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    places = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], places[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), TABLE_WIDTH):
        some = slice(*np.searchsorted(columns, [start, start + TABLE_WIDTH]))
        table = np.zeros((len(sets), TABLE_WIDTH), np.float32)
        table[rows[some], columns[some] - start] = 1
        common += table @ table.T
    common[np.diag_indices(len(sets))] = sizes
    return common.astype(np.int64)


def group_texts(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``group_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    whose shingle sets are at least ``percent`` (75 or more) similar are
    linked, and ``component_id`` is the smallest id reachable by links.  Texts
    that are null or without words link with nothing and have no ``group_id``.  Equal
    sets are compared once.  A row without an id takes part by its text.

    Tables with a row per text are joined by sorting, as their hints ask:
    none of them is gathered on the driver to be broadcast.
    """
    if percent < 75:
        raise ValueError("parity blocks are laid out for a similarity of at least 75 percent")
    marked = saved(marked_texts(docs), "text_marks")
    frequency = block_frequency(marked)
    members = marked.where("part IS NULL").drop("part", "tally")
    classes = (members.where("n_shingles > 0").groupBy("mark")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))

    keyed = _per_text(docs, "key long, mark long", lambda doc_id, shingles, mark: {
        "key": (keys := join_keys(shingles, frequency)).view(np.int64), "mark": np.full(len(keys), mark)})
    in_key = Window.partitionBy("key").orderBy("mark")
    whole_key = in_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = saved(keyed.withColumns({"leader": F.first("mark").over(whole_key), "last": F.last("mark").over(whole_key),
                                      "before": F.lag("mark").over(in_key)})
                   .where("leader != last AND (before IS NULL OR mark != before)").select("key", "mark", "leader"), "shared_blocks")
    stars = shared.where("mark != leader")

    # Sets that agree on too few blocks with all others together have no similar one, and none is similar to one of quite another size.
    candidates = saved(shared.groupBy("mark", F.col("key").bitwiseAND(BAND_BITS - 1).alias("band")).count()
                       .groupBy("mark").agg(F.max("count").alias("agreeing")).join(classes.hint("merge"), "mark")
                       .where(F.col("agreeing") >= agreeing_blocks(F.col("size"))).select("mark", "doc_id", "size"), "candidate_texts")

    def may_be_similar(agreeing: Column, one: Column, other: Column) -> Column:
        return (agreeing >= agreeing_blocks(F.greatest(one, other))) & (100 * F.least(one, other) >= percent * F.greatest(one, other))

    # The texts stay where they are: a filter of their ids goes to the tasks, and the few sets too many are dropped by the join.
    sets = saved(_per_text(docs, "mark long, shingles binary", lambda doc_id, shingles, mark: {
        "mark": mark, "shingles": shingles.tobytes()}, id_filter(candidates)).join(candidates.hint("merge"), "mark", "left_semi")
        .groupBy("mark").agg(F.first("shingles").alias("shingles")), "candidate_sets")

    # First each set meets the leader it agrees with most, which joins up large groups at once.
    size_of = candidates.select(F.col("mark").alias("leader"), F.col("size").alias("leader_size"))
    closest = (stars.groupBy("mark", "leader").count().join(candidates.hint("merge"), "mark").join(size_of.hint("merge"), "leader")
               .where(may_be_similar(F.col("count"), F.col("size"), F.col("leader_size")))
               .groupBy(F.col("mark").alias("a")).agg(F.max_by("leader", "count").alias("b")))
    links = saved(similar_pairs(closest, sets, percent), "similar_texts")
    grouped = connected_components(links)

    # Then all sets that share blocks and are not in one group yet: in families where many share one, pair by pair elsewhere.
    of_key = Window.partitionBy("key")
    placed = saved(shared.join(candidates.hint("merge"), "mark").join(grouped.hint("merge"), F.col("mark") == F.col("node"), "left")
                   .select("key", "mark", "size", F.coalesce("component", "mark").alias("group"))
                   .withColumns({"least": F.min("group").over(of_key), "most": F.max("group").over(of_key),
                                 "first": F.min("mark").over(of_key), "members": F.count("*").over(of_key)})
                   .where("least != most").drop("least", "most"), "placed_blocks")
    crowded = placed.where(F.col("members") > FEW).select(F.col("mark").alias("a"), F.col("first").alias("b"))
    families = saved(connected_components(crowded).select(F.col("node").alias("mark"), F.col("component").alias("family")), "text_families")
    links = links.unionByName(saved(family_links(families, sets, percent), "similar_texts"))

    open_blocks = placed.where(F.col("members") <= FEW).select("key", "mark", "size", "group")
    one, other = open_blocks.alias("one"), open_blocks.alias("other")
    further = (one.join(other.hint("merge"), F.expr("one.key = other.key AND one.group < other.group"))
               .groupBy(F.col("one.mark").alias("a"), F.col("other.mark").alias("b"))
               .agg(F.count("*").alias("agreeing"), F.first("one.size").alias("size"), F.first("other.size").alias("other_size"))
               .where(may_be_similar(F.col("agreeing"), F.col("size"), F.col("other_size"))).select("a", "b"))
    grouped = connected_components(links.unionByName(similar_pairs(further, sets, percent)))

    named = classes.join(grouped.hint("merge"), F.col("mark") == F.col("node"), "left").select(
        "mark", "doc_id", F.coalesce("component", "mark").alias("group_id"))
    least = named.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    named = saved(named.select("mark", "group_id").join(least.hint("merge"), "group_id"), "text_groups")
    return (members.withColumn("mark", F.when(F.col("n_shingles") > 0, F.col("mark"))).join(named.hint("merge"), "mark", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id"))
