"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by the Jaccard similarity of their character shingles. Min-hash
signatures put similar lines in a common band with high probability, the exact
similarity then decides, and connected components of the remaining links keep
their first line only. The lines of a band are first compared with two of them,
which joins groups of near copies without comparing all pairs; lines that are
then still in different components are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bitfilter import flag_marked, flag_shared, mark_keys, mark_shared
from tidewater.llm.components import add_links, aggregate_for_join, connected_components
from tidewater.llm.textarrays import mix
from tidewater.session import discarded_work, look_up_rows, new_work_dir, number_rows

SHINGLE = 6
# A line of only these characters is blank. It separates paragraphs and belongs to no group.
BLANK = " \t\r\v\f\xa0"
# Two lines of similarity 0.8 share a band with a probability of 0.98, of 0.9 with 0.9999.
BANDS, ROWS = 10, 5
PIECE_CHARACTERS = 1 << 16
# Lines of one band that are compared in one task; more are dealt out in blocks.
BLOCK_LINES = 4096
SKETCH_LONGS = 8
# Pairs whose lines are held as shingles at once.
PAIRS = 2000

_FACTORS = mix(np.arange(1001, 1001 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def _shingle_hashes(characters: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` characters, starting at each character but the last few."""
    n = len(characters) - SHINGLE + 1
    total = characters[:n] * _FACTORS[0]
    for k in range(1, SHINGLE):
        total += characters[k : n + k] * _FACTORS[k]
    return mix(total)


def _characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lines, each padded so that a short line has one shingle; and where each line's shingles start."""
    padded = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return points, np.cumsum([0, *map(len, padded)])


def signatures(lines: list[str]) -> np.ndarray:
    """The band keys of each line.

    Every shingle falls into one of ``BANDS * ROWS`` bins by its hash, and the
    smallest hash of a bin is one row of the signature. An empty bin borrows
    from the next one that is not.
    """
    bins = BANDS * ROWS
    points, bounds = _characters(lines)
    found = np.full(len(lines) * bins, _EMPTY)
    hashes = _shingle_hashes(points)
    owner = np.repeat(np.arange(len(lines)), np.diff(bounds))[: len(hashes)]
    whole = np.arange(len(hashes)) + SHINGLE <= bounds[1:][owner]
    hashes, owner = hashes[whole], owner[whole]
    place = owner * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(found, place, mix(hashes))
    found = found.reshape(-1, bins)
    # The distance to the next filled bin, found from the right over two turns.
    filled = found != _EMPTY
    twice = np.where(np.hstack([filled, filled]), np.arange(2 * bins), 4 * bins)
    following = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :bins]
    step = (following - np.arange(bins)).astype(np.uint64)
    found = np.take_along_axis(found, following % bins, axis=1) + step
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(lines), BANDS))
    for k in range(ROWS):
        keys = mix(keys * _FACTORS[0] + found[:, k::ROWS])
    return keys


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(lines: pa.Array) -> pa.Array:
    """The band keys of each line as an array of ``BANDS`` numbers."""
    out, part, size = [np.zeros((0, BANDS), np.uint64)], [], 0
    for line in lines.to_pylist():
        part.append(line)
        size += len(line)
        if size >= PIECE_CHARACTERS:
            out.append(signatures(part))
            part, size = [], 0
    if part:
        out.append(signatures(part))
    keys = np.concatenate(out).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))


def line_similarity(a: str, b: str) -> float:
    """The Jaccard similarity of two lines' sets of character shingles."""
    return _jaccard(*_shingle_sets([a, b]))


def _shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each line."""
    if not lines:
        return []
    points, bounds = _characters(lines)
    hashes, out = _shingle_hashes(points), []
    for low, high in zip(bounds[:-1].tolist(), (bounds[1:] - SHINGLE + 1).tolist()):
        own = hashes[low:high]
        own.sort()
        first = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=first[1:])
        out.append(own[first])
    return out


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    both = np.concatenate([x, y])
    both.sort(kind="stable")  # merges the two sorted runs
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(x) + len(y) - common)


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each class of shingles and set, telling if their number is odd."""
    size, classes = np.array([len(s) for s in sets], np.int64), 64 * SKETCH_LONGS
    places = (np.concatenate([np.zeros(0, np.uint64), *sets]) & np.uint64(classes - 1)).astype(np.int64)
    odd = np.bincount(places + np.repeat(np.arange(len(sets)) * classes, size), minlength=len(sets) * classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_LONGS)


def similar_pairs(a: pa.Array, b: pa.Array, threshold: float) -> np.ndarray:
    """Whether the lines of each pair are similar enough.

    Every line is hashed once, however many pairs it is in. Two sets never differ in
    fewer shingles than their parities do in bits, which rules most pairs out.
    """
    lines = pa.chunked_array([a, b]).combine_chunks().dictionary_encode()
    sets = _shingle_sets(lines.dictionary.to_pylist())
    x, y = lines.indices.to_numpy().reshape(2, -1)
    size, parities = np.array([len(s) for s in sets], np.int64), _parities(sets)
    apart = np.bitwise_count((parities[x] ^ parities[y]).view(np.uint64)).sum(axis=1, dtype=np.int64)
    out = apart * (1 + threshold) <= (1 - threshold) * (size[x] + size[y]) + 1e-6
    for k in np.flatnonzero(out):
        out[k] = _jaccard(sets[x[k]], sets[y[k]]) >= threshold
    return out


def _similar(threshold: float):
    """:func:`similar_pairs` as a function of two columns."""

    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [similar_pairs(a[k : k + PAIRS], b[k : k + PAIRS], threshold) for k in range(0, len(a), PAIRS)]
        return pa.array(np.concatenate([np.zeros(0, bool), *parts]))

    return similar


@F.arrow_udf(T.ArrayType(T.LongType()))
def sketches(lines: pa.Array) -> pa.Array:
    """For each line the size of its set of shingles, and one bit for each class of them, telling if their number is odd."""
    sets = _shingle_sets(lines.to_pylist())
    out = np.column_stack([np.array([len(s) for s in sets], np.int64), _parities(sets)])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))


def _may_link(threshold: float) -> Column:
    """Whether the sketches of ``x`` and ``y`` allow the similarity: they never differ in more bits than the sets do in shingles."""
    apart = sum((F.bit_count(F.col(f"x.s{k}").bitwiseXOR(F.col(f"y.s{k}"))) for k in range(1, 1 + SKETCH_LONGS)), F.lit(0))
    return apart * (1 + threshold) <= (1 - threshold) * (F.col("x.s0") + F.col("y.s0")) + 1e-6


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions; null if no line with text is left."""
    out = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        if text is None or gone is None:
            out.append(text)
            continue
        gone = set(gone)
        kept = [line for i, line in enumerate(text.split("\n")) if i not in gone]
        out.append("\n".join(kept) if any(line.strip(BLANK) for line in kept) else None)
    return pa.array(out, pa.string())


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("row", "id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    return lines.where(F.length(F.trim("line", F.lit(BLANK))) > 0).withColumn("node", F.xxhash64("line"))


def _pairs_apart(rest: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs of lines that share a band, are in different components and may be similar enough.

    Every pair meets in one block of the first band that both are in.
    """
    own_keys = rest.groupBy("node").agg(F.collect_set("key").alias("own_keys"))
    facts = texts.join(own_keys, "node").select("node", "own_keys", sketches("line").alias("sketch"))
    facts = facts.select("node", "own_keys", *[F.col("sketch")[k].alias(f"s{k}") for k in range(1 + SKETCH_LONGS)])
    rest = rest.withColumn("blocks", F.ceil(F.col("rows") / BLOCK_LINES).cast("int")).join(facts, "node")
    rest = rest.withColumn("earlier", F.filter("own_keys", lambda k: k < F.col("key"))).drop("own_keys", "rows")
    rest = rest.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    path = new_work_dir(rest.sparkSession, "fuzzy-lines-blocks")
    rest.write.parquet(path)
    rest = rest.sparkSession.read.parquet(path)
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rest.withColumn("other", spread).alias("x")
    right = rest.withColumn("other", F.col("block")).withColumn("mine", spread).alias("y")
    met = left.join(
        right,
        (F.col("x.key") == F.col("y.key")) & (F.col("x.other") == F.col("y.other")) & (F.col("x.block") == F.col("y.mine"))
        & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & _may_link(threshold)
        & ~F.arrays_overlap("x.earlier", "y.earlier"),
    )
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The lines to drop: ``row`` of the document and ``at``, the positions of its lines.

    ``docs`` has ``row`` (unique), ``id`` and ``text``. Of each group of similar
    lines the one in the document with the smallest id, and there the first,
    stays. Blank lines belong to no group.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "fuzzy-lines")

    def written(frame: DataFrame, name: str, folder: str = path) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    with discarded_work(spark):  # the keys of all lines take more room than all that is kept of them
        work = new_work_dir(spark, "fuzzy-lines-keys")
        keyed = written(_lines(docs).select("row", "id", "at", "node", band_keys("line").alias("keys")), "keyed", work)
        published = keyed.select("node", F.explode("keys").alias("key"))
        with discarded_work(spark):
            marks = written(mark_shared(published, "key", "node"), "shared")
        likely = flag_shared(published, "key", marks, "likely").where("likely").select("key", "node").repartition("key").distinct()
        shared = likely.groupBy("key").agg(F.count("*").alias("rows"), F.min("node").alias("low"), F.max("node").alias("high"))
        members = written(likely.join(shared.where("rows > 1"), "key"), "members")
        lines = written(keyed.drop("keys"), "lines")
    pairs = members.where("node <> low").select(F.col("low").alias("a"), F.col("node").alias("b")).union(
        members.where("node <> high").select("node", "high")
    )
    pairs = written(pairs.distinct(), "pairs")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("node")).union(pairs.select("b"))

    wanted = flag_marked(_lines(docs), F.col("node"), mark_keys(ends(pairs), "node"), "wanted").where("wanted")
    texts = written(wanted.groupBy("node").agg(F.min("line").alias("line")), "texts")

    def texts_of(nodes: DataFrame) -> DataFrame:
        return flag_marked(texts, F.col("node"), mark_keys(nodes, "node"), "wanted").where("wanted").drop("wanted")

    def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b").join(
            texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a"
        )
        return both.where(_similar(threshold)("x", "y")).select("a", "b")

    def still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
        """The lines of bands with three or more lines in different components, with their roots."""
        found = members.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
        apart = aggregate_for_join(
            found, "key", F.count("*").alias("rows"), F.min("root").alias("r0"), F.max("root").alias("r1")
        ).where("rows > 2 AND r0 < r1")
        return found.join(apart.select("key", "rows"), "key")

    roots = connected_components(linked(pairs, texts))
    rest = written(still_apart(members.where("rows > 2"), roots), "rest")
    if rest.head(1):
        # Another centre for each band joins most of what is left of a group.
        centres = aggregate_for_join(rest, "key", F.min_by(F.struct("node", "root"), F.xxhash64("node")).alias("centre"))
        more = rest.join(centres, "key").where(F.col("root") != F.col("centre.root"))
        more = written(more.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "more")
        roots = add_links(roots, written(linked(more, texts_of(ends(more))), "more-links"))
        rest = written(still_apart(rest, roots), "last")
    if rest.head(1):
        again = written(_pairs_apart(rest, texts_of(rest), threshold), "again")
        roots = add_links(roots, written(linked(again, texts_of(ends(again))), "last-links"))

    # Lines that no link leads to, and those of groups of one, stay where they are.
    lines = flag_marked(lines, F.col("node"), mark_keys(roots, "node"), "linked")
    moved = lines.where("linked").join(roots, "node", "left").select("row", "id", "at", F.coalesce("root", "node").alias("root"))
    placed = written(lines.where("NOT linked").select("row", "id", "at", F.col("node").alias("root")).union(moved), "placed")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row", "at"))
    groups = placed.groupBy("root").agg(F.count("*").alias("lines"), first.alias("first")).where("lines > 1")
    groups = written(groups.select("root", "first.row", "first.at").toDF("root", "first_row", "first_at"), "groups")
    repeated = flag_marked(placed, F.col("root"), mark_keys(groups, "root"), "repeated").where("repeated")
    extra = repeated.join(groups, "root").where("row <> first_row OR at <> first_at")
    return extra.groupBy("row").agg(F.collect_set("at").alias("at"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines; all other columns stay as they are.

    One line of each group of similar lines stays in the whole corpus. A
    document that loses all its lines with text is dropped, as others hold
    them; one that had none (null, empty or blank) stays. Every row is a document
    of its own, also if its id is null or repeats.
    """
    rows = number_rows(docs, "fuzzy-lines-rows")
    body = F.col("doc")[text]
    path = new_work_dir(docs.sparkSession, "fuzzy-lines-gone")
    with discarded_work(docs.sparkSession):  # all that led to the positions makes room before whole texts are joined
        repeated_lines(rows.select("row", F.col("doc")[doc_id].alias("id"), body.alias("text")), threshold).write.parquet(path)
    gone = docs.sparkSession.read.parquet(path)
    found = look_up_rows(rows, gone, "at")
    # Spark runs Python functions on every row, so only the texts to change are handed over.
    change = F.col("at").isNotNull()
    left = F.when(change, without_lines(F.when(change, body), F.col("at"))).otherwise(body)
    out = found.select("doc", left.alias("left")).where(F.col("left").isNotNull() | body.isNull())
    return out.select(*[F.col("left").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
