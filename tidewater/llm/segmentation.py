"""Sampling and decoding of SentencePiece segmentations.

A text's lattice holds every way to write it with the pieces of a vocabulary.
Segmentations are drawn from it without replacement: the Gumbel-perturbed log
probability of the best segmentation of a region of the lattice can be drawn
before the segmentation itself, so a best-first search over regions emits
distinct samples in order of their perturbed values. A region is all that
begins like a known sample and then leaves it at a given piece.

Pieces never cross the start of a word, so equal words share one small lattice
within a batch, and all words of a batch are sampled in step with each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.textarrays import mix, run_hashes

SPACE = ord(" ")
MARK = "▁"  # stands for a space in pieces
PART_CHARACTERS = 1 << 18
TABLE = 1 << 20
# Regions this much (in log probability) below the likeliest change no sum of floats.
NEGLIGIBLE = 50.0


class Vocabulary:
    """The pieces of a SentencePiece model with byte pieces, as arrays."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.vocab_size()
        pieces = [loaded.id_to_piece(i) for i in range(size)]
        rank = np.array([min(-loaded.get_score(i), size) for i in range(size)])
        # Merge ranks follow frequency; read as such they give piece probabilities (Zipf's law).
        self.weight = -np.log(rank + 3.0)
        self.byte_ids = np.array([loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_weight = -np.log(size)
        self.raw = [p.replace(MARK, " ").encode() for p in pieces]
        for value, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([value])
        for i in range(size):
            if loaded.is_control(i) or loaded.is_unknown(i):
                self.raw[i] = b""
        self.size = np.array([len(r) for r in self.raw])
        self.at = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(self.raw), np.uint8)

        special = set(self.byte_ids.tolist())
        normal = {p: i for i, p in enumerate(pieces) if i not in special and self.size[i]}
        symbols = {c: k for k, c in enumerate(sorted({c for p in normal for c in p}), 1)}
        self.symbol = np.zeros(0x110000, np.int64)
        for c, k in symbols.items():
            self.symbol[SPACE if c == MARK else ord(c)] = k
        self.symbols = len(symbols) + 1
        nodes: dict[int, int] = {}
        piece_at = {}
        for piece, i in normal.items():
            node = 0
            for c in piece:
                node = nodes.setdefault(node * self.symbols + symbols[c], len(nodes) + 1)
            piece_at[node] = i
        # A hash table with room to spare: looking up many keys costs one or two steps each.
        self.keys, self.next = np.full(TABLE, -1), np.zeros(TABLE, np.int64)
        keys, values = np.array(list(nodes)), np.array(list(nodes.values()))
        slot = self._slot(keys)
        while len(keys):
            _, one = np.unique(slot, return_index=True)
            one = one[self.keys[slot[one]] < 0]
            self.keys[slot[one]], self.next[slot[one]] = keys[one], values[one]
            keys, values, slot = (np.delete(x, one) for x in (keys, values, slot))
            slot = (slot + 1) % TABLE
        self.piece = np.full(len(nodes) + 1, -1)
        self.piece[list(piece_at)] = list(piece_at.values())

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def step(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The node that each symbol leads to, or -1."""
        key = node * self.symbols + symbol
        slot = self._slot(key)
        held = self.keys[slot]
        out = np.where(held == key, self.next[slot], -1)
        open_ = np.flatnonzero((held != key) & (held >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % TABLE
            held = self.keys[slot[open_]]
            hit = held == key[open_]
            out[open_[hit]] = self.next[slot[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out

    def spell(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids. Bytes that form no character become U+FFFD."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    key = hash(model)
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(model)
    return _LOADED[key]


@dataclass
class Lattice:
    """The arcs of all words of a batch, in order of where they start, long ones first."""

    end: np.ndarray  # of each position's word
    first: np.ndarray  # arc of each position, and one more
    position: np.ndarray  # from which the arc starts
    length: np.ndarray  # in characters
    chance: np.ndarray  # of the arc, given its position
    log_chance: np.ndarray
    ids: np.ndarray  # up to four piece ids for each arc
    count: np.ndarray

    def choose(self, position: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An arc from each position by its chance, for uniform numbers ``u``."""
        arc, last = self.first[position], self.first[position + 1] - 1
        u = u - self.chance[arc]
        more = np.flatnonzero((u > 0) & (arc < last))
        while len(more):
            arc[more] += 1
            u[more] -= self.chance[arc[more]]
            more = more[(u[more] > 0) & (arc[more] < last[more])]
        return arc

    def pieces(self, path: np.ndarray) -> np.ndarray:
        """The piece ids of a sequence of arcs."""
        count = self.count[path]
        if count.max(initial=1) == 1:
            return self.ids[path, 0]
        return self.ids[path][np.arange(4) < count[:, None]]


def build_lattice(points: np.ndarray, starts: np.ndarray, words: Vocabulary) -> Lattice:
    """The lattice of words given as code points, one after another from ``starts``."""
    n = len(points)
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    symbols = words.symbol[points]
    position, node, depth = np.arange(n), np.zeros(n, np.int64), 0
    found = []
    single = np.zeros(n, bool)
    while len(position):
        node = words.step(node, symbols[position + depth])
        alive = node >= 0
        position, node, depth = position[alive], node[alive], depth + 1
        piece = words.piece[node]
        own = piece >= 0
        found.append((position[own], depth, piece[own]))
        if depth == 1:
            single[position[own]] = True
        alive = position + depth < end[position]
        position, node = position[alive], node[alive]
    spelled = np.flatnonzero(~single)  # characters without a piece of their own are written as bytes
    found.append((spelled, 1, -1))
    # Put the arcs of each position together, long ones first.
    first = np.concatenate(([0], np.cumsum(np.bincount(np.concatenate([p for p, _, _ in found]), minlength=n))))
    slot = first[:-1].copy()
    position, length, piece = (np.zeros(first[-1], np.int32) for _ in range(3))
    for start, size, own in reversed(found):
        at = slot[start]
        position[at], length[at], piece[at] = start, size, own
        slot[start] += 1

    ids = np.zeros((len(piece), 4), np.int32)
    ids[:, 0] = piece
    count = np.ones(len(piece), np.int64)
    weight = words.weight[piece]
    for k in np.flatnonzero(piece < 0):
        raw = chr(points[position[k]]).encode("utf-8", "replace")
        ids[k, : len(raw)] = words.byte_ids[list(raw)]
        count[k], weight[k] = len(raw), len(raw) * words.byte_weight

    # Log weight of everything from a position to the end of its word, from the last position on.
    left = (end - np.arange(n))[position]
    order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
    target = np.where(length < left, position + length, n)[order]
    own, from_ = weight[order], position[order]
    begins = np.flatnonzero(np.concatenate(([True], from_[1:] != from_[:-1])))
    ends = np.append(np.flatnonzero(np.diff(left[order])) + 1, len(order))
    rest, low, group = np.zeros(n + 1), 0, 0
    for high in ends.tolist():
        own[low:high] += rest[target[low:high]]
        last = int(np.searchsorted(begins, high))
        starts_here = begins[group:last]
        rest[from_[starts_here]] = np.logaddexp.reduceat(own[low:high], starts_here - low)
        low, group = high, last
    value = np.empty(len(own))
    value[order] = own
    log_chance = value - rest[position]
    return Lattice(end, first, position, length, np.exp(log_chance), log_chance, ids, count)


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds and the step alone."""
    return ((mix(seeds + np.uint64(step * 0x9E3779B97F4A7C15 & 2**64 - 1)) >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def _walk(lattice: Lattice, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One random path through each word; the arcs of all words in order, and where each word's begin."""
    position, active, steps = starts.copy(), np.arange(len(starts)), []
    stop = lattice.end[starts]
    while len(active):
        arcs = lattice.choose(position[active], _uniform(seeds[active], len(steps)))
        steps.append((active, arcs))
        position[active] += lattice.length[arcs]
        active = active[position[active] < stop[active]]
    counts = np.zeros(len(starts), np.int64)
    for active, _ in steps:
        counts[active] += 1
    offsets = np.concatenate(([0], np.cumsum(counts)))
    path = np.zeros(offsets[-1], np.int64)
    for k, (active, arcs) in enumerate(steps):
        path[offsets[active] + k] = arcs
    return path, offsets


class _Regions:
    """What begins like one sample and leaves it at a later piece; ``best`` is the highest perturbed value in there.

    The best value of many regions is a Gumbel number around the log of their
    common probability, and lies in each of them in proportion to its own.
    """

    def __init__(self, lattice: Lattice, path: np.ndarray, leave: int, barred: list[int], limit: float, draw):
        self.path, self.leave, self.barred, self.draw = path, leave, barred, draw
        self.start = float(lattice.log_chance[path[:leave]].sum())
        logs, size = lattice.log_chance[path[leave:]], 64
        before = np.cumsum(logs[:size]) - logs[:size]
        while size < len(logs) and before[-1] > -NEGLIGIBLE:
            size *= 4
            before = np.cumsum(logs[:size]) - logs[:size]
        self.mass = np.exp(before) * np.maximum(1 - lattice.chance[path[leave : leave + size]], 0)
        if len(path):  # here more than one arc is taken
            self.mass[0] = lattice.chance[_free(lattice, path[leave], barred)].sum()
        self.next(limit)

    def next(self, limit: float) -> None:
        """Draw the best value and its region; no region's best can beat the sample that it leaves."""
        total = np.cumsum(self.mass)
        if not len(total) or total[-1] <= 0:
            self.best = -np.inf
            return
        value = self.start + np.log(total[-1]) - np.log(-np.log(self.draw()))
        self.best = -np.logaddexp(-limit, -value)
        self.at = min(int(np.searchsorted(total, self.draw() * total[-1], side="right")), len(total) - 1)


def _free(lattice: Lattice, arc: int, barred: list[int]) -> list[int]:
    """The arcs that start where ``arc`` does and are not barred."""
    position = lattice.position[arc]
    return [a for a in range(lattice.first[position], lattice.first[position + 1]) if a not in barred]


def _search(lattice: Lattice, starts: np.ndarray, walks: list[tuple[np.ndarray, np.ndarray]], seed: np.uint64):
    """Distinct samples of one text, best perturbed value first: (arcs, log probability, inclusion score).

    ``walks`` holds a free path for each wanted sample; a sample that leaves an
    earlier one takes the words after that place from its own.
    """
    numbers = iter(_uniform(np.arange(64 * len(walks), dtype=np.uint64) + seed, 5).tolist())
    draw = numbers.__next__
    path, leave, barred, limit = walks[0][0], 0, [], -np.log(-np.log(draw()))
    samples, known = [], []
    while True:
        samples.append((path, float(lattice.log_chance[path].sum())))
        known.append(_Regions(lattice, path, leave, [*barred, path[leave]] if len(path) else [], limit, draw))
        top = max(known, key=lambda r: r.best)
        limit = top.best
        if len(samples) == len(walks) or np.isneginf(limit):
            return [(p, s, float(-np.expm1(-np.exp(min(s - limit, 700.0))))) for p, s in samples]
        leave = top.leave + top.at
        barred = top.barred if top.at == 0 else [top.path[leave]]
        path = _depart(lattice, starts, top.path, leave, barred, walks[len(samples)], draw)
        top.mass[top.at] = 0
        top.next(limit)


def _depart(lattice, starts, path, at, barred, walk, draw):
    """``path`` up to ``at``, there an arc that is not barred, and then free choices."""
    free = _free(lattice, path[at], barred)
    total = np.cumsum(lattice.chance[free])
    arc = free[min(int(np.searchsorted(total, draw() * total[-1])), len(free) - 1)]
    inside, position = [arc], lattice.position[arc] + lattice.length[arc]
    end = lattice.end[lattice.position[arc]]
    seed = np.array([int(draw() * 2**52)], np.uint64)
    while position < end:
        arc = lattice.choose(np.array([position]), _uniform(seed, len(inside)))[0]
        inside.append(arc)
        position += lattice.length[arc]
    # The words after the one that was left come from the free path.
    passed = int(lattice.length[path[:at]].sum())
    word = int(np.searchsorted(np.cumsum(lattice.end[starts] - starts), passed, side="right"))
    free_path, offsets = walk
    return np.concatenate([path[:at], inside, free_path[offsets[word + 1] - offsets[0] :]])


def sample_texts(texts: list[str], keys: np.ndarray, samples: int, words: Vocabulary) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations: piece ids, log probability, inclusion score."""
    sized = [" " + t if t else "" for t in texts]
    points = np.frombuffer("".join(sized).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    bounds = np.cumsum([0, *map(len, sized)])
    if not len(points):
        yield from ([(np.zeros(0, np.int32), 0.0, 1.0)] for _ in texts)
        return
    # Words start at a space after other characters, and around characters that no piece has.
    space, strange = points == SPACE, words.symbol[points] == 0
    begins = np.concatenate(([True], (space[1:] & ~space[:-1]) | strange[1:] | strange[:-1]))
    begins[bounds[:-1][bounds[:-1] < len(points)]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(points)))
    _, pick, which = np.unique(run_hashes(mix(points.astype(np.uint64)), starts), return_index=True, return_inverse=True)
    own = np.cumsum(sizes[pick]) - sizes[pick]
    spread = np.repeat(starts[pick] - own, sizes[pick]) + np.arange(sizes[pick].sum())
    lattice = build_lattice(points[spread], own, words)

    word_starts = own[which]
    of = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(of))
    index = np.arange(len(starts)) - of[row]
    walks = []
    for turn in range(samples):
        seeds = mix(mix(keys[row] + np.uint64(turn)) + index.astype(np.uint64))
        walks.append(_walk(lattice, word_starts, seeds))
    for i, (low, high) in enumerate(zip(of[:-1], of[1:])):
        if low == high:
            yield [(np.zeros(0, np.int32), 0.0, 1.0)]
            continue
        mine = [(path[offsets[low] : offsets[high]], offsets[low : high + 1]) for path, offsets in walks]
        found = _search(lattice, word_starts[low:high], mine, mix(keys[i : i + 1])[0])
        yield [(lattice.pieces(p), s, q) for p, s, q in found]


def read_model(spark: SparkSession, path: str | None = None):
    """A model file, read once on the driver and sent to the executors; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def sample_segmentations(docs: DataFrame, samples: int = 2, model_path: str | None = None, text: str = "text",
                         doc_id: str = "doc_id", seed: int = 0, decoded: bool = False) -> DataFrame:
    """Distinct random segmentations of every whole text.

    One row for each sample: ``doc_id``, ``sample`` (from 1, by falling perturbed
    value), ``ids``, ``log_prob`` and ``inclusion``, the probability that the
    segmentation is among this many samples. Weight a sample by the inverse of
    that for unbiased averages. The choice depends on ``seed``, the row's id and
    its text only. A text with fewer segmentations has fewer rows; a null or
    empty text has one without pieces. ``decoded`` adds ``text``, what the pieces
    of each sample spell.
    """
    model = read_model(docs.sparkSession, model_path)
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            low = 0
            while low < len(texts):
                high, size = low, 0
                while high < len(texts) and (high == low or size + len(texts[high]) <= PART_CHARACTERS):
                    size += len(texts[high])
                    high += 1
                found = list(sample_texts(texts[low:high], keys[low:high], samples, words))
                rows = [s for own in found for s in own]
                ends = np.cumsum([0, *(len(ids) for ids, _, _ in rows)])
                columns = {
                    "doc_id": batch.column("doc_id").slice(low, high - low).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))),
                    "sample": pa.array([k for own in found for k in range(1, len(own) + 1)], pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([ids for ids, _, _ in rows]))),
                    "log_prob": pa.array([float(s) for _, s, _ in rows]),
                    "inclusion": pa.array([float(q) for _, _, q in rows]),
                }
                if decoded:
                    columns["text"] = pa.array([words.spell(ids) for ids, _, _ in rows], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                low = high

    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.lit(seed), F.col(doc_id)).alias("key"), F.col(text).alias("text"))
    schema = f"doc_id {kind}, sample int, ids array<int>, log_prob double, inclusion double"
    return keyed.mapInArrow(run, schema + ", text string" * decoded)


def decode(spark: SparkSession, ids: Column, model_path: str | None = None) -> Column:
    """The text of a sequence of piece ids; null for null. Bytes that form no character become U+FFFD."""
    model = read_model(spark, model_path)

    @F.arrow_udf(T.StringType())
    def text(sequences: pa.Array) -> pa.Array:
        words = _vocabulary(model.value)
        values, bounds = sequences.values.to_numpy(zero_copy_only=False), sequences.offsets.to_pylist()
        return pa.array([
            words.spell(values[low:high]) if known else None
            for low, high, known in zip(bounds, bounds[1:], sequences.is_valid().to_pylist())
        ], pa.string())

    return text(ids)
