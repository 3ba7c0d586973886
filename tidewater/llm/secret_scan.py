"""Secrets in text: known patterns, and strings that a tokenizer finds hard to shorten.

Words and identifiers made of words take few tokens for their length, random
strings many. A long unbroken string with few characters per token is therefore
reported as ``random``, unless it has the form of a digest or another known
identifier.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
# Digests (MD5 to SHA-512), UUIDs and plain numbers: long, but no secrets.
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[\d+/_=-]+"
)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
]))

_ENCODING: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    key = hash(ranks)
    if key not in _ENCODING:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _ENCODING[key] = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _ENCODING[key]


def find_spans(text: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[tuple[str, int, int]]:
    """All spans of one text: (kind, start, end) in code points, in order."""
    found = [
        (kind, m.start(), m.end())
        for kind, pattern, group, least in PATTERNS
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if KNOWN.fullmatch(word) or any(a < m.end() and m.start() < b for _, a, b in known):
            continue
        if len(word) <= max_ratio * len(encoding.encode_ordinary(word)):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(spark: SparkSession, text: Column, vocabulary: str | None = None, max_ratio: float = 2.2) -> Column:
    """The secrets of each whole text: an array of kind, start and end (code points, end exclusive).

    Pattern matches are leftmost and do not overlap within a kind. ``random``
    marks strings of 20 or more characters that have at most ``max_ratio``
    characters per token and touch no pattern match. ``vocabulary`` is a
    tiktoken rank file (by default the one for English in the folder named by
    ``TOKENIZER_DIR``); it is read once and sent to the executors. A null text
    has no secrets.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        kinds, starts, ends, bounds = [], [], [], [0]
        for value in texts:
            for kind, start, end in find_spans(value.as_py() or "", encoding, max_ratio):
                kinds.append(kind)
                starts.append(start)
                ends.append(end)
            bounds.append(len(kinds))
        items = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)

    return spans(text)
