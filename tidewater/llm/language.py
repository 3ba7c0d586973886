"""Language identification by compression.

For each language a raw-content zstandard dictionary is made from a bounded
sample of its texts. A text belongs to the language whose dictionary compresses
it best; it is rejected when the runner-up comes too close.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.textarrays import text_bytes

UNDETERMINED = "und"
BLOCK_BYTES = 4096

PREDICTION = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])


def language_samples(examples: DataFrame, texts: int = 256, characters: int = 400) -> dict[str, bytes]:
    """Dictionary content by language: the start of up to ``texts`` texts of each.

    ``examples`` has ``doc_id``, ``text`` and ``lang``; rows with a null text
    or language teach nothing. Texts are picked by a hash of their id, which is
    a plain minimum for Spark, so no language is gathered in one task. The
    sample is bounded by ``texts * characters`` for each language and is all
    that reaches the driver.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(7))
    picked = (
        examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .groupBy("lang", F.pmod(order, F.lit(texts)).alias("slot"))
        .agg(F.min_by(F.substring("text", 1, characters), F.struct(order, F.substring("text", 1, characters))).alias("text"))
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("slot", "text"))), lambda x: x["text"]), "\n").alias("sample"))
    )
    return {r.lang: r.sample.lower().encode() for r in sorted(picked.collect())}


_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def letters_only(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts with each run of ASCII characters other than letters as one space."""
    out = _LETTERS[data]
    space = out == 0x20
    keep = ~space
    keep[1:] |= ~space[:-1]
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


_READY: dict[int, list[zstandard.ZstdCompressor]] = {}


def _compressors(samples: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    key = hash((level, *samples.items()))
    if key not in _READY:
        _READY.clear()
        _READY[key] = []
        for content in samples.values():
            raw = np.frombuffer(content, np.uint8)
            content = letters_only(raw, np.array([0, len(raw)]))[0].tobytes()
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            _READY[key].append(zstandard.ZstdCompressor(
                dict_data=words, level=level, write_checksum=False, write_content_size=False, write_dict_id=False,
            ))
    return _READY[key]


def identify_language(text: Column, samples: dict[str, bytes], min_margin: float = 0.01, level: int = 6) -> Column:
    """A struct with the best language, its score and whether it is ``rejected``.

    Only letters count, whatever their case. The whole text is compressed in blocks of 4 KiB, so that a long text is
    still judged by the dictionary and not by its own beginning. ``score``
    reads the compressed sizes as code lengths: the probability of the best
    language among all. A result is rejected when the runner-up is less than
    ``min_margin`` (a share of its size) larger; ties go to the first language
    by name. Without samples, for a null text and for one without any letter
    the language is ``und``, the score 0, and the result rejected.
    """
    names = list(samples)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        tools = _compressors(samples, level)
        data, bounds = letters_only(*text_bytes(texts))
        raw = memoryview(data)
        sizes = np.zeros((len(bounds) - 1, len(names)))
        for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            for at in range(low, high, BLOCK_BYTES):
                block = raw[at : min(at + BLOCK_BYTES, high)]
                sizes[i] += [len(t.compress(block)) for t in tools]
        best = sizes.argmin(axis=1)
        least = sizes.min(axis=1, keepdims=True)
        score = 1 / np.exp2(np.maximum(8 * (least - sizes), -1000)).sum(axis=1)
        second = np.partition(sizes, 1, axis=1)[:, 1] if len(names) > 1 else np.full(len(sizes), np.inf)
        close = second - least[:, 0] < min_margin * second
        return pa.StructArray.from_arrays(
            [pa.array(np.array(names, object)[best], pa.string()), pa.array(score), pa.array(close)],
            names=PREDICTION.names,
        )

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not samples:
        return nothing
    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(nothing)
