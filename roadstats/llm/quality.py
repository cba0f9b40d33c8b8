"""Quality rules: compression bands.

Prose compresses within a narrow band. Text that repeats itself compresses far better,
encoded or random data hardly at all. The whole text and each fixed chunk of it are
compressed with zstandard, and limits by length say which ratios are still prose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.batches import bound_batches
from roadstats.llm.hashing import SPACE, covered, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, odd_chunks double, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ratios of plain to compressed size.

    `bands` rows are (length in bytes from which the row holds, lowest ratio, highest ratio).
    The lowest ratios lie between those of prose and those of base64 or random characters.
    Texts under 256 bytes have none: their compressed form is mostly header. A text also goes
    when chunks of `chunk` bytes outside `chunk_band` make up more than `max_odd` of it.
    """

    bands: tuple[tuple[int, float, float], ...] = ((0, 0.0, 2.5), (256, 1.18, 3.0), (384, 1.22, 3.0), (512, 1.3, 3.0), (1024, 1.45, 3.5), (16384, 1.45, 4.5))
    chunk: int = 2048
    chunk_band: tuple[float, float] = (1.45, 3.5)
    max_odd: float = 0.3
    level: int = 3


def _ratio(packer: zstandard.ZstdCompressor, text: bytes | memoryview) -> float:
    return len(text) / len(packer.compress(text)) if len(text) else 0.0


def measure(text: bytes | None, rules: CompressionBands, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of `MEASURES` for one text."""
    text = text or b""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    n = len(words)
    repeated = 0
    if n > 8:
        _, which, times = np.unique(window_hashes(words, 8), return_inverse=True, return_counts=True)
        repeated = int(covered(times[which] > 1, 8, n).sum())
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    ratio = _ratio(packer, text)
    low, high = next((low, high) for least, low, high in reversed(rules.bands) if len(text) >= least)
    whole = range(0, len(text) - rules.chunk + 1, rules.chunk)
    ratios = [_ratio(packer, text[i : i + rules.chunk]) for i in whole]
    odd = sum(not rules.chunk_band[0] <= r <= rules.chunk_band[1] for r in ratios) / max(1, len(ratios))
    failed = n < 20 or 100 * repeated > 30 * n
    return (
        n,
        int((~SPACE[data] & ((data & 0xC0) != 0x80)).sum()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        ratio,
        odd,
        failed,
        not failed and low <= ratio <= high and odd <= rules.max_odd,
    )


def quality(text: Column, rules: CompressionBands = CompressionBands()) -> Column:
    """A struct with the measures of a text column and the verdict `kept`.

    A null or empty text has no words, fails the word minimum and is not kept.
    """

    @F.arrow_udf(MEASURES)
    def judge(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=rules.level)
        rows = [measure(t.as_py(), rules, packer) for t in texts]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        names = [part.split()[0] for part in MEASURES.split(", ")]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return judge(text.cast("binary"))


def quality_report(docs: DataFrame, rules: CompressionBands = CompressionBands()) -> DataFrame:
    """One row per document: its id, the measures of its whole text, and the verdict."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", quality(F.col("text"), rules).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, rules: CompressionBands = CompressionBands()) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text passes the rules."""
    bound_batches(docs.sparkSession)
    return docs.where(quality(F.col("text"), rules)["kept"])
