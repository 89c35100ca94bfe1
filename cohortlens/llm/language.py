"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from excerpts of its texts. A text is
compressed with every dictionary and assigned the language with the smallest compressed size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import map_chunks
from cohortlens.llm.corpus import sanitize_utf8

UNDETERMINED = "und"
EXCERPTS = 1024
EXCERPT_CHARS = 256
MAX_LANGUAGES = 200
MIN_MARGIN = 0.01
# Compress in fixed-size windows, since a long text would otherwise act as its own dictionary.
WINDOW_BYTES = 1024
# Zstandard stores a block uncompressed if the savings are small, so a short text would tie across
# all languages. Zero-padding each window saves enough to force compression.
COMPRESSION_PADDING = bytes(40)


def fit_dictionaries(
    labelled_df: DataFrame,
    max_excerpts: int = EXCERPTS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` with a letter in any ``text``, most frequent first.

    Each dictionary holds up to ``max_excerpts`` excerpts of ``EXCERPT_CHARS`` code points, sampled
    by hash from the language's full texts, so row order and duplicates do not affect the sample.
    Rows with a null in either column are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    excerpts = F.regexp_extract_all(
        sanitize_utf8(), F.lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0
    )
    excerpt_hash = F.xxhash64("excerpt")
    sample = (
        labelled_df.filter(F.col("lang").isNotNull())
        .select("lang", F.explode(excerpts).alias("excerpt"))
        .filter(F.col("excerpt").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(excerpt_hash, F.lit(max_excerpts)).alias("place"))
        .agg(
            F.min_by("excerpt", excerpt_hash).alias("excerpt"), F.count("*").alias("n")
        )
        .limit(max_languages * max_excerpts + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    excerpts_by_lang = defaultdict(list)
    excerpt_counts = Counter()
    for row, excerpt in zip(
        sample.to_pylist(), _to_lowercase_bytes(sample["excerpt"]).to_pylist()
    ):
        excerpts_by_lang[row["lang"]].append(excerpt)
        excerpt_counts[row["lang"]] += row["n"]
    if len(excerpts_by_lang) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    return {
        lang: b"\n".join(excerpts_by_lang[lang])
        for lang, _ in excerpt_counts.most_common()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns with ``lang_pred``, ``score`` and ``rejected``.

    Predictions use only the full, lowercased ``text``. The score is the margin: the fraction of
    bytes the best language saves over the second best, or 1 if there is only one language. Ties go
    to the earlier dictionary. A row scoring below ``min_margin`` is rejected but keeps its
    prediction. Null texts and texts without letters are labelled ``und``, score 0 and are rejected.
    If ``dictionaries`` is empty, all texts are ``und`` and those with letters are not rejected.

    Null and duplicate ids pass through, other columns are ignored, and empty input yields empty
    output. No shuffle is required.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _compressor(content) for lang, content in dictionaries.items()
        }
        for texts in batches:
            yield map_chunks(
                texts, partial(_predict_languages, compressors, min_margin)
            )

    prediction = classify(sanitize_utf8()).alias("verdict")
    return documents.select(F.struct(*carry).alias("row"), prediction).select(
        "row.*", "verdict.*"
    )


def _predict_languages(
    compressors: Mapping[str, zstandard.ZstdCompressor],
    min_margin: float,
    texts: pa.Array,
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    best_indices, margins = _find_best_compressors(texts, list(compressors.values()))
    languages = pa.array([*compressors, UNDETERMINED])
    predictions = {
        "lang_pred": languages.take(
            np.where(has_letter, best_indices, len(compressors))
        ),
        "score": np.where(has_letter, margins, 0.0),
        "rejected": ~has_letter | (bool(compressors) & (margins < min_margin)),
    }
    return pa.record_batch(predictions).to_struct_array()


def _find_best_compressors(
    texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and margin of the compressor with the smallest output for each text."""
    if len(compressors) < 2:
        return np.zeros(len(texts), int), np.full(len(texts), float(len(compressors)))
    lowercased = _to_lowercase_bytes(texts).to_pylist()
    # Process one dictionary at a time so that it stays in the CPU cache.
    sizes = np.array(
        [[_compressed_size(text, c) for text in lowercased] for c in compressors]
    )
    best_size, second_size = np.sort(sizes, axis=0)[:2]
    return sizes.argmin(axis=0), (second_size - best_size) / np.maximum(second_size, 1)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(text), WINDOW_BYTES)
    return sum(
        len(compressor.compress(text[i : i + WINDOW_BYTES] + COMPRESSION_PADDING))
        for i in starts
    )


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = max(len(content) + 2 * WINDOW_BYTES, 1 << 12).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=window_log,
        chain_log=window_log - 1,
        hash_log=window_log - 2,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _to_lowercase_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    return pc.utf8_lower(texts).cast(pa.binary())
