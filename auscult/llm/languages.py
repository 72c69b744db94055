"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each dictionary is sample text from one language, used as a zstandard raw-content dictionary. Long texts are compressed
in chunks, since otherwise most back-references would point into the text itself rather than the dictionary.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.errors import SizeLimitError
from auscult.llm.batches import ColumnFunction, with_computed_columns
from auscult.llm.expressions import large_literal

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 250
CHUNK_BYTES = 2_048
MAX_MODEL_CHARACTERS = 64_000_000

# Lower levels search too few matches to distinguish languages reliably.
COMPRESSION_LEVEL = 6

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def fit_language_dictionaries(
    labelled: DataFrame, max_excerpts: int = 1_000
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` value from at most ``max_excerpts`` distinct excerpts.

    Excerpts are sampled by hash from all parts of all texts, so duplicates count once and the result is independent
    of row order. Rows with a null language and excerpts without letters are ignored.
    """
    excerpt_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{EXCERPT_CHARACTERS}}}"), 0
    )
    excerpts = labelled.select(
        F.col("lang").cast("string"), F.explode(excerpt_array).alias("excerpt")
    )
    excerpts = excerpts.where(
        F.col("lang").isNotNull() & F.col("excerpt").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_CHARACTERS // (max_excerpts * EXCERPT_CHARACTERS)
    counts = dict(
        excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("excerpt"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise SizeLimitError(
            f"Dictionaries of {max_excerpts} excerpts allow at most {max_languages} languages"
        )

    # Downsample to a small multiple of the required excerpts to limit the shuffle size.
    fractions = large_literal(
        {lang: 4 * (max_excerpts + 10) / count for lang, count in counts.items()},
        "map<string, double>",
    )
    sampling_key = F.shiftrightunsigned(F.xxhash64("excerpt"), 11) / 2.0**53
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(sampling_key, "excerpt")
    )
    sampled = (
        excerpts.where(sampling_key < fractions[F.col("lang")])
        .distinct()
        .withColumn("place", rank)
    )
    excerpts_by_lang = defaultdict(list)
    for row in sorted(
        sampled.where(F.col("place") <= max_excerpts).collect(),
        key=lambda row: row.place,
    ):
        excerpts_by_lang[row.lang].append(row.excerpt)
    return {
        lang: b" ".join(_normalise_texts(pa.array(texts)))
        for lang, texts in sorted(excerpts_by_lang.items())
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict each row's language from its full ``text``, ignoring case.

    Returns the input with three added columns: ``lang_pred``; ``score``, the fraction of bytes saved relative to the
    runner-up (or to no dictionary, if there is only one language); and ``rejected``, true if that margin is below
    ``min_margin``. Existing columns with these names are overwritten. Ties are broken by language name in code point
    order. If the text is null or has no letters, or there are no dictionaries, the row is labelled ``und`` with score 0
    and rejected. Rows are classified independently. Empty input produces an empty result.
    """
    labels = np.array([*sorted(dictionaries), UNDETERMINED])
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in sorted(dictionaries)]
    )

    def build_predictor() -> ColumnFunction:
        n_languages = len(broadcast_dicts.value)
        compressors = [
            _build_compressor(content)
            for content in broadcast_dicts.value + [b""] * (2 - n_languages)
        ]

        def predict(texts: pa.Array) -> list[pa.Array]:
            texts = texts.fill_null("")
            sizes = np.array(
                [
                    _compressed_sizes(text, compressors)
                    for text in _normalise_texts(texts)
                ],
                float,
            )
            rows = np.arange(len(sizes))
            best = sizes[:, : max(n_languages, 1)].argmin(axis=1)
            best_sizes = sizes[rows, best]
            sizes[rows, best] = np.inf
            is_scorable = np.array(pc.match_substring_regex(texts, r"\pL")) & (
                n_languages > 0
            )
            margins = np.where(
                is_scorable, np.maximum(1 - best_sizes / sizes.min(axis=1), 0), 0
            )
            return list(
                map(
                    pa.array,
                    (
                        labels[np.where(is_scorable, best, -1)],
                        margins,
                        ~is_scorable | (margins < min_margin),
                    ),
                )
            )

        return predict

    return with_computed_columns(documents, "text", build_predictor, PREDICTION_SCHEMA)


def drop_unidentified(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages`, leaving the input columns unchanged."""
    temp_names = [
        name if name == "text" else f"own_{index}"
        for index, name in enumerate(documents.columns)
    ]
    predictions = identify_languages(
        documents.toDF(*temp_names), dictionaries, min_margin
    )
    return predictions.where("NOT rejected").select(temp_names).toDF(*documents.columns)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame overhead and the same match finder regardless of dictionary size."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=1 << 17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    chunks = [
        text[start : start + CHUNK_BYTES]
        for start in range(0, max(len(text), 1), CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
