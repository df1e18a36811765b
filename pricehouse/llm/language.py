"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from labelled text. The full document is
compressed with each dictionary and assigned the language with the smallest output, unless the
margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.buffers import slice_by_bytes
from pricehouse.llm.columns import text_or_empty

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_EXCERPT_CHARS = 128
# Faster levels take the first match they find, which is a much weaker signal of dictionary fit.
_COMPRESSION_LEVEL = 6
# Compress in segments, or back-references within a long text would mask the dictionary's effect.
_SEGMENT_BYTES = 4096
_PREDICTION_TYPE = pa.struct([("closest", pa.string()), ("margin", pa.float64())])


def fit_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 512, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, most frequent first.

    Only rows with a ``lang`` and a ``text`` are used. Full texts are split into 128-character
    excerpts and hashed into ``excerpts`` slots per language, each keeping the excerpt with the
    smallest hash. This deduplicates excerpts, allows partial aggregation before the shuffle, and
    limits a dictionary to 512 bytes per slot. Excerpts without letters carry no signal and are
    dropped. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    text_excerpts = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0
    )
    excerpt_hash = F.xxhash64("excerpt")
    slots = (
        labelled_docs.filter(F.isnotnull("lang"))
        .select("lang", F.explode(text_excerpts).alias("excerpt"))
        .filter(F.col("excerpt").rlike(_LETTER))
        .groupBy(F.pmod(excerpt_hash, F.lit(excerpts)).alias("slot"), "lang")
        .agg(
            F.min_by("excerpt", excerpt_hash).alias("excerpt"),
            F.count("*").alias("seen"),
        )
    )
    sorted_excerpts = F.sort_array(F.collect_list(F.struct("slot", "excerpt"))).excerpt
    languages = slots.groupBy("lang").agg(
        F.array_join(sorted_excerpts, " "), F.sum("seen").alias("seen")
    )
    samples = languages.orderBy(F.desc("seen"), "lang").take(max_languages + 1)
    if len(samples) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {lang: sample.lower().encode() for lang, sample, _ in samples}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add a ``language`` struct of (closest, margin, label), predicted from ``text`` alone.

    ``closest`` is the language that compresses best, with ties going to the first listed.
    ``margin`` is its relative size reduction over the runner-up, from 0 to 1, or 1 if there is only
    one language. ``label`` is ``closest``, or ``und`` if the margin is below ``min_margin``.

    The result is ``und`` with a margin of 0 if the text is null or has no letters, or if there are
    no dictionaries. Long texts are not truncated. Every row is kept and classified independently,
    so duplicates are preserved and empty input returns no rows. Other columns pass through, nulls
    included; an existing ``language`` column is replaced.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("closest string, margin double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(sample)
            for lang, sample in broadcast_dicts.value.items()
        }
        for texts in batches:
            chunks = (texts[rows].to_pylist() for rows in slice_by_bytes(texts))
            yield pa.array(
                [
                    _predict_language(text, compressors)
                    for chunk in chunks
                    for text in chunk
                ],
                _PREDICTION_TYPE,
            )

    clean_text = F.when(
        text_or_empty().rlike(_LETTER), F.make_valid_utf8("text")
    ).otherwise("")
    prediction = F.col("language")
    label = F.when(prediction.margin >= min_margin, prediction.closest).otherwise(
        UNDETERMINED
    )
    scored_docs = docs.withColumn("language", predict_batches(clean_text))
    return scored_docs.withColumn("language", prediction.withField("label", label))


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not text or not compressors:
        return UNDETERMINED, 0.0
    data = text.lower().encode()
    segments = [
        data[offset : offset + _SEGMENT_BYTES]
        for offset in range(0, len(data), _SEGMENT_BYTES)
    ]
    sizes = {
        lang: sum(len(compressor.compress(segment)) for segment in segments)
        for lang, compressor in compressors.items()
    }
    closest, *other_langs = sorted(sizes, key=sizes.get)
    return closest, 1 - sizes[closest] / sizes[other_langs[0]] if other_langs else 1.0
