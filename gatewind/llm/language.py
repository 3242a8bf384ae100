"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, with
one bit per language in every slot, so a single lookup returns a bitmask of all languages containing
an n-gram. A text's hits are counted per language, and each count is corrected for that filter's
false positive rate, since predictions would otherwise be biased toward more saturated filters.

Based on Jacob and Gokhale, "Language classification using n-grams accelerated by FPGA-based Bloom
filters", 2007.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from gatewind.llm.arrays import HASH_MULTIPLIER, count_bits, lengths_to_offsets
from gatewind.llm.columns import TEXT, utf8_bytes, with_struct_fields
from gatewind.llm.tasks import Batches, ship_library, iter_text_chunks
from gatewind.sources.files import ScratchDir

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# N-gram lengths, log2 of the number of slots per filter, and hash probes per n-gram.
GRAM_LENGTHS = (2, 3, 4)
SLOT_BITS = 20
NUM_PROBES = 3

# An n-gram is characteristic of a language if its relative frequency is at least `_LEAST_SHARE`,
# which bounds filter saturation, and no other language uses it over `_MOST_RIVALRY` times as often.
_LEAST_SHARE, _MOST_RIVALRY = 1e-5, 6

_SLOT_MASK = 2**SLOT_BITS - 1
_SPACE = ord(" ")
_CHUNK_SIZE = 2**17
_DOCS_PER_TRAINING_TASK = 500


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters for the sorted `languages`, with one row of `slots` per eight languages."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], slots: np.ndarray) -> LanguageFilters:
        set_bit_counts = [
            np.count_nonzero(slots[i // 8] & 1 << i % 8) for i in range(len(languages))
        ]
        return cls(
            tuple(languages),
            slots,
            (np.array(set_bit_counts) / slots.shape[1]) ** NUM_PROBES,
        )

    def masks(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages whose filter contains it."""
        probes = [
            ngram_hashes >> probe * SLOT_BITS & _SLOT_MASK
            for probe in range(NUM_PROBES)
        ]
        return np.bitwise_and.reduce(
            [self.slots.take(indices, axis=1) for indices in probes]
        ).T

    def identify(self, texts: list[bytes]) -> pa.StructArray:
        """Predict each text's language, scored by the estimated fraction of its n-grams that match."""
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), 8 * len(self.slots)))
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            for ngram_hashes, text_indices in _iter_ngram_hashes(texts):
                totals += np.bincount(text_indices, minlength=len(texts))
                hits += count_bits(self.masks(ngram_hashes), text_indices, len(texts))
            has_ngrams = totals > 0
            fp_rates = self.false_positive_rates
            hit_rates = (
                hits[has_ngrams, : len(fp_rates)] / totals[has_ngrams, None] - fp_rates
            ) / (1 - fp_rates)
            predictions[has_ngrams] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_ngrams] = hit_rates.max(axis=1).clip(0, 1)
        fields = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def train_language_filters(
    labeled_df: DataFrame,
    sample_docs: int = 2000,
    *,
    label_column: str = "lang",
    text_column: str = TEXT,
) -> LanguageFilters:
    """Train one Bloom filter per label on the full text of about `sample_docs` of its documents.

    Documents are sampled by text hash and deduplicated. Rows with a null label or no letters are
    ignored; if no other rows exist, the result has no languages. Raises `ValueError` for more than
    `MAX_LANGUAGES` labels, which keeps the filters within 32 MiB.
    """
    ship_library(labeled_df.sparkSession)
    label = col(label_column).cast("string").alias("label")
    texts_df = labeled_df.select(label, utf8_bytes(text_column).alias("data")).filter(
        "label IS NOT NULL"
    )
    doc_counts = dict(texts_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    num_tasks = ceil(
        sum(min(count, sample_docs) for count in doc_counts.values())
        / _DOCS_PER_TRAINING_TASK
    )
    sample_df = texts_df.filter(
        pmod(xxhash64("data"), _lookup_by_label(doc_counts)) < sample_docs
    )
    sample_df = sample_df.distinct().repartition(max(num_tasks, 1), "data")
    with ScratchDir(labeled_df.sparkSession) as scratch:
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "label string, gram long, n long"
        )
        counts_df = scratch.materialize(
            partial_counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n"))
        )
        ngram_totals = dict(counts_df.groupBy("label").sum("n").collect())
        frequency = col("n") / _lookup_by_label(ngram_totals)
        ngrams_df = (
            counts_df.select("label", "gram", frequency.alias("share"))
            .filter(col("share") >= _LEAST_SHARE)
            .withColumn("rival", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("rival") <= col("share") * _MOST_RIVALRY)
        )
        return LanguageFilters.of(
            sorted(ngram_totals), _build_filter_slots(ngrams_df, sorted(ngram_totals))
        )


def identify_languages(
    docs_df: DataFrame, filters: LanguageFilters, *, text_column: str = TEXT
) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, replacing any columns with those names.

    The prediction depends only on the full text, so identical texts get identical results. A text
    that is null or has no letters gets `und` with a score of 0, as does every text if `filters` has
    no languages. Ties go to the language that sorts first.
    """
    ship_library(docs_df.sparkSession)
    filters_bc = docs_df.sparkSession.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_SIZE)
        return pa.concat_arrays(filters_bc.value.identify(chunk) for _, chunk in chunks)

    return with_struct_fields(docs_df, identify(utf8_bytes(text_column)))


def _lookup_by_label(values_by_label: dict[str, int]) -> Column:
    labels = lit(list(values_by_label)).cast("array<string>")
    values = lit(list(values_by_label.values())).cast("array<long>")
    return map_from_arrays(labels, values)[col("label")]


def _build_filter_slots(ngrams_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Aggregate language bits per slot with a bitwise OR, collecting 64 languages at a time."""
    language_idx = _lookup_by_label(
        {language: idx for idx, language in enumerate(languages)}
    )
    probes = ", ".join(
        f"shiftright(gram, {n * SLOT_BITS}) & {_SLOT_MASK}" for n in range(NUM_PROBES)
    )
    probes_df = ngrams_df.select(
        language_idx.alias("number"), expr(f"explode(array({probes})) AS slot")
    )
    slots = np.zeros((ceil(len(languages) / 8), 2**SLOT_BITS), np.uint8)
    for start_row in range(0, len(slots), 8):
        grouped_by_slot = probes_df.filter(f"number DIV 64 = {start_row // 8}").groupBy(
            "slot"
        )
        masks = grouped_by_slot.agg(
            expr("bit_or(shiftleft(1L, int(number % 64))) AS mask")
        ).toArrow()
        byte_planes = (
            masks["mask"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        slots[start_row : start_row + 8, masks["slot"].to_numpy()] = byte_planes[
            : len(slots) - start_row
        ]
    return slots


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["data"].filter(pc.equal(batch["label"], label))
            for _, chunk in iter_text_chunks(texts, 4 * _CHUNK_SIZE):
                for ngram_hashes, _ in _iter_ngram_hashes(chunk, 4 * _CHUNK_SIZE):
                    ngram_hashes, counts = np.unique(ngram_hashes, return_counts=True)
                    labels = pa.repeat(label, len(ngram_hashes))
                    yield pa.record_batch(
                        {"label": labels, "gram": ngram_hashes, "n": counts}
                    )


def _iter_ngram_hashes(
    texts: list[bytes], stride: int = _CHUNK_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of within-word n-gram hashes, along with the index of each n-gram's text.

    A word is a lowercased run of letters, padded with a space on each side.
    """
    padded_texts = [" " + text.decode(errors="replace") for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    max_length = max(GRAM_LENGTHS)
    joined = "".join([*padded_texts, " " * max_length])
    for chunk_start in range(0, offsets[-1], stride):
        size = min(stride, offsets[-1] - chunk_start)
        code_points = np.frombuffer(
            joined[chunk_start : chunk_start + size + max_length].encode("utf-32-le"),
            "<u4",
        )
        letters = _build_lowercase_table().take(code_points)
        is_letter = letters != _SPACE
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(offsets.clip(chunk_start, chunk_start + size)),
        )
        hashes = letters[:size] * HASH_MULTIPLIER
        in_word = is_letter[:size] | is_letter[1 : size + 1]
        for length in range(2, max_length + 1):
            last_char_slice = slice(length - 1, length - 1 + size)
            hashes ^= letters[last_char_slice]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> 32
            if length in GRAM_LENGTHS:
                starts = np.flatnonzero(in_word)
                yield hashes.take(starts).view(np.int64), text_indices.take(starts)
            in_word &= is_letter[last_char_slice]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(np.strings.isalpha(characters), code_points, _SPACE)
    uppercase_points = np.flatnonzero(
        np.strings.isupper(characters) & (table != _SPACE)
    )
    table[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return table
