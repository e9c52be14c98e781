"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its n-grams. The filters share their hash functions and are stored side
by side, one bit per language in each slot, so one lookup returns all languages that contain an n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    shiftright,
)

from reelwords.llm.arrays import ngram_hashes
from reelwords.llm.frames import (
    map_chunks,
    columns_to_numpy,
    chunk_texts,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from reelwords.llm.words import classify_code_points, to_code_points
from reelwords.sources.folders import materialized
from reelwords.sources.tables import create_local_dataframe

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)
MAX_LANGUAGES = 4_096

_N_BLOOM_HASHES = 3
_SLOTS_PER_NGRAM = 8
_PAGE_BYTES = 1 << 12
_NGRAM_BATCH_SIZE = 1 << 16
_COUNT_CHUNK_BYTES = 8 << 20


def _iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of character n-gram hashes with the index of the text each came from.

    Each run of non-letters is collapsed to a single separator. The start and end of a text also count as separators.
    """
    code_points, offsets = to_code_points(texts)
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = True
    symbols = (code_points * is_letter)[mask]
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(np.diff(offsets))[mask]
    for start, size in product(range(0, len(symbols), _NGRAM_BATCH_SIZE), NGRAM_SIZES):
        hashes = ngram_hashes(
            symbols[start : start + _NGRAM_BATCH_SIZE + size - 1], size
        ).view(np.int64)
        first_ids, last_ids = (
            text_ids[start + offset : start + offset + len(hashes)]
            for offset in (0, size - 1)
        )
        yield hashes[first_ids == last_ids], first_ids[first_ids == last_ids]


def _count_ngrams(rows: pa.RecordBatch) -> dict:
    """Count n-grams per language in a batch of training rows."""
    languages, tables = pc.unique(rows["lang"]), []
    for language in languages:
        texts = rows["text"].filter(pc.equal(rows["lang"], language))
        batches = (
            hashes
            for chunk in chunk_texts(texts)
            for hashes, _ in _iter_ngram_hashes(texts[chunk].to_pylist())
        )
        counts = pa.concat_tables(
            pa.table([*np.unique(hashes, return_counts=True)], ["gram", "n"])
            for hashes in batches
        )
        tables.append(
            counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
        )
    hashes, counts = columns_to_numpy(pa.concat_tables(tables), "gram", "n_sum")
    language_ids = np.repeat(np.arange(len(tables)), [len(table) for table in tables])
    return {"lang": languages.take(language_ids), "gram": hashes, "n": counts}


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters, where bit ``i % 8`` of ``planes[i // 8, slot]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        n_set_bits = [
            np.count_nonzero(self.planes[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(n_set_bits) / self.planes.shape[1]) ** _N_BLOOM_HASHES

    def popcounts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of filter hits per text and language, and the total number of n-grams per text."""
        mask_counts = np.zeros((len(self.planes), len(texts), 256), np.int64)
        for hashes, text_ids in _iter_ngram_hashes(texts):
            slots = [
                (hashes + probe * (hashes >> 32)) & (self.planes.shape[1] - 1)
                for probe in range(_N_BLOOM_HASHES)
            ]
            for plane, counts in zip(self.planes, mask_counts):
                np.add.at(
                    counts.ravel(),
                    text_ids << 8 | reduce(and_, map(plane.take, slots)),
                    1,
                )
        hits = np.hstack(mask_counts @ (np.arange(256)[:, None] >> np.arange(8) & 1))
        return hits[:, : len(self.languages)], mask_counts[0].sum(axis=1)


def _build_filter_page(entries: pa.Table) -> pa.Table:
    addresses, masks = columns_to_numpy(entries, "address", "mask")
    page = np.zeros(_PAGE_BYTES, np.uint8)
    page[addresses % _PAGE_BYTES] = masks
    return pa.table({"page": entries["page"][:1], "bytes": [page.tobytes()]})


def _build_bit_planes(members: DataFrame, n_planes: int, n_slots: int) -> np.ndarray:
    """Insert each ``gram`` into the filter for its ``language`` index. Filter pages are built on the executors."""
    low, high = (
        half.bitwiseAND(n_slots - 1) for half in (col("gram"), shiftright("gram", 32))
    )
    plane_start = shiftright("language", 3).cast("bigint") * n_slots
    addresses = array(
        *(
            plane_start + (low + probe * high) % n_slots
            for probe in range(_N_BLOOM_HASHES)
        )
    )
    bits = members.select(
        explode(addresses).alias("address"),
        expr("shiftleft(1, language % 8)").alias("bit"),
    )
    masks = bits.groupBy("address").agg(bit_or("bit").alias("mask"))
    pages = masks.withColumn("page", expr(f"address div {_PAGE_BYTES}")).groupBy("page")
    planes = np.zeros((n_planes * n_slots // _PAGE_BYTES, _PAGE_BYTES), np.uint8)
    for page_idx, page_bytes in pages.applyInArrow(
        _build_filter_page, "page bigint, bytes binary"
    ).collect():
        planes[page_idx] = np.frombuffer(page_bytes, np.uint8)
    return planes.reshape(n_planes, n_slots)


def fit_language_filters(
    docs: DataFrame, min_ratio: float = 0.25, max_bytes: int = 64 << 20
) -> LanguageBloomFilters:
    """Fit one Bloom filter per ``lang`` on the full ``text`` of all rows where both columns are non-null.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_ratio`` times its
    maximum across languages. This stops foreign quotations in a large corpus from adding every n-gram to every filter.
    Total filter size is capped at ``max_bytes``; past that, false positive rates rise, which predictions correct for.
    Rows are not deduplicated. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    partial_counts = map_chunks(
        labelled,
        _count_ngrams,
        "lang string, gram bigint, n bigint",
        _COUNT_CHUNK_BYTES,
    )
    with materialized(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ) as counts:
        language_stats = sorted(
            counts.groupBy("lang").agg(F.sum("n"), count("*")).take(MAX_LANGUAGES + 1)
        )
        if len(language_stats) > MAX_LANGUAGES:
            raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
        if not language_stats:
            return LanguageBloomFilters(
                (UNDETERMINED,), np.zeros((1, _PAGE_BYTES), np.uint8)
            )
        names, totals, n_grams = zip(*language_stats)
        language_rows = zip(names, range(len(names)), totals)
        languages = create_local_dataframe(
            docs.sparkSession, language_rows, "lang string, language int, total bigint"
        )
        relative_freq = col("n") / col("total")
        is_typical = relative_freq >= min_ratio * F.max(relative_freq).over(
            Window.partitionBy("gram")
        )
        members = (
            counts.join(broadcast(languages), "lang")
            .withColumn("typical", is_typical)
            .filter("typical")
        )
        n_planes = -(-len(names) // 8)
        slot_bits = min(
            (_SLOTS_PER_NGRAM * max(n_grams)).bit_length(),
            (max_bytes // n_planes).bit_length() - 1,
        )
        return LanguageBloomFilters(
            names,
            _build_bit_planes(members, n_planes, max(1 << slot_bits, _PAGE_BYTES)),
        )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram hit rate for the text, and that rate as ``score``.

    Hit rates are corrected for each filter's false positive rate, and ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
    Rows are scored independently, without a shuffle. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    names = pa.array([*filters.languages, UNDETERMINED])
    fp_rates = np.minimum(filters.false_positive_rates(), 1 - 1e-9)

    def predict(texts: list[str]) -> pa.Array:
        hits, n_grams = filters.popcounts(texts)
        scores = (hits / np.maximum(n_grams, 1)[:, None] - fp_rates) / (1 - fp_rates)
        best_idx = np.where(n_grams > 0, scores.argmax(axis=1), len(names) - 1)
        return pa.StructArray.from_arrays(
            [names.take(best_idx), scores.max(axis=1).clip(0, 1)],
            ["lang_pred", "score"],
        )

    return with_struct_fields(
        docs, make_text_udf(predict, "lang_pred string, score double")(col("text"))
    )
