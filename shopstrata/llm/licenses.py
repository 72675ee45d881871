"""Detect license notices anywhere in a document using only built-in Spark functions.

Each text is split into overlapping windows of word shingles. Each template is split into chunks short enough to fit
entirely in some window at any offset. MinHash LSH over the windows and chunks retrieves candidate templates. Each
candidate is aligned with the text at the window that retrieved it, and matches if an exact count finds enough of its
shingles near their expected positions. This prevents phrases from unrelated passages from adding up to a match.

If a passage meets the containment threshold for a template, it also meets it for at least one chunk. This gives a lower
bound on the Jaccard similarity of that chunk and its window, and each chunk uses the largest band size that still meets
the required collision probability. Windows omit shingles found in no template, since they only dilute the signature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.functions.columns import nested_literal
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.license_templates import COMMON_LICENSES, LicenseTemplate

# Limit the total template size because templates are embedded in the query and their bands are broadcast.
MAX_TEMPLATE_CHARACTERS = 250_000
# A match is dropped if a better match covers at least this fraction of its positions in the text.
_SAME_PASSAGE_THRESHOLD = 0.9
# Inserted or deleted words may shift a shingle from its expected position by this fraction of the template length.
_MAX_DRIFT_RATIO = 0.25
_TEXT_KEY_COLUMNS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings.

    Windows contain ``window`` shingles and overlap by half. ``min_recall`` is the minimum probability of retrieving a
    true match.
    """

    shingle_words: int = 3
    window: int = 12
    signature_size: int = 128
    min_containment: float = 0.8
    min_recall: float = 0.9999

    @property
    def stride(self) -> int:
        return self.window // 2

    def collision_probability(self, chunk_size: int, band_size: int) -> float:
        """Return the minimum probability that a chunk shares a band with a window that meets ``min_containment``."""
        min_overlap = math.ceil(self.min_containment * chunk_size - 1e-9)
        jaccard = min_overlap / (self.window + chunk_size - min_overlap)
        return 1 - (1 - jaccard**band_size) ** (self.signature_size // band_size)

    def band_size(self, chunk_size: int) -> int:
        sizes = range(1, self.signature_size + 1)
        if valid_sizes := [
            size
            for size in sizes
            if self.collision_probability(chunk_size, size) >= self.min_recall
        ]:
            return max(valid_sizes)
        raise SettingsError(
            f"The signature is too short to find {chunk_size} shingles with the required recall."
        )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its ``category`` and best template ``containment``.

    Matching ignores case and punctuation. If a passage matches several licenses, such as two versions of the same one,
    only the best match and any ties are reported. Separate passages are evaluated independently. Texts that are null,
    empty or contain no notice produce no rows. Rows with the same id, including null, are scanned individually and
    their results are aggregated. Other columns are ignored.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise SettingsError(
            f"A scan needs templates, of at most {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    spark = documents.sparkSession
    texts = _create_literal_df(
        spark, [{"text": template.text} for template in templates], "text string"
    )
    template_shingles = [
        row[0] for row in texts.select(_shingles(F.col("text"), settings)).collect()
    ]
    if not all(template_shingles):
        raise SettingsError(
            f"Every template needs at least {settings.shingle_words} words."
        )

    margin = max(len(shingles) + _max_drift(shingles) for shingles in template_shingles)
    windows = _build_windows(
        documents,
        sorted({shingle for shingles in template_shingles for shingle in shingles}),
        margin,
        settings,
    )
    index, band_sizes = _build_band_index(spark, template_shingles, settings)
    bands = F.flatten(
        F.array(
            *(
                _lsh_bands(F.col("signature"), F.lit(size), settings)
                for size in band_sizes
            )
        )
    )
    passage_columns = (*_TEXT_KEY_COLUMNS, "start", "nearby")
    signatures = windows.select(
        *passage_columns,
        _minhash_signature(F.col("window"), settings).alias("signature"),
    )
    band_matches = signatures.select(
        *passage_columns, F.explode(bands).alias("band")
    ).join(F.broadcast(index), "band")
    candidates = (
        band_matches.select(*passage_columns, "templates")
        .distinct()
        .withColumn("template", F.explode("templates"))
    )
    matches = _align_templates(
        candidates.join(
            F.broadcast(_build_template_table(spark, templates, template_shingles)),
            "template",
        ),
        settings,
    )
    return _resolve_overlapping_matches(matches, 2 * margin)


def _max_drift(shingles: list[str]) -> int:
    return math.ceil(_MAX_DRIFT_RATIO * len(shingles))


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_shingles: list[list[str]],
) -> DataFrame:
    """Return each template's distinct ``shingles``, their positions (``places``) and its maximum ``drift``."""
    rows = []
    for template_id, ((license, category, _), shingles) in enumerate(
        zip(templates, template_shingles)
    ):
        positions: dict[str, list[int]] = {}
        for position, shingle in enumerate(shingles):
            positions.setdefault(shingle, []).append(position)
        layout = {
            "shingles": list(positions),
            "places": list(positions.values()),
            "drift": _max_drift(shingles),
        }
        rows.append(
            {
                "template": template_id,
                "license": license,
                "category": category,
                **layout,
            }
        )
    fields = "shingles array<string>, places array<array<int>>, drift int"
    return _create_literal_df(
        spark, rows, f"template int, license string, category string, {fields}"
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so that Spark does not recompute it for each array element."""
    return F.transform(F.array(value), func)[0]


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _shingles(
    text: Column,
    settings: ScanSettings,
    keep: Callable[[Column], Column] = lambda value: value,
) -> Column:
    def build_shingles(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            return keep(
                F.concat_ws(
                    " ",
                    *(
                        words[start + offset]
                        for offset in range(settings.shingle_words)
                    ),
                )
            )

        return F.transform(
            _index_range(F.size(words) - settings.shingle_words + 1), shingle_at
        )

    return _let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _build_windows(
    documents: DataFrame, vocabulary: list[str], margin: int, settings: ScanSettings
) -> DataFrame:
    """Return each ``window`` containing a template shingle, its ``start`` and the ``nearby`` template shingles.

    Nearby shingles include their positions. Texts are first split into sections with ``margin`` shingles of context on
    each side, so that no single row holds the context of every window.
    """
    section_length = settings.stride * margin

    def split_sections(shingles: Column) -> Column:
        def build_section(start: Column) -> Column:
            span_start = F.greatest(start - margin, F.lit(0))
            span = F.slice(
                shingles,
                span_start + 1,
                start - span_start + section_length + settings.window + margin,
            )
            entries = F.transform(
                span,
                lambda x, i: F.struct(
                    (span_start + i).alias("position"), x.alias("shingle")
                ),
            )
            known_shingles = F.filter(
                entries, lambda entry: entry["shingle"].isNotNull()
            )
            return F.struct(start.alias("section"), known_shingles.alias("known"))

        starts = F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(section_length))
        return F.when(
            F.exists(shingles, lambda shingle: shingle.isNotNull()),
            F.transform(starts, build_section),
        )

    masked_shingles = _shingles(
        F.col("text"),
        settings,
        keep=lambda shingle: F.when(shingle.isin(vocabulary), shingle),
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sections = texts.select(
        *_TEXT_KEY_COLUMNS, F.inline(_let(masked_shingles, split_sections))
    )

    section_start = F.col("section")
    known_shingles = F.col("known")
    start = F.col("start")
    stride_starts = F.array_distinct(
        F.transform(known_shingles["position"], lambda pos: pos - pos % settings.stride)
    )
    offsets = range(0, settings.window, settings.stride)
    window_starts = F.flatten(
        F.transform(
            stride_starts, lambda pos: F.array(*(pos - offset for offset in offsets))
        )
    )
    starts = F.filter(
        F.array_distinct(window_starts),
        lambda pos: (pos >= section_start) & (pos < section_start + section_length),
    )
    window = _filter_by_position(known_shingles, start, start + settings.window)[
        "shingle"
    ].alias("window")
    nearby = _filter_by_position(
        known_shingles, start - margin, start + settings.window + margin
    ).alias("nearby")
    return sections.withColumn("start", F.explode(starts)).select(
        *_TEXT_KEY_COLUMNS, "start", window, nearby
    )


def _filter_by_position(entries: Column, start: Column, end: Column) -> Column:
    return F.filter(
        entries, lambda entry: (entry["position"] >= start) & (entry["position"] < end)
    )


def _minhash_signature(shingles: Column, settings: ScanSettings) -> Column:
    def compute_minhashes(hashes: Column) -> Column:
        seeds = _index_range(F.lit(settings.signature_size))
        return F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform(hashes, lambda value: F.xxhash64(value, seed))
            ),
        )

    return _let(
        F.transform(shingles, lambda shingle: F.xxhash64(shingle)), compute_minhashes
    )


def _lsh_bands(signature: Column, band_size: Column, settings: ScanSettings) -> Column:
    def hash_bands(minhashes: Column) -> Column:
        band_indices = _index_range(
            F.floor(settings.signature_size / band_size).cast("int")
        )
        return F.transform(
            band_indices,
            lambda i: F.xxhash64(F.slice(minhashes, i * band_size + 1, band_size)),
        )

    return _let(signature, hash_bands)


def _build_band_index(
    spark: SparkSession, template_shingles: list[list[str]], settings: ScanSettings
) -> tuple[DataFrame, list[int]]:
    """Return an inverted index from each LSH ``band`` to its ``templates``, and the band sizes used."""
    chunks = []
    for template_id, shingles in enumerate(template_shingles):
        n_chunks = math.ceil(len(shingles) / (settings.window - settings.stride))
        for start, end in pairwise(
            len(shingles) * i // n_chunks for i in range(n_chunks + 1)
        ):
            chunk_shingles = sorted(set(shingles[start:end]))
            chunks.append(
                {
                    "template": template_id,
                    "shingles": chunk_shingles,
                    "band_size": settings.band_size(len(chunk_shingles)),
                }
            )
    chunks_df = _create_literal_df(
        spark, chunks, "template int, shingles array<string>, band_size int"
    )
    bands = _lsh_bands(
        _minhash_signature(F.col("shingles"), settings), F.col("band_size"), settings
    )
    index = chunks_df.select("template", F.explode(bands).alias("band")).groupBy("band")
    index = index.agg(F.sort_array(F.collect_set("template")).alias("templates"))
    return index, sorted({chunk["band_size"] for chunk in chunks})


def _align_templates(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Align each template at every shift that lines up a window shingle, keeping those that meet the threshold."""
    shingles = F.col("shingles")
    start = F.col("start")

    def meets_containment(count: Column) -> Column:
        return count / F.size(shingles) >= settings.min_containment

    def find_hits(entry: Column) -> Column:
        def with_shift(template_position: Column) -> Column:
            return entry.withField("shift", entry["position"] - template_position)

        return F.transform(
            F.get(
                "places", F.array_position(shingles, entry["shingle"]).cast("int") - 1
            ),
            with_shift,
        )

    def summarize_hits(hits: Column) -> Column:
        n_matched = F.size(F.array_distinct(hits["shingle"]))
        positions = F.array_distinct(hits["position"])
        return F.struct(n_matched.alias("matched"), positions.alias("positions"))

    def score_alignments(hits: Column) -> Column:
        def score_shift(shift: Column) -> Column:
            return _let(
                F.filter(
                    hits, lambda hit: F.abs(hit["shift"] - shift) <= F.col("drift")
                ),
                summarize_hits,
            )

        return F.transform(
            F.array_distinct(
                _filter_by_position(hits, start, start + settings.window)["shift"]
            ),
            score_shift,
        )

    may_match = meets_containment(
        F.size(F.array_intersect(shingles, F.col("nearby.shingle")))
    )
    all_hits = F.flatten(F.array_compact(F.transform("nearby", find_hits)))
    aligned = candidates.select(
        "*", F.inline(F.when(may_match, _let(all_hits, score_alignments)))
    )
    return aligned.where(meets_containment(F.col("matched"))).withColumn(
        "containment", F.col("matched") / F.size(shingles)
    )


def _resolve_overlapping_matches(
    matches: DataFrame, max_match_length: int
) -> DataFrame:
    """Keep the best matches for each passage and return the highest containment per document and license.

    Overlapping matches start in the same or adjacent blocks of a text, so only those blocks are compared.
    """
    score = F.struct("containment", "matched").alias("fit")
    start_block = F.floor(F.array_min("positions") / max_match_length)
    match_struct = F.struct(
        "license", "category", score, "positions", start_block.alias("home")
    )
    blocks = matches.withColumn(
        "block", F.explode(F.sequence(start_block - 1, start_block + 1))
    ).groupBy(*_TEXT_KEY_COLUMNS, "block")
    block_matches = blocks.agg(F.collect_set(match_struct).alias("all"))

    def is_best(match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            overlap = F.size(F.array_intersect(match["positions"], other["positions"]))
            return (other["fit"] > match["fit"]) & (
                overlap >= _SAME_PASSAGE_THRESHOLD * F.size(match["positions"])
            )

        return (match["home"] == F.col("block")) & ~F.exists("all", supersedes_match)

    best_matches = block_matches.select("doc_id", F.inline(F.filter("all", is_best)))
    return best_matches.groupBy("doc_id", "license", "category").agg(
        F.max("fit.containment").alias("containment")
    )
