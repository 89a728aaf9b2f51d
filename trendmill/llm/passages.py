"""Remove passages that are duplicated across documents, using compact windows.

Two windows are candidates if they agree on every hash function of a band. The interval join of a
band's compact windows runs while each text is scanned. It yields intervals with one signature each,
which reduces the join across documents to a group-by. Every interval is verified against the first
occurrence of its signature in the corpus, using the exact Jaccard similarity of the aligned
windows. This resolves most of a group of any size with one comparison per member.

The first occurrence may be a false positive. Windows that share a signature with another document
are therefore also grouped by their full content, so exact duplicates are never missed.

Occurrences that are still unmarked (*queries*) are then compared, in tiles, with all other earlier
occurrences of their signature (*partners*). An occurrence is compared by its *context*, the windows
that contain its anchor, and identical contexts are deduplicated. Only pairs that provably cannot
add a mark are pruned. The distinct shingles of a window that appear in earlier documents bound the
size of any similar set; this bound is the window's *capacity*. An occurrence with zero capacity is
not queried, and a partner is fetched only if its smallest window fits the capacity of a later
occurrence. A common line thus generates no pairs with unrelated words, even in a repetitive text.

Texts that share a signature are materialized once, bucketed by document. Later steps shuffle their
requests and marks to those buckets, so the texts are not shuffled again. Contexts overlap and can
be many times larger than their text. They are never materialized and are shuffled only into tiles,
in *passes* whose size is proportional to the corpus regardless of the number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.llm.compact_windows import (
    PassageDedupConfig,
    aligned_overlaps,
    band_intervals,
    coverage,
    equal_window_starts,
    max_partner_sizes,
    count_distinct_shingles,
    mark_similar_windows,
    can_add_marks,
    find_true_runs,
)
from trendmill.llm.groups import (
    ONLY,
    join_lookup,
    bucket_count,
    content_digest,
    assign_blocks,
    salted_join,
    stored,
    materialize_bucketed,
    replicate_to_tiles,
)
from trendmill.llm.kernels import sanitize_text, expand, passthrough_columns
from trendmill.llm.records import Bucket, process_by_bucket
from trendmill.llm.words import (
    RaggedArray,
    TokenizedText,
    bounds_from_sizes,
    mix64,
    ngrams,
    concat_ranges,
    run_start_mask,
    split_words,
)
from trendmill.operators.salted import bloom_filter_join
from trendmill.runtime import UsageError

# A document is identified by its key and text hash. Null keys become SENTINEL_KEY to sort last.
DOCUMENT_KEY = ["doc", "version"]
SOURCE_KEY = ["source_doc", "source_version"]
SENTINEL_KEY = 2**63 - 1
# Align excerpt boundaries to multiples of this many words, so many candidates share one excerpt.
EXCERPT_STEP = 16
EXCERPT_WORDS = 512
EXCERPT_KEY = [*SOURCE_KEY, "start", "stop"]
# This estimate only affects the number of buckets.
BYTES_PER_WORD = 6
BLOCK_ROWS = 256
# Target size of one pass's contexts as a fraction of the corpus bytes, subject to the minimum below.
PASS_SIZE_FRACTION = 0.5
LEAST_WAVE_BYTES = 128 * 2**20

# An occurrence of a key at word offset ``anchor`` of a document, whose version is encoded in
# ``owner``. The key covers the windows that start ``first`` to ``last`` words after the anchor. An
# occurrence that is not ``open`` needs no source lookup, but may itself be a source.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("owner", "<i8"),
        ("doc", "<i8"),
        ("anchor", "<i4"),
        ("first", "<i2"),
        ("last", "<i2"),
        ("open", "?"),
    ]
)
MARKS_SCHEMA = (
    "marks array<struct<start: int, end: int, source_doc: long, source_version: long>>"
)
RUNS_TYPE = "array<struct<start: int, end: int>>"
# The shingles of all windows that contain the anchor; ``lead`` of them precede the anchor.
CONTEXT_SCHEMA = "doc long, version long, anchor int, lead int, shingles array<long>"
# A context's tile assignment. Partners set ``least`` (minimum set size); queries set ``unmarked``.
TILE_ASSIGNMENT_SCHEMA = "circle long, block long, tiles long, is_partner boolean, least int, unmarked array<int>"
SPAN_FIELDS = "start_word: int, end_word: int, start_char: int, end_char: int, source_ids: array<long>"
HAS_EARLIER_SOURCE = "source_doc <> doc OR source_version <> version"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    rule: PassageDedupConfig = PassageDedupConfig(),
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller integer key.

    Adds ``spans`` (the removed word and character ranges of the original text, with their source
    keys), ``removed_words`` (the number of words removed) and ``is_source`` (whether a passage of
    this document was removed from another). All other characters are preserved.

    Words are split on ASCII whitespace and A-Z is lowercased. Texts are never truncated. Null
    texts, texts shorter than ``min_words`` and repeats within a single text are left unchanged.
    Null keys sort last. Rows with the same key and text count as one document, while different
    texts with the same key are ordered by their hash.
    """
    if (
        min(
            rule.shingle_words, rule.width, rule.bands, rule.band_hashes, rule.threshold
        )
        <= 0
    ):
        raise UsageError(
            "A window must hold a shingle, and all settings must be above 0"
        )
    if rule.width > np.iinfo(OCCURRENCE_DTYPE["first"]).max:
        raise UsageError("The windows are too long")
    key_columns = {
        "doc": F.coalesce(F.col(key).cast("long"), F.lit(SENTINEL_KEY)),
        "version": F.xxhash64(F.col(text)),
    }
    texts = docs.select(
        *(value.alias(name) for name, value in key_columns.items()), sanitize_text(text)
    )
    spans = _find_repeated_spans(texts, rule)
    sources = spans.selectExpr("inline(sources)", "true AS is_source").distinct()
    # Join spans and sources back to the corpus together, since a large join must shuffle the texts.
    results = stored(
        spans.drop("sources").join(sources, DOCUMENT_KEY, "full"), "findings"
    )

    marked = join_lookup(docs, results, F.col(key), **key_columns)
    retained_segments_expr = """zip_with(
        array_prepend(spans.end_char, 0), array_append(spans.start_char, length(valid)),
        (start, stop) -> substr(valid, start + 1, stop - start))"""
    original_text = F.col("row")[text]
    cleaned = F.when(F.col("spans").isNull(), original_text).otherwise(
        F.array_join(F.expr(retained_segments_expr), "")
    )
    rewritten = marked.withColumn("valid", F.make_valid_utf8(original_text)).withColumn(
        "row", F.col("row").withField(text, cleaned)
    )
    removed_words_expr = (
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.start_word)"
    )
    return rewritten.select(
        *passthrough_columns(
            docs, ["spans", "removed_words", "is_source"], within="row"
        ),
        *aliased_exprs(
            spans="coalesce(spans, array())",
            removed_words=f"coalesce({removed_words_expr}, 0)",
            is_source="is_source IS NOT NULL",
        ),
    )


def _find_repeated_spans(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the repeated spans and their source documents for each document that has any."""
    corpus_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    expected_records = (
        corpus_bytes
        / BYTES_PER_WORD
        * rule.bands
        * min(2 * rule.band_hashes / rule.width, 1)
    )
    intervals = _with_sources(
        texts, partial(_interval_records, rule=rule), expected_records, firsts_too=True
    )
    shared = intervals.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(
            shared="collect_set(struct(first, last))",
            anchors="collect_set(IF(crowd IS NULL, NULL, anchor))",
        )
    )
    num_buckets = bucket_count(texts.sparkSession, corpus_bytes)
    shared = materialize_bucketed(shared, DOCUMENT_KEY, num_buckets, "shared-windows")
    candidate_texts = bloom_filter_join(
        texts, shared.select(*DOCUMENT_KEY), DOCUMENT_KEY, "doc", "semi"
    )
    candidate_texts = materialize_bucketed(
        candidate_texts.dropDuplicates(DOCUMENT_KEY),
        DOCUMENT_KEY,
        num_buckets,
        "suspect-texts",
    )

    marks = expand(
        _join_to_bucketed_texts(
            _join_to_bucketed_texts(candidate_texts, shared),
            _aligned_excerpts(candidate_texts, intervals, rule),
            "left",
        ),
        partial(_compute_initial_marks, rule=rule),
        f"doc long, version long, anchors array<int>, {MARKS_SCHEMA}, shared {RUNS_TYPE}, contexts {RUNS_TYPE}",
    )
    marked = _join_to_bucketed_texts(
        candidate_texts,
        materialize_bucketed(marks, DOCUMENT_KEY, num_buckets, "first-marks"),
    )

    exact_matches = _find_exact_duplicate_windows(marked, rule)
    with_exact_marks = _with_marks(
        marked.selectExpr("*", "marks AS first_marks"), exact_matches, rule.min_words
    )
    unresolved = _find_unresolved_contexts(
        with_exact_marks, _find_shingle_exceptions(marked, rule), rule
    )
    assignments = _assign_contexts_to_tiles(
        candidate_texts, intervals, unresolved, rule
    )
    near_matches = _find_near_duplicate_words(
        candidate_texts,
        materialize_bucketed(assignments, DOCUMENT_KEY, num_buckets, "seats"),
        corpus_bytes,
        rule,
    )
    all_marks = _with_marks(with_exact_marks, near_matches, 1).select(
        *DOCUMENT_KEY, "text", "marks"
    )
    spans = expand(
        all_marks.where("size(marks) > 0"),
        lambda batch: (
            *batch.select(DOCUMENT_KEY),
            *zip(*_marked_spans(batch, rule), strict=True),
        ),
        f"""doc long, version long, spans array<struct<{SPAN_FIELDS}>>,
            sources array<struct<doc: long, version: long>>""",
    )
    return stored(spans.where("size(spans) > 0"), "spans")


def _join_to_bucketed_texts(
    texts: DataFrame, per_document: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row per document to the bucketed texts, using a sort-merge join at any data size."""
    return texts.join(per_document.hint("merge"), DOCUMENT_KEY, how)


def _ngrams_within(
    marked: DataFrame, runs: str, size: int
) -> tuple[DataFrame, Callable, int]:
    """Return the texts with ``runs``, an emitter of the n-grams starting there, and the n-gram count."""
    texts = marked.where(f"size({runs}) > 0").select(
        *DOCUMENT_KEY, "text", "marks", runs
    )
    count = texts.selectExpr(f"inline({runs})").selectExpr(
        "coalesce(sum(end - start), 0)"
    )
    return texts, partial(_ngram_records, within=runs, size=size), count.first()[0]


def _find_exact_duplicate_windows(
    marked: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the start offsets of unmarked shared windows that also occur in an earlier text."""
    occurrences = _with_sources(*_ngrams_within(marked, "shared", rule.min_words))
    return (
        occurrences.where("open")
        .where(HAS_EARLIER_SOURCE)
        .selectExpr(*DOCUMENT_KEY, "anchor AS start", *SOURCE_KEY)
    )


def _find_shingle_exceptions(marked: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return each document's offsets where the marks mispredict if an earlier context has the shingle."""
    texts, emit, count = _ngrams_within(marked, "contexts", rule.shingle_words)
    exceptions = process_by_bucket(
        texts,
        emit,
        OCCURRENCE_DTYPE,
        count,
        _find_bucket_exceptions,
        "doc long, version long, start int",
    )
    return stored(
        exceptions.groupBy(*DOCUMENT_KEY).agg(
            *aliased_exprs(surprises="collect_list(start)")
        ),
        "known",
    )


def _with_marks(marked: DataFrame, matches: DataFrame, size: int) -> DataFrame:
    """Add a mark of ``size`` words at each ``start`` in ``matches``."""
    mark_expr = f"struct(start, start + {size} AS end, source_doc, source_version)"
    new_marks = matches.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(further=f"collect_set({mark_expr})")
    )
    joined = _join_to_bucketed_texts(marked, stored(new_marks, "further-marks"), "left")
    marks = F.expr("sort_array(concat(marks, coalesce(further, array())))")
    return joined.withColumn("marks", marks).drop("further")


def _find_unresolved_contexts(
    marked: DataFrame, surprises: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return occurrences whose context could gain a mark, given the shingles in earlier documents.

    A shingle counts as known if it lies within ``first_marks``. This is inverted at the exception
    offsets in ``surprises``.
    """
    texts = marked.select(*DOCUMENT_KEY, "text", "anchors", "marks", "first_marks")
    contexts = expand(
        _join_to_bucketed_texts(texts.where("size(anchors) > 0"), surprises, "left"),
        partial(_unresolved_contexts, rule=rule),
        "doc long, version long, anchor int, unmarked array<int>, room int",
    )
    return stored(contexts, "undecided")


def _find_candidate_partners(
    texts: DataFrame,
    group_intervals: DataFrame,
    queries: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return the first occurrence and minimum set size of each context that fits a later query.

    Contexts with repeated shingles in a window form a separate subgroup (``circle``) of their
    signature group (``crowd``), so that a low-capacity query is compared only with them.
    """
    occurrence_key = [*DOCUMENT_KEY, "anchor"]
    group_limits = queries.groupBy("crowd").agg(
        *aliased_exprs(latest="max(struct(doc, version))", room="max(room)")
    )
    is_first = f"int(NOT ({HAS_EARLIER_SOURCE}) AND anchor = source_anchor) AS is_first"
    members = group_intervals.selectExpr(*occurrence_key, "crowd", is_first)
    requests = (
        bloom_filter_join(members, stored(group_limits, "crowds"), ["crowd"], "doc")
        .where("struct(doc, version) < latest")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *aliased_exprs(
                requests="collect_set(struct(anchor, crowd, is_first, room))"
            )
        )
    )
    texts = _join_to_bucketed_texts(texts, stored(requests, "requests"))
    schema = f"{CONTEXT_SCHEMA}, crowd long, is_first int, least int"
    subgroup_expr = f"xxhash64(crowd, least < {rule.width}) AS circle"
    # Skip the first occurrence and its duplicates, which have already been verified.
    partners = (
        expand(texts, partial(_eligible_contexts, rule=rule), schema)
        .groupBy("crowd", "lead", content_digest(F.col("shingles")), "least")
        .agg(
            F.min(F.struct(*occurrence_key)).alias("head"),
            *aliased_exprs(verified="max(is_first) > 0"),
        )
        .where("NOT verified")
        .selectExpr("head.*", "crowd", "least", subgroup_expr)
    )
    return stored(partners, "partners")


def _assign_contexts_to_tiles(
    texts: DataFrame,
    intervals: DataFrame,
    unresolved: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return, per document, the anchor and `TILE_ASSIGNMENT_SCHEMA` fields of each context to compare."""
    occurrence_key = [*DOCUMENT_KEY, "anchor"]
    group_intervals = intervals.where("crowd IS NOT NULL")
    later_occurrences = group_intervals.where(HAS_EARLIER_SOURCE).select(
        *occurrence_key, "crowd"
    )
    capacities = unresolved.select(*occurrence_key, "room")
    queries = stored(
        bloom_filter_join(
            later_occurrences, capacities, occurrence_key, "doc"
        ).distinct(),
        "seekers",
    )
    partners = _find_candidate_partners(texts, group_intervals, queries, rule)

    subgroups = partners.groupBy("crowd", "circle").agg(
        *aliased_exprs(earliest="min(struct(doc, version))", least="min(least)")
    )
    query_subgroups = (
        bloom_filter_join(queries, stored(subgroups, "circles"), ["crowd"], "doc")
        .where("struct(doc, version) > earliest AND room >= least")
        .select(*occurrence_key, "circle")
    )
    query_members = bloom_filter_join(
        unresolved.drop("room"),
        stored(query_subgroups, "visits"),
        occurrence_key,
        "doc",
    )
    members = query_members.unionByName(
        partners.drop("crowd"), allowMissingColumns=True
    )
    members = members.selectExpr("*", "unmarked IS NULL AS is_partner")
    assignment_expr = "struct(anchor, struct(circle, block, tiles, is_partner, least, unmarked) AS seat)"
    assigned = assign_blocks(
        members, "circle", "is_partner", ", ".join(occurrence_key), BLOCK_ROWS
    )
    return assigned.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(seats=f"collect_list({assignment_expr})")
    )


def _find_near_duplicate_words(
    texts: DataFrame, seats: DataFrame, corpus_bytes: int, rule: PassageDedupConfig
) -> DataFrame:
    """Return the words marked by any earlier occurrence of a signature, each with its first source."""
    num_replicas = (
        seats.selectExpr("inline(seats.seat)")
        .selectExpr("coalesce(sum(tiles), 0)")
        .first()[0]
    )
    context_bytes = (2 * rule.width - 1) * np.dtype(np.int64).itemsize
    pass_bytes = max(PASS_SIZE_FRACTION * corpus_bytes, LEAST_WAVE_BYTES)
    num_passes = max(math.ceil(num_replicas * context_bytes / pass_bytes), 1)
    passes = (
        _tile_members_for_pass(texts, seats, pass_index, num_passes, rule)
        for pass_index in range(num_passes)
    )
    # Materialize each pass's small result to free its shuffle files before the next pass starts.
    results = [stored(_words_in_tiles(members, rule), "wave") for members in passes]
    return _with_first_source(reduce(DataFrame.union, results))


def _tile_members_for_pass(
    texts: DataFrame,
    seats: DataFrame,
    pass_index: int,
    count: int,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return members of tiles whose ``circle`` and two blocks sum to ``pass_index`` modulo ``count``."""

    def first_block_expr(prefix: str = "") -> str:
        return f"pmod({pass_index} - pmod({prefix}circle, {count}) - {prefix}block, {count})"

    pass_assignments = F.expr(
        f"filter(seats, own -> {first_block_expr('own.seat.')} < own.seat.tiles)"
    )
    assigned_texts = _join_to_bucketed_texts(
        texts, seats.withColumn("seats", pass_assignments).where("size(seats) > 0")
    )
    contexts = expand(
        assigned_texts,
        partial(_tiled_contexts, rule=rule),
        f"{CONTEXT_SCHEMA}, {TILE_ASSIGNMENT_SCHEMA}",
    )
    return replicate_to_tiles(
        contexts, f"sequence({first_block_expr()}, tiles - 1, {count})"
    )


def _words_in_tiles(members: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    # A query sorts before the partners from its own document, so it is never compared with them.
    member_expr = "struct(doc, version, is_partner, anchor, lead, side, least, shingles, unmarked)"
    sorted_members_expr = f"sort_array(collect_list({member_expr}))"
    tiles = members.groupBy("circle", "tile").agg(
        *aliased_exprs(text=sorted_members_expr)
    )
    schema = "doc long, version long, start int, source_doc long, source_version long"
    return _with_first_source(
        expand(tiles, partial(_tile_marked_words, rule=rule), schema)
    )


def _with_first_source(matches: DataFrame) -> DataFrame:
    first_sources = matches.groupBy(*DOCUMENT_KEY, "start").agg(
        F.min(F.struct(*SOURCE_KEY)).alias("source")
    )
    return first_sources.select(*DOCUMENT_KEY, "start", "source.*")


def _with_sources(
    texts: DataFrame, emit: Callable, expected_records: float, firsts_too: bool = False
) -> DataFrame:
    """Return open occurrences of keys shared across documents, with the first occurrence as source.

    Unless ``firsts_too`` is set, occurrences in a key's first document may be omitted. ``crowd`` is
    the key, or null if the key has only two occurrences and thus no source other than the first.
    For keys split across buckets, the result also includes some occurrences that are not ``open``.
    """
    occurrence_key = ["doc", "version", "anchor"]
    source_columns = [f"source_{name}" for name in occurrence_key]
    schema = """doc long, version long, anchor int, source_doc long, source_version long,
                 source_anchor int, first int, last int, open boolean, crowd long, split_key long"""
    process_bucket = partial(_find_first_occurrences, firsts_too=firsts_too)
    rows = stored(
        process_by_bucket(
            texts, emit, OCCURRENCE_DTYPE, expected_records, process_bucket, schema
        ),
        "shared-places",
    )
    # Split keys are few and bounded. Each bucket reports a local first occurrence; take the earliest.
    split_key_sources = rows.where("split_key IS NOT NULL").groupBy("split_key")
    split_key_sources = split_key_sources.agg(
        F.min(F.struct(*source_columns)).alias("head")
    )
    return rows.join(F.broadcast(split_key_sources), "split_key", "left").selectExpr(
        *occurrence_key,
        "first",
        "last",
        "open",
        "crowd",
        *(f"coalesce(head.{name}, {name}) AS {name}" for name in source_columns),
    )


def _find_first_occurrences(bucket: Bucket, firsts_too: bool) -> tuple:
    shared = np.flatnonzero(bucket.has_other_owners())
    records = bucket.records.take(shared)
    is_split = bucket.split[shared]
    occurrence_key = (
        records["doc"],
        _toggle_version_owner(records["doc"], records["owner"]),
        records["anchor"],
    )
    is_new_key = run_start_mask(records["key"])
    sources = np.lexsort((*occurrence_key[::-1], records["key"]))[is_new_key][
        np.cumsum(is_new_key) - 1
    ]
    is_later = records["owner"] != records["owner"][sources]
    selected = records["open"] & (is_later | is_split | firsts_too)
    # The first occurrence of a split key may be the source of open occurrences in other buckets.
    selected[sources[is_split]] = True
    in_large_group = is_split | (np.bincount(sources)[sources] > 2)
    return (
        *(column[selected] for column in occurrence_key),
        *(column[sources[selected]] for column in occurrence_key),
        *(
            (records["anchor"] + records[field])[selected]
            for field in ("first", "last")
        ),
        records["open"][selected],
        *(
            pa.array(records["key"][selected], mask=~is_valid[selected])
            for is_valid in (in_large_group, is_split)
        ),
    )


def _find_bucket_exceptions(bucket: Bucket) -> tuple:
    """Return open occurrences whose key may be in an earlier document, and non-open ones whose key is not."""
    records = bucket.records
    is_new_key = run_start_mask(bucket.records["key"])
    document_key = records["doc"], _toggle_version_owner(
        records["doc"], records["owner"]
    )
    group_starts = np.flatnonzero(is_new_key)
    group_ids = np.cumsum(is_new_key) - 1
    is_known = bucket.split.copy()
    for key_part in document_key:
        is_known |= (
            key_part
            > np.minimum.reduceat(
                np.where(is_known, SENTINEL_KEY, key_part), group_starts
            )[group_ids]
        )
    return tuple(
        column[is_known == records["open"]]
        for column in (*document_key, records["anchor"])
    )


def _aligned_excerpts(
    texts: DataFrame, intervals: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return, per document, the source excerpts it may duplicate and their aligned word offsets."""
    alignment = {
        "shift": "source_anchor - anchor",
        "part": f"first DIV {EXCERPT_WORDS}",
    }
    later_intervals = intervals.where(HAS_EARLIER_SOURCE).select(
        "*", *aliased_exprs(**alignment)
    )
    step, margin = EXCERPT_STEP, EXCERPT_STEP // 2
    candidates = later_intervals.groupBy(*DOCUMENT_KEY, *SOURCE_KEY, *alignment).agg(
        *aliased_exprs(
            start=f"greatest(floor((min(first) + shift - {margin}) / {step}), 0) * {step}",
            stop=f"ceil((max(last) + shift + {margin + rule.min_words}) / {step}) * {step}",
        )
    )
    candidates = stored(candidates, "passage-candidates")
    requests = (
        candidates.groupBy(*EXCERPT_KEY)
        .agg(*aliased_exprs(members="count(*)"))
        .groupBy(*aliased_exprs(doc="source_doc", version="source_version"))
        .agg(*aliased_exprs(requests="collect_list(struct(start, stop, members))"))
    )
    sources = _join_to_bucketed_texts(texts, stored(requests, "requests"))
    columns = ", ".join(f"{name} long" for name in (*EXCERPT_KEY, "members"))
    excerpts = expand(sources, _extract_excerpts, f"{columns}, excerpt string")
    aligned_expr = "struct(source_doc, source_version, start - shift AS at, excerpt)"
    joined = salted_join(
        candidates, stored(excerpts, "excerpts"), EXCERPT_KEY, "doc, version"
    )
    return joined.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(near=f"sort_array(collect_list({aligned_expr}))")
    )


def _interval_records(batch: pa.RecordBatch, rule: PassageDedupConfig) -> np.ndarray:
    shingles = ngrams(split_words(batch["text"]).hashes, rule.shingle_words)
    bands = [band_intervals(shingles, rule, band) for band in range(rule.bands)]
    signatures, anchors, firsts, lasts = map(np.concatenate, zip(*bands, strict=True))
    rows = np.searchsorted(shingles.bounds, anchors, "right") - 1
    offsets = anchors - shingles.bounds[rows]
    return _build_occurrence_records(
        batch, rows, signatures, offsets, firsts - anchors, lasts - anchors, True
    )


def _ngram_records(batch: pa.RecordBatch, within: str, size: int) -> np.ndarray:
    """Return a hash-keyed record per n-gram starting in the ``within`` runs, open unless marked."""
    windows = ngrams(split_words(batch["text"]).hashes, size)
    indices = np.flatnonzero(_within_runs(batch[within], windows, 0))
    rows = windows.owners[indices]
    unmarked = ~_within_runs(batch["marks"], windows, size - 1)[indices]
    return _build_occurrence_records(
        batch,
        rows,
        windows.values[indices],
        indices - windows.bounds[rows],
        0,
        0,
        unmarked,
    )


def _within_runs(
    runs: pa.ListArray, windows: RaggedArray, extra_words: int
) -> np.ndarray:
    """Return whether one run of its text covers each window's start and the next ``extra_words``."""
    starts, ends = (RaggedArray.from_arrow(runs, name) for name in ("start", "end"))
    text_offsets = windows.bounds[starts.owners]
    is_long_enough = ends.values - starts.values > extra_words
    limits = (text_offsets + starts.values)[is_long_enough], (
        text_offsets + ends.values - extra_words
    )[is_long_enough]
    return coverage(*limits, len(windows.values)) > 0


def _build_occurrence_records(
    batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray, *extra_fields
) -> np.ndarray:
    docs = batch["doc"].to_numpy()
    owners = _toggle_version_owner(docs, batch["version"].to_numpy())
    columns = np.broadcast_arrays(
        keys.view(np.int64), owners[rows], docs[rows], *extra_fields
    )
    return np.rec.fromarrays(columns, OCCURRENCE_DTYPE)


def _toggle_version_owner(docs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Convert versions to owner IDs or back. Owner IDs differ even between copies of a text."""
    return mix64(docs.view(np.uint64)).view(np.int64) ^ values


def _extract_excerpts(batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"])
    starts, stops, members = (
        RaggedArray.from_arrow(batch["requests"], name)
        for name in ("start", "stop", "members")
    )
    rows, bounds = starts.owners, words.hashes.bounds
    first_words = np.minimum(bounds[rows] + starts.values, bounds[rows + 1] - 1)
    last_words = np.minimum(bounds[rows] + stops.values, bounds[rows + 1]) - 1
    byte_ranges = zip(words.starts[first_words], words.ends[last_words], strict=True)
    excerpts = [words.data[start:end] for start, end in byte_ranges]
    return (
        *batch.select(DOCUMENT_KEY).take(rows),
        starts.values,
        stops.values,
        members.values,
        excerpts,
    )


def _compute_initial_marks(batch: pa.RecordBatch, rule: PassageDedupConfig) -> tuple:
    passthrough = batch.select([*DOCUMENT_KEY, "anchors"])
    return *passthrough, *zip(*_verify_excerpts(batch, rule), strict=True)


def _verify_excerpts(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> Iterator[tuple[list, list, list]]:
    """Yield, per text, the word runs matching an excerpt, the shared-window runs and the context runs.

    A marked window that is identical to its excerpt no longer counts as shared: it needs no source
    and cannot be the first occurrence of its content.
    """
    words = split_words(batch["text"]).hashes
    shingles = ngrams(words, rule.shingle_words)
    excerpts = split_words(batch["near"].flatten().field("excerpt")).hashes
    excerpts = ngrams(excerpts, rule.shingle_words)
    offsets, docs, versions = (
        RaggedArray.from_arrow(batch["near"], name) for name in ("at", *SOURCE_KEY)
    )
    firsts, lasts = (
        RaggedArray.from_arrow(batch["shared"], name) for name in ("first", "last")
    )
    anchors = RaggedArray.from_arrow(batch["anchors"])
    limits = _context_bounds(anchors, shingles, rule)
    starts, ends = (RaggedArray(limit, anchors.bounds) for limit in limits)
    for row, size in enumerate(words.sizes):
        marks, marked = [], np.zeros(size, bool)
        shared = coverage(firsts.of(row), lasts.of(row) + 1, size) > 0
        for index in range(offsets.bounds[row], offsets.bounds[row + 1]):
            offset = int(offsets.values[index])
            source = (docs.values[index], versions.values[index])
            source_shingles = excerpts.of(index)[max(-offset, 0) :]
            offset = max(offset, 0)
            doc_shingles = shingles.of(row)[offset:]
            for start, end in mark_similar_windows(
                doc_shingles, source_shingles, marked[offset:], rule
            ):
                marks.append((offset + start, offset + end, *source))
                inner = slice(start, end - rule.shingle_words + 1)
                shared[
                    offset
                    + start
                    + equal_window_starts(
                        doc_shingles[inner], source_shingles[inner], rule.width
                    )
                ] = False
        yield marks, find_true_runs(shared), find_true_runs(
            coverage(starts.of(row), ends.of(row), size) > 0
        )


def _context_bounds(
    anchors: RaggedArray, shingles: RaggedArray, rule: PassageDedupConfig
) -> tuple:
    """Return the start and end shingle offsets of each anchor's context within its text."""
    ends = np.minimum(anchors.values + rule.width, shingles.sizes[anchors.owners])
    return np.maximum(anchors.values - rule.width + 1, 0), ends


def _build_contexts(
    batch: pa.RecordBatch,
    anchors: RaggedArray,
    shingles: RaggedArray,
    rule: PassageDedupConfig,
) -> tuple:
    """Return the `CONTEXT_SCHEMA` columns for each anchor."""
    rows, (starts, ends) = anchors.owners, _context_bounds(anchors, shingles, rule)
    values = shingles.values[
        concat_ranges(shingles.bounds[rows] + starts, ends - starts)
    ]
    contexts = RaggedArray(values, bounds_from_sizes(ends - starts)).to_arrow()
    return (
        *batch.select(DOCUMENT_KEY).take(rows),
        anchors.values,
        anchors.values - starts,
        contexts,
    )


def _tiled_contexts(batch: pa.RecordBatch, rule: PassageDedupConfig) -> tuple:
    shingles = ngrams(split_words(batch["text"]).hashes, rule.shingle_words)
    contexts = _build_contexts(
        batch, RaggedArray.from_arrow(batch["seats"], "anchor"), shingles, rule
    )
    return *contexts, *batch["seats"].flatten().field("seat").flatten()


def _context_window_values(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per context with the ``values`` of its windows, padded with the last value."""
    return values[np.minimum(starts[:, None] + np.arange(width), ends[:, None] - width)]


def _eligible_contexts(batch: pa.RecordBatch, rule: PassageDedupConfig) -> tuple:
    """Return the requested contexts whose smallest window fits their signature group's capacity."""
    shingles = ngrams(split_words(batch["text"]).hashes, rule.shingle_words)
    anchors, group_keys, is_first, capacities = (
        RaggedArray.from_arrow(batch["requests"], name)
        for name in ("anchor", "crowd", "is_first", "room")
    )
    limits = shingles.bounds[anchors.owners] + _context_bounds(anchors, shingles, rule)
    sizes = count_distinct_shingles(shingles.values, rule.width)
    min_sizes = _context_window_values(sizes, *limits, rule.width).min(axis=1)
    fits = min_sizes <= capacities.values
    extra_columns = (
        column[fits] for column in (group_keys.values, is_first.values, min_sizes)
    )
    return *_build_contexts(batch, anchors.where(fits), shingles, rule), *extra_columns


def _unresolved_contexts(batch: pa.RecordBatch, rule: PassageDedupConfig) -> tuple:
    """Return occurrences in whose context a partner with all known shingles could mark more words."""
    words = split_words(batch["text"]).hashes
    shingles = ngrams(words, rule.shingle_words)
    marks = (RaggedArray.from_arrow(batch["marks"], name) for name in ("start", "end"))
    marked = (
        coverage(
            *(words.bounds[offsets.owners] + offsets.values for offsets in marks),
            len(words.values),
        )
        > 0
    )
    is_known = _within_runs(batch["first_marks"], shingles, rule.shingle_words - 1)
    exceptions = RaggedArray.from_arrow(batch["surprises"])
    is_known[shingles.bounds[exceptions.owners] + exceptions.values] ^= True
    anchors = RaggedArray.from_arrow(batch["anchors"])
    limits = words.bounds[anchors.owners] + _context_bounds(anchors, shingles, rule)
    capacities = _window_capacities(
        shingles, is_known, RaggedArray(marked, words.bounds), rule
    )
    capacities = _context_window_values(capacities, *limits, rule.width).max(axis=1)

    starts, ends = limits[:, capacities > 0]
    lengths = ends - starts + rule.shingle_words - 1
    unmarked = RaggedArray(concat_ranges(0, lengths), bounds_from_sizes(lengths))
    unmarked = unmarked.where(~marked[concat_ranges(starts, lengths)]).to_arrow()
    anchors = anchors.where(capacities > 0)
    return (
        *batch.select(DOCUMENT_KEY).take(anchors.owners),
        anchors.values,
        unmarked,
        capacities[capacities > 0],
    )


def _window_capacities(
    shingles: RaggedArray,
    is_known: np.ndarray,
    marked: RaggedArray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Return the capacity of the window at each word. Values for windows spanning texts are undefined."""
    indices = concat_ranges(marked.bounds[:-1], shingles.sizes)
    num_words = len(marked.values)
    values, known = (
        np.zeros(num_words - rule.shingle_words + 1, dtype)
        for dtype in (np.int64, bool)
    )
    values[indices], known[indices] = shingles.values.view(np.int64), is_known
    return np.minimum(max_partner_sizes(values, known, marked.values, rule), rule.width)


def _tile_marked_words(batch: pa.RecordBatch, rule: PassageDedupConfig) -> tuple:
    """Return the document, offset and first source of each word marked by the partners in a tile."""
    members = pa.RecordBatch.from_struct_array(batch["text"].flatten())
    marks = _verify_tile_matches(
        members, bounds_from_sizes(batch["text"].value_lengths().to_numpy()), rule
    )
    rows, words, partners = np.array(list(marks), np.int64).reshape(-1, 3).T
    documents = members.select(DOCUMENT_KEY)
    return *documents.take(rows), words, *documents.take(partners)


def _seen_in_earlier_partner(
    contexts: RaggedArray, tile_ids: np.ndarray, is_partner: np.ndarray
) -> np.ndarray:
    """Return whether each context shingle occurs in an earlier partner of the same tile."""
    rows = contexts.owners
    is_partner_shingle = np.repeat(is_partner, contexts.sizes)
    keys = contexts.values ^ mix64(tile_ids.astype(np.uint64)).view(np.int64)[rows]
    distinct, key_ids = np.unique(keys, return_inverse=True)
    first_partners = np.full(len(distinct), len(tile_ids))
    np.minimum.at(first_partners, key_ids[is_partner_shingle], rows[is_partner_shingle])
    return first_partners[key_ids] < rows


def _probe_positions(
    members: pa.RecordBatch, tile_bounds: np.ndarray, rule: PassageDedupConfig
) -> RaggedArray:
    """Return each row's context positions, at least one of which a partner must share to add a mark.

    These are the shingles containing an unmarked word, or all shingles if the others could bridge
    such a word. A row has none if all earlier partners combined have too few of its shingles.
    """
    contexts, unmarked = (
        RaggedArray.from_arrow(members[name]) for name in ("shingles", "unmarked")
    )
    tile_ids = np.repeat(np.arange(len(tile_bounds) - 1), np.diff(tile_bounds))
    extra_words = rule.shingle_words - 1
    is_query = ~members["is_partner"].to_numpy(zero_copy_only=False)
    positions = RaggedArray(
        concat_ranges(0, contexts.sizes * is_query),
        bounds_from_sizes(contexts.sizes * is_query),
    )
    if not is_query.any():
        return positions
    is_query_shingle = is_query[contexts.owners]
    lengths = contexts.sizes[is_query]
    query_shingles = RaggedArray(
        contexts.values[is_query_shingle], bounds_from_sizes(lengths)
    )
    bounds = bounds_from_sizes(lengths + extra_words)
    marked = np.ones(bounds[-1], bool)
    words = concat_ranges(bounds[:-1], lengths)
    marked[np.repeat(bounds[:-1], unmarked.sizes[is_query]) + unmarked.values] = False
    min_sizes = np.minimum.reduceat(
        members["least"].fill_null(rule.width).to_numpy(), tile_bounds[:-1]
    )
    windows = concat_ranges(bounds[:-1], lengths - rule.width + 1)
    min_sizes = np.repeat(min_sizes[tile_ids[is_query]], lengths - rule.width + 1)

    def in_candidate_window(is_known: np.ndarray) -> np.ndarray:
        starts = windows[
            _window_capacities(
                query_shingles, is_known, RaggedArray(marked, bounds), rule
            )[windows]
            >= min_sizes
        ]
        return coverage(starts, starts + rule.width, len(marked))[words] > 0

    is_known = _seen_in_earlier_partner(contexts, tile_ids, ~is_query)[is_query_shingle]
    unmarked_cumsum = bounds_from_sizes(~marked)
    is_fully_marked = (
        unmarked_cumsum[words + rule.shingle_words] == unmarked_cumsum[words]
    )
    needed = ~is_fully_marked & in_candidate_window(is_known) | in_candidate_window(
        is_known & is_fully_marked
    )
    return positions.where(is_known & needed)


def _verify_tile_matches(
    members: pa.RecordBatch, tile_bounds: np.ndarray, rule: PassageDedupConfig
) -> Iterator[tuple]:
    """Verify each query row against the partners before it, until none can add a mark."""
    contexts, unmarked = (
        RaggedArray.from_arrow(members[name]) for name in ("shingles", "unmarked")
    )
    anchors, leads, sides = (
        members[name].to_numpy() for name in ("anchor", "lead", "side")
    )
    is_partner = members["is_partner"].to_numpy(zero_copy_only=False)
    lengths = contexts.sizes
    probes = _probe_positions(members, tile_bounds, rule)
    has_probes = probes.sizes > 0
    for first, end in pairwise(tile_bounds):
        if not has_probes[first:end].any():
            continue
        shingles = contexts.values[contexts.bounds[first] : contexts.bounds[end]]
        distinct, shingle_ids = np.unique(shingles, return_inverse=True)
        tile = RaggedArray(shingle_ids, bounds_from_sizes(lengths[first:end]))
        positions = np.full((end - first, len(distinct)), -1, np.int32)
        positions[tile.owners, shingle_ids] = concat_ranges(0, lengths[first:end])
        repeats = lengths[first:end] - np.count_nonzero(positions >= 0, axis=1)
        for row in first + np.flatnonzero(has_probes[first:end]):
            query_shingles = tile.of(row - first)
            earlier_positions = positions[: row - first]
            is_eligible = (sides[first:row] != sides[row]) | (sides[row] == ONLY)
            is_eligible &= is_partner[first:row]
            candidates = np.flatnonzero(
                is_eligible
                & (earlier_positions[:, query_shingles[probes.of(row)]] >= 0).any(
                    axis=1
                )
            )
            matches = positions[candidates[:, None], query_shingles]
            # A window's set size is at least its width minus the number of repeats in its context.
            sizes = 2 * rule.width - repeats[row - first] - repeats[candidates]
            min_overlap = sizes * rule.threshold / (1 + rule.threshold) - 1e-9
            qualified = np.flatnonzero((matches >= 0).sum(axis=1) >= min_overlap)
            if not len(qualified):
                continue
            partners = first + candidates[qualified]
            shifts = leads[row] - leads[first + candidates[qualified]]
            is_shared, overlaps = aligned_overlaps(
                matches[qualified],
                shifts,
                lengths[partners],
                repeats[candidates[qualified]] > 0,
                rule.width,
            )
            min_overlap = np.where(overlaps >= min_overlap[qualified, None], 0, np.inf)
            pending = np.flatnonzero((min_overlap == 0).any(axis=1))
            marked = np.ones(lengths[row] + rule.shingle_words - 1, bool)
            marked[unmarked.of(row)] = False
            while len(pending) and not marked.all():
                can_mark = can_add_marks(
                    is_shared[pending], marked, min_overlap[pending], rule
                ).any(axis=1)
                pending = pending[can_mark]
                previously_marked = marked.copy()
                while len(pending) and np.array_equal(marked, previously_marked):
                    partner, offset, pending = (
                        partners[pending[0]],
                        shifts[pending[0]],
                        pending[1:],
                    )
                    partner_shingles = contexts.of(partner)[max(-offset, 0) :]
                    offset = max(offset, 0)
                    mark_similar_windows(
                        contexts.of(row)[offset:],
                        partner_shingles,
                        marked[offset:],
                        rule,
                    )
                    newly_marked = (
                        anchors[row]
                        - leads[row]
                        + np.flatnonzero(marked != previously_marked)
                    )
                    yield from ((row, word, partner) for word in newly_marked)


def _marked_spans(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> Iterator[tuple[list, list]]:
    """Yield, per text, the marked runs of at least ``min_words`` words and their source documents."""
    words = split_words(batch["text"])
    starts, ends, docs, versions = (
        RaggedArray.from_arrow(batch["marks"], name)
        for name in ("start", "end", *SOURCE_KEY)
    )
    for row, size in enumerate(words.hashes.sizes):
        runs = find_true_runs(coverage(starts.of(row), ends.of(row), size) > 0)
        runs = [(start, end) for start, end in runs if end - start >= rule.min_words]
        spans, sources = [], set()
        for run, char_range in zip(
            runs, _character_ranges(words, row, runs), strict=True
        ):
            mark_slice = slice(*starts.of(row).searchsorted(run))
            keys = docs.of(row)[mark_slice].tolist()
            sources.update(
                zip(keys, versions.of(row)[mark_slice].tolist(), strict=True)
            )
            source_ids = [
                None if doc == SENTINEL_KEY else doc for doc in sorted(set(keys))
            ]
            spans.append((*run, *char_range, source_ids))
        yield spans, sorted(sources)


def _character_ranges(
    words: TokenizedText, row: int, runs: list[tuple[int, int]]
) -> Iterator[tuple]:
    first_word = words.hashes.bounds[row]
    byte_offset = words.text_starts[row]
    end_char = 0
    for start, end in runs:
        start_byte = words.starts[first_word + start]
        end_byte = words.ends[first_word + end - 1]
        start_char = end_char + len(words.data[byte_offset:start_byte].decode())
        end_char = start_char + len(words.data[start_byte:end_byte].decode())
        byte_offset = end_byte
        yield start_char, end_char
