"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    every,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    sequence,
    some,
    struct,
    transform,
    when,
    xxhash64,
)

from lumenfold.llm.corpus import prepare_documents
from lumenfold.llm.exchange import settle
from lumenfold.llm.templates import (
    NAME,
    is_slot,
    spans,
    extract_templates,
    windows,
    slice_to_span,
)
from lumenfold.operators.joins import join_lookup, bloom_filter_by_keys

_READING = ("doc_id", "item_id", "reading", "needed", "is_short", "is_thin")


def _is_mostly_slots(codes: Column) -> Column:
    return 2 * F.size(F.filter(codes, is_slot)) > F.size(codes)


def _join_key(include_words: Column) -> Column:
    """Hash a window's template. With `include_words`, hash its words too, so that only a verbatim copy matches."""
    return xxhash64("codes", when(include_words, col("words")))


def _literal_count(codes: Column) -> Column:
    return F.size(F.filter(codes, lambda code: ~is_slot(code)))


def _widen_spans(items: DataFrame, window: int) -> DataFrame:
    """Widen each window that is mostly slots, by whole runs of slots, until it has half a window of literal words.

    An item with fewer literal words becomes a single span, provided it has at least one.
    """
    size = F.size("codes")
    literals = col("literals")
    min_literals = (window + 1) // 2
    positions = sequence(lit(0), size - 1)

    def widen(position: Column) -> Column:
        literals_before = F.size(F.filter(literals, lambda literal: literal < position))
        first_literal = least(literals_before, F.size(literals) - min_literals)
        start = coalesce(get(literals, first_literal - 1) + 1, lit(0))
        end = coalesce(get(literals, literals_before + min_literals - 1) + 1, size)
        return struct(start.alias("position"), (end - start).alias("width"))

    slot_heavy = F.filter(
        positions,
        lambda i: (i + window <= size)
        & _is_mostly_slots(F.slice("codes", i + 1, window)),
    )
    return (
        items.withColumn(
            "literals", F.filter(positions, lambda i: ~is_slot(get("codes", i)))
        )
        .where(F.size(literals) > 0)
        .select(
            *items.columns, inline_outer(array_distinct(transform(slot_heavy, widen)))
        )
        .where(col("width") > window)
    )


def _item_windows(
    benchmark: DataFrame, window: int, min_tokens: int, min_item_tokens: int
) -> DataFrame:
    """Return the distinct windows of every item, with the number of tokens `needed` for a match.

    A window that is mostly slots is too generic, so it is joined on its words unless it is widened or the whole item.
    `is_short` flags items under `min_item_tokens`; `is_thin` flags slot-heavy items with few tokens and literal words.
    """
    codes, size = col("codes"), F.size("codes")
    item_attributes = {
        "reading": xxhash64("codes", "words"),
        "is_one_window": (size <= window) & (_literal_count(codes) > 0),
        "is_short": size < min_item_tokens,
        "is_thin": (size < min_tokens)
        & _is_mostly_slots(codes)
        & (2 * _literal_count(codes) < window),
    }
    items = extract_templates(
        benchmark.select("item_id", col("text").cast("string")).dropna()
    )
    items = items.where(size > 0).withColumns(item_attributes)
    base_spans = spans(items, array(least(size, lit(window))))
    base_width = when(size <= window, size)
    by_item_variant = Window.partitionBy("item_id", "reading")
    covered_tokens = (
        count(base_width).over(by_item_variant)
        + F.max(base_width).over(by_item_variant)
        - 1
    )
    return (
        windows(base_spans)
        .unionByName(windows(_widen_spans(items, window)))
        .groupBy("item_id", *item_attributes, "codes", "words")
        .agg(F.min("position").alias("item_position"))
        .withColumn(
            "key",
            _join_key(
                _is_mostly_slots(codes) & (size <= window) & ~col("is_one_window")
            ),
        )
        .withColumnRenamed("words", "item_words")
        .withColumn("needed", least(covered_tokens, lit(min_tokens)))
    )


def _candidate_windows(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the windows of `docs` that may match `items`. Widened ones are built only where their prefix may match."""
    widths = sorted(
        width for (width,) in items.select(F.size("codes")).distinct().collect()
    )
    base_widths = [w for w in widths if w <= window]
    full_widths = [w for w in widths if w >= window]
    doc_spans = spans(
        extract_templates(prepare_documents(docs)), lit(base_widths).cast("array<int>")
    )
    if base_widths != widths:
        prefixes = items.select(F.slice("codes", 1, window).alias("opening"))
        span_widths = when(col("width") == window, lit(full_widths)).otherwise(
            array("width")
        )
        doc_spans = (
            bloom_filter_by_keys(
                doc_spans.withColumn("opening", slice_to_span("codes")),
                prefixes,
                "opening",
            )
            .drop("opening")
            .withColumn("width", explode_outer(span_widths))
            .where(col("position") + col("width") <= F.size("codes"))
        )
    return bloom_filter_by_keys(windows(doc_spans), items, "codes")


def _with_join_keys(candidates: DataFrame) -> DataFrame:
    """Add the join `key`. A window that is mostly slots may match by template or verbatim, so it gets both keys."""
    key_modes = when(_is_mostly_slots(col("codes")), lit([False, True])).otherwise(
        lit([False])
    )
    return candidates.withColumn("key", explode(key_modes)).withColumn(
        "key", _join_key(col("key"))
    )


def _alignments(matches: DataFrame, max_conflicts: int) -> DataFrame:
    """Return the matched item tokens (`covers`) for each offset at which a document aligns with an item.

    All windows count if the slots are consistent: each item value maps to a single value, and no two
    names map to the same name. Otherwise only verbatim windows count.
    """
    positions = sequence("item_position", col("item_position") + F.size("codes") - 1)
    tokens = matches.select(
        *_READING,
        (col("position") - col("item_position")).alias("offset"),
        (col("words") == col("item_words")).alias("is_verbatim"),
        inline(arrays_zip(positions, "codes", "item_words", "words")).alias(
            "token", "code", "old", "new"
        ),
    )

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(collect_set(when(condition, concat_ws(" ", *columns))))

    is_slot_token = is_slot(col("code"))
    is_name_token = col("code") == NAME
    value_conflicts = count_distinct_if(
        is_slot_token, "old", "new"
    ) - count_distinct_if(is_slot_token, "old")
    name_collisions = count_distinct_if(
        is_name_token, "old", "new"
    ) - count_distinct_if(is_name_token, "new")
    is_consistent = value_conflicts + name_collisions <= max_conflicts
    verbatim_tokens = collect_set(when(col("is_verbatim"), col("token")))
    return tokens.groupBy(*_READING, "offset").agg(
        when(is_consistent, collect_set("token"))
        .otherwise(verbatim_tokens)
        .alias("covers"),
        (is_consistent & ~every("is_verbatim")).alias("reparameterised"),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 6,
    max_conflicts: int = 0,
) -> DataFrame:
    """Return one row per match between an item in `benchmark` (item_id, text) and a document in `docs` (doc_id, text).

    Both sides go through `extract_templates`, and their windows of `window` tokens are joined by hash. A document
    matches an item if windows with consistent slots (up to `max_conflicts` conflicts) cover `min_tokens` of its tokens,
    or all of a shorter item. The result has `matched_tokens`, and `reparameterised` is true if any slot value differs.
    A window that is mostly slots matches different values only after it is widened to include enough literal words,
    or the whole item. An item with no literal words only matches verbatim.

    Every item is searched for, however short. A match is flagged as `weak`, since it may be coincidental, if the item
    has fewer than `min_item_tokens` tokens, or if it is short, mostly slots and matched only with different values.

    A size-bounded Bloom filter drops nearly all windows map-side, so the benchmark can be
    any size. The remaining windows are salted where many documents share a join key.

    Items with a null id or no words match nothing, and neither do null or empty documents.
    Long documents are searched in full, and duplicate rows on either side count once.
    """
    items = settle(_item_windows(benchmark, window, min_tokens, min_item_tokens))
    candidates = _with_join_keys(settle(_candidate_windows(docs, items, window)))
    is_strong_match = ~col("is_short") & ~(col("is_thin") & col("reparameterised"))
    return (
        _alignments(join_lookup(candidates, items.drop("codes"), "key"), max_conflicts)
        .withColumn("token", explode("covers"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(collect_set("token")).cast("bigint").alias("matched_tokens"),
            F.min("needed").alias("needed"),
            some("reparameterised").alias("reparameterised"),
            (
                F.size(collect_set(when(is_strong_match, col("token"))))
                < F.min("needed")
            ).alias("weak"),
        )
        .where("matched_tokens >= needed")
        .drop("needed")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, count_weak: bool = False, **settings
) -> DataFrame:
    """Return one row per document with a `contaminated` flag, the matching `item_ids` and the best match's token count.

    `weak_item_ids` lists the weak matches, which count as contamination only if `count_weak` is set. See
    `find_benchmark_matches` for `settings` and the handling of null, empty and duplicate rows.
    """

    def mask_weak_matches(column_name: str) -> Column:
        return when(lit(count_weak) | ~col("weak"), col(column_name))

    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **settings)
        .groupBy("doc_id")
        .agg(
            array_sort(collect_list(mask_weak_matches("item_id"))).alias("item_ids"),
            F.max(mask_weak_matches("matched_tokens")).alias("matched_tokens"),
            some(mask_weak_matches("reparameterised")).alias("reparameterised"),
            array_sort(collect_list(when(col("weak"), col("item_id")))).alias(
                "weak_item_ids"
            ),
        )
    )
    return (
        docs.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("matched_tokens").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("weak_item_ids", array()).alias("weak_item_ids"),
        )
    )
