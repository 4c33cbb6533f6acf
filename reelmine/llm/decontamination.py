"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

A window's fingerprint is the minimum hash of its word k-grams. Adjacent windows usually share a
fingerprint, so a document has about one for every four or five words. Identical windows have
identical fingerprints, so joining documents to the benchmark on fingerprint has no false
negatives. Each candidate match is then expanded to full windows and verified word by word.

Everything here is DataFrame code; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelmine.llm.frames import (
    indexes,
    materialize_and_join,
    let,
    deduplicate_by_key,
    select_texts,
)
from reelmine.plans.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_steps,
)
from reelmine.plans.skew import skew_join

WINDOW_WORDS = 13
GRAM_WORDS = 6
CONTAMINATED_PERCENT = 5
# A word is a run of ASCII letters, digits and non-ASCII characters. Translating everything else
# to spaces and splitting on them is several times faster than a regular expression.
_ASCII = "".join(map(chr, range(128)))
_NORMALIZED_ASCII = "".join(char.lower() if char.isalnum() else " " for char in _ASCII)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case. A document word is a hit if any matching window covers it. Returns
    `doc_id`, `n_words`, `hit_words` (sorted zero-based positions), `item_ids` (sorted ids of the
    matched items) and `contaminated` (there are hits, covering at least `threshold_percent` of
    the words).

    Null text is treated as empty in both inputs, and there is no length limit. Duplicate items
    count once; an item with a null id produces hits but isn't listed. Null and duplicate document
    ids are handled by `deduplicate_by_key`, and other columns are ignored. An empty benchmark
    produces no hits, and an empty corpus returns no rows.
    """
    texts = deduplicate_by_key(select_texts(docs))
    hits = _find_benchmark_matches(texts, benchmark, window_words, threshold_percent)
    word_counts = texts.select("doc_id", size(_words("text")).alias("n_words"))
    return materialize_and_join(word_counts, hits, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents that `measure_contamination` would flag, preserving all columns."""
    docs = deduplicate_by_key(docs)
    hits = _find_benchmark_matches(
        select_texts(docs), benchmark, window_words, threshold_percent
    )
    contaminated_ids = hits.filter("contaminated").select("doc_id")
    return materialize_and_join(docs, contaminated_ids, "doc_id", "left_anti")


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int, threshold_percent: int
) -> DataFrame:
    """Return `hit_words`, `item_ids` and `contaminated` for documents with at least one hit."""
    if window_words < 1:
        raise ValueError(f"a window needs at least 1 word, not {window_words}")

    def compute_hits() -> DataFrame:
        windows, metrics = materialize_with_metrics(
            _build_benchmark_windows(benchmark, window_words), spans=collect_set("span")
        )
        matches = _find_matching_runs(
            texts, windows, sorted(metrics["spans"]) or [window_words]
        )
        items = windows.groupBy("window", "length").agg(
            collect_set("item_id").alias("items")
        )
        occurrences = skew_join(
            _expand_runs_to_windows(texts, matches), materialize(items), "window"
        )
        hit_positions = expr("sequence(start, start + length - 1)")
        return (
            occurrences.groupBy("doc_id", "n_words")
            .agg(
                _collect_array_union(hit_positions).alias("hit_words"),
                _collect_array_union(col("items")).alias("item_ids"),
            )
            .withColumn(
                "contaminated",
                expr(f"100L * size(hit_words) >= {threshold_percent} * n_words"),
            )
            .drop("n_words")
        )

    return materialize_steps(texts.sparkSession, compute_hits)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item `window`, with its `length` and the `fingerprint` of its prefix.

    The prefix length, `span`, is the window size or, for a shorter item, the largest power of two
    that fits. Documents are winnowed once per distinct span, so this limits the number of passes.
    """
    powers = [1 << exponent for exponent in range(window_words.bit_length())]
    spans = sorted({window_words, *powers}, reverse=True)

    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))
        starts = indexes(when(length > 0, size(words) - length + 1))
        return transform(starts, lambda start: _slice(words, start, length))

    def build_sketch(words: Column, span: int) -> Column:
        min_hash = _window_min_hashes(F.slice(words, 1, span), span)[0]
        return struct(lit(span).alias("span"), min_hash.alias("fingerprint"))

    words = col("words")
    prefix_sketch = coalesce(
        *(when(size(words) >= span, build_sketch(words, span)) for span in spans)
    )
    return (
        benchmark.select(
            "item_id", explode(let(_words("text"), build_windows)).alias("words")
        )
        .withColumn("sketch", prefix_sketch)
        .selectExpr(
            "item_id",
            "array_join(words, ' ') AS window",
            "size(words) AS length",
            "sketch.*",
        )
    )


def _find_matching_runs(
    texts: DataFrame, windows: DataFrame, spans: list[int]
) -> DataFrame:
    """Return each document's `runs` of window starts whose fingerprint is in the benchmark."""
    runs = let(
        _words("text"), lambda words: concat(*(winnow(words, span) for span in spans))
    )
    fingerprints = texts.select("doc_id", inline(runs))
    benchmark_index = materialize(windows.select("fingerprint", "length").distinct())
    return (
        skew_join(fingerprints, benchmark_index, "fingerprint")
        .groupBy("doc_id")
        .agg(collect_list(struct("first", "last", "length")).alias("runs"))
    )


def _expand_runs_to_windows(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Expand the matching runs into one row per `start` position, with its `window` text."""

    def build_windows(words: Column) -> Column:
        def extract_window(start: Column, length: Column) -> Column:
            window = array_join(_slice(words, start, length), " ")
            n_words = size(words).cast("bigint")
            return struct(
                n_words.alias("n_words"), start.alias("start"), window.alias("window")
            )

        def expand_run(run: Column) -> Column:
            starts = sequence(run["first"], run["last"])
            return transform(starts, lambda start: extract_window(start, run["length"]))

        return flatten(transform("runs", expand_run))

    matched_docs = materialize_and_join(texts, matches, "doc_id")
    return matched_docs.select("doc_id", inline(let(_words("text"), build_windows)))


def winnow(words: Column, span: int) -> Column:
    """Group consecutive `span`-word windows into (`fingerprint`, `first`, `last`) runs."""

    def encode_runs(min_hashes: Column) -> Column:
        def build_run(starts: Column, start: Column, run_index: Column) -> Column:
            last = coalesce(get(starts, run_index + 1), size(min_hashes)) - 1
            fingerprint = min_hashes[start].alias("fingerprint")
            return struct(fingerprint, start.alias("first"), last.alias("last"))

        boundaries = F.filter(
            indexes(size(min_hashes)),
            lambda i: ~min_hashes[i].eqNullSafe(get(min_hashes, i - 1)),
        )
        return let(
            boundaries,
            lambda starts: transform(
                starts, lambda start, i: build_run(starts, start, i)
            ),
        )

    return let(_window_min_hashes(words, span), encode_runs)


def _window_min_hashes(words: Column, span: int) -> Column:
    """Return the minimum k-gram hash of each window of `span` words."""
    gram_size = min(GRAM_WORDS, span)
    hashes = _sliding_reduce(words, gram_size, xxhash64)
    if span == gram_size:
        return hashes
    return let(
        hashes, lambda values: _sliding_reduce(values, span - gram_size + 1, least)
    )


def _sliding_reduce(values: Column, width: int, combine) -> Column:
    starts = indexes(size(values) - (width - 1))
    return transform(
        starts, lambda i: combine(*(values[i + offset] for offset in range(width)))
    )


def _slice(words: Column, start: Column, length: Column) -> Column:
    """Slice by index, because Spark's `slice` copies the whole array per call inside a lambda."""
    return transform(sequence(start, start + length - 1), lambda i: get(words, i))


def _words(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit(""))
    return array_remove(split(translate(text, _ASCII, _NORMALIZED_ASCII), " "), "")


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
