"""Detect benchmark text in training documents by winnowing (Schleimer et al. 2003), using only DataFrame operations.

A window is `window_words` consecutive words of a benchmark item; a shorter item is a single window. Winnowing selects
the minimum k-gram hash of each sliding window, so a document containing an item's window is guaranteed to produce the
same fingerprint. Fingerprints found on both sides are hits. Each hit is expanded to its surrounding windows, which are
compared word for word. The result is exact, although only a fraction of the positions is looked up.

`benchmark` has the columns `item_id` and `text`. Null or empty text on either side has no words and never matches, and
long text is not truncated. Items with a null id count as contamination but are not listed, and duplicate items count
once. Documents with null or duplicate ids are evaluated row by row. An empty benchmark leaves all documents clean.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.text import document_key, keyed_rows, word_count, words
from riskloom.session import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least this percentage of its words lie in benchmark windows.
MIN_HIT_PERCENT = 5
# Broadcast up to this many 8-byte fingerprints, enough for a 16-million-word benchmark. Larger sets are shuffled.
MAX_BROADCAST_FINGERPRINTS = 4_000_000


def _winnowing_ngram_size(guarantee: int) -> int:
    """Return k for a guarantee threshold of `guarantee` words: about half of it, and at least four where possible."""
    return min(guarantee, max(4, (guarantee + 1) // 2))


def _window_starts(array_col: str, width: int) -> Column:
    """Return the zero-based start index of each sliding window of `width` elements."""
    return when(size(array_col) >= width, sequence(lit(0), size(array_col) - width))


def _winnow(texts: DataFrame, guarantee: int) -> DataFrame:
    """Return one row per selected `fingerprint` of `words`, with the word offset of the `first_window` to select it."""
    ngram_size = _winnowing_ngram_size(guarantee)
    ngrams_per_window = guarantee - ngram_size + 1

    def hash_ngram(start: Column) -> Column:
        return xxhash64(F.slice("words", start + 1, ngram_size))

    def hash_at(offset: int) -> Column:
        return get("grams", col("first_window") + offset)

    # A window selects a new fingerprint if its last hash is the minimum, or the previous minimum just left the window.
    is_new = coalesce(
        (hash_at(ngrams_per_window - 1) == col("fingerprint"))
        | (hash_at(-1) <= col("fingerprint")),
        lit(True),
    )
    return (
        texts.withColumn(
            "grams", transform(_window_starts("words", ngram_size), hash_ngram)
        )
        .withColumn("first_window", explode(_window_starts("grams", ngrams_per_window)))
        .withColumn(
            "fingerprint",
            (
                least(*map(hash_at, range(ngrams_per_window)))
                if ngrams_per_window > 1
                else hash_at(0)
            ),
        )
        .filter(is_new)
        .drop("grams")
    )


def _expand_hits_to_windows(
    hits: DataFrame, guarantee: int, lengths: list[int]
) -> DataFrame:
    """Expand each hit into phrases of the given `lengths`, starting at every window that could have selected it."""
    last_window = col("first_window") + guarantee - _winnowing_ngram_size(guarantee)
    return (
        hits.withColumn("start", explode(sequence("first_window", last_window)))
        .withColumn("length", explode(lit(lengths)))
        .filter(col("start") + col("length") <= col("n_words"))
        .select(
            "key",
            "n_words",
            "start",
            "length",
            _phrase("context", col("start") - col("first_window")),
        )
    )


def _phrase(source: str, start: Column) -> Column:
    return array_join(F.slice(source, start + 1, col("length")), " ").alias("phrase")


def _consecutive_spans(positions: str) -> Column:
    """Return the `(start, end)` of each run of consecutive numbers in a sorted array."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, index: ~get(positions, index + step).eqNullSafe(
                position + step
            ),
        )

    return zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Tokenize items, drop empty ones, and add the window `length` and winnowing `guarantee` threshold.

    Thresholds for short items are rounded down to a power of two to limit the number of passes over the documents.
    """
    power_of_two = F.pow(2, length(F.bin("length")) - 1).cast("int")
    return (
        benchmark.select("item_id", words("text").alias("words"))
        .withColumn("length", least(size("words"), lit(window_words)))
        .filter(col("length") > 0)
        .withColumn(
            "guarantee",
            when(col("length") == window_words, window_words).otherwise(power_of_two),
        )
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    """Return overlap statistics by `key` for documents that contain a benchmark window."""
    items = materialize(
        _prepare_benchmark_items(benchmark, window_words), "benchmark-items"
    )
    passes = items.groupBy("guarantee").agg(collect_set("length")).collect() or [
        (window_words, [window_words])
    ]
    texts = documents.select(document_key(), words("text").alias("words"))

    def find_candidates(guarantee: int, lengths: list[int]) -> DataFrame:
        item_hashes = (
            _winnow(items.filter(col("guarantee") == guarantee), guarantee)
            .select("fingerprint")
            .distinct()
        )
        item_hashes = (
            broadcast(item_hashes)
            if item_hashes.count() <= MAX_BROADCAST_FINGERPRINTS
            else item_hashes
        )
        context = F.slice(
            "words",
            col("first_window") + 1,
            guarantee - _winnowing_ngram_size(guarantee) + max(lengths),
        )
        doc_hashes = _winnow(texts, guarantee).select(
            "key",
            "fingerprint",
            "first_window",
            size("words").alias("n_words"),
            context.alias("context"),
        )
        return _expand_hits_to_windows(
            doc_hashes.join(item_hashes, "fingerprint", "left_semi"), guarantee, lengths
        )

    benchmark_windows = (
        items.withColumn(
            "start", explode(sequence(lit(0), size("words") - col("length")))
        )
        .select("item_id", _phrase("words", col("start")))
        .distinct()
    )
    matched_spans = collect_set(struct("start", "length"))
    covered_positions = transform(
        matched_spans,
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return (
        reduce(DataFrame.union, [find_candidates(*pass_args) for pass_args in passes])
        .join(benchmark_windows, "phrase")
        .groupBy("key", "n_words")
        .agg(
            sort_array(array_distinct(flatten(covered_positions))).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {"n_hit": size("hit").cast("long"), "spans": _consecutive_spans("hit")}
        )
        .withColumn(
            "contaminated",
            100 * col("n_hit") >= min_hit_percent * col("n_words").cast("long"),
        )
        .drop("n_words", "hit")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each input row.

    `spans` holds the `(start, end)` word ranges covered by benchmark windows, zero-based and end-exclusive.
    `n_hit` is the number of covered words, and `item_ids` lists the matching benchmark items.
    """
    return (
        documents.select(document_key(), word_count("text").alias("n_words"))
        .join(
            _find_overlaps(documents, benchmark, window_words, min_hit_percent),
            "key",
            "left",
        )
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return the uncontaminated rows unchanged."""
    contaminated_keys = (
        _find_overlaps(documents, benchmark, window_words, min_hit_percent)
        .filter("contaminated")
        .select("key")
    )
    # Materialize the keys so Spark knows their size and only shuffles the documents when necessary.
    return (
        keyed_rows(documents)
        .join(materialize(contaminated_keys, "contaminated"), "key", "left_anti")
        .select("row.*")
    )
