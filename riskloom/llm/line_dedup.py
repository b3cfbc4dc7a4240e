"""Remove duplicate and near-duplicate lines from a corpus with MinHash LSH, using only DataFrame operations.

1. Collapse exact duplicates and compute a MinHash signature from each distinct line's character shingles.
2. Treat lines whose signatures match in at least one band as candidate pairs.
3. Link candidates if the exact Jaccard similarity of their shingle sets meets the threshold.
4. Build connected components with union-find and keep the first line of each, in corpus order.

Text is split on line feeds, and lines are compared in full without normalization. A line shorter than the shingle size
yields one shingle. Lines and shingles are identified by 64-bit hashes. Blank lines, null texts and empty texts are
always kept. Corpus order is by `doc_id` (nulls first), then text hash, then line position. Rows with the same id and
text are treated as one document and get the same result. Empty input produces an empty result.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    bit_get,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    exists,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from riskloom.llm.components import (
    filter_by_keys,
    drop_singleton_buckets,
    cluster_candidates,
    with_root,
    with_group_aggregates,
)
from riskloom.llm.scratch import ScratchStorage
from riskloom.llm.text import document_key, keyed_rows

CHAR_BYTES = 2
BITMAP_WORDS = 32
# Densification fills nearly every bin within the first few probes, counting the bin itself.
INITIAL_DENSIFICATION_PROBES = 6
# Shingles in a row share one lookup of the line's signature. The tradeoff is that each bin they hit compares them all.
SHINGLES_PER_ROW = 4
# Size the aggregate's fast hash map to hold all lines in a task.
SIGNATURE_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18"}
# The tables hold hashes and distinct lines, for which dictionary encoding costs more than it saves.
TABLE_SETTINGS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate lines. Characters are UTF-16 code units.

    Lines with similarity s become candidates with probability roughly 1 - (1 - s ** band_rows) ** n_bands. With the
    defaults, that is about 98% at the threshold, even for short lines. Longer bands yield fewer false positives but
    require more bands for the same recall. A line with one character changed in the middle still counts as a duplicate
    if it has at least 79 characters, or 49 with 5-character shingles.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    n_bands: int = 8
    band_rows: int = 4

    def __post_init__(self) -> None:
        if self.n_bands * self.band_rows not in (2, 4, 8, 16, 32, 64):
            raise ValueError("bands times rows must be a power of two from 2 to 64")

    def last_start(self, encoded: Column) -> Column:
        return greatest(length(encoded) - CHAR_BYTES * self.shingle_chars + 1, lit(1))

    def starts(self, encoded: Column, stride: int = 1) -> Column:
        return sequence(lit(1), self.last_start(encoded), lit(CHAR_BYTES * stride))

    def shingle(self, encoded: Column, start: Column) -> Column:
        return substring(encoded, start, CHAR_BYTES * self.shingle_chars)

    def shingles(self, line: str) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self.starts(encoded),
                lambda start: xxhash64(self.shingle(encoded, start)),
            )

        # Bind the bytes to a lambda argument so they are read once. A binary column would be copied for every shingle.
        return transform(array(_encode_fixed_width(col(line))), hash_shingles)[0]

    def verify(self, pairs: DataFrame) -> DataFrame:
        # The generator makes Spark compute the shingles once for both set operations, and lets those use codegen.
        sets = struct(*[self.shingles(side).alias(side) for side in ("left", "right")])
        shingled = pairs.select(
            *pairs.drop("left", "right").columns, inline_outer(array(sets))
        )
        # Assuming no shingle repeats within a line gives a lower bound. Most duplicates pass on it and skip the union.
        n_common = col("n_common")
        lower_bound_passes = (
            n_common / (size("left") + size("right") - n_common) >= self.threshold
        )
        linked = lower_bound_passes | (
            n_common / size(array_union("left", "right")) >= self.threshold
        )
        return shingled.withColumn(
            "n_common", size(array_intersect("left", "right"))
        ).withColumn("linked", linked)

    def bitmaps(self, records: DataFrame) -> DataFrame:
        """Compute each line's `traits`: its shingle set `size` and an XOR bitmap where each shingle flips one bit."""
        word = pmod(shiftright("shingle", 6), lit(BITMAP_WORDS))
        bit = expr("shiftleft(1L, shingle & 63)")
        bitmap = [
            f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS word_{n}"
            for n in range(BITMAP_WORDS)
        ]
        return (
            records.select(
                "node", explode_outer(array(self.shingles("record"))).alias("shingles")
            )
            .select("node", explode_outer(array_distinct("shingles")).alias("shingle"))
            .select("node", word.alias("word"), bit.alias("bit"))
            .groupBy("node")
            .agg(struct(count("*").alias("size"), *map(expr, bitmap)).alias("traits"))
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Filter by bitmap Hamming distance, a lower bound on the symmetric difference size (Sandes et al. 2020)."""
        cutoff = ((left["size"] + right["size"]) * (1 - self.threshold) + 1) / (
            1 + self.threshold
        )
        distances = [
            bit_count(left[f"word_{n}"].bitwiseXOR(right[f"word_{n}"]))
            for n in range(BITMAP_WORDS)
        ]
        # Check the set sizes and a quarter of the bitmap first, since these rule out most pairs.
        passes_prefilter = (F.abs(left["size"] - right["size"]) < cutoff) & (
            sum(distances[::4]) < cutoff
        )
        return passes_prefilter & (sum(distances) < cutoff)


def _encode_fixed_width(line: Column) -> Column:
    """Encode the line with a fixed number of bytes per character, so extracting a shingle takes constant time."""
    return encode(line, "UTF-16BE")


def _has_content(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its corpus location in `place`."""
    return (
        documents.select(document_key(), "text")
        .select("key", posexplode(split("text", "\n")).alias("position", "line"))
        .filter(_has_content(col("line")))
        .select(
            struct("key.doc_id", "key.text_hash", "position").alias("place"), "line"
        )
    )


def _line_node_id() -> Column:
    """Identify a distinct line by the location of its first occurrence, so only that occurrence matches in joins."""
    return xxhash64("place").alias("node")


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct `line` with its first location (`place`) and occurrence count (`n_copies`)."""
    agg_exprs = [
        first("line").alias("line"),
        F.min("place").alias("place"),
        count("*").alias("n_copies"),
    ]
    return (
        _explode_lines(documents)
        .groupBy(xxhash64("line").alias("line_hash"))
        .agg(*agg_exprs)
    )


def _one_permutation_minhash(
    lines: DataFrame, similarity: LineSimilarity, bin_bits: int
) -> DataFrame:
    """Compute each line's minimum shingle hash per hash-range bin, as `bin_0`, `bin_1`, etc. Empty bins are null.

    Uses one-permutation hashing (Li et al. 2012). Shingles are aggregated as they are generated and never shuffled.
    """
    shift, encoded = 32 - bin_bits, col("wide")
    # Clamping at the end of a line repeats its last shingle, which does not affect the minima.
    starts = [
        least(col("start") + CHAR_BYTES * i, "last_start")
        for i in range(SHINGLES_PER_ROW)
    ]
    hashes = {
        f"hash_{i}": F.hash(similarity.shingle(encoded, start))
        for i, start in enumerate(starts)
    }
    bin_mask = expr(
        " | ".join(
            f"shiftleft(1L, shiftrightunsigned({name}, {shift}))" for name in hashes
        )
    )

    def build_min_expr(bin_index: int) -> str:
        # XOR makes this bin's hashes sort first and strips the bin index bits, as densification copies between bins.
        flipped = [f"{name} ^ {(bin_index << shift) - (1 << 31)}" for name in hashes]
        bin_filter = f"(bins_met & shiftleft(1L, {bin_index})) != 0"
        return f"min(least({', '.join(flipped)})) FILTER (WHERE {bin_filter}) AS bin_{bin_index}"

    min_exprs = list(map(build_min_expr, range(1 << bin_bits)))
    # Aggregate these columns because as grouping keys they would be hashed and compared for every shingle.
    passthrough = [
        f"min({name}) FILTER (WHERE start = 1) AS {name}"
        for name in ("text_hash", "position", "n_copies")
    ]
    return (
        lines.select(
            "line_hash",
            "place.*",
            "n_copies",
            _encode_fixed_width(col("line")).alias("wide"),
        )
        .withColumn("last_start", similarity.last_start(encoded))
        .withColumn(
            "start", explode_outer(similarity.starts(encoded, SHINGLES_PER_ROW))
        )
        .withColumns(hashes)
        .withColumn("bins_met", bin_mask)
        .groupBy("line_hash", "doc_id")
        .agg(*map(expr, passthrough + min_exprs))
        .withColumn("place", struct("doc_id", "text_hash", "position"))
    )


def _band_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the `place`, `n_copies` and LSH `buckets` of each distinct line."""
    bins = [f"bin_{i}" for i in range(similarity.n_bands * similarity.band_rows)]
    signatures = _one_permutation_minhash(lines, similarity, len(bins).bit_length() - 1)

    def densify_bin(name: str) -> str:
        # Each empty bin probes the others in its own order, which reduces correlation between bands (Shrivastava 2017).
        probes = sorted(
            bins,
            key=lambda probe: (
                probe != name,
                sha256(f"{name} {probe}".encode()).digest(),
            ),
        )
        initial = ", ".join(probes[:INITIAL_DENSIFICATION_PROBES])
        fallback = ", ".join(probes[INITIAL_DENSIFICATION_PROBES:]) or "NULL"
        # Only the lambda is interpreted. It keeps banding out of the aggregate's generated code, which must stay small.
        return f"coalesce({initial}, transform(array(0), unused -> coalesce({fallback}))[0])"

    band_values = [
        ", ".join(map(densify_bin, bins[band :: similarity.n_bands]))
        for band in range(similarity.n_bands)
    ]
    buckets = array(
        *[
            expr(f"xxhash64({band}, {values})")
            for band, values in enumerate(band_values)
        ]
    )
    return signatures.select("place", "n_copies", buckets.alias("buckets"))


def _retained_line_bitmaps(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return a `kept` bitmap per document `key`, marking the lines that come first in their connected component."""
    with ScratchStorage(documents.sparkSession) as scratch, scratch.settings(
        TABLE_SETTINGS
    ):
        with scratch.settings(SIGNATURE_SETTINGS):
            lines = scratch.table(
                _band_buckets(_distinct_lines(documents), similarity), "distinct-lines"
            )
        # The most frequent variant is most likely the original, so prefer it as the pivot.
        entries = lines.select(
            _line_node_id(), (-col("n_copies")).alias("priority"), "buckets"
        )
        entries = entries.select("node", "priority", explode("buckets").alias("bucket"))
        entries = scratch.table(
            drop_singleton_buckets(entries, scratch), "line-candidates", sparse=True
        )

        occurrences = _explode_lines(documents).select(
            _line_node_id(), "place", col("line").alias("record")
        )
        records = filter_by_keys(occurrences, entries, "node").dropDuplicates(
            ["node", "place"]
        )
        records = scratch.table(records, "candidate-lines")
        roots = cluster_candidates(
            entries,
            records,
            similarity.verify,
            scratch,
            similarity.may_link,
            similarity.bitmaps,
        )

        grouped = with_group_aggregates(
            with_root(records.select("node", "place"), roots),
            "root",
            F.min("place").alias("first"),
        )
        duplicates = grouped.filter(col("place") != col("first"))
        retained_bitmaps = _singleton_position_bitmaps(
            lines.select("place").union(duplicates.select("place"))
        )
        return scratch.result(retained_bitmaps, "kept-lines", sparse=True)


def _singleton_position_bitmaps(locations: DataFrame) -> DataFrame:
    """XOR positions into a bitmap per `key`, stored as a map of 64-bit words. Positions listed twice cancel out."""
    return (
        locations.selectExpr(
            "place.*",
            "place.position div 64 AS word",
            "shiftleft(1L, place.position) AS bit",
        )
        .groupBy("doc_id", "text_hash", "word")
        .agg(bit_xor("bit").alias("bits"))
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("kept"))
    )


def dedup_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    keep_emptied: bool = True,
    count_as: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from `text`, storing the number removed in column `count_as` if set.

    If `keep_emptied` is False, drop documents that had lines removed and have no non-blank lines left.
    """

    def should_keep(line: Column, position: Column) -> Column:
        bits = try_element_at("kept", shiftright(position, 6).cast("long"))
        return (bit_get(bits, position % 64) == 1) | ~_has_content(line)

    # Wrap the split in a generator so that Spark evaluates it only once per text.
    cleaned = (
        keyed_rows(documents)
        .join(
            _retained_line_bitmaps(documents, similarity).hint("shuffle_hash"),
            "key",
            "left",
        )
        .withColumn("lines", explode_outer(array(split("row.text", "\n"))))
        .withColumn("staying", F.filter("lines", should_keep))
    )
    n_removed = coalesce(array_size("lines") - array_size("staying"), lit(0)).cast(
        "long"
    )
    if not keep_emptied:
        cleaned = cleaned.filter((n_removed == 0) | exists("staying", _has_content))
    row = col("row").withField("text", array_join("staying", "\n"))
    if count_as:
        row = row.withField(count_as, n_removed)
    return cleaned.select(row.alias("row")).select("row.*")
