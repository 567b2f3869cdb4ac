"""Extract the main text of web pages by removing boilerplate that repeats across their host.

The token streams of a host's pages are concatenated, and a suffix array finds the long token runs
that occur on multiple pages. Blocks covered by such runs belong to the host's template and are
dropped; unique runs are kept. Articles also repeat text by quoting or copying each other, so a
covered block is dropped only if its slot (its location in the page) mostly holds repeated text, or
if it appears on nearly every page.

Each size-bounded group of pages gets its own suffix array. Spark aggregates the run and slot counts
across groups, so every decision is based on the whole host.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.llm.batches import (
    to_list_array,
    blocks,
    range_coverage_mask,
    list_offsets,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_batches,
    split_words,
    group_start_mask,
)
from tallyward.llm.html_blocks import ARTICLE, extract_content_blocks
from tallyward.operators.skew import join_skewed
from tallyward.session import settings
from tallyward.sources.workspace import materialize, scratch_copy, eager_shuffle_cleanup

GROUP_BYTES = 6 << 20
PAGES_PER_BATCH = 500
HASH_BYTES = 8
# Split the large shuffles into sequential passes to limit peak disk usage.
COUNTING_PASSES, TEXT_PASSES = 8, 4
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#:\s]*)"

# Minimum fraction of repeated tokens for a block to count as covered, and a slot as template.
BLOCK_COVERAGE_THRESHOLD = 0.6
TEMPLATE_SLOT_THRESHOLD = 0.7
# A run on at least this fraction of a host's pages is boilerplate regardless of its slot.
SITEWIDE_THRESHOLD = 0.8
# Minimum number of pages required to override article markup or to treat a run as sitewide.
MIN_SITEWIDE_PAGES = 5

BLOCK_FIELDS = {
    "text": "string",
    "slot": "int64",
    "region": "int8",
    "is_heading": "bool",
}
PARSED_SCHEMA = (
    "page_id long, url string, site long, tokens long, part long, "
    "blocks array<struct<text: string, slot: long, region: byte, is_heading: boolean>>"
)
COUNTS_SCHEMA = "part long, run long, pages long"
RUN_LISTS_SCHEMA = "bucket int, part long, runs array<long>, pages array<int>"
BLOCK_STATS_SCHEMA = (
    "site long, part long, page long, slot long, region byte, is_heading boolean, "
    "place int, size long, repeated long, most_pages long"
)


def extract_main_text(
    pages: DataFrame, min_run: int = 6, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. ``min_run`` is the minimum run length in tokens.

    Each suffix array covers about ``group_bytes`` of HTML. This only bounds task memory: runs are
    matched across groups by a 64-bit hash and counted over the whole host.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A
    page that has no host, or is the only page on its host, is filtered by markup alone. Duplicate
    pages count as one page and get the same text. IDs may be null or duplicated, and other columns
    are ignored. Memory usage per page is proportional to its length.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATTERN, 1))
    parsed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.when(host != "", F.xxhash64(host)).alias("site"),
        F.coalesce("html", F.lit("")).alias("text"),
    ).mapInArrow(partial(_parse_pages, min_run, group_bytes), PARSED_SCHEMA)

    zstd_settings = settings(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    )
    with zstd_settings, eager_shuffle_cleanup(pages.sparkSession):
        stored = materialize(parsed.withColumn("page", F.monotonically_increasing_id()))
        with_host = stored.filter(F.isnotnull("site") & (F.size("blocks") > 0)).drop(
            "page_id", "url"
        )
        template = _find_template_blocks(with_host, min_run, group_bytes)
        dropped = materialize(
            template.groupBy("page").agg(F.collect_set("place").alias("dropped"))
        )

    positions = F.transform("blocks", lambda _, i: i)
    kept_positions = F.array_except(positions, F.coalesce("dropped", F.array()))
    text = F.array_join(
        F.transform(kept_positions, lambda i: F.get("blocks", i)["text"]), "\n\n"
    )
    return stored.join(dropped, "page", "left").select(
        "page_id", "url", text.alias("text")
    )


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, breaking ties by start.

    Returns the start offsets in sorted order and the interval ID of each. An interval is a range of
    adjacent suffixes with a common prefix of ``depth`` tokens. Tokens must be small non-negative
    integers.
    """
    rank = np.zeros(len(tokens) + depth, np.int64)
    rank[: len(tokens)] = tokens
    rank[: len(tokens)] += 1
    starts = np.arange(len(tokens))
    is_first = np.ones(len(tokens), bool)
    tied, prefix_len = np.arange(len(tokens)), 1
    while len(tied):
        step = min(prefix_len, depth - prefix_len)
        tied_starts = starts[tied]
        keys, order = _stable_sort(
            rank[tied_starts] * (rank.max() + 1) + rank[step:][tied_starts]
        )
        starts[tied] = tied_starts = tied_starts[order]
        is_first[tied] = is_group_start = group_start_mask(keys)
        prefix_len += step
        if prefix_len == depth:
            break
        # A suffix in a singleton interval is in its final position and is not sorted again.
        rank[tied_starts] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
    return starts, np.cumsum(is_first) - 1


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - index_bits):
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _parse_pages(
    min_run: int, group_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse pages into ``blocks``, count their ``tokens`` and group consecutive ones by ``part``."""
    blocks_type = pa.list_(pa.struct(BLOCK_FIELDS))
    first_part = TaskContext.get().partitionId() << 32
    for part, group in enumerate(blocks(batches, group_bytes), first_part):
        for batch in slice_batches([group], PAGES_PER_BATCH):
            parsed = [extract_content_blocks(html.as_py()) for html in batch["text"]]
            n_tokens = [
                sum(max(b.text.count(" ") + 2, min_run) for b in page)
                for page in parsed
            ]
            yield (
                batch.drop_columns("text")
                .append_column("tokens", pa.array(n_tokens, pa.int64()))
                .append_column("part", pa.repeat(part, len(batch)))
                .append_column("blocks", pa.array(parsed, blocks_type))
            )


def _find_template_blocks(
    pages: DataFrame, min_run: int, group_bytes: int
) -> DataFrame:
    """Return the ``page`` and position (``place``) of every boilerplate block."""
    runs = _find_repeated_runs(pages, min_run, group_bytes)
    block_stats = _apply_per_group(
        pages, runs, partial(_measure_blocks, min_run), BLOCK_STATS_SCHEMA
    )
    size, repeated = F.col("size"), F.col("repeated")
    sums = F.sum(size).alias("size"), F.sum(repeated).alias("repeated")
    page_slots = materialize(block_stats.groupBy("site", "page", "slot").agg(*sums))
    originals = materialize(_find_original_pages(page_slots))
    template_slots = materialize(
        page_slots.join(originals, "page", "left_semi")
        .groupBy("site", "slot")
        .agg(F.count("*").alias("pages"), *sums)
        .filter(repeated >= TEMPLATE_SLOT_THRESHOLD * size)
        .select("site", "slot", "pages")
    )
    in_article = F.col("region") == ARTICLE
    return (
        join_skewed(block_stats, template_slots, ["site", "slot"], spread_by="page")
        .filter(F.col("pages") >= F.when(in_article, MIN_SITEWIDE_PAGES).otherwise(2))
        .drop("pages")
        .unionByName(
            _measure_sitewide_runs(pages, block_stats, originals, runs, min_run)
        )
        .filter(
            (repeated >= BLOCK_COVERAGE_THRESHOLD * size)
            & ~(in_article & F.col("is_heading"))
        )
        .select("page", "place")
    )


def _find_repeated_runs(pages: DataFrame, min_run: int, group_bytes: int) -> DataFrame:
    """Return each group's runs that occur on two or more pages of their host, with page counts.

    There are about as many runs as words, too many for one row each. Instead, each group emits its
    counts as arrays, one per hash-range bucket, and one task sums a bucket across all groups.
    """
    # Each host is counted in one pass. An oversized host's runs are sharded across several passes.
    sizes = materialize(pages.groupBy("site").agg(F.sum("tokens").alias("tokens")))
    tokens_per_pass = (sizes.agg(F.sum("tokens")).first()[0] or 0) / COUNTING_PASSES
    n_shards = F.lit(1)
    for site, size in sizes.filter(F.col("tokens") > tokens_per_pass).collect():
        required_passes = min(math.ceil(size / tokens_per_pass), COUNTING_PASSES)
        n_shards = F.when(F.col("site") == site, required_passes).otherwise(n_shards)
    parallelism = pages.sparkSession.sparkContext.defaultParallelism

    def execute_pass(pass_index: int) -> DataFrame:
        shard = F.pmod(
            pass_index - F.col("site") % COUNTING_PASSES, F.lit(COUNTING_PASSES)
        )
        n_runs = (
            sizes.filter(shard < n_shards)
            .agg(F.sum(F.col("tokens") / n_shards))
            .first()[0]
            or 0
        )
        buckets = (
            max(math.ceil(HASH_BYTES * n_runs / group_bytes), parallelism)
            if n_runs
            else 1
        )
        return materialize(
            pages.filter(shard < n_shards)
            .withColumns({"share": shard, "shares": n_shards})
            .mapInArrow(partial(_count_run_pages, min_run, buckets), RUN_LISTS_SCHEMA)
            .repartitionById(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_sum_run_counts, COUNTS_SCHEMA)
        )

    return reduce(DataFrame.union, map(execute_pass, range(COUNTING_PASSES)))


def _with_host_totals(counts: DataFrame) -> DataFrame:
    """Replace each group's ``pages`` count with the host-wide total for the run.

    Each group contributes at most one row per run, so there are no hot keys.
    """
    return counts.withColumn("pages", F.sum("pages").over(Window.partitionBy("run")))


def _find_original_pages(page_slots: DataFrame) -> DataFrame:
    """Return the pages whose body has enough unique text to count as original.

    Duplicate pages repeat everything, so only originals can identify the template. The body is the
    slot with the most unique text on the host.
    """
    n_unique = F.col("size") - F.col("repeated")
    body_slots = materialize(
        page_slots.groupBy("site", "slot")
        .agg(F.sum(n_unique).alias("own"))
        .groupBy("site")
        .agg(F.min_by("slot", F.struct(-F.col("own"), "slot")).alias("slot"))
    )
    bodies = join_skewed(
        page_slots, body_slots, ["site", "slot"], "left_semi", spread_by="page"
    )
    return bodies.filter(
        n_unique > (1 - TEMPLATE_SLOT_THRESHOLD) * F.col("size")
    ).select("site", "page")


def _measure_sitewide_runs(
    pages: DataFrame,
    block_stats: DataFrame,
    originals: DataFrame,
    runs: DataFrame,
    min_run: int,
) -> DataFrame:
    """Recompute block statistics using only the runs on nearly all of a host's original pages."""
    min_pages = F.greatest(
        F.lit(MIN_SITEWIDE_PAGES), SITEWIDE_THRESHOLD * F.count("*")
    ).alias("needed")
    # Prefilter: a run below the threshold across all pages cannot reach it on the originals alone.
    candidate_groups = materialize(
        block_stats.groupBy("site", "part")
        .agg(F.max("most_pages").alias("most_pages"))
        .join(originals.groupBy("site").agg(min_pages), "site")
        .filter(F.col("most_pages") >= F.col("needed"))
    )
    if candidate_groups.isEmpty():
        return block_stats.limit(0)
    original_flags = originals.select("page", F.lit(True).alias("is_original"))
    candidates = pages.join(candidate_groups, ["site", "part"])
    counts = _apply_per_group(
        candidates.join(original_flags, "page", "left"),
        runs.filter(F.col("pages") >= MIN_SITEWIDE_PAGES),
        partial(_count_original_pages, min_run),
        f"{COUNTS_SCHEMA}, needed double",
    )
    sitewide = materialize(
        _with_host_totals(counts).filter(F.col("pages") >= F.col("needed"))
    )
    return _apply_per_group(
        candidates, sitewide, partial(_measure_blocks, min_run), BLOCK_STATS_SCHEMA
    )


def _apply_per_group(
    pages: DataFrame,
    runs: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup pages and runs, apply ``func`` to each group with pages and materialize the result."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply(group_pages: pa.Table, group_runs: pa.Table) -> pa.Table:
        return func(group_pages, group_runs) if len(group_pages) else empty_table

    def execute_pass(pass_index: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("part"), F.lit(TEXT_PASSES)) == pass_index
        left, right = (df.filter(in_pass).groupBy("part") for df in (pages, runs))
        return materialize(left.cogroup(right).applyInArrow(apply, schema))

    return reduce(DataFrame.union, map(execute_pass, range(TEXT_PASSES)))


class _RunIndex:
    """Suffix array over a group's token stream, indexing each host's distinct long runs."""

    def __init__(self, pages: pa.Table, min_run: int):
        self.pages = pages.sort_by("site")
        block_lists = self.pages["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.offsets = list_offsets(block_lists)
        block_page = owners(self.offsets)

        # Prefix each block with its slot token, repeated to pad short blocks to min_run tokens.
        slots, slot_codes = np.unique_inverse(self.blocks.field("slot").to_numpy())
        words = split_words(self.blocks.field("text"))
        lengths = np.diff(words.offsets)
        self.sizes = np.maximum(lengths + 1, min_run)
        self._bounds = lengths_to_offsets(self.sizes)
        self._min_run = min_run
        tokens = np.repeat(len(words.distinct) + slot_codes, self.sizes)
        tokens[concat_ranges(self._bounds[1:] - lengths, lengths)] = words.codes

        suffixes, interval_ids = suffix_array(tokens, min_run)
        suffix_page = np.repeat(block_page, self.sizes)[suffixes]
        within_page = suffixes + min_run <= self._bounds[self.offsets[1:]][suffix_page]
        self._suffixes = suffixes[within_page]
        self._page = suffix_page[within_page]
        site = self.pages["site"].to_numpy()[self._page]
        is_first = group_start_mask(interval_ids[within_page], site)
        self._run = np.cumsum(is_first) - 1

        # Token IDs are local to the group, but hashes are consistent across groups.
        token_hashes = np.append(
            words.fingerprints()[0], mix(slots.astype(np.uint64), 1)
        )[tokens]
        hashes = np.repeat(self.pages["site"].to_numpy()[block_page], self.sizes).view(
            np.uint64
        )
        for offset in range(min_run):
            hashes = mix(hashes[: len(token_hashes) - offset], token_hashes[offset:])
        self.hashes = hashes[self._suffixes[is_first]].view(np.int64)
        self.first_page = self._page[is_first]

    def of_host(self, column: str) -> np.ndarray:
        """Return each run's value of ``column``, which must be constant across the run's pages."""
        return self.pages[column].to_numpy()[self.first_page]

    def counts(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each run, among those selected by ``page_mask``."""
        is_new_page = group_start_mask(self._run, self._page) & page_mask[self._page]
        return np.bincount(self._run[is_new_page], minlength=len(self.hashes))

    def totals(self, known: pa.Table) -> np.ndarray:
        """Look up each run's ``pages`` count in ``known``, defaulting to 0."""
        row_indices = pc.index_in(self.hashes, known["run"].combine_chunks())
        return known["pages"].take(row_indices).fill_null(0).to_numpy()

    def coverage(self, run_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each block that are covered by the runs selected by ``run_mask``."""
        starts = self._suffixes[run_mask[self._run]]
        prefix_sums = lengths_to_offsets(
            range_coverage_mask(self._bounds[-1], starts, starts + self._min_run)
        )
        return np.diff(prefix_sums[self._bounds])


def _count_run_pages(
    min_run: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count pages per run in each host's current shard (``share``), including runs seen once."""

    def split_by_part() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(group_start_mask(batch["part"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    # A group that is read in several splits yields partial counts, which sum to the same total.
    for part, group in groupby(split_by_part(), lambda rows: rows["part"][0].as_py()):
        runs = _RunIndex(pa.Table.from_batches(list(group)), min_run)
        selected = np.flatnonzero(
            runs.hashes % runs.of_host("shares") == runs.of_host("share")
        )
        bucket = (runs.hashes[selected].view(np.uint64) >> 32) * buckets >> 32
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        selected, bucket = selected[order], bucket[order]
        starts = np.flatnonzero(group_start_mask(bucket))
        offsets = np.append(starts, len(selected))
        page_counts = runs.counts(np.ones(len(runs.pages), bool))
        yield pa.record_batch(
            {
                "bucket": bucket[starts].astype(np.int32),
                "part": np.full(len(starts), part),
                "runs": to_list_array(offsets, runs.hashes[selected]),
                "pages": to_list_array(offsets, page_counts[selected].astype(np.int32)),
            }
        )


def _sum_run_counts(lists: pa.Table) -> pa.Table:
    """Return one row per group and run with the run's total page count, if it is at least two."""
    runs, page_counts = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("runs", "pages")
    )
    part = np.repeat(
        lists["part"].to_numpy(), pc.list_value_length(lists["runs"]).to_numpy()
    )
    sorted_runs = np.sort(runs)
    repeated = np.union1d(
        sorted_runs[~group_start_mask(sorted_runs)], runs[page_counts >= 2]
    )
    matches = pc.index_in(runs, pa.array(repeated))
    rows = pc.indices_nonzero(matches.is_valid()).to_numpy()
    run_ids = matches.drop_null().to_numpy()
    totals = np.bincount(run_ids, page_counts[rows]).astype(np.int64)
    return pa.table({"part": part[rows], "run": runs[rows], "pages": totals[run_ids]})


def _count_original_pages(min_run: int, pages: pa.Table, known: pa.Table) -> pa.Table:
    runs = _RunIndex(pages, min_run)
    counts = runs.counts(runs.pages["is_original"].is_valid().to_numpy())
    min_pages = runs.of_host("needed")
    columns = {
        "part": runs.of_host("part"),
        "run": runs.hashes,
        "pages": counts,
        "needed": min_pages,
    }
    return pa.table(columns).filter(runs.totals(known) >= min_pages)


def _measure_blocks(min_run: int, pages: pa.Table, known: pa.Table) -> pa.Table:
    """Return each block's token count (``size``) and its tokens in known runs (``repeated``).

    The maximum ``most_pages`` over a host's blocks is the total page count of the host's most
    frequent run in the group.
    """
    runs = _RunIndex(pages, min_run)
    block_page = owners(runs.offsets)
    totals = runs.totals(known)
    max_pages = np.zeros(len(pages), np.int64)
    np.maximum.at(max_pages, runs.first_page, totals)
    return pa.table(
        {
            **{
                name: runs.pages[name].take(block_page)
                for name in ("site", "part", "page")
            },
            **{
                name: runs.blocks.field(name)
                for name in ("slot", "region", "is_heading")
            },
            "place": (np.arange(len(block_page)) - runs.offsets[block_page]).astype(
                np.int32
            ),
            "size": runs.sizes,
            "repeated": runs.coverage(totals > 0),
            "most_pages": max_pages[block_page],
        }
    )
