"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

A *window* is a minimal run of lines that meets the line or word threshold. Its fingerprint is its minimum line
hash, so two copies of a run always select the same fingerprints. Only fingerprints are joined across the corpus.
When one occurs more than once, the match is extended in both directions to the windows that selected it. These
are grouped by hash rather than compared pairwise, so a very frequent line costs no more than the same number
of distinct lines. Windows that duplicate an earlier one are merged into the runs to delete.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named, unique_column_name
from tillwise.llm.batches import map_each_text, map_rows
from tillwise.llm.documents import select_identity_and_text, sanitize_text, join_results
from tillwise.operators.joins import join_lookup
from tillwise.runtime import checkpoint

MIN_LINES = 3
MIN_WORDS = 50

LINE_SUMMARY_SCHEMA = "hashes array<long>, words array<int>, selected array<int>"
RUNS_SCHEMA = "array<struct<first int, last int>>"


def drop_duplicate_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_words` words from `text`.

    The first occurrence of every line is kept, ordered by document key and then by position in the document.
    Lines are compared by 64-bit hash after stripping surrounding whitespace. Blank lines neither count toward
    nor interrupt a run, and are removed if they fall inside one. Only whole lines are removed, so a passage
    repeated within otherwise different lines is kept. The new `removed` column lists the zero-based `first`
    and `last` line of each removed run.

    No rows are dropped: a null text stays null, and a fully removed text becomes empty. Long texts are not
    truncated. Null keys sort last, and different texts with the same key are ordered by hash. Rows with the
    same key and text are treated as one document and get the same result. Empty input returns empty output.
    Other columns are unchanged, except that an existing `removed` column is overwritten.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    windows_col = unique_column_name(docs, "windows")
    result_col = unique_column_name(docs, "result")
    duplicate_windows = _find_duplicate_windows(
        select_identity_and_text(docs, key, text), min_lines, min_words
    )
    windows_by_doc = duplicate_windows.groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias(windows_col)
    )
    affected_text = F.when(F.col(windows_col).isNotNull(), sanitize_text(text))
    dedup_result = map_rows(
        [affected_text, F.col(windows_col)],
        _delete_lines,
        f"text string, removed {RUNS_SCHEMA}",
    )
    deduplicated = join_results(docs, windows_by_doc, key, text).withColumn(
        result_col, dedup_result
    )
    output_columns = {
        text: F.coalesce(f"{result_col}.text", named(text)),
        "removed": F.col(f"{result_col}.removed"),
    }
    return deduplicated.withColumns(output_columns).drop(windows_col, result_col)


def _find_duplicate_windows(
    texts: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return `doc`, `first` and `last` for windows that duplicate an earlier one. Indices skip blank lines."""

    def summarize_lines(text: str) -> tuple[list, list, list]:
        lines = [stripped for line in text.split("\n") if (stripped := line.strip())]
        hashes = [xxhash.xxh3_64_intdigest(line.encode()) - 2**63 for line in lines]
        word_counts = [len(line.split(maxsplit=min_words)) for line in lines]
        return (
            hashes,
            word_counts,
            list(winnow(hashes, word_counts, min_lines, min_words)),
        )

    def extend_matches(
        hashes: list, word_counts: list, matched_lines: list
    ) -> list[tuple[int, int]]:
        windows_by_line = winnow(hashes, word_counts, min_lines, min_words)
        return [window for line in matched_lines for window in windows_by_line[line]]

    summaries = texts.select(
        "doc",
        map_each_text(F.col("text"), summarize_lines, LINE_SUMMARY_SCHEMA).alias(
            "outline"
        ),
    )
    summaries = checkpoint(summaries.select("doc", "outline.*").dropDuplicates(["doc"]))
    fingerprints = F.transform(
        "selected",
        lambda line: F.struct(line.alias("line"), F.col("hashes")[line].alias("hash")),
    )
    positions = summaries.select("doc", F.inline(fingerprints))
    duplicate_hashes = (
        positions.groupBy("hash").count().filter("count > 1").select("hash")
    )
    matched_positions = join_lookup(positions, duplicate_hashes, ["hash"], "left_semi")
    matches_by_doc = matched_positions.groupBy("doc").agg(
        F.collect_list("line").alias("lines")
    )

    matched_windows = map_rows(
        [F.col("hashes"), F.col("words"), F.col("lines")], extend_matches, RUNS_SCHEMA
    )
    with_windows = summaries.join(matches_by_doc, "doc").withColumn(
        "windows", matched_windows
    )
    candidates = checkpoint(
        with_windows.select("doc", F.inline(F.transform("windows", _with_hash)))
    )
    sort_key = F.struct("doc", "first")
    first_occurrences = candidates.groupBy("hash").agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("copies")
    )
    return join_lookup(
        candidates, first_occurrences.filter("copies > 1"), ["hash"], "inner"
    ).filter(sort_key > F.col("earliest"))


def _with_hash(run: Column) -> Column:
    return run.withField(
        "hash",
        F.xxhash64(F.slice("hashes", run["first"] + 1, run["last"] - run["first"] + 1)),
    )


def winnow(
    hashes: list[int], word_counts: list[int], min_lines: int, min_words: int
) -> dict[int, list[tuple[int, int]]]:
    """Group windows, as (first, last) line indices, by the index of their rightmost minimum-hash line."""
    windows_by_line = defaultdict(list)
    for first, last in set(_iter_minimal_windows(word_counts, min_lines, min_words)):
        windows_by_line[min(range(last, first - 1, -1), key=hashes.__getitem__)].append(
            (first, last)
        )
    return windows_by_line


def _iter_minimal_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest qualifying runs that start or end at each line. Together they cover every qualifying run."""
    prefix_sums = [0, *accumulate(word_counts)]
    for line in range(len(word_counts)):
        last = (
            min(
                line + min_lines,
                bisect_left(prefix_sums, prefix_sums[line] + min_words),
            )
            - 1
        )
        if last < len(word_counts):
            yield line, last
        first = max(
            line + 1 - min_lines,
            bisect_right(prefix_sums, prefix_sums[line + 1] - min_words) - 1,
        )
        if first >= 0:
            yield first, line


def _delete_lines(
    text: str | None, windows: list[dict] | None
) -> tuple[str | None, list[tuple[int, int]]]:
    if not windows:
        return None, []
    runs = []
    for first, last in sorted((window["first"], window["last"]) for window in windows):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    lines = text.split("\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    removed_runs = [
        (nonblank_indices[first], nonblank_indices[last]) for first, last in runs
    ]
    removed_indices = {
        index for first, last in removed_runs for index in range(first, last + 1)
    }
    return (
        "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ),
        removed_runs,
    )
