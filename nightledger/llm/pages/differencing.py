"""Pair pages by URL and remove the lines they have in common.

Each page is parsed once. Pairing and alignment then operate on line hashes, over equal-sized ranges
of the sorted paths, so a host of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import to_python_list
from nightledger.llm.frames import pack_rows, map_last_column, map_texts, unpack_rows
from nightledger.llm.pages.alignment import lcs_positions
from nightledger.llm.pages.lines import extract_page_lines
from nightledger.operators.ordering import find_matching_sequences, running_total
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

# Captures the host and path of a URL. The scheme, user and port are optional.
_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
_LINES_DDL = "lines array<struct<text: string, is_protected: boolean>>"
_LINES_TYPE = pa.list_(pa.struct({"text": pa.string(), "is_protected": pa.bool_()}))
# A neighbour sharing this fraction of a page's text, and its longest line, is a near-duplicate.
_NEAR_DUPLICATE_THRESHOLD = 0.9
_ROWS_PER_STEP = 1_000


def _build_page_outlines(parsed: DataFrame) -> DataFrame:
    """Return each host's distinct pages, with the hash, length and protected flag of every line.

    Identical pages are deduplicated to their first path so they cannot crowd out a reference page.
    """

    def summarise_line(line: Column) -> Column:
        text = line["text"]
        return F.struct(
            F.xxhash64(text).alias("hash"),
            F.length(text).alias("size"),
            line["is_protected"],
        )

    pages = parsed.filter((F.col("host") != "") & (F.size("lines") > 0))
    pages = pages.select(
        "host", "path", "page", F.transform("lines", summarise_line).alias("lines")
    )
    fields = (
        F.col(f"lines.{name}").alias(name) for name in ("hash", "size", "is_protected")
    )
    return pages.groupBy("host", "page", *fields).agg(F.min("path").alias("path"))


def _find_neighbour_pages(outlines: DataFrame) -> DataFrame:
    """Return the line hashes of up to four candidate reference pages for each path.

    The candidates are one page each from the previous and next paths on the host, plus two from
    the same path if it has several distinct pages.
    """
    paths = outlines.groupBy("host", "path").agg(
        F.min_by("hash", "page").alias("hash"),
        F.when(F.count("*") > 1, F.max_by("hash", "page")).alias("variant"),
    )
    variants = (
        paths.dropna(subset="variant")
        .select("host", "path", F.explode(F.array("hash", "variant")).alias("hash"))
        .select("host", "path", F.struct("host", "path", "hash").alias("other"))
    )
    pairs = find_matching_sequences(
        paths.drop("variant"), "host", ["path"], 2, lambda _: F.lit(True)
    )
    first = F.col("series")[0]
    second = F.col("series")[1]
    symmetric_pairs = F.array(
        *(
            F.struct(
                page["host"].alias("host"),
                page["path"].alias("path"),
                other.alias("other"),
            )
            for page, other in ((first, second), (second, first))
        )
    )
    by_path = (
        pairs.select(F.inline(symmetric_pairs))
        .unionByName(variants)
        .groupBy("host", "path")
    )
    return by_path.agg(
        F.collect_list(F.col("other").dropFields("host")).alias("others")
    )


def _shared_lines_unless_duplicate(page: dict, other: dict) -> list[int] | None:
    """Return the positions of lines shared with ``other``, or None if it is a near-duplicate."""
    shared = lcs_positions(page["hash"], other["hash"])
    sizes = [page["size"][position] for position in shared]
    is_duplicate = (
        sum(sizes) >= _NEAR_DUPLICATE_THRESHOLD * sum(page["size"])
        and max(page["size"]) in sizes
    )
    return None if is_duplicate else shared


def _find_template_lines(page: dict) -> list[int] | None:
    """Return the positions of unprotected lines shared with the nearest non-duplicate neighbour.

    Return None if the page has unprotected lines but all its neighbours are near-duplicates.
    """

    def path_distance(other: dict) -> tuple[bool, int, str]:
        # Pages with the same path may be parts or versions of one article, so rank them last.
        paths = page["path"], other["path"]
        return paths[0] == paths[1], -len(commonprefix(paths)), other["path"]

    if all(page["is_protected"]):
        return []
    for other in sorted(page["others"], key=path_distance):
        if (shared := _shared_lines_unless_duplicate(page, other)) is not None:
            return [
                position for position in shared if not page["is_protected"][position]
            ]
    return None


def _is_run_boundary(pair: list[dict]) -> bool:
    """Return True unless each of the two pages is a near-duplicate of the other."""
    return any(
        _shared_lines_unless_duplicate(*pages) is not None
        for pages in (pair, pair[::-1])
    )


def _map_page_batches(
    compute: Callable, result: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            *passthrough_cols, pages = batch.slice(start, _ROWS_PER_STEP).columns
            yield [*passthrough_cols, pa.array(map(compute, pages.to_pylist()), result)]


def _align(paired: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and each page's lines ``shared`` with one of its ``others``."""
    input_cols = [name for name in paired.columns if name not in passthrough_cols]
    align = partial(_map_page_batches, _find_template_lines, pa.list_(pa.int32()))
    return map_last_column(
        paired, F.struct(*input_cols), align, "shared array<int>", input_cols
    )


def _group_near_duplicate_runs(outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each host's sorted pages into runs of near-duplicates, numbered from 0.

    Return two DataFrames: each page's ``run`` with its host's ``last_run``, and the pages
    ``before`` and ``after`` each boundary, where ``border`` is the number of the following run.
    """
    order_cols = ["path", "page"]
    pairs = find_matching_sequences(
        outlines.drop("is_protected"), "host", order_cols, 2, lambda _: F.lit(True)
    )
    flag_boundaries = partial(_map_page_batches, _is_run_boundary, pa.bool_())
    flagged_pairs = map_last_column(
        pairs, F.col("series"), flag_boundaries, "is_border boolean"
    )
    first = F.col("series")[0]
    second = F.col("series")[1]
    side_cols = (
        page.dropFields("host", "page", "size").alias(name)
        for name, page in (("before", first), ("after", second))
    )
    boundaries = materialize(
        flagged_pairs.filter("is_border").select(
            second["page"].alias("page"), *side_cols
        )
    )
    starts = boundaries.select("page", F.lit(1).alias("starts"))
    flagged_pages = outlines.select("host", *order_cols).join(starts, "page", "left")
    numbered = running_total(flagged_pages, "host", order_cols, F.zeroifnull("starts"))
    runs = materialize(
        numbered.selectExpr("host", "page", "running AS run", "overall AS last_run")
    )
    boundaries = boundaries.join(runs, "page").selectExpr(
        "host", "run AS border", "before", "after"
    )
    return runs.drop("host"), materialize(boundaries)


def _align_across_runs(outlines: DataFrame, unpaired: DataFrame) -> Iterator[DataFrame]:
    """Align pages that have only near-duplicate neighbours with the nearest page outside their run.

    That page may also be a near-duplicate, e.g. the same article with comments. The search radius
    therefore doubles each iteration until a reference page is found or the host has no more runs.
    """
    pending = outlines.join(unpaired, "page", "left_semi")
    hosts = materialize(pending.select("host").distinct())
    runs, boundaries = _group_near_duplicate_runs(
        lookup_join(outlines, hosts, "host", "left_semi")
    )
    run = F.col("run")
    step = F.col("step")
    min_step = 1
    max_step = F.greatest(run, F.col("last_run") - run)
    pending = pending.join(runs, "page")
    while not (pending := materialize(pending.filter(max_step >= min_step))).isEmpty():
        steps = F.sequence(F.lit(min_step), F.least(max_step, F.lit(2 * min_step - 1)))
        paired = pending.withColumn("step", F.explode(steps))
        for side, boundary_id in (("before", run - step + 1), ("after", run + step)):
            boundary_pages = boundaries.select("host", "border", side)
            paired = paired.withColumn("border", boundary_id)
            paired = lookup_join(paired, boundary_pages, ["host", "border"], "left")
        others = F.array_compact(F.array("before", "after")).alias("others")
        aligned = _align(
            paired.select(*outlines.columns, "step", others), "page", "step"
        )
        matched = aligned.dropna(subset="shared").groupBy("page")
        matched = materialize(matched.agg(F.min_by("shared", "step").alias("shared")))
        yield matched
        pending = pending.join(matched, "page", "left_anti")
        min_step = 2 * min_step


def _find_lines_to_remove(outlines: DataFrame) -> DataFrame:
    """Return the positions of the lines to remove (``shared``) for each ``page`` that has any."""
    paired = lookup_join(outlines, _find_neighbour_pages(outlines), ["host", "path"])
    aligned = materialize(
        _align(paired, "page").filter("shared IS NULL OR size(shared) > 0")
    )
    if not (unpaired := aligned.filter("shared IS NULL")).isEmpty():
        aligned = reduce(
            DataFrame.unionByName, _align_across_runs(outlines, unpaired), aligned
        )
    return aligned.filter("size(shared) > 0")


def extract_main_text(
    pages: DataFrame, *, use_markup: bool = True, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace each page's full ``html`` with its main ``text``, one content block per line.

    Each page is diffed against a reference page: the one on the same host with an adjacent path and
    the longest common path prefix, ignoring scheme, query and fragment. Lines in their longest
    common subsequence are removed and counted in ``n_shared``. Near-duplicates are never used as
    references, and identical pages on a host get the same text. If no other path offers a
    reference, e.g. on a site that identifies articles only by query string, a different page with
    the same path is used. If all neighbours are near-duplicates, the nearest non-duplicate page
    outside their run is used, at any distance. Every other run is represented by its nearest page.

    Diffing alone would keep an advert that changes between pages and remove a sentence that two
    articles share. With ``use_markup``, elements marked up as menus, adverts, comments and similar
    boilerplate are removed first, and text marked up as article prose is protected from removal.

    Null or empty HTML produces empty text. Diffing removes nothing from a page without a URL or a
    reference page. Duplicate rows are preserved and get the same text. Empty input returns no rows.
    """

    def parse_html(contents: pa.StringArray) -> list[pa.Array]:
        lines = [
            extract_page_lines(content, use_markup)
            for content in to_python_list(contents)
        ]
        return [pa.array(lines, _LINES_TYPE)]

    clean_url = F.make_valid_utf8(url)
    packed = pack_rows(
        pages,
        host=F.lower(F.regexp_extract(clean_url, _URL_PATTERN, 1)),
        path=F.rtrim(F.regexp_extract(clean_url, _URL_PATTERN, 2), F.lit("/")),
        html=F.col(html),
    ).withColumn("row", F.col("row").dropFields(html))
    parsed = map_texts(packed, "html", parse_html, _LINES_DDL, drop=["html"])
    parsed = materialize(parsed.withColumn("page", F.xxhash64("host", "lines")), "zstd")

    outlines = materialize(_build_page_outlines(parsed))
    result = lookup_join(parsed, _find_lines_to_remove(outlines), "page", "left")

    shared = F.coalesce("shared", F.array().cast("array<int>"))
    content_positions = F.array_except(
        F.transform("lines", lambda _, position: position), shared
    )
    text = F.array_join(
        F.transform(
            content_positions, lambda position: F.col("lines")[position]["text"]
        ),
        "\n",
    )
    return unpack_rows(result, text=text, n_shared=F.size(shared))
