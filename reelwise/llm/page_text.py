"""Extract the main text of web pages by diffing each against its neighbours on the same site.

Pages with adjacent URL paths nearly always use the same template, so lines that they share in the
same order are treated as boilerplate. Pages are range-partitioned evenly by host and path, which
spreads a large host over many tasks. Each partition also gets a copy of the pages just outside
its boundaries, so the pairs compared do not depend on partitioning.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.alignment import find_lcs_positions
from reelwise.llm.batches import map_partition_rows
from reelwise.llm.expressions import null_to_empty
from reelwise.llm.html_lines import FURNITURE, PROSE, Line, extract_text_lines
from reelwise.session import full_width

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@\s]*@)?([^/?#:\s]*)(?::[0-9]*)?(.*)"


def extract_main_text(
    pages: DataFrame, radius: int = 4, min_unique_ratio: float = 0.03
) -> DataFrame:
    """Return ``page_id, url, text`` (article blocks joined by spaces) and removed line counts.

    Each page is aligned, by longest common subsequence of lines, with the ``radius`` pages before
    and after it on the same host, in path order. Shared lines are removed (``n_shared_lines``),
    except paragraphs and headings marked up as article content. A neighbour that would leave less
    than ``min_unique_ratio`` of the text is treated as a near-duplicate and ignored. Remaining
    lines marked up as boilerplate, such as menus, adverts and comments, are also removed
    (``n_marked_lines``), because these vary between pages and some pages have no neighbours.

    Pages are never truncated. Null or empty HTML gives an empty text. A page without a host, such
    as one with a null URL, has no neighbours. Equal URLs are ordered by id, null ids are preserved,
    and identical rows are deduplicated. Other columns are ignored, and empty input gives empty
    output.
    """
    if radius < 1:
        raise ValueError("reach must be positive")
    keyed_pages = pages.select("page_id", "url", "html", _sort_key().alias("key"))
    id_type = keyed_pages.schema[0].dataType.simpleString()
    schema = f"page_id {id_type}, url string, text string, n_shared_lines long, n_marked_lines long"

    def diff_pages(rows: Iterator[dict]) -> Iterator[dict]:
        parsed = (
            row | {"lines": extract_text_lines(row["html"])} for row, _ in groupby(rows)
        )
        window = deque([None] * (2 * radius), 2 * radius + 1)
        for next_page in chain(parsed, [None] * radius):
            window.append(next_page)
            if (page := window[radius]) and page["is_home"]:
                neighbors = [
                    other["lines"] for other in window if _is_neighbor(page, other)
                ]
                metadata = {"page_id": page["page_id"], "url": page["url"]}
                yield metadata | _extract_page_text(
                    page["lines"], neighbors, min_unique_ratio
                )

    return map_partition_rows(
        _range_partition_with_overlap(keyed_pages, radius), diff_pages, schema
    )


def _sort_key() -> Column:
    """Build a space-separated sort key from the host, path and page id."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return F.concat_ws(" ", F.lower(host), path, F.col("page_id").cast("string"))


def _is_neighbor(page: dict, other: dict | None) -> bool:
    host = page["key"].partition(" ")[0]
    return bool(
        host and other and other is not page and other["key"].startswith(f"{host} ")
    )


def _range_partition_with_overlap(keyed_pages: DataFrame, radius: int) -> DataFrame:
    """Range-partition and sort pages, with an overlap of ``radius`` pages on each side.

    Rows copied from other partitions have ``is_home`` set to false.
    """
    boundary_keys, partition_ids = _collect_boundary_keys(keyed_pages, radius)

    @F.arrow_udf("struct<first: int, home: int, last: int>")
    def assign_partitions(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        idx = np.searchsorted(boundary_keys, values)
        overlap = radius * (boundary_keys[idx] == values)
        fields = [
            partition_ids.take(i, mode="clip")
            for i in (idx - overlap, idx, idx + overlap)
        ]
        return pa.StructArray.from_arrays(fields, ["first", "home", "last"])

    return (
        keyed_pages.withColumn("place", assign_partitions("key"))
        .withColumn("part", F.expr("explode(sequence(place.first, place.last))"))
        .select(*keyed_pages.columns, "part", F.expr("part = place.home AS is_home"))
        .repartitionById(int(partition_ids.max(initial=0)) + 1, "part")
        .sortWithinPartitions("key", "url", "html")
    )


def _collect_boundary_keys(
    keyed_pages: DataFrame, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition only the keys, and collect the boundary keys with their partition ids."""

    def iter_boundary_keys(rows: Iterator[dict]) -> Iterator[dict]:
        keys = (
            row | {"part": TaskContext.get().partitionId()} for row, _ in groupby(rows)
        )
        yield from islice(keys, radius)
        yield from deque(keys, radius)

    partitioned = keyed_pages.select("key").repartitionByRange(
        full_width(keyed_pages.sparkSession), "key"
    )
    boundaries = map_partition_rows(
        partitioned.sortWithinPartitions("key"),
        iter_boundary_keys,
        "key string, part int",
    )
    keys, partition_ids = boundaries.toArrow().sort_by("key").columns
    return keys.to_numpy(), np.unique(partition_ids.to_numpy(), return_inverse=True)[
        1
    ].astype(np.int32)


def _extract_page_text(
    lines: list[Line], neighbors: Iterable[list[Line]], min_unique_ratio: float
) -> dict:
    texts = [line.text for line in lines]
    sizes = [0 if line.zone == FURNITURE else len(line.text) for line in lines]
    shared_indices: set[int] = set()
    for neighbor in neighbors:
        lcs_indices = find_lcs_positions(texts, [line.text for line in neighbor])
        if sum(sizes[i] for i in lcs_indices) <= (1 - min_unique_ratio) * sum(sizes):
            shared_indices.update(i for i in lcs_indices if lines[i].zone != PROSE)
    remaining_lines = [line for i, line in enumerate(lines) if i not in shared_indices]
    content_lines = [line.text for line in remaining_lines if line.zone != FURNITURE]
    return {
        "text": " ".join(content_lines),
        "n_shared_lines": len(shared_indices),
        "n_marked_lines": len(remaining_lines) - len(content_lines),
    }
