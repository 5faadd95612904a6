"""Extract the main text of web pages using per-host wrapper induction.

Most of a host's pages reduce to a few shapes (page structures), so statistics are first aggregated
per shape and slot. Each host's shapes are then aligned in salted groups, and the partial results
are merged. The wrapper is applied once per shape, and pages are joined only to a mask of the slots
to keep. This avoids shuffling HTML for induction, joining wrappers to pages, and sending all pages
of a large host to one task.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineflow.functions.columns import ColumnOrName, parse_exprs
from lineflow.llm.articles import find_article_slots
from lineflow.llm.frames import broadcast_if_small, temp_column_name, join_lookup
from lineflow.llm.markup import tokens
from lineflow.llm.wrappers import (
    VARIABLE_DIGEST,
    Term,
    generalise,
    build_page_wrapper,
    annotate_from_wrapper,
)
from lineflow.session import materialize

_SALTS_PER_HOST = 32
_PART = ("host", "part")
_SHAPE_KEY = ("host", "shape_id")
_SHAPE_SCHEMA = "id long, shape string, slots array<struct<chars: long, linked: long, digest: long>>"
_BLOCKS_SCHEMA = "shape_id long, slots array<int>, texts array<string>"


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a ``wrapper`` for each ``host`` from all of its pages, serialized as ``Term`` JSON.

    A wrapper contains every term of the host's templates, with no size limit. Elements whose
    classes occur on only one page are omitted, since that page already has all their statistics.
    The result is materialized to shared storage.
    """
    return materialize(_merge_samples_by_host(_build_shape_samples(pages)))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its code point count.

    ``wrappers`` is the output of ``induce_wrappers`` and is induced from ``pages`` if omitted.
    Blocks are joined with newlines in page order. Within a block, character references are decoded
    and ASCII whitespace is collapsed to single spaces. Pages with no article or null ``html`` get
    an empty text. A page whose ``url`` is null or has no host is treated as its own site.

    Malformed markup is repaired, and input is never truncated, regardless of length or nesting
    depth. Duplicate rows get the same text, existing columns with the output names are replaced,
    and empty input produces empty output.
    """
    samples = _build_shape_samples(pages)
    slot_masks = materialize(
        _classify_slots(
            samples, _merge_samples_by_host(samples) if wrappers is None else wrappers
        )
    )
    slot_masks = broadcast_if_small(
        slot_masks, F.octet_length("host") + F.size("in_article")
    )
    temp_name = temp_column_name()
    page = F.col(temp_name)

    def build_article(match: Column) -> Column:
        article_blocks = F.filter(
            page.texts, lambda _, block_index: match.in_article[page.slots[block_index]]
        )
        return F.struct(F.concat_ws("\n", article_blocks).alias("text"))

    parsed = pages.withColumn(
        temp_name, F.udf(_extract_blocks, _BLOCKS_SCHEMA, useArrow=True)("html")
    )
    extracted = join_lookup(
        parsed,
        slot_masks,
        {"host": _host_key(), "shape_id": page.shape_id},
        build_article,
    )
    return extracted.drop(temp_name).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _host_key() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return F.coalesce(
        F.nullif(F.lower(host), F.lit("")), F.expr("'#' || xxhash64(html)")
    )


def _build_shape_samples(pages: DataFrame) -> DataFrame:
    """Build one sample ``wrapper`` per host and shape, with statistics from all its ``pages``."""
    shapes = pages.where("html IS NOT NULL").select(
        _host_key().alias("host"),
        F.udf(_extract_shape, _SHAPE_SCHEMA, useArrow=True)("html").alias("page"),
    )
    slot_stats = (
        shapes.selectExpr(
            "host",
            "page.id AS shape_id",
            "inline(transform(arrays_zip(page.slots, array(page.shape)), (both, place) ->"
            " struct(place, both.slots AS slot, both.`1` AS shape)))",
        )
        .groupBy(*_SHAPE_KEY, "place")
        .agg(
            *parse_exprs(
                "max(shape) AS shape",
                "count(*) AS pages",
                "sum(slot.chars) AS chars",
                "sum(slot.linked) AS linked",
                f"IF(min(slot.digest) = max(slot.digest), min(slot.digest), {VARIABLE_DIGEST}) AS digest",
            )
        )
    )
    shapes = slot_stats.groupBy(*_SHAPE_KEY).agg(
        *parse_exprs(
            "max(shape) AS shape",
            "max(pages) AS pages",
            "sort_array(collect_list(array(place, chars, linked, digest))) AS slots",
        )
    )
    sample_json = F.udf(_build_sample_json, "string", useArrow=True)(
        "shape", "pages", "slots"
    )
    salt = F.pmod("shape_id", F.lit(_SALTS_PER_HOST)).alias("part")
    return materialize(
        shapes.select(*_SHAPE_KEY, salt, "pages", sample_json.alias("wrapper"))
    )


def _merge_samples_by_host(samples: DataFrame) -> DataFrame:
    """Generalise each host's samples into one wrapper, starting with the most frequent."""
    labels_sql = "array_distinct(transform(from_json(wrapper, 'array<array<string>>'), t -> t[0]))"
    single_page_labels = (
        samples.selectExpr(*_SHAPE_KEY, "pages", f"explode({labels_sql}) AS label")
        .where("contains(label, ' ')")
        .groupBy("host", "label")
        .agg(*parse_exprs("sum(pages) AS pages", "max(shape_id) AS shape_id"))
        .where("pages = 1")
        .groupBy(*_SHAPE_KEY)
        .agg(F.collect_list("label").alias("private"))
    )
    order_by = [F.desc("pages"), "wrapper"]
    schema = "host string, pages long, wrapper string"
    partial_wrappers = _map_host_groups(
        samples.join(single_page_labels, list(_SHAPE_KEY), "left"),
        order_by,
        _align_samples,
        schema,
    )
    return _map_host_groups(
        partial_wrappers.withColumn("part", F.lit(0)), order_by, _align_samples, schema
    )


def _classify_slots(samples: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return an ``in_article`` mask for each shape, with one boolean per slot."""
    replicated_wrappers = samples.select(*_PART).distinct().join(wrappers, "host")
    combined = samples.unionByName(replicated_wrappers, allowMissingColumns=True)
    schema = "host string, shape_id long, in_article array<boolean>"
    return _map_host_groups(
        combined, [F.asc_nulls_first("shape_id")], _classify_group_slots, schema
    )


def _map_host_groups(
    rows: DataFrame,
    order_by: list[ColumnOrName],
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each (``host``, ``part``) group through ``func``, sorted by ``order_by``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*_PART)
        )
        for results in batched(
            (result for _, group in groups for result in func(group)), 256
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        rows.repartition(*_PART)
        .sortWithinPartitions(*_PART, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _align_samples(samples: Iterator[dict]) -> Iterator[dict]:
    wrapper = None
    for row in samples:
        sample, single_page_labels = Term.from_json(row["wrapper"]), set(
            row.get("private") or ()
        )
        for term in sample.walk():
            term.parts = [
                child for child in term.parts if child.label not in single_page_labels
            ]
        wrapper = generalise(wrapper, sample) if wrapper else sample
    yield {"host": row["host"], "pages": wrapper.pages, "wrapper": wrapper.to_json()}


def _classify_group_slots(rows: Iterator[dict]) -> Iterator[dict]:
    wrapper = None
    for row in rows:
        shape = Term.from_json(row["wrapper"])
        if row["shape_id"] is None:
            wrapper = shape
            continue
        article_slots = find_article_slots(
            annotate_from_wrapper(wrapper, shape) if wrapper else shape
        )
        yield row | {"in_article": [slot in article_slots for slot in shape.slots()]}


def _extract_shape(html: str) -> tuple[int, str, list]:
    """Return a page's shape id, shape JSON, and per-slot text length, link length and digest."""
    page_wrapper, blocks = build_page_wrapper(tokens(html))
    shape, slot_stats = page_wrapper.to_json(), []
    for slot in page_wrapper.slots():
        text = "".join(blocks[block_index].text for block_index in slot.blocks)
        link_chars = sum(blocks[block_index].linked for block_index in slot.blocks)
        slot_stats.append(
            (len(text), link_chars, len(text) << 32 | crc32(text.encode()))
        )
    return _hash_shape(shape), shape, slot_stats


def _build_sample_json(shape: str, pages: int, evidence: list) -> str:
    sample = Term.from_json(shape)
    for term in sample.walk():
        term.pages = pages
    for slot, stats in zip(sample.slots(), evidence):
        _, slot.chars, slot.linked, slot.digest = stats
    return sample.to_json()


def _extract_blocks(html: str | None) -> tuple[int, list[int], list[str]]:
    """Return a page's shape id, and the slot index and text of each of its blocks."""
    page_wrapper, blocks = build_page_wrapper(tokens(html or ""))
    slot_indices = [0] * len(blocks)
    for slot_index, slot in enumerate(page_wrapper.slots()):
        for block_index in slot.blocks:
            slot_indices[block_index] = slot_index
    return (
        _hash_shape(page_wrapper.to_json()),
        slot_indices,
        [block.text for block in blocks],
    )


def _hash_shape(shape: str) -> int:
    return int.from_bytes(blake2b(shape.encode(), digest_size=8).digest(), signed=True)
