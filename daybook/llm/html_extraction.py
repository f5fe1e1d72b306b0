"""Extract article text from web pages using per-site wrapper induction.

Each page is reduced to its layout and the hashes of its text blocks. A host's distinct layouts are aligned into
one wrapper, and slot statistics are aggregated over all of its pages to build a template. Boilerplate is then
removed in cohorts of bounded size, which spreads even a heavily skewed host across many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.structures.page_tree import TEXT, parse_page
from daybook.llm.structures.page_wrapper import (
    MIN_PAGES,
    TEMPLATE_SHARE,
    Template,
    align_layouts,
    build_outline,
)
from daybook.llm.support.arrays import run_start_mask
from daybook.llm.support.frames import (
    hint_shuffle_hash,
    restore_passthrough_columns,
    salted_join,
    alias_passthrough_columns,
    compute_partition_count,
    text_or_empty,
    sanitize_utf8,
)
from daybook.llm.support.tasks import (
    BATCH_BYTES,
    ROW_BYTES,
    Columns,
    table_to_columns,
    extend_schema,
    map_batches,
    map_cogroups,
    map_groups,
)
from daybook.operators.joins import get_broadcast_threshold
from daybook.sources.storage import ScratchSpace

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Estimated size of a row with two numeric columns in a broadcast hash table.
BROADCAST_ROW_BYTES = 64

OUTLINE_SCHEMA = """site long, draw long, page long, bytes long, layout string,
              blocks array<struct<leaf int, text long, chars int, linked int, head long, tail long>>"""


def extract_articles(
    pages: DataFrame, cohort_pages: int = 128, cohort_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replace each page's ``html`` with ``text`` (its article blocks joined by newlines) and ``n_chars``.

    A host's DOM trees are aligned into one wrapper. Text that is constant within its slot is boilerplate, as are
    link lists and slots that rotate through a few texts; other varying slots are content. Varying text that is not
    part of the article, such as comments, is detected by its markup or its position outside the article container.
    Cohort sizes only control partitioning and do not affect the extracted text.

    Null, empty or textless HTML yields an empty string; malformed or very long HTML is parsed in full. Pages
    without a host, and hosts with fewer than three distinct pages, are extracted using structure alone. Every row
    is returned, even with a null or duplicate ``page_id``, and duplicate pages count once towards the template.
    Other columns pass through unless they share a name with an output column. Empty input returns an empty
    DataFrame.
    """
    spark = pages.sparkSession
    host = regexp_extract(lower(text_or_empty("url")), HOST_PATTERN, 1)
    salt = xxhash64("page_id", "url", "html")
    df = alias_passthrough_columns(pages, "page_id", "url", "html")
    df = df.withColumns({"url": sanitize_utf8("url"), "html": text_or_empty("html")})
    df = df.withColumns({"draw": salt, "page": xxhash64("html")})
    df = df.withColumn("site", when(host == "", col("draw")).otherwise(xxhash64(host)))

    with ScratchSpace(spark, "html-extraction") as scratch:
        outlines = scratch.table(
            map_batches(
                df.select("site", "draw", "page", "html"),
                _build_outlines,
                OUTLINE_SCHEMA,
                "html",
            )
        )
        total_bytes = outlines.agg(F.sum(col("bytes") + ROW_BYTES)).first()[0] or 0
        n_bundles = compute_partition_count(spark, total_bytes, BATCH_BYTES)
        n_cohorts = ceil(
            greatest(count("*") / cohort_pages, F.sum("bytes") / cohort_bytes)
        )
        large_sites = scratch.result(
            outlines.groupBy("site")
            .agg(n_cohorts.alias("cohorts"))
            .filter("cohorts > 1")
        )
        can_broadcast = (
            large_sites.count() * BROADCAST_ROW_BYTES <= get_broadcast_threshold(spark)
        )

        def assign_bundles(input_df: DataFrame) -> DataFrame:
            """Hash cohorts into bundles so that tasks process small cohorts in reasonably sized batches."""
            if can_broadcast:
                input_df = input_df.join(broadcast(large_sites), "site", "left")
            else:
                input_df = salted_join(
                    input_df, large_sites, ["site"], by=col("draw"), how="left"
                )
            cohort_key = xxhash64("site", pmod("draw", coalesce("cohorts", lit(1))))
            return input_df.withColumn("bundle", pmod(cohort_key, lit(n_bundles))).drop(
                "cohorts"
            )

        aligned = scratch.table(
            assign_bundles(_align_outlines(outlines, n_bundles, scratch))
        )
        templates = _build_templates(aligned, scratch)
        page_slots = aligned.select(
            "bundle", "site", "page", col("blocks.slot").alias("slots")
        ).distinct()
        bundle_templates = salted_join(
            aligned.select("bundle", "site").distinct(),
            templates,
            ["site"],
            by=col("bundle"),
        )
        bundle_metadata = scratch.result(
            page_slots.unionByName(bundle_templates, allowMissingColumns=True)
        )

    df = assign_bundles(df)
    extracted = map_cogroups(
        df,
        bundle_metadata,
        "bundle",
        _extract_bundle_text,
        extend_schema(df.drop("html"), "text string, n_chars long"),
    )
    return restore_passthrough_columns(
        extracted.withColumn("html", lit(None)), pages, "text", "n_chars"
    ).drop("html")


def _build_outlines(batch: pa.Table) -> Columns:
    layouts, blocks = zip(
        *(build_outline(parse_page(html)) for html in batch["html"].to_pylist())
    )
    return {
        **table_to_columns(batch),
        "bytes": pc.binary_length(batch["html"]),
        "layout": layouts,
        "blocks": blocks,
    }


def _align_outlines(
    outlines: DataFrame, n_bundles: int, scratch: ScratchSpace
) -> DataFrame:
    """Annotate each outline block with its ``slot`` in the site-wide wrapper."""

    def align_bundle(bundle: pa.Table) -> Columns:
        bundle = bundle.sort_by("site")
        starts = np.flatnonzero(run_start_mask(bundle["site"].to_numpy()))
        site_layouts = (
            bundle["layout"][start:end].to_pylist()
            for start, end in zip(starts, [*starts[1:], len(bundle)])
        )
        return {
            **table_to_columns(bundle),
            "slots": [
                slots for layouts in site_layouts for slots in align_layouts(layouts)
            ],
        }

    def with_slot(block: Column) -> Column:
        return block.withField("slot", get("slots", block.leaf)).dropFields("leaf")

    outlines = outlines.withColumn("shape", xxhash64("layout"))
    layouts = (
        outlines.select("site", "shape", "layout")
        .distinct()
        .withColumn("bundle", pmod("site", lit(n_bundles)))
    )
    wrappers = scratch.table(
        map_groups(
            layouts, "bundle", align_bundle, "site long, shape long, slots array<int>"
        )
    )
    outlines_with_slots = salted_join(
        outlines.drop("layout"), wrappers, ["site", "shape"], by=col("draw")
    )
    return outlines_with_slots.select(
        "site", "draw", "page", transform("blocks", with_slot).alias("blocks")
    )


def _build_templates(aligned: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build one template row per site that has text, following the rules in ``page_wrapper``.

    Partial aggregation and salted joins mitigate skew from hot sites.
    """
    blocks = aligned.select("site", "page", inline("blocks"))
    texts = blocks.select("site", "slot", "text", "chars", "linked").distinct()
    is_menu = F.sum("linked") >= TEMPLATE_SHARE * F.sum("chars")
    slot_stats = texts.groupBy("site", "slot").agg(
        F.sum("chars").alias("weight"), is_menu.alias("is_menu")
    )
    body_slot = max_by("slot", when(~col("is_menu"), struct("weight", -col("slot"))))
    slot_roles = scratch.table(
        slot_stats.groupBy("site").agg(
            body_slot.alias("body"), _collect_slots_where("is_menu").alias("menus")
        )
    )

    body_blocks = salted_join(
        aligned, slot_roles.select("site", "body"), ["site"], by=col("draw")
    )
    body_blocks = body_blocks.select(
        "site",
        "page",
        inline(F.filter("blocks", lambda block: block.slot == col("body"))),
    )
    distinct_articles = scratch.table(
        _filter_distinct_articles(
            scratch.table(body_blocks.drop("slot", "linked").distinct())
        )
    )
    article_counts = distinct_articles.groupBy("site").agg(count("*").alias("articles"))

    slot_texts = blocks.select("site", "page", "slot", "text", "chars").distinct()
    slot_texts = slot_texts.join(hint_shuffle_hash(distinct_articles), ["site", "page"])
    text_counts = scratch.table(
        slot_texts.groupBy("site", "slot", "text", "chars").agg(
            count("*").alias("pages")
        )
    )
    is_repeated = col("pages") >= MIN_PAGES
    weight = col("pages") * col("chars")
    is_rotating = F.sum(when(is_repeated, weight)) >= TEMPLATE_SHARE * F.sum(weight)
    rotating_slots = text_counts.groupBy("site", "slot").agg(
        is_rotating.alias("rotates")
    )
    rotating_slots = rotating_slots.groupBy("site").agg(
        _collect_slots_where("rotates").alias("rotating")
    )
    constant_texts = (
        salted_join(
            text_counts.filter(is_repeated), article_counts, ["site"], by=col("text")
        )
        .filter(col("pages") >= TEMPLATE_SHARE * col("articles"))
        .groupBy("site")
        .agg(
            F.max("articles").alias("articles"),
            collect_list(struct("slot", "text", "pages")).alias("constants"),
        )
    )
    return slot_roles.join(hint_shuffle_hash(rotating_slots), "site", "left").join(
        hint_shuffle_hash(constant_texts), "site", "left"
    )


def _collect_slots_where(flag_col: str) -> Column:
    return collect_list(when(col(flag_col), col("slot")))


def _filter_distinct_articles(paragraphs: DataFrame) -> DataFrame:
    """Return pages where new paragraphs account for more than half of the body's characters.

    A paragraph is new if neither its head nor its tail appears on a page of the same site with a lower hash.
    """
    end_hashes = paragraphs.select(
        "site", "page", "text", "chars", explode(array("head", "tail")).alias("end")
    )
    first_occurrences = end_hashes.groupBy("site", "end").agg(
        F.min("page").alias("page"), lit(True).alias("is_first")
    )
    # Repartition by page so that the window-based join and both aggregations need no further shuffle.
    combined = end_hashes.unionByName(
        first_occurrences, allowMissingColumns=True
    ).repartition("site", "page")
    is_new = count("is_first").over(Window.partitionBy("site", "page", "end")) > 0
    end_hashes = combined.withColumn("is_new", is_new).filter(col("is_first").isNull())
    flagged_paragraphs = end_hashes.groupBy("site", "page", "text", "chars").agg(
        every("is_new").alias("is_new")
    )
    is_mostly_new = 2 * F.sum(when(col("is_new"), col("chars"))) > F.sum("chars")
    return (
        flagged_paragraphs.groupBy("site", "page")
        .agg(is_mostly_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _extract_bundle_text(bundle: pa.Table, mail: pa.Table) -> Columns:
    page_slots, templates = {}, {}
    for row in mail.to_pylist():
        if row["page"] is None:
            page_counts = {
                (constant["slot"], constant["text"]): constant["pages"]
                for constant in row["constants"] or ()
            }
            boilerplate_slots = {*row["menus"], *(row["rotating"] or ())}
            templates[row["site"]] = Template(
                row["body"], boilerplate_slots, row["articles"] or 0, page_counts
            )
        else:
            page_slots[row["site"], row["page"]] = row["slots"]

    def extract_text(site: int, page: int, html: str) -> str:
        tree = parse_page(html)
        block_slots = dict(
            zip(
                (node for node in tree.walk() if node.tag == TEXT),
                page_slots[site, page],
                strict=True,
            )
        )
        return (
            "\n".join(templates[site].strip(tree, block_slots)) if block_slots else ""
        )

    texts = list(
        map(
            extract_text,
            *(bundle[name].to_pylist() for name in ("site", "page", "html")),
        )
    )
    return {**table_to_columns(bundle), "text": texts, "n_chars": list(map(len, texts))}
