"""Extract the main text of web pages by inferring each site's template from all of its pages.

A token's occurrence vector holds its count on each page of its host. Vectors are compared by a sum of hashes,
which supports partial aggregation before the shuffle, so no task ever collects all of a host's pages. No task
collects a full template either: each token is nested among the tokens of the first page that contains it, Spark
aggregates the slots, and each page is joined only with its host's common tokens and its own rare tokens.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.page_articles import extract_article_blocks
from vialflow.llm.page_outline import Outline, parse_outline
from vialflow.llm.page_templates import (
    Slot,
    Template,
    Token,
    assign_slots,
    fingerprint_article,
    build_page_template,
    extract_tokens,
)
from vialflow.llm.tasks import map_groups, map_rows, text_bytes
from vialflow.operators.lookup import Lookup
from vialflow.sources.workspace import materialize

# Few tokens occur on at least this fraction of a host's pages, so they are joined to all of its pages. The rest are
# joined only to pages that contain them. The threshold only selects the join path and does not affect the output.
COMMON_TOKEN_FRACTION = 0.02


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[A-Za-z]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1)
        ),
        F.lit(""),
    )


def build_equivalence_classes(pages: DataFrame) -> DataFrame:
    """Group each host's tokens by occurrence vector, returning ``host``, ``vector`` and ``tokens``.

    Includes every element token and every text token shared by at least two articles, regardless of host size.
    Single-page hosts have no classes.
    """
    tokens = _aggregate_host_tokens(_tokenize_pages(pages)).rows
    return tokens.groupBy("host", "vector").agg(
        F.collect_list(F.struct(*Token._fields)).alias("tokens")
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer a template, keyed by ``host`` and ``token``, for each multi-page host, for reuse in later crawls.

    Each row holds a known ``role``, a ``fixed`` text or a ``slot``, and the ``share`` of host pages containing it.
    """
    return _build_templates(_tokenize_pages(pages))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article from the full HTML of each row of ``pages`` (``page_id``, ``url``, ``html``).

    The result has ``page_id``, ``url``, ``text``, ``n_chars``, the article's ``blocks`` and ``by_template``.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    By default, ``templates`` are inferred from ``pages``. A page that has no host, is its host's only page, or
    does not match the host's template is extracted without one, and ``by_template`` is false. Null HTML yields
    empty text. Duplicate rows and rows with a null id each produce an output row, other columns are ignored, and
    empty input yields an empty result.
    """

    def extract_article(
        page_id: int | None, url: str | None, html: bytes, *parts: str | None
    ) -> Iterator[tuple]:
        page = parse_outline(_decode(html))
        yield page_id, url, *extract_article_blocks(
            page, _assemble_template(page, [json.loads(part) for part in parts if part])
        )

    page_tokens = None
    if templates is None:
        page_tokens = _tokenize_pages(pages)
        templates = _build_templates(page_tokens)
    is_common = F.col("share") >= COMMON_TOKEN_FRACTION
    prepared_pages = _prepare_pages(pages)
    common_lookup = _build_template_lookup(
        templates.filter(is_common), ["host"], "common"
    )
    rare_lookup = Lookup.of(templates.filter(~is_common))
    enriched_pages = common_lookup.join(prepared_pages, ["host"], ["page_key"])
    if rare_lookup.row_count:
        exploded_tokens = _explode_tokens(
            _tokenize_pages(pages) if page_tokens is None else page_tokens
        )
        page_lookup = _build_template_lookup(
            rare_lookup.join(exploded_tokens, ["host", "token"], ["page_key"], "inner"),
            ["host", "page_key"],
            "rare",
        )
        enriched_pages = page_lookup.join(enriched_pages, ["host", "page_key"], None)
    enriched_pages = enriched_pages.drop("host", "page_key")
    articles = map_rows(
        enriched_pages,
        extract_article,
        "page_id long, url string, blocks array<string>, by_template boolean",
    )
    text = F.array_join("blocks", " ")
    return articles.select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
        "blocks",
        "by_template",
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    page_key = F.xxhash64("page_id", "url", "html").alias("page_key")
    return pages.select(
        "page_id",
        "url",
        text_bytes("html").alias("html"),
        extract_host("url").alias("host"),
        page_key,
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``page_key``, ``story`` (the article fingerprint) and ``tokens`` for each page with a host."""

    def tokenize(host: str, page_key: int, html: bytes) -> Iterator[tuple]:
        page = parse_outline(_decode(html))
        yield host, page_key, fingerprint_article(page), [
            (*token[:3], *token[5:9]) for token in extract_tokens(page)
        ]

    pages_with_host = (
        _prepare_pages(pages)
        .select("host", "page_key", "html")
        .filter("host IS NOT NULL")
    )
    token_schema = "token long, parent long, kind string, times int, weight double, over_headline int, has_blocks boolean"
    return materialize(
        map_rows(
            pages_with_host,
            tokenize,
            f"host string, page_key long, story long, tokens array<struct<{token_schema}>>",
        )
    )


def _explode_tokens(page_tokens: DataFrame) -> DataFrame:
    return page_tokens.selectExpr("host", "page_key", "explode(tokens.token) AS token")


def _aggregate_host_tokens(page_tokens: DataFrame) -> Lookup:
    """Aggregate token statistics per host, including each token's ``vector``, ``first_page`` and ``host_pages``."""
    token_stats = (
        page_tokens.selectExpr("host", "page_key", "story", "inline(tokens)")
        .groupBy("host", "token", "parent", "kind")
        .agg(
            F.sum(F.hash("page_key", "times")).alias("vector"),
            F.min("page_key").alias("first_page"),
            F.count("*").alias("pages"),
            F.min("times").alias("fewest"),
            F.max("times").alias("most"),
            F.sum("weight").alias("weight"),
            F.sum("over_headline").alias("over_headline"),
            F.bool_or("has_blocks").alias("has_blocks"),
            (F.min("story") != F.max("story")).alias("in_several_stories"),
        )
    )
    host_page_counts = Lookup.of(
        page_tokens.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter("host_pages > 1")
    )
    candidate_tokens = materialize(
        token_stats.filter("in_several_stories OR kind != 'text'")
    )
    return Lookup.of(
        host_page_counts.join(candidate_tokens, ["host"], ["token"], "inner")
    )


def _assign_token_slots(page_tokens: DataFrame) -> DataFrame:
    """Assign each token to a slot in its host's template. Each group holds at most one page's tokens."""

    def assign_page_slots(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        host, page_key, host_pages = key
        tokens = [
            (first_page, vector, Token(*stats)) for first_page, vector, *stats in rows
        ]
        first_seen_tokens = {
            token.token: token
            for first_page, _, token in tokens
            if first_page == page_key
        }
        for assignment in assign_slots((vector, token) for _, vector, token in tokens):
            if token := first_seen_tokens.get(assignment.token):
                yield host, token.kind, token.pages / host_pages, *assignment

    token_lookup = _aggregate_host_tokens(page_tokens)
    page_cols = ["host", "page_key"]
    first_pages = (
        token_lookup.rows.select("host", "first_page").distinct().toDF(*page_cols)
    )
    first_page_tokens = materialize(
        _explode_tokens(page_tokens)
        .join(first_pages, page_cols, "left_semi")
        .distinct()
    )
    token_stats = token_lookup.join(
        first_page_tokens, ["host", "token"], ["page_key"], "inner"
    )
    schema = (
        "host string, kind string, share double, token long, slot long, slot_pages long, repeats boolean, "
        "standing boolean, own double, recurring double, is_field boolean, is_fixed boolean"
    )
    group_keys = [*page_cols, "host_pages"]
    return materialize(
        map_groups(
            token_stats.select(*group_keys, "first_page", "vector", *Token._fields),
            group_keys,
            assign_page_slots,
            schema,
        )
    )


def _build_templates(page_tokens: DataFrame) -> DataFrame:
    assignments = _assign_token_slots(page_tokens)
    slot_stats = F.struct(
        F.col("slot").alias("token"),
        F.max("slot_pages").alias("pages"),
        F.bool_or("repeats").alias("repeats"),
        F.bool_or("standing").alias("standing"),
        F.round(F.sum("own"), 9).alias("own"),
        F.round(F.sum("recurring"), 9).alias("recurring"),
        F.count_if("is_field").alias("fields"),
        F.bool_or("is_fixed").alias("fixed"),
    )
    base_cols = ["host", "token", "share"]
    slots = (
        assignments.groupBy("host", "slot")
        .agg(F.max("share"), slot_stats)
        .toDF(*base_cols, "slot")
    )
    roles = assignments.filter("kind != 'text' AND slot_pages > 1").selectExpr(
        *base_cols, "token AS role"
    )
    fixed = assignments.filter("is_fixed").selectExpr(
        *base_cols, "array(token, slot) AS fixed"
    )
    return slots.unionByName(roles, allowMissingColumns=True).unionByName(
        fixed, allowMissingColumns=True
    )


def _build_template_lookup(
    templates: DataFrame, keys: list[str], output_col: str
) -> Lookup:
    """Aggregate the rows for each key into a JSON-encoded partial template."""
    aggregations = (
        F.collect_set(column).alias(column) for column in ("role", "fixed", "slot")
    )
    return Lookup.of(
        templates.groupBy(*keys).agg(
            F.to_json(F.struct(*aggregations)).alias(output_col)
        )
    )


def _assemble_template(page: Outline, parts: list[dict]) -> Template | None:
    roles, fixed, slots = (
        [entry for part in parts for entry in part[name]]
        for name in ("role", "fixed", "slot")
    )
    return (
        build_page_template(page, roles, dict(fixed), [Slot(**slot) for slot in slots])
        if slots
        else None
    )


def _decode(html: bytes) -> str:
    return html.decode("utf-8-sig", errors="replace")
