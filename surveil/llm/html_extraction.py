"""Extract articles from web pages using a per-host consensus on the article's container path.

Single-page extraction is unreliable: a page's comments may be longer than its article. Pages from the same host share
a template, so most of them identify the right container, and their votes correct the others.
"""

from collections import defaultdict
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from surveil.llm.html_page import Page
from surveil.llm.tasks import map_slices, sanitize_text
from surveil.llm.urls import url_host
from surveil.operators.skew import Lookup
from surveil.sources.scratch import checkpoint

MIN_SHARE = 0.3
MIN_PAGES = 3

_PAGE_VOTES_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.int64(),
            "is_vote": pa.bool_(),
            "text": pa.int64(),
            "article": pa.int64(),
        }
    )
)


def extract_articles(
    pages: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text``, ``n_chars`` and ``by_consensus`` flag.

    Each page votes for the tag-and-class path of its highest-scoring container. A consensus path needs at least
    ``min_pages`` votes and ``min_share`` of its host's votes. A second pass extracts text from the most-voted consensus
    path present on each page, falling back to the page's own best container. A section of the article is removed as
    boilerplate if its text is identical across pages with different articles, subject to the same thresholds.

    Character references are decoded, and whitespace and block boundaries collapse to a single space. Null or empty
    HTML, or a page without an article, yields an empty string. Pages are never truncated. Pages without a host are
    handled independently. Ties are broken by document order for containers and by the higher hash for paths. Every
    input row, including duplicates, produces one output row and one vote. Other columns are ignored, and empty input
    yields an empty result.
    """
    # Give pages without a host a synthetic one, so they neither affect each other's consensus nor create a hot key.
    host = coalesce(
        nullif(url_host("url"), lit("")), concat(lit("/"), xxhash64("page_id", "html"))
    )
    pages = pages.select("page_id", "url", host.alias("host"), sanitize_text("html"))
    with_consensus = _compute_host_consensus(pages, min_share, min_pages).join(
        pages, spread_by="page_id", counts="n_pages"
    )

    def extract_batch(
        markup: pa.Array, consensus_paths: pa.Array, boilerplate_paths: pa.Array
    ) -> list[pa.Array]:
        rows = zip(
            markup.to_pylist(),
            consensus_paths.to_pylist(),
            boilerplate_paths.to_pylist(),
            strict=True,
        )
        results = [
            extract_page_article(Page(html), paths or (), set(boilerplate or ()))
            for html, paths, boilerplate in rows
        ]
        return [pa.array(column) for column in zip(*results, strict=True)]

    inputs = ["html", "winners", "repeated"]
    texts = map_slices(
        with_consensus.select("page_id", "url", *inputs),
        inputs,
        extract_batch,
        "text string, by_consensus boolean",
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def extract_page_article(
    page: Page,
    consensus_paths: Collection[int] = (),
    boilerplate_paths: Collection[int] = (),
) -> tuple[str, bool]:
    """Return the article text and whether a consensus path was used.

    Use the first of ``consensus_paths`` present on the page, falling back to the page's best container.
    """
    page_paths = {element.path for element in page.elements if not element.is_excluded}
    matched_path = next((path for path in consensus_paths if path in page_paths), None)
    path = matched_path or getattr(page.best_container(), "path", None)
    return (
        " ".join(text for _, text in page.blocks_under(path, boilerplate_paths)),
        matched_path is not None,
    )


def _compute_page_votes(page: Page) -> list[tuple]:
    """Return the page's container vote, plus text hashes of that container's sections for boilerplate detection."""
    best = page.best_container()
    if not best:
        return [(None, True, 0, 0)]
    sections = defaultdict(list)
    for element, text in page.blocks_under(best.path):
        while not element.is_part:
            element = element.parent
        sections[element.path].append(text)
    hashes = {
        path: xxh64_intdigest(" ".join(texts)) >> 1 for path, texts in sections.items()
    }
    article_hash = hash(tuple(hashes.values()))
    longest_path = max(
        sections, key=lambda path: sum(map(len, sections[path])), default=None
    )
    candidates = [
        (path, False, text_hash, article_hash)
        for path, text_hash in hashes.items()
        if path not in (best.path, longest_path)
    ]
    return [(best.path, True, 0, 0), *candidates]


def _compute_host_consensus(
    pages: DataFrame, min_share: float, min_pages: int
) -> Lookup:
    """Build a lookup by ``host`` of ``n_pages``, consensus paths (``winners``) and boilerplate paths (``repeated``).

    Consensus paths are sorted by descending vote count.
    """
    page_votes = map_slices(
        pages.select("host", "html"),
        ["html"],
        lambda markup: [
            pa.array(
                [_compute_page_votes(Page(html)) for html in markup.to_pylist()],
                _PAGE_VOTES_TYPE,
            )
        ],
        "ballot array<struct<path: long, is_vote: boolean, text: long, article: long>>",
    )
    has_constant_text = (F.min("text") == F.max("text")) & (
        F.min("article") != F.max("article")
    )
    votes_by_path = page_votes.select("host", inline("ballot")).groupBy(
        "host", "path", "is_vote"
    )
    path_counts = checkpoint(
        votes_by_path.agg(
            count("*").alias("n"), has_constant_text.alias("never_varies")
        )
    )
    vote_count = when(col("is_vote"), col("n"))
    host_totals = path_counts.groupBy("host").agg(
        F.sum(vote_count).alias("n_pages"), count("*").alias("n_paths")
    )
    path_stats = Lookup(host_totals, ["host"]).join(
        path_counts, spread_by="path", counts="n_paths"
    )
    # At most 1 / min_share paths can reach consensus, regardless of the host's page count.
    meets_threshold = col("path").isNotNull() & (
        col("n") >= greatest(lit(min_pages), min_share * col("n_pages"))
    )
    ranked_paths = sort_array(
        collect_list(when(meets_threshold & col("is_vote"), struct("n", "path"))),
        asc=False,
    )
    consensus = (
        path_stats.filter(col("n_pages") >= min_pages)
        .groupBy("host", "n_pages")
        .agg(
            ranked_paths["path"].alias("winners"),
            collect_list(
                when(meets_threshold & col("never_varies"), col("path"))
            ).alias("repeated"),
        )
    )
    return Lookup(consensus, ["host"])
