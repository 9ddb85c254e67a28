"""Main text extraction for web pages, using a suffix array to compare pages from the same host.

Each host's pages are concatenated into a stream of word and markup tokens. Its suffix array identifies
long substrings that occur on multiple distinct pages. Unique text locates each page's article, and
blocks covered by repeated text are removed as the host's template.

Repeated text is not always boilerplate: articles quote each other and appear under multiple URLs. A
covered block is therefore removed only if it is on most of the host's pages, or if its template slot
almost always holds repeated text. Non-repeating boilerplate, such as reader comments, is detected by
its markup, its heading and its position outside the article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence, Set
from functools import partial, reduce
from itertools import chain, pairwise
from math import ceil
from operator import is_, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import lengths_to_offsets, segment_sums
from tillworks.llm.html_blocks import (
    ARTICLE_MARKUP_WEIGHT,
    MIN_PROSE_WORDS,
    Block,
    Element,
)
from tillworks.llm.page_shards import (
    build_shards,
    deserialize_shard,
    aggregate_host_counts,
    deserialize,
)
from tillworks.llm.rows import map_rows, make_table_builder
from tillworks.llm.suffix_array import coverage_mask, count_pages_per_ngram
from tillworks.llm.windows import (
    TokenStream,
    decode_global_counts,
    build_token_stream,
    build_page_text_batch,
)
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize, materialize_and_clean_up

MIN_TOKENS = 8
SHARD_BYTES = 1 << 20
# A page is identified by its shard and its index within that shard.
PAGE_KEY = ["shard", "page"]
# Join shards to their counts in this many passes, so only a subset is duplicated on disk at a time.
OUTLINE_PASSES = 2
# Repeated text is sitewide if it appears on at least this fraction of pages and at least this many pages.
SITEWIDE_MIN_RATIO = 2 / 3
SITEWIDE_MIN_PAGES = 5
# Minimum repeated fraction for a block, or all the text in a slot, to count as covered.
COVERAGE_THRESHOLD = 0.8
# Weights of linked and repeated words when scoring article body candidates.
LINKED_WEIGHT = 0.01
REPEATED_WEIGHT = 0.2
# Fixed-point units per word. Weights and word counts are summed as integers so totals are order-independent.
FIXED_POINT_SCALE = 1 << 16
# Blocks with more than this fraction of their text in links are treated as navigation.
MAX_LINK_DENSITY = 0.6
OUTLINE_SCHEMA = (
    "shard bigint, page int, host bigint, host_pages bigint, shares binary, "
    "boxes array<struct<slot: bigint, weight: bigint, original: boolean>>, "
    "slots array<struct<slot: bigint, words: bigint, repeated: bigint>>"
)
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?(?:(?:readers?'? |user |leave a )?(?:comments?|reply|replies)|(?:leser)?kommentare?|commentaires?"
    r"|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)


class Coverage(NamedTuple):
    """Fractions of a block's tokens that appear on another page (``repeated``) and on most pages (``widespread``)."""

    repeated: float
    widespread: float


class BodyCandidate(NamedTuple):
    """A candidate article body, with its unique-text ``weight`` and whether it is an ``original`` article."""

    slot: int
    weight: int
    original: bool


class SlotWordCounts(NamedTuple):
    """A page's total and repeated word counts for one slot, both scaled by `FIXED_POINT_SCALE`."""

    slot: int
    words: int
    repeated: int


def extract_main_text(
    pages_df: DataFrame, min_tokens: int = MIN_TOKENS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and the number of ``repeated_words`` removed.

    Blocks stay in page order, separated by a blank line. A repeat must span at least ``min_tokens``
    tokens or a whole block. Pages are parsed once and split into shards of about ``shard_bytes``, so no
    single task processes all of a large host. Repeats and template slots are still counted across the whole
    host, so the result does not depend on ``shard_bytes`` or the input partitioning.

    Null pages and pages without text produce an empty string. Pages without a host are compared with each
    other. Each input row produces one output row, including duplicates, and every copy of an article retains
    its text. Pages are read in full; other columns are ignored.
    """
    with_host_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        "make_valid_utf8(coalesce(html, '')) AS html",
    ).withColumn(
        "host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATTERN, 1))
    )
    shards = materialize_and_clean_up(
        pages_df.sparkSession,
        lambda: build_shards(with_host_df, min_tokens, shard_bytes),
    )
    classifications_df = materialize_and_clean_up(
        pages_df.sparkSession,
        lambda: _classify_pages(_outline_pages(shards, min_tokens)),
    )
    classified_df = shards.drop("tokens", "counts").join(
        classifications_df.hint("merge"), "shard"
    )
    return map_rows(
        classified_df,
        _extract_classified_pages,
        "page_id bigint, url string, text string, repeated_words bigint",
    )


def extract_host_articles(
    pages: Sequence[list[Block]], min_tokens: int = MIN_TOKENS
) -> Iterator[tuple[str, int]]:
    """Given all pages of one host, yield each page's main text and the word count of its removed repeated blocks."""
    stream = build_token_stream(
        build_page_text_batch(pages, [""] * len(pages)), min_tokens
    )
    page_counts = count_pages_per_ngram(stream.tokens, stream.page, min_tokens)
    packed_coverage = _compute_packed_coverage(
        pages, stream, min_tokens, page_counts, np.full(len(pages), len(pages))
    )
    coverage = _unpack_coverage(chain.from_iterable(pages), b"".join(packed_coverage))
    contents = [_drop_comment_sections(page, coverage) for page in pages]
    candidates = [_find_body_candidates(content, coverage) for content in contents]
    slot_weights = Counter()
    for candidate in chain.from_iterable(candidates):
        slot_weights[candidate.slot] += candidate.weight
    # Select the container with the most unique text, combining its own weight with its slot's host-wide average.
    best_candidates = [
        max(
            bodies,
            key=lambda c: c.weight + slot_weights[c.slot] // len(pages),
            default=None,
        )
        for bodies in candidates
    ]
    original_pages = [
        page
        for page, candidate in zip(pages, best_candidates)
        if candidate and candidate.original
    ]
    template_slots = _find_template_slots(original_pages, coverage)
    # If most pages are duplicates of one article, sitewide repetition does not indicate boilerplate.
    is_diverse = 2 * len(original_pages) >= len(pages)
    for page, content, bodies, candidate in zip(
        pages, contents, candidates, best_candidates
    ):
        yield _extract_page_text(
            page,
            content,
            bodies.get(candidate, []),
            coverage,
            template_slots,
            is_diverse,
        )


def _extract_page_text(
    page: list[Block],
    content: list[Block],
    body: list[Block],
    coverage: dict[Block, Coverage],
    template_slots: Set[int],
    is_diverse: bool,
) -> tuple[str, int]:
    def is_boilerplate(block: Block) -> bool:
        repeated, sitewide = coverage[block]
        return (
            repeated >= COVERAGE_THRESHOLD
            and _signed_slot(block.element) in template_slots
            or is_diverse
            and sitewide >= COVERAGE_THRESHOLD
        )

    eligible_blocks = (
        block
        for block in content
        if not block.element.furniture or _is_headline_of(body, block)
    )
    article_blocks = _select_article_blocks(
        [block for block in eligible_blocks if not is_boilerplate(block)], body
    )
    removed_words = sum(
        block.words
        for block in set(page).difference(article_blocks)
        if coverage[block].repeated >= COVERAGE_THRESHOLD
    )
    return "\n\n".join(block.text for block in article_blocks), removed_words


def _outline_pages(shards: DataFrame, min_tokens: int) -> DataFrame:
    """Return one `OUTLINE_SCHEMA` row per page, with host-wide repetition statistics but no text."""
    host_counts_df = aggregate_host_counts(shards, min_tokens)
    build_table = make_table_builder(OUTLINE_SCHEMA)

    def outline_page(page: list[Block], packed_coverage: bytes) -> tuple:
        coverage = _unpack_coverage(page, packed_coverage)
        return (
            packed_coverage,
            list(
                _find_body_candidates(_drop_comment_sections(page, coverage), coverage)
            ),
            _count_slot_words(page, coverage),
        )

    def outline_shard(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        (row,) = shard.to_pylist()
        text_batch, pages = deserialize_shard(row)
        stream = build_token_stream(text_batch, min_tokens)
        page_counts, host_pages = decode_global_counts(
            stream, min_tokens, global_counts
        )
        packed_coverage = _compute_packed_coverage(
            pages, stream, min_tokens, page_counts, host_pages
        )
        hosts = enumerate(
            zip(text_batch.hosts.view(np.int64).tolist(), host_pages.tolist())
        )
        return build_table(
            (row["shard"], i, *host, *outline_page(pages[i], packed_coverage[i]))
            for i, host in hosts
        )

    def run_pass(pass_index: int) -> DataFrame:
        shard_filter = f"pmod(xxhash64(shard), {OUTLINE_PASSES}) = {pass_index}"
        grouped_shards = (
            shards.select("shard", "wording", "markup")
            .filter(shard_filter)
            .groupBy("shard")
        )
        return grouped_shards.cogroup(
            host_counts_df.filter(shard_filter).groupBy("shard")
        ).applyInArrow(outline_shard, OUTLINE_SCHEMA)

    pass_dfs = (
        materialize_and_clean_up(shards.sparkSession, partial(run_pass, i))
        for i in range(OUTLINE_PASSES)
    )
    return reduce(DataFrame.union, pass_dfs)


def _classify_pages(outlines_df: DataFrame) -> DataFrame:
    """Compute ``body``, ``template`` and ``diverse`` for each shard's ``pages``, as `extract_host_articles` does per host."""

    def explode_slots(df: DataFrame, array_col: str, *extra_cols: str) -> DataFrame:
        exploded_df = df.select(
            *PAGE_KEY,
            "host",
            *extra_cols,
            F.posexplode(array_col).alias("place", "item"),
        )
        return exploded_df.select(
            *PAGE_KEY,
            *extra_cols,
            "place",
            "item.*",
            F.xxhash64("host", "item.slot").alias("host_slot"),
        )

    candidates_df = explode_slots(outlines_df, "boxes", "host_pages")
    page_hash = F.xxhash64(*PAGE_KEY)
    avg_weights_df = candidates_df.groupBy("host_slot").agg(
        F.expr("sum(weight) div max(host_pages) AS typical")
    )
    best_expr = "max_by(struct(place AS body, original), struct(weight + typical, -place)) AS best"
    best_df = (
        lookup(candidates_df, materialize(avg_weights_df), "host_slot", page_hash)
        .groupBy(*PAGE_KEY)
        .agg(F.expr(best_expr))
    )
    pages_df = materialize(
        outlines_df.drop("boxes").join(
            best_df.select(*PAGE_KEY, "best.*").hint("merge"), PAGE_KEY, "left"
        )
    )

    template_slots_df = (
        explode_slots(pages_df.filter("original"), "slots")
        .groupBy("host_slot")
        .agg(
            F.expr(
                f"count(1) > 1 AND sum(repeated) / sum(words) >= {COVERAGE_THRESHOLD}D AS is_template"
            )
        )
        .filter("is_template")
        .select("host_slot")
    )
    matched_slots_df = lookup(
        explode_slots(pages_df, "slots"),
        materialize(template_slots_df),
        "host_slot",
        page_hash,
    )
    page_templates_df = matched_slots_df.groupBy(*PAGE_KEY).agg(
        F.collect_list("slot").alias("template")
    )
    hosts_df = pages_df.groupBy("host").agg(
        F.expr("2 * count_if(original) >= count(1) AS diverse")
    )
    classified_df = lookup(
        pages_df.select(*PAGE_KEY, "host", "shares", "body"),
        materialize(hosts_df),
        "host",
        page_hash,
    )
    pages_agg = F.collect_list(
        F.struct("page", "shares", "body", "template", "diverse")
    ).alias("pages")
    return (
        classified_df.join(page_templates_df.hint("merge"), PAGE_KEY, "left")
        .groupBy("shard")
        .agg(pages_agg)
    )


def _extract_classified_pages(shards: Iterator[dict]) -> Iterator[tuple]:
    for shard in shards:
        _, pages = deserialize_shard(shard)
        classifications = sorted(shard["pages"], key=itemgetter("page"))
        for id_and_url, page, row in zip(
            deserialize(shard["names"]), pages, classifications, strict=True
        ):
            coverage = _unpack_coverage(page, row["shares"])
            content = _drop_comment_sections(page, coverage)
            body = (
                []
                if row["body"] is None
                else list(_find_body_candidates(content, coverage).values())[
                    row["body"]
                ]
            )
            yield *id_and_url, *_extract_page_text(
                page,
                content,
                body,
                coverage,
                set(row["template"] or ()),
                row["diverse"],
            )


def _compute_packed_coverage(
    pages: Sequence[list[Block]],
    stream: TokenStream,
    min_tokens: int,
    page_counts: np.ndarray,
    host_pages: np.ndarray,
) -> list[bytes]:
    """Return each page's per-block `Coverage` packed as bytes, given the number of pages containing each n-gram."""
    sitewide_threshold = np.maximum(
        SITEWIDE_MIN_PAGES, SITEWIDE_MIN_RATIO * host_pages
    )[stream.page]
    offsets = lengths_to_offsets(stream.lengths)
    ratios = np.column_stack(
        [
            segment_sums(coverage_mask(page_counts >= min_pages, min_tokens), offsets)
            / stream.lengths
            for min_pages in (2, sitewide_threshold)
        ]
    )
    return [
        ratios[start : end - 1].tobytes()
        for start, end in pairwise(
            lengths_to_offsets([len(page) + 1 for page in pages])
        )
    ]


def _unpack_coverage(
    blocks: Iterable[Block], packed_coverage: bytes
) -> dict[Block, Coverage]:
    return dict(
        zip(
            blocks,
            map(Coverage._make, np.frombuffer(packed_coverage).reshape(-1, 2).tolist()),
            strict=True,
        )
    )


def _repeated_ratio(blocks: Sequence[Block], coverage: dict[Block, Coverage]) -> float:
    return sum(block.words * coverage[block].repeated for block in blocks) / sum(
        block.words for block in blocks
    )


def _is_original(body: Sequence[Block], coverage: dict[Block, Coverage]) -> bool:
    """Return whether an article is mostly unique text, excluding sitewide blocks."""
    non_sitewide = [
        block for block in body if coverage[block].widespread < COVERAGE_THRESHOLD
    ]
    return (
        bool(non_sitewide)
        and _repeated_ratio(non_sitewide, coverage) < 0.5
        and _repeated_ratio(body, coverage) < COVERAGE_THRESHOLD
    )


def _drop_comment_sections(
    page: list[Block], coverage: dict[Block, Coverage]
) -> list[Block]:
    """Drop each comments heading and the rest of its container, up to the next heading of equal or higher rank.

    An article may have its own section titled Comments, or show a comment count under its headline. The heading
    must therefore follow prose and either start a new container slot, include a count or appear on most pages.
    """
    content = []
    seen_slots = set()
    prose_words = 0
    heading = None
    in_container = None
    for block in page:
        element = block.element
        if heading:
            ends_section = (
                element.box is heading.box
                and element.tag in HEADINGS
                and element.tag <= heading.tag
            )
            heading = heading if in_container(element) and not ends_section else None
        if (
            not heading
            and element.tag in HEADINGS[1:]
            and prose_words
            and (match := COMMENTS_HEADING.fullmatch(block.text))
        ):
            is_template_heading = (
                any(match.groups()) or coverage[block].widespread >= COVERAGE_THRESHOLD
            )
            if (
                element.box.slot not in seen_slots
                or is_template_heading
                and prose_words >= MIN_PROSE_WORDS
            ):
                heading = element
                in_container = _make_ancestor_matcher(partial(is_, element.box))
        if not heading:
            content.append(block)
            if not element.furniture:
                seen_slots.add(element.box.slot)
                prose_words = (
                    0 if element.tag in HEADINGS else prose_words + block.words
                )
    return content


def _is_headline_of(body: list[Block], block: Block) -> bool:
    """Return whether a block is the ``h1`` in a header of the body's container, rather than the page header."""
    header = block.element.box
    if not body or block.element.tag != "h1" or header.tag != "header":
        return False
    return header.parent is body[0].element.box and header.parent.tag not in (
        "",
        "body",
    )


def _signed_slot(element: Element) -> int:
    """Shift an element's slot into Spark's signed 64-bit range."""
    return element.slot - 2**63


def _find_body_candidates(
    content: list[Block], coverage: dict[Block, Coverage]
) -> dict[BodyCandidate, list[Block]]:
    """Return the highest-weighted container in each slot with its blocks, in page order."""
    bodies = defaultdict(list)
    for block in content:
        if not block.element.furniture:
            bodies[block.element.box].append(block)
    weights = Counter(
        {
            container: round(
                FIXED_POINT_SCALE
                * sum(_block_weight(b, coverage[b]) for b in bodies[container])
            )
            for container in bodies
        }
    )
    best_by_slot = {
        container.slot: container for container, _ in reversed(weights.most_common())
    }
    return {
        BodyCandidate(
            _signed_slot(container), weights[container], _is_original(body, coverage)
        ): body
        for container, body in bodies.items()
        if best_by_slot[container.slot] is container
    }


def _block_weight(block: Block, coverage: Coverage) -> float:
    link_factor = 1 - min(block.linked, 1) * (1 - LINKED_WEIGHT)
    repeat_factor = 1 - coverage.repeated * (1 - REPEATED_WEIGHT)
    return (
        block.words
        * link_factor
        * repeat_factor
        * (ARTICLE_MARKUP_WEIGHT if block.element.article else 1)
    )


def _count_slot_words(
    page: list[Block], coverage: dict[Block, Coverage]
) -> list[SlotWordCounts]:
    words = defaultdict(int)
    repeated = defaultdict(float)
    for block in page:
        slot = _signed_slot(block.element)
        words[slot] += block.words
        repeated[slot] += block.words * coverage[block].repeated
    return [
        SlotWordCounts(
            slot,
            FIXED_POINT_SCALE * words[slot],
            ceil(FIXED_POINT_SCALE * repeated[slot]),
        )
        for slot in words
    ]


def _find_template_slots(
    pages: Sequence[list[Block]], coverage: dict[Block, Coverage]
) -> set[int]:
    """Return the slots (markup positions) that occur on multiple pages and hold almost entirely repeated text."""
    page_counts = Counter()
    words = Counter()
    repeated = Counter()
    for page in pages:
        for counts in _count_slot_words(page, coverage):
            page_counts[counts.slot] += 1
            words[counts.slot] += counts.words
            repeated[counts.slot] += counts.repeated
    return {
        slot
        for slot in words
        if page_counts[slot] > 1 and repeated[slot] / words[slot] >= COVERAGE_THRESHOLD
    }


def _select_article_blocks(blocks: list[Block], body: list[Block]) -> list[Block]:
    """Select blocks from the headline to the end of the article element, or else of the last container in the body's slot."""
    if not body:
        return []
    container = body[0].element.box
    article = (
        container.article
        if container.article and container.article.tag != "main"
        else None
    )
    in_article = _make_ancestor_matcher(
        lambda element: element is article
        or not article
        and element.slot == container.slot
    )
    article_indices = [
        i
        for i, b in enumerate(blocks)
        if in_article(b.element) or b.element.box is container.article
    ]
    if not article_indices:
        return []
    first, last = article_indices[0], article_indices[-1]
    headline_indices = [i for i in range(last + 1) if blocks[i].element.tag == "h1"]
    if headline_indices:
        first = min(first, headline_indices[-1])
    elif first and blocks[first - 1].element.tag in ("h2", "h3"):
        first -= 1
    return [
        block
        for block in blocks[first : last + 1]
        if not _is_link_list(block, container.slot)
    ]


def _make_ancestor_matcher(
    predicate: Callable[[Element], bool],
) -> Callable[[Element], bool]:
    """Build a check for whether an element or any ancestor matches ``predicate``, cached so no path is walked twice."""
    cache = {None: False}

    def matches(element: Element) -> bool:
        path = []
        while element not in cache:
            path.append(element)
            element = element.parent
        for element in reversed(path):
            cache[element] = cache[element.parent] or predicate(element)
        return cache[element]

    return matches


def _is_link_list(block: Block, body_slot: int) -> bool:
    element = block.element
    return (
        block.linked > MAX_LINK_DENSITY
        and element.tag != "h1"
        and (element.box.slot != body_slot or element.tag == "li")
    )
