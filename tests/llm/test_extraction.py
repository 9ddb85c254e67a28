from collections import Counter
from os.path import commonprefix
from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text, table, with_conflicting_columns
from tillworks.llm.extraction import extract_host_articles, extract_main_text
from tillworks.llm.html_blocks import parse_blocks
from tillworks.llm.suffix_array import count_pages_per_ngram, build_suffix_array
from tillworks.llm.windows import build_token_stream, build_page_text_batch
from tillworks.scratch import SHUFFLE_CLEANUP_SETTING, get_checkpoint_dir

# Synthetic site templates. {fixed} is identical on every page; {comment} varies per page.
TEMPLATES = {
    "semantic": "<title>t</title><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article>"
    "<header><h1>{title}</h1></header>{body}<div class='ad-slot'>{comment}</div></article>"
    "<section id=comments><p>{comment}</section></main><aside>{fixed}</aside><footer>&copy; {fixed}</footer>",
    "anonymous boxes": "<div class=a><div class=b>{fixed}</div><div class=c><h1>{title}</h1><div class=d>{body}"
    "<div class=e>Sponsored</div><p>{fixed}</p></div></div><div class=f><div class=g>{comment}</div></div></div>",
    "table in a form": "<form><table><tr><td class=l><a href=/>Home</a><br><br>{fixed}"
    "<td class=m><h1>{title}</h1>{body}<tr><td class=z>{fixed}</table></form>",
    "comments in main": "<main><div class=p><header class=entry-header><h1>{title}</h1></header><div>{body}</div></div>"
    "<div class=q><div>{comment}</div></div></main><div>{fixed}</div>",
    "wrapper named after its sidebar": "<div class=t>{fixed}</div><div class=content-sidebar-wrap>"
    "<article><h1>{title}</h1>{body}</article><div class=sidebar>{comment}</div></div>",
    "unmarked article in such a wrapper": "<div class='layout sidebar-right'><div class=c><h1>{title}</h1>{body}"
    "</div><div class=w>{fixed}</div></div>",
    "article open for comments": "<nav>{fixed}</nav><article class='post comments-open'><h1>{title}</h1>{body}"
    "</article><div class=comments><p>{comment}</div>",
    "form around a second-level headline": "<form><div class=t>{fixed}</div><div class=c><h2>{title}</h2>{body}</div>",
    "header left open": "<header><a href=/>Home</a><div class=c><h1>{title}</h1>{body}</div><footer>{fixed}</footer>",
    "article in an article": "<article class=p><article class=s><h1>{title}</h1>{body}</article>"
    "<article class=x><p>{comment}</article></article>",
    "page behind a dialog": "<div aria-hidden=true><h1>{title}</h1>{body}</div><div role=dialog>{fixed}</div>",
    "header of an unmarked article": "<div class=t>{fixed}</div><div><header><h1>{title}</h1></header>{body}</div>",
    "comments in a box of their own": "<article><h1>{title}</h1>{body}<section class=y><h3>Kommentare</h3>"
    "<div class=z><h3>Reader</h3><p>{comment}</div></section></article>",
    "comments under a heading": "<div><h1>{title}</h1>{body}<h3>3 Comments</h3><ul><li>{comment}</ul></div>",
    "names in one word": "<article><h1>{title}</h1><div class=adbox>{comment}</div>{body}"
    "<ol class=commentlist><li>{comment}</ol><div itemprop=comment>{comment}</div></article>",
}


def article(seed, paragraphs=3):
    return [
        " ".join(generate_text(f"{seed}/{n}", 40 if n else 5).split())
        for n in range(paragraphs + 1)
    ]


def render(template, blocks):
    body = "".join(f"<p>{block}" for block in blocks[1:])
    return TEMPLATES[template].format(
        title=blocks[0],
        body=body,
        fixed=generate_text("fixed", 150),
        comment=generate_text(body, 25),
    )


def extract_texts(htmls):
    return [
        text
        for text, _ in extract_host_articles([parse_blocks(html) for html in htmls])
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_template_but_keeps_quotations_and_duplicate_articles(template):
    articles = [article(seed) for seed in range(8)]
    articles += [articles[0], [*article(20), articles[1][1]]]
    assert extract_texts(render(template, blocks) for blocks in articles) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_unmarked_boilerplate_is_not_detected_from_a_single_page():
    (text,) = extract_texts([render("anonymous boxes", article(1))])
    assert "Sponsored" in text


def test_keeps_trailing_div_of_unmarked_article():
    title, *paragraphs = article(1)
    html = f"<div><h1>{title}</h1><p>{paragraphs[0]}<p>{paragraphs[1]}<div>{paragraphs[2]}</div></div>Contact us"
    assert extract_texts([html]) == ["\n\n".join(article(1))]


@pytest.mark.parametrize("section", ["{}", "<section>{}</section>"])
def test_keeps_article_section_titled_comments(section):
    title, first, second, _ = article(1)
    parts = [f"<h2>Names</h2><p>{first}", f"<h2>Comments</h2><p>{second}"]
    html = f"<article><h1>{title}</h1>{''.join(map(section.format, parts))}</article>"
    assert extract_texts([html]) == [
        "\n\n".join([title, "Names", first, "Comments", second])
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<header><h1>Site</h1><p>{}</header>",
        "<aside><div class=promo><h1>Offer</h1><p>{}</div></aside>",
        "<div hidden><h1>Draft</h1><p>{}</div>",
        "<div class=sidebar><h2>About</h2><p>{}</div>",
    ],
)
def test_empty_article_does_not_fall_back_to_boilerplate(furniture):
    assert extract_texts(
        [furniture.format(generate_text("about", 80)) + "<article></article>"]
    ) == [""]


def test_comment_count_below_headline_does_not_truncate_article():
    title, *body = article(1)
    (text,) = extract_texts(
        [
            f"<div><h1>{title}</h1><p>By our staff<h4>3 comments</h4><p>{'<p>'.join(body)}</div>"
        ]
    )
    assert text.endswith("\n\n".join(body))


def test_prefers_short_article_over_long_cookie_notice_with_headline():
    notice = (
        f"<div class=cookie><h1>Privacy</h1><p>{generate_text('notice', 200)}</div>"
    )
    assert extract_texts([f"{notice}<div><h2>Brief</h2><p>Two words</div>"]) == [
        "Brief\n\nTwo words"
    ]


def test_keeps_article_when_all_host_pages_are_duplicates():
    assert (
        extract_texts([render("semantic", article(1))] * 9)
        == ["\n\n".join(article(1))] * 9
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<b>b</b> \n c<br>d<br> <br>e<p>&lt;f&gt; &amp;amp; &#233;&nbsp;g",
            ["ab c d", "e", "<f> &amp; é g"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "a <button><span>Buy</span></button> b<svg/> c<div>d</div></div></p>e<!-- cut",
            ["a b c", "d", "e"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["text", "hidden", "broken", "deep"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_suffix_array_matches_brute_force(pages, length):
    stream = [
        (token, page_id)
        for page_id, page in enumerate(pages)
        for token in (*page, 10 + page_id)
    ]
    tokens, page_ids = map(list, zip(*stream))
    suffix_order = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    lcp = [
        0,
        *(
            len(commonprefix([tokens[a:], tokens[b:]]))
            for a, b in zip(suffix_order, suffix_order[1:])
        ),
    ]
    assert [actual.tolist() for actual in build_suffix_array(np.array(tokens))] == [
        suffix_order,
        lcp,
    ]
    ngrams = [tokens[start : start + length] for start in range(len(tokens))]
    page_counts = [
        len({page_id for other, page_id in zip(ngrams, page_ids) if other == ngram})
        for ngram in ngrams
    ]
    assert (
        count_pages_per_ngram(np.array(tokens), np.array(page_ids), length).tolist()
        == page_counts
    )


def test_shards_large_host_and_keeps_edge_case_pages(sliced_spark):
    articles = {id_: article(id_) for id_ in range(150)} | {
        150: article(150, paragraphs=1500)
    }
    rows = [
        (
            id_,
            f"https://Big.example.com:80/{id_}",
            render("anonymous boxes", articles[id_]),
        )
        for id_ in articles
    ]
    rows += [
        rows[0],
        (200, None, None),
        (201, "no url", ""),
        (None, "//other.example.com", "bare text"),
    ]
    expected = {id_: "\n\n".join(blocks) for id_, blocks in articles.items()} | {
        200: "",
        201: "",
        None: "bare text",
    }
    extracted_df = extract_main_text(
        with_conflicting_columns(table(sliced_spark, "pages", rows)),
        shard_bytes=100_000,
    )
    assert Counter(row[:3] for row in extracted_df.collect()) == Counter(
        (id_, url, expected[id_]) for id_, url, _ in rows
    )


def test_detects_rare_boilerplate_across_shards(spark):
    articles = {id_: article(id_) for id_ in range(200)}
    rows = []
    for id_, (title, *body) in articles.items():
        notice = (
            f"<div class=rare>{generate_text(id_ // 2, 12)}</div>" if id_ < 10 else ""
        )
        rows.append(
            (
                id_,
                "//example.com",
                f"<article><h1>{title}</h1>{notice}<p>{'<p>'.join(body)}</article>",
            )
        )
    actual = extract_main_text(
        table(spark, "pages", rows), shard_bytes=10_000
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        id_: "\n\n".join(blocks) for id_, blocks in articles.items()
    }


def make_page_with_snippet(id_, snippet):
    title, *body = article(id_)
    return (
        id_,
        "//example.com",
        f"<article><h1>{title}</h1>{snippet}<p>{'<p>'.join(body)}</article>",
    )


def test_detects_near_duplicate_notices_across_shards(spark):
    # Synthetic sponsor notices. Each appears on two pages and differs only in the name.
    notices = {
        id_: f"<div class=rare>{generate_text(id_ // 2, 40)} Name{id_}</div>"
        for id_ in range(10)
    }
    rows = [make_page_with_snippet(id_, notices.get(id_, "")) for id_ in range(200)]
    actual = extract_main_text(
        table(spark, "pages", rows), shard_bytes=10_000
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        id_: "\n\n".join(article(id_)) for id_ in range(200)
    }


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 30])
def test_keeps_rare_template_slot_with_partially_duplicated_content(spark, shard_bytes):
    quotes = {
        id_: " ".join(generate_text(id_ // 2 if id_ < 6 else id_, 30).split())
        for id_ in range(12)
    }
    rows = [
        make_page_with_snippet(id_, f"<blockquote>{quotes.get(id_, '')}</blockquote>")
        for id_ in range(600)
    ]
    actual = extract_main_text(
        table(spark, "pages", rows), shard_bytes=shard_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        title, *body = article(row.page_id)
        assert row.text == "\n\n".join(
            filter(None, [title, quotes.get(row.page_id), *body])
        )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_result_is_independent_of_shard_size(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    hosts = [
        [render(template, article(seed % 9)) for seed in range(12)]
        for template in TEMPLATES
    ]
    # Hosts on either side of the thresholds for paragraph frequency and minimum original page count.
    hosts += [
        [
            make_page_with_snippet(
                n, f"<p>{generate_text('note', 20)}" * (n < n_repeats)
            )[2]
            for n in range(90)
        ]
        for n_repeats in (59, 60)
    ]
    hosts += [
        [render("anonymous boxes", article(min(n, n_unique))) for n in range(90)]
        for n_unique in (44, 45)
    ]
    hosts += [[None, "", "<p>", "word"] * 20]
    rows = [
        (id_, f"//{host}.example.com", html)
        for host, htmls in enumerate(hosts)
        for id_, html in enumerate(htmls)
    ]
    pages_df = table(session, "pages", rows + [rows[0]] * 30)
    sharded, unsharded = (
        Counter(extract_main_text(pages_df, shard_bytes=size).collect())
        for size in (2_000, 1 << 30)
    )
    assert sharded == unsharded


def test_hosts_sharing_a_shard_are_processed_independently(spark):
    hosts = [
        [render(template, article(seed % 9)) for seed in range(12)]
        for template in TEMPLATES
    ]
    hosts += [[render("anonymous boxes", article(seed))] for seed in range(10)]
    rows = [
        (id_, f"//{host}.example.com", html)
        for host, htmls in enumerate(hosts)
        for id_, html in enumerate(htmls)
    ]
    expected = [
        result
        for htmls in hosts
        for result in extract_host_articles([parse_blocks(html) for html in htmls])
    ]
    actual = extract_main_text(
        table(spark, "pages", rows).repartition(3), shard_bytes=20_000
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], *result) for row, result in zip(rows, expected)
    )


def test_only_byte_identical_words_share_a_token():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "ab\0é"
    ]
    tokens = (
        build_token_stream(
            build_page_text_batch([parse_blocks(" ".join(words))], [""]), 8
        )
        .tokens[1:-1]
        .tolist()
    )
    assert (
        len(set(zip(words, tokens, strict=True))) == len(set(words)) == len(set(tokens))
    )


def test_reads_pages_once_and_keeps_only_shards_and_classifications_on_disk(spark):
    rows_read = spark.sparkContext.accumulator(0)
    pages_df = table(
        spark, "pages", [make_page_with_snippet(id_, "") for id_ in range(100)]
    )
    instrumented_df = pages_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        pages_df.schema,
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_scratch_paths():
        shuffle_files = {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }
        return shuffle_files | set(Path(get_checkpoint_dir(spark)).glob("table-*"))

    initial_paths = list_scratch_paths()
    initial_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    extracted_df = extract_main_text(instrumented_df, shard_bytes=10_000)
    # Spark removes shuffle files in the background.
    deadline = monotonic() + 10
    while len(list_scratch_paths() - initial_paths) > 2 and monotonic() < deadline:
        sleep(0.1)
    assert len(list_scratch_paths() - initial_paths) == 2
    assert len(extracted_df.collect()) == rows_read.value == 100
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == initial_setting


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(table(spark, "pages", [])).collect() == []
