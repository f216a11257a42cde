"""Test main text extraction on pages outside the classifier's training set. All pages here are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import col

from stowage.llm.html_blocks import flatten
from stowage.llm.html_extraction import (
    load_example_pages,
    extract_main_text,
    build_labelled_blocks,
    train_block_classifier,
)
from stowage.llm.queries import page_main_text
from stowage.operators.bounded import create_local_dataframe
from tests.checking import run_sql, get_executed_plan, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    assert_preserves_other_columns,
    generate_text,
    with_conflicting_columns,
)

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text("menu", 6).split()
)
NOISE = generate_text("noise", 45)
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{story}</article><aside>{noise}</aside></main>",
    '<div class="cookieBanner">{noise}</div><div id="post">{story}</div><div id="comments"><p>{noise}<p>{noise}</div>',
    '<body class="has-sidebar"><form><div role="main">{story}<div class="ad_slot">{noise}</div></div>{noise}</form>',
    "<p>{noise}<article>{story}<form>{noise}</form></article><p>{noise}<div id=comments><article>{noise}",
    '<div class="content-sidebar"><article>{story}</article></div><div class="related"><article><h1>{noise}</h1>',
    '<ul>{menu}</ul><div>{story}</div><ul>{menu}</ul><div>&copy; Somebody</div><script>"<p>{noise}"</script>',
]


def extract_texts(spark, pages):
    df = create_local_dataframe(
        spark, enumerate(pages), "page_id bigint, html string"
    ).coalesce(2)
    return [
        text for _, text in collect_sorted(extract_main_text(df), "page_id", "text")
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_root):
    expected = []
    for page_id, url, page in run_sql(
        sample_root, "SELECT page_id, url, html FROM pages ORDER BY 1"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    result = page_main_text(spark, sample_root)
    assert collect_sorted(result) == expected
    assert "Exchange" not in get_executed_plan(result)


def test_extracts_articles_from_unseen_layouts(spark):
    articles = [
        [
            generate_text(seed, 5),
            *(generate_text((seed + 1) * n, 25 + 9 * n) for n in range(1, seed + 2)),
        ]
        for seed in range(4)
    ]
    html_articles = [
        f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
        for title, *body in articles
    ]
    pages = [
        layout.format(menu=MENU, noise=NOISE, story=article)
        for layout in LAYOUTS
        for article in html_articles
    ]
    assert extract_texts(spark, pages) == [
        "\n".join(article) for article in articles
    ] * len(LAYOUTS)


def test_flatten_follows_html_parsing_rules():
    page = (
        "<title>no</title><p>a<b>b</b> &amp;lt; &#x41;&nbsp;\n c<br>d<!-- <p>no --><p class=ad>e<p>f<![x]> 1 < 2"
        '<span hidden>no</span><svg><text>no</text></svg></i><div style="display: none">no</div>'
        '<td><a href=x>g</a> h<a href="'
    )
    blocks = [
        (text, link_density, boilerplate)
        for text, _, link_density, _, boilerplate, _ in flatten(page)
    ]
    assert blocks == [
        ("ab &lt; A c", 0, 0),
        ("d", 0, 0),
        ("e", 0, 1),
        ("f 1 < 2", 0, 0),
        ("g h", 0.5, 0),
    ]


@pytest.mark.parametrize(
    "broken", ["<!--", "<script>", "<a ", "<a b='", "</", "<", "&#9", "<b x  "]
)
def test_unterminated_markup_parses_in_linear_time(broken):
    assert (
        flatten("<p title='a>b'>text</P><SCRIPT>'</p>'</script>" + broken * 200_000)[0][
            0
        ]
        == "text"
    )


def test_extracts_text_from_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<<>></p></html>": "",
        f"<nav>{MENU}</nav>": "",
        "<article>R&D": "R&D",
    }
    expected_by_page |= {
        f"<article><p>{LONG_TEXT}": LONG_TEXT,
        "<article>" + "<div><b>x" * 20_000: "\n".join("x" * 20_000),
    }
    expected_by_page |= {
        f"<article>&#{'9' * 5000};": "\ufffd",
        "<title/><script src=x /><article>a<br/>b": "a\nb",
    }
    assert (
        extract_texts(spark, [*expected_by_page] * 2)
        == [*expected_by_page.values()] * 2
    )
    assert extract_texts(spark, []) == []


def test_training_labels_determine_extracted_blocks(spark):
    training_blocks = build_labelled_blocks(load_example_pages(spark)).withColumn(
        "content", (col("link_density") == 1).cast("int")
    )
    pages = with_conflicting_columns(
        create_local_dataframe(
            spark, [("<a href=x>link</a><p>text", None)], "html string, text string"
        )
    )
    result = extract_main_text(pages, train_block_classifier(training_blocks))
    assert collect_sorted(result, "text") == [("link",)]
    assert_preserves_other_columns(result, pages, "text")
