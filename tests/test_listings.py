import html
import re
import sys
from decimal import Decimal

import pytest

from reelwright.plans import ingest
from reelwright.sources import listings
from reelwright.sources.markup import Selector, to_html, parse_page, text_of
from reelwright.sources.store import StoredTable
from reelwright.streaming import backfills
from tests.helpers import (
    assert_same_rows,
    read_records,
    collect_dicts,
    result_item_html,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_catalogue import MOVIES


def select_texts(page, css):
    return [text_of(element) for element in Selector(css).find(parse_page(page))]


def test_selectors():
    page = "<div class='a b'><p>1</p><p id=x>2<span><i>3</i></span></p><div class=a><p>4</p></div></div><p>5"
    assert select_texts(page, "div.a p") == ["1", "23", "4"]
    assert select_texts(page, "div.b.a > p") == ["1", "23"]
    assert select_texts(page, "div>p:nth-child(1)") == ["1", "4"]
    assert select_texts(page, 'p[id="x"] i') == ["3"]
    assert select_texts(page, "p > i") == []
    with pytest.raises(ValueError):
        Selector("p + p")


def test_end_tags_are_implied_but_nested_lists_stay_nested():
    assert select_texts("<ul><li>a<ul><li>b<li>c</ul>d<li>e</span></ul>f", "li") == [
        "abcd",
        "b",
        "c",
        "e",
    ]


# Damaged markup, made up for the test.
@pytest.mark.parametrize(
    ("damage", "text"),
    [
        ("<![ endif]>", ""),
        ("<![foo]>", ""),
        (f"&#{'9' * 5000};", "\ufffd"),
        ("<b>" * 5000, ""),
    ],
    ids=["conditional", "section", "character", "nesting"],
)
def test_damaged_markup_does_not_stop_a_page(damage, text):
    items = Selector("li").find(parse_page(f"<ul><li>a{damage}b<li>c</ul>"))
    assert [text_of(parse_page(to_html(item))) for item in items] == [f"a{text}b", "c"]


def test_markup_survives_a_round_trip():
    (item,) = Selector("li").find(
        parse_page("<li title='\"a\"'>x &lt; y<br>z<!-- gone --></li> after")
    )
    assert to_html(item) == '<li title="&quot;a&quot;">x &lt; y<br>z</li>'


def test_pages_split_into_items(spark, odd_dir):
    items = ingest.split_listing_pages(spark, odd_dir)
    assert collect_sorted_tuples(items.drop("item_html")) == [
        (0, 1, "1. Tom & Jo", True),
        (0, 2, None, False),
        (0, 3, "1. Shifted", True),
        (3, 1, "1. Shifted", True),
        (3, 2, "1. Film 0", True),
        (3, 3, "1.", True),
    ]
    for item in items.filter("has_dialog").collect():
        assert select_texts(item.item_html, "li > h3") == [item.heading]


def test_fields_of_odd_items(spark, odd_dir):
    assert collect_sorted_tuples(
        ingest.extract_film_fields(spark, odd_dir).filter("page_id = 0")
    ) == [
        (
            0,
            1,
            "Tom & Jo",
            "2020",
            "1h 30min",
            "R",
            "Drama, War",
            7.5,
            "Dee",
            "Eve, Sam",
            "A plot",
            "10",
        ),
        (
            0,
            3,
            "Shifted",
            "2021",
            "Unrated",
            "",
            "Drama",
            None,
            "Dee",
            "Sam",
            "two lines end",
            "(1.2K)",
        ),
    ]


def scrape_with_regex(page):
    """The records of a well-formed sample page, found without building a tree."""

    def plain(markup):
        return " ".join(html.unescape(re.sub("<[^>]*>", "", markup)).split())

    def first(pattern, markup):
        return next(iter(re.findall(pattern, markup, re.S)), "")

    def entries(markup, tag="li[^>]*"):
        return [
            plain(entry) for entry in re.findall(f"<{tag}>(.*?)</li>", markup, re.S)
        ]

    body = re.sub("<script>.*?</script>|<!--.*?-->", "", page["html"] or "", flags=re.S)
    for pos, item in enumerate(
        re.split('<li class="[^"]*ipc-metadata-list-summary-item">', body)[1:], 1
    ):
        dialog = item.partition('role="dialog"')[2]
        if "prompt-title-text" in dialog:
            facts = [*entries(first('"btp_ml"(.*?)</ul>', dialog)), "", "", ""]
            credits = [
                *map(
                    entries,
                    re.findall("<ul>(.*?)</ul>", dialog.partition("iWfkOS")[2], re.S),
                ),
                [],
                [],
            ]
            director, rating = [*credits[0], ""][0], plain(
                first('--rating">(.*?)</span>', dialog)
            )
            yield {
                "page_id": page["page_id"],
                "pos": pos,
                "title": plain(first("prompt-title-text[^>]*>(.*?)</h3>", dialog)),
                **dict(zip(("year", "duration", "mpaa"), facts)),
                "genres": ", ".join(
                    entries(first('"btp_gl"(.*?)</ul>', dialog), 'li[^>]*__item"')
                ),
                "rating": float(rating) if re.fullmatch(r"[\d.]+", rating) else None,
                "director": director,
                "stars": ", ".join(star for star in credits[1] if star != director),
                "plot_summary": plain(first('geapts">(.*?)</div>', dialog)),
                "votes": plain(first('--voteCount">(.*?)</span>', item)),
            }


def sample_records(sample_dir):
    pages = {
        page["page_id"]: page for page in read_records(sample_dir, "listing_pages")
    }
    return [
        record
        for page_id in sorted(pages)
        for record in scrape_with_regex(pages[page_id])
    ]


def test_fields_of_the_sample_pages(spark, sample_dir):
    assert_same_rows(
        collect_dicts(ingest.extract_film_fields(spark, sample_dir)),
        sample_records(sample_dir),
    )


def test_the_first_result_of_each_unseen_title_is_staged(spark, sample_dir):
    firsts = {
        record["title"]: (record["page_id"], record["pos"])
        for record in reversed(sample_records(sample_dir))
    }
    known = {film["title"] for film in read_records(sample_dir, "movies")}
    staged = ingest.crawl_to_staging(spark, sample_dir).select(
        "title", "page_id", "pos"
    )
    assert collect_sorted_tuples(staged) == sorted(
        (title, *place) for title, place in firsts.items() if title not in known
    )


def test_crawling_twice_stages_nothing_twice(spark, odd_dir, out_dir):
    # The pages' other two titles, '' and 'Film 0', are staged already.
    for _ in range(2):
        staged = ingest.crawl_to_staging(spark, odd_dir, out_dir).select(
            "title", "page_id", "year", "rating", "votes"
        )
        assert collect_sorted_tuples(staged) == [
            ("Shifted", 0, 2021, None, None),
            ("Tom & Jo", 0, 2020, Decimal("7.5"), 10),
        ]
    assert StoredTable(spark, f"{out_dir}/staging").read().count() == len(MOVIES) + 2


@pytest.mark.parametrize(
    "job",
    [
        ingest.split_listing_pages,
        ingest.extract_film_fields,
        ingest.crawl_to_staging,
        backfills.stream_pages_to_catalogue,
    ],
    ids=lambda job: job.__name__,
)
def test_thousands_of_unclosed_tags_lose_no_film(spark, tmp_path_factory, job):
    def rows(opening):
        page = {
            "page_id": 1,
            "html": f"<body>{opening}<ul>{result_item_html('One')}{result_item_html('Two')}</ul>",
        }
        return collect_sorted_tuples(
            job(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("pages"), listing_pages=[page], movies=[]
                ),
            )
        )

    plain = rows("")
    assert len(plain) == 2 and rows("<font>" * 5000) == plain


def test_a_deeply_nested_item_is_written_out_whole():
    (item,) = Selector("li").find(
        parse_page("<li>" + "<b>" * 50_000 + "a &amp; b" + "</i>" * 50_000)
    )
    assert (
        to_html(item)
        == "<li>" + "<b>" * 50_000 + "a &amp; b" + "</b>" * 50_000 + "</li>"
    )


def test_only_a_few_pages_results_are_held_as_python_objects(spark):
    pages = spark.range(0, 500, 1, 1).selectExpr(
        "id AS page_id", "concat('<li>', id, '</li>') AS html"
    )
    marker = []

    def describe(item):
        return {
            "number": int(text_of(item)),
            "held": sys.getrefcount(marker),
            "marker": marker,
        }

    found = collect_dicts(
        listings._map_result_items(
            pages, Selector("li"), describe, "number bigint, held bigint"
        )
    )
    assert [(row["page_id"], row["number"]) for row in found] == [
        (page, page) for page in range(500)
    ]
    assert max(row["held"] for row in found) < 50
