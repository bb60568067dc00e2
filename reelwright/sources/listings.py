"""Parse stored search-result pages into one row per result item.

Pages are parsed map-side, so the large HTML column is never shuffled. Python only locates
the elements; column expressions interpret their text.
"""

from collections.abc import Callable, Iterator, Mapping
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from reelwright.functions.lists import element_or_empty, join_list
from reelwright.functions.numbers import parse_double
from reelwright.runtime import slice_batches
from reelwright.sources.markup import Selector, to_html, parse_page, text_of

# CSS selectors for a listing page's result items, their details dialogs and their fields.
RESULT_ITEM_SELECTOR = "li.ipc-metadata-list-summary-item"
DIALOG_SELECTOR = "div[role=dialog]"
ITEM_FIELDS = {"votes": "span.ipc-rating-star--voteCount"}
DIALOG_FIELDS = {
    "title": "h3.ipc-title__text.prompt-title-text",
    "facts": "ul[data-testid=btp_ml] li",
    "genres": "ul[data-testid=btp_gl] li.ipc-inline-list__item",
    "rating": "span.ipc-rating-star--rating",
    "plot_summary": "div.sc-65f72df1-2.geapts",
    "director": "div.sc-1582ce06-3.iWfkOS > div:nth-child(1) > ul > li > a",
    "stars": "div.sc-1582ce06-3.iWfkOS > div:nth-child(2) > ul li",
}

# Keep batches small: parsed results use many times more memory as Python objects than in Arrow.
_PAGES_PER_BATCH = 16


def _map_result_items(
    pages: DataFrame,
    selector: Selector,
    parse_item: Callable[[Element], dict],
    ddl: str,
) -> DataFrame:
    """Return one row per result item with page_id, a 1-based pos and the `ddl` columns from `parse_item`."""
    result_type = ArrayType(StructType.fromDDL(ddl))
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in slice_batches(batches, _PAGES_PER_BATCH):
            trees = (parse_page(page.as_py()) for page in html_batch)
            yield pa.array(
                [[parse_item(item) for item in selector.find(tree)] for tree in trees],
                arrow_type,
            )

    return pages.select(
        "page_id", F.posexplode(parse_pages("html")).alias("pos", "item")
    ).select("page_id", (F.col("pos") + 1).alias("pos"), "item.*")


def split_listing(
    pages: DataFrame, item_selector: str = RESULT_ITEM_SELECTOR
) -> DataFrame:
    """Split each page into result items, each with its heading, HTML and a has_dialog flag."""
    heading_selector = Selector("h3")
    dialog_selector = Selector(DIALOG_SELECTOR)

    def parse_item(item: Element) -> dict:
        return {
            "heading": next(map(text_of, heading_selector.find(item)), None),
            "has_dialog": bool(dialog_selector.find(item)),
            "item_html": to_html(item),
        }

    ddl = "heading string, has_dialog boolean, item_html string"
    return _map_result_items(pages, Selector(item_selector), parse_item, ddl)


def extract_texts(
    pages: DataFrame,
    item_fields: Mapping[str, str],
    dialog_fields: Mapping[str, str],
    item_selector: str = RESULT_ITEM_SELECTOR,
) -> DataFrame:
    """Extract the text of every match in each result item or its dialog, as one array column per named selector."""
    dialog_selector = Selector(DIALOG_SELECTOR)
    item_field_selectors = {name: Selector(css) for name, css in item_fields.items()}
    dialog_field_selectors = {
        name: Selector(css) for name, css in dialog_fields.items()
    }

    def find_texts(roots: list[Element], selectors: Mapping[str, Selector]) -> dict:
        return {
            name: [text_of(node) for root in roots for node in css.find(root)]
            for name, css in selectors.items()
        }

    def parse_item(item: Element) -> dict:
        return find_texts([item], item_field_selectors) | find_texts(
            dialog_selector.find(item)[:1], dialog_field_selectors
        )

    ddl = ", ".join(
        f"{name} array<string>"
        for name in [*item_field_selectors, *dialog_field_selectors]
    )
    return _map_result_items(pages, Selector(item_selector), parse_item, ddl)


def extract_records(pages: DataFrame) -> DataFrame:
    """Extract the ten raw film fields from every result that has a title. Missing text becomes ''.

    Year, duration and age rating are identified only by position, so a missing value shifts
    the later ones left. Duplicate pages produce duplicate rows.
    """
    texts = extract_texts(pages, ITEM_FIELDS, DIALOG_FIELDS)
    director = element_or_empty(texts.director, 0)
    return texts.where(F.size("title") > 0).select(
        "page_id",
        "pos",
        element_or_empty(texts.title, 0).alias("title"),
        element_or_empty(texts.facts, 0).alias("year"),
        element_or_empty(texts.facts, 1).alias("duration"),
        element_or_empty(texts.facts, 2).alias("mpaa"),
        join_list(texts.genres).alias("genres"),
        parse_double(element_or_empty(texts.rating, 0)).alias("rating"),
        director.alias("director"),
        join_list(F.array_remove(texts.stars, director)).alias("stars"),
        element_or_empty(texts.plot_summary, 0).alias("plot_summary"),
        element_or_empty(texts.votes, 0).alias("votes"),
    )
