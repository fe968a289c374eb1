"""Extract each date's archive link from a feed's download page."""

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, min_by, regexp_extract_all

from candlelake.functions.dates import format_compact_date, parse_day_first_date

# Substring that identifies the daily bars dataset in a feed's links.
DATASET_TOKEN = "SolieuGD"

_ANCHORS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "anchor_no": pa.int32(),
        "href": pa.string(),
        "link": pa.string(),
    }
)


class _AnchorParser(HTMLParser):
    """HTML parser that collects anchor ``href`` values in document order."""

    # Elements whose content is text, not markup.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.hrefs: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.hrefs.append(
                next((value or "" for name, value in attrs if name == "href"), "")
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)


def _extract_page_links(html: str, page_url: str, token: str) -> Iterator[dict]:
    parser = _AnchorParser()
    parser.feed(html)
    for anchor_index, href in enumerate(parser.hrefs):
        if token not in href:
            continue
        try:
            link = href if href.startswith("http") else urljoin(page_url, href)
        except ValueError:
            continue
        yield {"anchor_no": anchor_index, "href": href, "link": link}


def find_archive_links(pages: DataFrame, token: str = DATASET_TOKEN) -> DataFrame:
    """Return the first cumulative archive link for each page and date.

    A matching link contains ``token`` and ``UptoDDMMYYYY`` and ends in ``.zip``. Pages are
    rebalanced first because they compress into few input splits, and parsing a page costs far more
    than shuffling it.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [
                {"page_id": page["page_id"], **anchor}
                for page in batch.to_pylist()
                for anchor in _extract_page_links(page["html"], page["url"], token)
            ]
            yield pa.RecordBatch.from_pylist(anchors, _ANCHORS_SCHEMA)

    return (
        pages.select("page_id", "url", "html")
        .filter("html != ''")
        .hint("rebalance")
        .mapInArrow(
            extract_anchors, "page_id bigint, anchor_no int, href string, link string"
        )
        .filter(col("link").endswith(".zip"))
        .withColumn(
            "digits", explode(regexp_extract_all("href", lit("Upto([0-9]{8})")))
        )
        .withColumn(
            "date_str", format_compact_date(parse_day_first_date(col("digits")))
        )
        .filter("date_str IS NOT NULL")
        .groupBy("page_id", "date_str")
        .agg(min_by("link", "anchor_no").alias("link"))
    )
