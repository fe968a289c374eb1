"""The main text of web pages, chosen by tag-path ratios.

An article's paragraphs share a path from the root, and that path holds more text and more
punctuation per node than those of menus and notices (Wu et al., "Web News Extraction via Path
Ratios", CIKM 2013). Tags and names only weigh these ratios. Pages are independent of each other, so
nothing is shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    explode,
    sqrt,
    transform,
    when,
)

from candlelake.llm.frames import Batches, text_or_empty, split_batches_by_text_size
from candlelake.llm.tag_paths import HEADING_TAGS, HINTED, NAMED, Page, TagPath

# Elements that, standing alone, hold a text of their own instead of one paragraph of a text.
CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}

# The factors on the ratios of a marked article, a marked main part, and a heading.
ARTICLE_WEIGHT = 10.0
MAIN_WEIGHT = 3.0
HEADING_WEIGHT = 1.75
# The share of a ratio that smoothing passes on per level, outside a marked article.
UPWARD, DOWNWARD = 0.3, 0.8
# A path with more than this share of its text in links is a list of links.
LINK_DENSITY_THRESHOLD = 0.7

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "length": pa.float64(),
        "marks": pa.float64(),
        "heading": pa.bool_(),
    }
)

_PathScores = dict[TagPath, float]


def _path_ratio(path: TagPath, total: float) -> float:
    """The geometric mean of a path's total and its total per block."""
    return (
        ARTICLE_WEIGHT**path.in_article
        * MAIN_WEIGHT**path.in_main
        * total
        / path.blocks**0.5
    )


def _find_layout_wrappers(paths: list[TagPath]) -> set[TagPath]:
    """Paths with a name such as "sidebar" or "form" that lay out the page instead of framing it.

    They hold a declared article or, where the page marks none, most of its text.
    """
    articles = {path: path.tag in ("article", "main") for path in paths}
    text = {path: path.characters - path.linked for path in paths}
    for path in reversed(paths[1:]):
        articles[path.parent] |= (
            articles[path] or path.in_article and not path.parent.in_article
        )
        text[path.parent] += text[path]
    return {
        path
        for path in paths
        if path.may_be_layout
        and (articles[path] if articles[paths[0]] else 2 * text[path] > text[paths[0]])
        and sum(child.elements for child in path.children.values()) + articles[path] > 1
    }


def _path_weights(paths: list[TagPath], layout: set[TagPath]) -> _PathScores:
    """The least weight on the way to each path, not counting ``layout`` or what encloses a main."""
    weights = {None: 1.0}
    for path in paths:
        own = 1.0 if path in layout else path.weight
        weights[path] = 1.0 if path.tag == "main" else min(weights[path.parent], own)
    return weights


def _smooth_ratios(
    paths: list[TagPath], ratios: _PathScores, weights: _PathScores
) -> _PathScores:
    """Each path's weighted ratio, shared with the paths near it in the tree.

    Sharing lifts an article's headings, lists and quotes to the level of its paragraphs. The root
    passes nothing on to the boxes into which the page is divided.
    """
    own = {path: ratios.get(path, 0.0) * weights[path] for path in paths}
    smooth = own.copy()
    for path in reversed(paths[1:]):
        share = 1.0 if path.parent.in_article else UPWARD
        is_box = path.tag in CONTAINER_TAGS and path.elements == 1
        passed = max(share * smooth[path], 0.0 if is_box else own[path])
        smooth[path.parent] = max(smooth[path.parent], passed)
    for path in paths[1:]:
        if path.parent is not paths[0] or path.tag not in CONTAINER_TAGS:
            share = 1.0 if path.parent.in_article else DOWNWARD
            share = min(share, weights[path] / weights[path.parent])
            smooth[path] = max(smooth[path], share * smooth[path.parent])
    return smooth


def _score_blocks(html: str) -> list[tuple[str, float, float, bool]]:
    """The blocks of prose and the headings, with their smoothed text and punctuation ratios."""
    page = Page(html)
    prose = [
        path
        for path in page.paths
        if path.linked < LINK_DENSITY_THRESHOLD * path.characters
    ]
    if not prose:
        return []
    length = {path: _path_ratio(path, path.characters - path.linked) for path in prose}
    marks = {path: _path_ratio(path, path.marks + 1) for path in prose}
    layout = _find_layout_wrappers(page.paths)
    weights = _path_weights(page.paths, layout)
    best = max(prose, key=lambda path: weights[path] ** 2 * length[path] * marks[path])
    # A page whose best text is a frame has no article.
    if weights[best] < (NAMED if best.in_article else HINTED):
        return []

    # Whatever encloses the best path is the page's layout, however it is named.
    while best:
        layout.add(best)
        best = best.parent
    weights = _path_weights(page.paths, layout)
    smooth = [_smooth_ratios(page.paths, ratios, weights) for ratios in (length, marks)]
    return [
        (text, smooth[0][path], smooth[1][path], path.tag in HEADING_TAGS)
        for text, path in page.blocks
        if path in length or path.tag in HEADING_TAGS
    ]


def _fused_ratio(block: Column) -> Column:
    return sqrt(block["length"] * block["marks"])


def _meets_threshold(block: Column) -> Column:
    return _fused_ratio(block) * when(block["heading"], HEADING_WEIGHT).otherwise(
        1
    ) >= col("least")


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    A path is content if its fused ratio is at least ``threshold`` times the page's best, so tied
    paths all stay. Its blocks are joined in page order by line feeds, with character references
    decoded and white space reduced to single spaces. A ``br`` ends a block.

    Null or empty ``html``, or a page without content, gives the empty text. Broken markup never
    fails: an unknown declaration is a comment, a reference beyond Unicode is U+FFFD, and reading
    goes on after both. Pages of any length or depth are read whole. Null ids and addresses and
    repeated rows pass through, no rows give no result, and other columns are ignored.
    """

    def measure(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, "html"):
            blocks = [_score_blocks(html) for html in batch["html"].to_pylist()]
            measured = pa.array(blocks, pa.list_(_BLOCK_TYPE))
            yield batch.drop_columns("html").append_column("blocks", measured)

    measured = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), text_or_empty("html")
    ).mapInArrow(
        measure,
        "page_id long, url string, "
        "blocks array<struct<text: string, length: double, marks: double, heading: boolean>>",
    )
    least = threshold * array_max(transform("blocks", _fused_ratio))
    content = F.filter("blocks", _meets_threshold)
    return (
        # As a generator's output, the bound is computed once per page instead of once per block.
        measured.withColumn("least", explode(array(least)))
        .select("page_id", "url", array_join(content["text"], "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
