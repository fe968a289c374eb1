"""Parse a web page into text blocks and aggregate statistics per block-element tag path."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML elements that start a text block, are void, or have no reader-visible content.
BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "button iframe label noscript object script select style svg template textarea title".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that a start tag implicitly closes, in order. Any block tag also closes a <p>.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Semantic HTML elements and ARIA roles that mark the boilerplate around an article.
FRAME_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
BOILERPLATE_ROLES = {
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
# Class and id tokens that suggest boilerplate. LAYOUT_WORDS may also describe the page layout.
LAYOUT_WORDS = set("form menu modal nav share sidebar social widget".split())
FRAME_WORDS = LAYOUT_WORDS | set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies dialog foot footer header masthead navbar navigation newsletter notice "
    "popup promo related replies reply sponsor sponsored subscribe".split()
)
# Generic tokens that describe a container's position or contents and carry no topical meaning.
CONTAINER_WORDS = set(
    "area article articles bar block body bottom box button buttons card container content entry "
    "icons inline inner item js leaderboard left links list main media page panel post posts "
    "primary right section signup site slot stories text thread tools top unit user wrap "
    "wrapper".split()
)
# Tokens that mark the article and the main content area that contains it.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
MAIN_WORDS = {"content", "main"}

# Multipliers on an element's ratios when its tag or role declares it boilerplate, when its name is
# purely a boilerplate name, and when its name only contains such a token (e.g. "market-share").
DECLARED, NAMED, HINTED = 1e-4, 1e-3, 0.5

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAMES = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class TagPath:
    """A tag path with a ``weight`` based on its last element and statistics for its direct text."""

    parent: "TagPath | None" = None
    tag: str = ""
    weight: float = 1.0
    may_be_layout: bool = False
    in_article: bool = False
    in_main: bool = False
    elements: int = 0
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    marks: int = 0
    children: dict = field(default_factory=dict)


def _tokenize_attributes(attributes: dict) -> tuple[frozenset[str], ...]:
    """Tokenize each class, id and role, dropping digits and state names so paths ignore them."""
    if not attributes:
        return ()
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    token_lists = map(_NAME_WORDS.findall, _STATE_NAMES.sub("", names).split())
    return tuple(frozenset(map(str.lower, tokens)) for tokens in token_lists if tokens)


def _new_path(
    parent: TagPath, tag: str, names: tuple[frozenset, ...], role: str | None
) -> TagPath:
    tokens = {tag}.union(*names)
    # A header inside an article contains the headline, so it is not boilerplate.
    exempt_tokens = {"header"} if parent.in_article else set()
    hints = (FRAME_WORDS & tokens) - exempt_tokens
    if tag in FRAME_TAGS - exempt_tokens or role in BOILERPLATE_ROLES:
        weight = DECLARED
    elif not hints or tag in HEADING_TAGS:
        weight = 1.0
    else:
        has_boilerplate_name = any(
            name & hints and name - hints <= CONTAINER_WORDS for name in ({tag}, *names)
        )
        weight = NAMED if has_boilerplate_name else HINTED
    in_article = parent.in_article or not ARTICLE_WORDS.isdisjoint(tokens)
    in_main = parent.in_main or not MAIN_WORDS.isdisjoint(tokens)
    may_be_layout = weight > DECLARED and hints <= LAYOUT_WORDS
    return TagPath(parent, tag, weight, may_be_layout, in_article, in_main)


class Page(HTMLParser):
    """Parse a page into tag ``paths`` (parents first) and text ``blocks`` paired with their paths.

    Inline tags never split a block, and extend the path only if they are named as boilerplate.
    """

    def __init__(self, html: str):
        super().__init__()
        self.paths, self.blocks = [TagPath()], []
        self._open = [("", self.paths[0], False)]
        self._depths = {}
        self._parts = {}
        # Truncate long character references: eight digits already exceed the Unicode range, and
        # Python refuses to parse integers with thousands of digits.
        self.feed(
            _LONG_CHAR_REFERENCE.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
            )
        )
        self.close()
        self._end_block()

    def parse_marked_section(self, start, report=True):
        """Treat any markup starting with ``<![`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            for implied_tag in IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1][0] == implied_tag:
                    self.handle_endtag(implied_tag)
        elif tag == "a":
            self.handle_endtag("a")
        _, path, is_skipped = self._open[-1]
        attributes = dict(attrs)
        # Inside code blocks, class names are for syntax highlighting, so ignore them.
        in_code = self._depths.get("code") or self._depths.get("pre")
        if tag in BLOCK_TAGS or attributes and tag not in ("html", "body", "a"):
            path = self._extended(path, tag, {} if in_code else attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (tag, path, is_skipped or tag in SKIPPED_TAGS or bool(is_hidden))
        )

    def handle_endtag(self, tag):
        if depths := self._depths.get(tag):
            depth = depths[-1]
            while len(self._open) > depth:
                closed_tag = self._open.pop()[0]
                self._depths[closed_tag].pop()
                if closed_tag in BLOCK_TAGS:
                    self._end_block()

    def handle_data(self, data):
        _, path, is_skipped = self._open[-1]
        if not is_skipped:
            self._parts.setdefault(path, []).append(data)
            if self._depths.get("a"):
                path.linked += len(" ".join(data.split()))

    def _extended(self, parent: TagPath, tag: str, attributes: dict) -> TagPath:
        child_key = (tag, _tokenize_attributes(attributes), attributes.get("role"))
        if child_key not in parent.children:
            path = _new_path(parent, *child_key)
            if tag not in BLOCK_TAGS and path.weight > NAMED:
                return parent
            parent.children[child_key] = path
            self.paths.append(path)
        parent.children[child_key].elements += 1
        return parent.children[child_key]

    def _end_block(self):
        for path, parts in self._parts.items():
            if text := " ".join("".join(parts).split()):
                path.blocks += 1
                path.characters += len(text)
                path.marks += len(_PUNCTUATION.findall(text))
                self.blocks.append((text, path))
        self._parts = {}
