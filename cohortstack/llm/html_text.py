"""Main text of web pages by consensus on each host's article container.

Every page scores its containers by the text they hold and votes for the path
of the best one, in general form (tags and class names without numbers). The
votes of a host are counted in Spark, and every page of the host is extracted
from the containers on the winning path. Pages whose host agrees on a path
that they lack fall back on their own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold other blocks and so can hold the article.
_CONTAINERS = frozenset("html body main article section div table tbody tr td th center".split())

#: Elements that stand within a line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)

#: Elements that never belong to the article.
_ASIDE = frozenset("head nav header footer aside form button select textarea menu dialog noscript template iframe object svg".split())

#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp".split())

#: Words in class, id or role that mark what is not the article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Those of them for what readers write; it can be longer than the article, in any form of name.
_REPLIES = frozenset("comment comments disqus replies".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)


@dataclass
class _Element:
    tag: str
    path: str
    aside: bool
    container: int
    suspect: int
    paragraph: bool = False


@dataclass
class _Suspect:
    """An element with names that hint at something else than the article."""

    above: int
    names: frozenset[str]
    around: frozenset[str]  # such names of the elements around it
    container: int = 0  # in which it stands
    length: int = 0
    prose: int = 0  # characters in its paragraphs
    article: bool = False  # whether it holds one


@dataclass
class _Container:
    path: str
    parent: int
    tag: str = ""
    own: int = 0  # characters of text directly in it
    prose: int = 0  # those of them in paragraphs
    blocks: list[int] = field(default_factory=list)


def _names(attributes: str) -> list[str]:
    return [name for found in _ATTRIBUTE.finditer(attributes) for name in (found[2] or found[3] or found[4] or "").split()]


@lru_cache(maxsize=1 << 14)
def _words(name: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", name.lower())) - {""}


def _plain(name: str) -> bool:
    """Whether a name says by itself what its element is: ``sidebar``, but not ``has-sidebar``."""
    return _words(name) <= _ASIDE_NAMES or not _words(name).isdisjoint(_REPLIES)


class Page:
    """The text blocks of a page, without menus and the like, and the containers that hold them.

    Names such as ``has-sidebar`` also stand on what surrounds the article, so the
    page is read once to see what the elements with such names hold.
    """

    def __init__(self, html: str):
        self.excluded: set[int] = set()
        self._read(html)
        self.excluded = self._beside_article()
        if self.excluded:
            self._read(html)
            if not self.blocks:  # the names stand around everything
                self.excluded = set()
                self._read(html)

    def _beside_article(self) -> set[int]:
        """The suspects that hold no article and have a plain name, or one whose elements hold no more than half of the other text.

        Paragraphs that stand among those of a text belong to it unless the name is plain.
        """
        for suspect in self.suspects[:0:-1]:
            above = self.suspects[suspect.above]
            above.length += suspect.length
            above.prose += suspect.prose
            above.article |= suspect.article
        held, beside = Counter(), 0
        for suspect in self.suspects[1:]:
            for name in suspect.names - suspect.around:
                held[name] += suspect.length
            if not suspect.article and any(map(_plain, suspect.names)) and not any(map(_plain, suspect.around)):
                beside += suspect.length
        half = (self.suspects[0].length - beside) / 2
        return {
            i
            for i, suspect in enumerate(self.suspects)
            if not suspect.article
            and any(_plain(name) or held[name] <= half and not (suspect.prose and self._tells(suspect.container)) for name in suspect.names)
        }

    def _tells(self, container: int) -> bool:
        """Whether a container within the page has paragraphs of its own."""
        return self.containers[container].prose > 0 and self.containers[container].tag not in ("", "html", "body")

    def _read(self, html: str) -> None:
        self.suspects = [_Suspect(0, frozenset(), frozenset())]
        self.containers = [_Container("", -1)]
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.stack = [_Element("", "", False, 0, 0)]
        at = 0
        while found := _TAG.search(html, at):
            self._add(html[at : found.start()])
            at = found.end()
            if found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                self._close(tag)
            else:
                self._open(tag, found[3] or "")
                if tag in _RAW:
                    end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
        self._add(html[at:])
        self._break()

    def _add(self, text: str) -> None:
        if text and not self.stack[-1].aside:
            self.text.append(text)
            self.suspects[self.stack[-1].suspect].length += len("".join(text.split()))

    def _break(self) -> None:
        """End the current block."""
        block = " ".join(unescape("".join(self.text)).split())
        self.text = []
        if block:
            container = self.stack[-1].container
            self.containers[container].own += len(block)
            if self.stack[-1].paragraph:
                self.containers[container].prose += len(block)
                self.suspects[self.stack[-1].suspect].prose += len(block)
            self.blocks.append((container, block))

    def _open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self._break()
        if tag in _EMPTY or attributes.endswith("/") and tag in ("svg", "path"):
            return
        above = self.stack[-1]
        names = _names(attributes) if attributes else []
        aside = above.aside or tag in _ASIDE or tag in _RAW or bool(attributes and _HIDDEN.search(attributes))
        suspect = above.suspect
        if tag in ("article", "main"):
            self.suspects[suspect].article |= not aside and all(_words(name).isdisjoint(_REPLIES) for name in names)
        elif tag not in ("html", "body") and (hints := frozenset(name for name in names if not _words(name).isdisjoint(_ASIDE_NAMES))):
            outer = self.suspects[suspect]
            around = outer.around if outer.names <= outer.around else outer.around | outer.names
            self.suspects.append(_Suspect(suspect, hints, around, above.container))
            suspect = len(self.suspects) - 1
            aside = aside or suspect in self.excluded
        path, container = above.path, above.container
        if tag in _CONTAINERS:
            path = ">".join([*path.split(">")[-3:], ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names})])])
            self.containers.append(_Container(path, container, tag))
            container = len(self.containers) - 1
        paragraph = tag == "p" or above.paragraph and tag not in _CONTAINERS
        self.stack.append(_Element(tag, path, aside, container, suspect, paragraph))

    def _close(self, tag: str) -> None:
        if tag not in _INLINE:
            self._break()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if tag not in _CONTAINERS and tag not in _ASIDE and self.stack[i].tag in _CONTAINERS | _ASIDE:
                return  # a stray end tag closes nothing outside its container

    def best(self) -> int:
        """The container with the most text, counting text further in for less.

        It is widened to what surrounds it while that has paragraphs of its own or
        the container is a section; an article around it goes first.
        """
        scores = [float(c.own) for c in self.containers]
        for i in range(len(self.containers) - 1, 0, -1):
            scores[self.containers[i].parent] += 0.6 * scores[i]
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        while best > 0:
            above = self.containers[best].parent
            part = self.containers[best].tag == "section" and self.containers[above].tag not in ("", "html", "body")
            if not part and not self._tells(above):
                break
            best = above
        at = best
        while at > 0:
            if re.search(r"(?:^|>)(?:article|main)[^>]*$", self.containers[at].path):
                best = at
            at = self.containers[at].parent
        return best

    def extract(self, path: str | None) -> str:
        """The text of all containers on ``path``, or of the best one if there is none."""
        inside = {i for i, c in enumerate(self.containers) if path is not None and c.path == path} or {self.best()}
        for i, container in enumerate(self.containers):
            if container.parent in inside:
                inside.add(i)
        return " ".join(text for container, text in self.blocks if container in inside)


def host_votes(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of each host vote for; ties go to the first path."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = Page(html or "")
                if page.blocks:
                    key = host, page.containers[page.best()].path
                    votes[key] = votes.get(key, 0) + 1
            yield pa.record_batch(
                [
                    pa.array([host for host, _ in votes], pa.string()),
                    pa.array([path for _, path in votes], pa.string()),
                    pa.array(votes.values(), pa.int64()),
                ],
                ["host", "path", "votes"],
            )

    cast = pages.select("host", F.col("html").cast("string").alias("html")).where(F.col("host").isNotNull())
    counted = cast.mapInArrow(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), F.col("path"))).alias("path"))


def host_of(url: str = "url"):
    """The lower-cased host of an address, without user, port and a leading www; null if there is none."""
    host = F.lower(F.regexp_extract(F.col(url).cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page (url, html), from its whole source.

    Character references are decoded, white space within a block becomes one
    blank, and blocks are joined by one blank. Null or empty sources and pages
    without an article give an empty text; pages without a host use their own
    best container. Equal rows are extracted each.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of().alias("host"))

    def extract(html: pa.Array, path: pa.Array) -> pa.Array:
        both = zip(html.to_pylist(), path.to_pylist(), strict=True)
        return pa.array([Page(source or "").extract(way) for source, way in both], pa.string())

    chosen = rows.join(host_votes(rows), "host", "left")
    return chosen.select("page_id", "url", F.arrow_udf(extract, "string")("html", "path").alias("text"))
