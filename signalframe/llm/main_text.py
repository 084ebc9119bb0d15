"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tags and texts.  Streams of one host are aligned step by
step into one pattern without alternatives: texts become slots, runs of equal
parts become repeated groups, and parts that some pages lack become optional.
Every part carries its place, the elements around it, so only parts at the same
place are aligned, an element that some pages lack stays whole, and a text fills
the slot at its own place.

A text that stands at the same place on nearly all pages of a host belongs to the
template and fills no slot; headings in articles are kept.  Slots in navigation,
forms and the like are left out, and so are those in parts that a class, id or role names as
advertising, comment or similar.  The pattern overrules such names: where an article's
other slots hold nothing but headings, the named parts that every page has are its text.  A
page's main text is what fills the slots in an article, or the other slots where
its layout has none filled in an article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.scratch import written

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[^<]+|<", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr img input link meta param source track".split())
#: Elements that an opening tag closes: an open paragraph by any block, an item by its like.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements and words in class, id or role that mark parts beside the main text.
_BESIDE = frozenset("head title nav header footer aside form button select menu dialog figcaption".split())
_BESIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header legal masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split())
#: First words of a class that tell something about a part, not what it is: ``has-sidebar``, ``category-social``.
_ABOUT = frozenset("category format has hide is no not post show status tag type with without".split())
_MAIN = frozenset(["article", "main"])
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
SALTS = 64
LONGEST_GROUP = 12
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.9
"""A text is template text from this many different pages on, and this share of those with a text at its place."""


def _named_beside(attributes: str) -> str:
    """The word for parts beside the main text that a class, id or role begins or ends with, if any."""
    for match in _NAMED.findall(attributes):
        for name in "".join(match).lower().split():
            said = re.findall(r"[a-z]+", name)
            if said and said[0] not in _ABOUT:
                for word in (said[0], said[-1]):
                    if word in _BESIDE_WORDS:
                        return word
    return ""


def _label(name: str, attributes: str) -> str:
    """A tag, marked ``.beside`` if it is made for parts beside the main text, or with the word of its class, id or role that says so.

    Other words often differ between the pages of a host and are left out.
    """
    if name in _BESIDE:
        return name + ".beside"
    word = _named_beside(attributes) if "=" in attributes and name not in ("html", "body") else ""
    return f"{name}.{word}" if word else name


@lru_cache(1 << 16)
def _within(place: str, label: str) -> str:
    """The place inside an element at ``place``: two letters for its kind and a hash of all labels around.

    The first letter is ``a`` in an article, else ``o``.  The second is ``x`` in an element beside the main text,
    ``n`` in a part named so, ``h`` in a heading, else ``-``.  An article begins anew: names
    count for it only inside another article or a part that is beside the main text already.
    """
    name, _, mark = label.partition(".")
    area, kind = place[:2]
    if name in _MAIN and area == "o" and (kind in "-h" or not mark):
        area, kind = "a", "-"
    else:
        own = "x" if mark == "beside" else "n" if mark else "h" if name in _HEADINGS else "-"
        kind = max(kind, own, key="-hnx".index)
    return area + kind + blake2b(f"{place}/{label}".encode(), digest_size=8).hexdigest()


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """``("<", label)``, ``(">", label)`` and ``("#", text)``; tags inside a block are left out, missing ends are added."""
    stack: list[str] = []
    text: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        value = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if value:
            yield "#", value

    for match in _TOKEN.finditer(page):
        name = (match[3] or "").lower()
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                text.append(match[0])
        elif name == "br":
            text.append(" ")
        elif name in _INLINE:
            continue
        else:
            yield from block()
            if name in _VOID:
                continue
            if match[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == name), None)
            else:
                closed = _CLOSES.get(name, {"p"})
                depth = len(stack)
                while depth and stack[depth - 1].split(".")[0] in closed:
                    depth -= 1
            while depth is not None and len(stack) > depth:
                yield ">", stack.pop()
            if not match[2]:
                stack.append(_label(name, match[4]))
                yield "<", stack[-1]
    yield from block()
    while stack:
        yield ">", stack.pop()


def placed(page: str) -> Iterator[tuple[str, str, str]]:
    """The tokens of a page with their places; that of a tag is the place inside its element."""
    places = ["o-"]
    for kind, value in tokens(page):
        if kind == "<":
            places.append(_within(places[-1], value))
        yield kind, places[-1], value
        if kind == ">":
            places.pop()


def folded(items: list) -> list:
    """Equal neighbouring runs of items as one repeated group ``["+", items]``, short runs first."""
    for size in range(1, LONGEST_GROUP + 1):
        out, at = [], 0
        while at < len(items):
            run, end = items[at : at + size], at + size
            body = run[0][1] if size == 1 and isinstance(run[0], list) else run
            while items[end : end + size] == run:
                end += size
            if end > at + size and (size > 1 or run[0][0] != "#"):
                out.append(["+", body])
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def skeleton(page: str) -> list:
    """The pattern of one page.  An element that holds one text counts as a group, as another page may repeat it."""
    stream = [kind + place for kind, place, _ in placed(page)]
    items, at = [], 0
    while at < len(stream):
        if stream[at][0] == "<" and stream[at + 1 : at + 3] == ["#" + stream[at][1:], ">" + stream[at][1:]]:
            items.append(["+", stream[at : at + 3]])
            at += 3
        else:
            items.append(stream[at])
            at += 1
    return folded(items)


def aligned(a: list, b: list) -> list:
    """The pattern that covers both: what only one of them has becomes an optional group ``["?", items]``."""
    def core(pattern: list) -> list[tuple[str, bool]]:
        return [(json.dumps(x), optional) for item in pattern for optional in [item[0] == "?" and isinstance(item, list)]
                for x in (item[1] if optional else [item])]

    left, right = core(a), core(b)
    out: list[tuple[str, bool]] = []
    for kind, i, j, k, n in SequenceMatcher(None, [x for x, _ in left], [x for x, _ in right], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [(x, p or q) for (x, p), (_, q) in zip(left[i:j], right[k:n])]
        else:
            out += [(x, True) for x, _ in left[i:j] + right[k:n]]
    pattern: list = []
    for x, optional in out:
        if optional and pattern and isinstance(pattern[-1], list) and pattern[-1][0] == "?":
            pattern[-1][1].append(json.loads(x))
        else:
            pattern.append(["?", [json.loads(x)]] if optional else json.loads(x))
    return pattern


def main_slots(pattern: list) -> set[str]:
    """The places of the pattern's text slots that take main text."""
    slots, always = set(), set()
    todo = [(pattern, False)]
    while todo:
        items, optional = todo.pop()
        for item in items:
            if isinstance(item, list):
                todo.append((item[1], optional or item[0] == "?"))
            elif item[0] == "#":
                slots.add(item[1:])
                if not optional:
                    always.add(item[1:])
    chosen = {place for place in slots if place[1] in "-h"}
    if not any(place.startswith("a-") for place in chosen):
        chosen |= {place for place in always if place.startswith("an")}
    return chosen


def _text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def filled(page: str, slots: set[str], template: set[tuple[str, int]] = frozenset()) -> str:
    """The texts of a page that fill slots in an article, or the other slots if none does, joined by spaces."""
    found: dict[str, list[str]] = {"a": [], "o": []}
    for kind, place, value in placed(page):
        if kind == "#" and place in slots and not (template and (place, _text_key(value)) in template):
            found[place[0]].append(value)
    return " ".join(found["a"] or found["o"])


def _merged(pdf: pd.DataFrame) -> pd.DataFrame:
    patterns = sorted(set(pdf["pattern"]), key=lambda p: (len(p), p))
    pattern = json.loads(patterns[0])
    for other in patterns[1:]:
        pattern = aligned(pattern, json.loads(other))
    return pd.DataFrame({"host": [pdf["host"].iloc[0]], "pattern": [json.dumps(pattern)]})


def _parts(pages: DataFrame) -> DataFrame:
    """What the wrappers are made of: skeletons as ``pattern``, and per text its ``place``, its key and that of the page's ``content``.

    Copies of one content count as one page.  Articles are copies if their longest texts are equal, other pages if all are.
    """

    def read(batches):
        for batch in batches:
            made = set()
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                made.add((host, json.dumps(skeleton(page or "")), None, None, None))
                texts = [(place, value) for kind, place, value in placed(page or "") if kind == "#" and place[1] in "-hn"]
                article = max((value for place, value in texts if place[0] == "a"), key=lambda v: (len(v), v), default="")
                content = {"a": _text_key(article), "o": _text_key("\n".join(value for place, value in texts if place[0] == "o"))}
                made.update((host, None, place, _text_key(value), content[place[0]]) for place, value in texts if place[:2] != "ah")
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*made), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    ["host", "pattern", "place", "text", "content"])

    return pages.select("host", "html").mapInArrow(read, "host string, pattern string, place string, text long, content long")


def template_texts(parts: DataFrame) -> DataFrame:
    """Per host the texts that nearly all its pages have at one place, about as many as one page holds at most."""
    seen = parts.where("place is not null").select("host", "place", "text", "content").distinct()
    texts = seen.groupBy("host", "place", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    pages = seen.select("host", "place", "content").distinct().groupBy("host", "place").agg(F.count(F.lit(1)).alias("pages"))
    same = texts.join(pages, ["host", "place"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return same.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("place", "text")))).alias("template"))


def wrappers(pages: DataFrame) -> DataFrame:
    """One ``pattern`` and its ``template`` texts per host, from all its pages.

    Equal skeletons count once, and a host's others are merged in shares first.
    """
    parts = written(_parts(pages), "page_parts")
    seen = parts.where("pattern is not null").select("host", "pattern").distinct()
    shares = seen.groupBy("host", F.pmod(F.xxhash64("pattern"), F.lit(SALTS))).applyInPandas(_merged, "host string, pattern string")
    patterns = shares.groupBy("host").applyInPandas(_merged, "host string, pattern string")
    return patterns.join(template_texts(parts), "host", "left")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    Null or empty pages, and pages without main text, give an empty text.  Pages
    without a host in their ``url`` share one wrapper.  Repeated rows give a row each.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    patterns = written(wrappers(pages), "wrappers")

    def fill(batches):
        known: dict[tuple[str, str | None], tuple[set, set]] = {}
        for batch in batches:
            texts = []
            for page, *wrapper in zip(*(batch.column(c).to_pylist() for c in ("html", "pattern", "template"))):
                wrapper = tuple(wrapper)
                if wrapper not in known:
                    known[wrapper] = main_slots(json.loads(wrapper[0])), {(t["place"], t["text"]) for t in json.loads(wrapper[1] or "[]")}
                texts.append(filled(page or "", *known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.join(patterns, "host").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "pattern", "template").mapInArrow(
        fill, "page_id long, url string, text string, n_chars long")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet"))
