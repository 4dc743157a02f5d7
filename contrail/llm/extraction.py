"""Main text of web pages, by boosted trees over the features of the page's elements.

The trees are trained on pages that mark their article with ``article`` or
``main``. Their texts are set anew in many layouts, with the article in other
elements and with menus, adverts, notices, forms and comments around and inside
it, so that the trees learn from attribute words, text density and position
too, and not from one layout. An element that is left out takes all below it
along: the most likely choice under this rule is found from the leaves up.
"""

from __future__ import annotations

import random
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.boosting import BoostedTrees
from contrail.llm.dom import Page, features, parse
from contrail.llm.tables import first_by_hash, read_columns
from contrail.llm.words import text_bytes

#: Bound of the training sample, and layouts made of it, however many pages it has.
MAX_PAGES, LAYOUTS = 300, 1200
#: Samples of fewer articles are filled up with articles of SENTENCES.
MIN_ARTICLES = 100
MAX_SAMPLE_CHARS = 20_000
SEED = 5
KEPT = "data-kept"

ARTICLE_WRAPS = ["article", "main", "div class=content", "div id=main-content", "div class=post-body", "div class=entry", "section class=story", "div class=article-text", "div", "td", "section"]
OTHER_WRAPS = {
    "links": ["nav", "div class=menu", "ul class=nav", "div id=navigation", "div class=breadcrumbs", "header", "div class=related-posts", "div class=sidebar", "aside", "ul class=pagination", "div class=social-share", "div class=tags"],
    "line": ["footer", "div id=footer", "div class=copyright", "div class=ad", "div class=advert", "div class=banner", "div class=sponsored", "div class=cookie-notice", "div class=alert", "div class=notice", "header", "div class=site-header", "div class=promo", "aside"],
    "form": ["form", "form class=search", "div class=newsletter", "div class=login-form", "div class=subscribe"],
    "text": ["div class=comments", "section id=comments", "div class=comment-list", "div class=reviews", "aside class=sidebar", "div class=related", "div class=teaser", "ol class=commentlist", "div class=ad"],
}

#: Sentences of built-in articles; the trees see their length and stops, not their words.
SENTENCES = """The bridge was closed for three days.
After the storm, the crews checked every cable, every joint and every lamp before the first cars could cross again.
Nobody was hurt.
"We had planned for this," the engineer said, "but not for all of it at once."
The town paid for the work from its own funds, and the county added a loan that runs for ten years.
Most of the water comes from the hills north of the lake.
In spring the snow melts, the streams rise, and the lower fields are under water for a week or two.
Farmers know this and sow late.
The museum shows tools, maps and letters from the years when the railway was built.
Visitors can try the old signals, which still work.
A second room, opened last year, tells how the families of the workers lived, what they ate and what they earned.
Cut the onions, fry them slowly in butter, and add the flour when they are soft.
Stir well.
The sauce should be smooth, not too thick, and it needs more salt than you might think.
Researchers counted the birds at forty places along the coast, twice a day, from March to October.
They found fewer terns than ten years before, but more gulls.
Why the numbers changed is not clear, and the authors warn against quick answers.
The second half began with a surprise, as the home side changed its goalkeeper and both wings.
It did not help.
To install the program, unpack the archive, open the folder and run the script that fits your system.
If it stops with an error, the log in the same folder names the step that failed.
She wrote her first novel at night, at the kitchen table, while her children slept.
It took six years, two publishers refused it, and the third printed only five hundred copies.
Today it is read in schools.""".split("\n")
HEADINGS = "What happened|The long way back|Results|How it works|A small town and its river|Before you start|Open questions|Notes from the coast".split("|")
OTHER_TEXTS = """Home|About us|Contact|All rights reserved.|News|Sport|Culture|Sign in|Create an account|Search this site|Terms of use|Privacy policy|Help and support|Next page|Previous
Share this page with your friends|Subscribe to our newsletter and get the best stories every week.|We use cookies to improve your visit. By going on you accept them.|Read more|Most read today
Copyright 2020 by the publisher. No part of this site may be copied without permission.|Save up to half on selected shoes, bags and coats, this weekend only!|You might also like|Leave a reply
Great article, thank you! I had the same problem last year and found no help anywhere.|I do not agree. The numbers in the second part are wrong, as others have said here before.|Posted in Travel|3 comments
Ten places to see before the summer ends|Why this small phone beats the big ones|The new season starts on Friday: all dates, teams and channels|Follow us|Advertisement|Back to top""".replace("\n", "|").split("|")


def _element(wrap: str, inside: str) -> str:
    tag, _, attribute = wrap.partition(" ")
    name, _, value = attribute.partition("=")
    return f'<{tag} {name}="{value}">{inside}</{tag}>' if attribute else f"<{tag}>{inside}</{tag}>"


def make_layout(texts: list[str], others: list[str], rng: random.Random) -> str:
    """A page around an article of ``texts``; ``others`` fill the parts that are not the article."""

    def other() -> str:
        kind = rng.choice(["links", "links", "line", "line", "form", "text"])
        words = lambda n: escape(" ".join(rng.choice(others).split()[:n]))
        if kind == "links":
            items = [f'<a href="#">{words(rng.randint(1, 4))}</a>' for _ in range(rng.randint(2, 8))]
            inside = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)
        elif kind == "line":
            inside = words(rng.randint(2, 25))
            inside = f"<p>{inside}</p>" if rng.random() < 0.4 else inside
        elif kind == "form":
            inside = f"<label>{words(3)}</label><input name=q><button>{words(2)}</button>"
        else:
            inside = "".join(_element(rng.choice(["p", "div", "li", "div class=comment"]), words(60)) for _ in range(rng.randint(1, 4)))
        return _element(rng.choice(OTHER_WRAPS[kind]), inside)

    parts = []
    for i, text in enumerate(texts):
        tag = "h1" if not i and rng.random() < 0.7 else rng.choice(["p"] * 12 + ["h2", "blockquote", "li", "div", "pre"])
        parts.append(f"<{tag} class={KEPT}>{escape(text)}</{tag}>")
    for _ in range(rng.choice([0, 0, 1, 2])):
        parts.insert(rng.randint(0, len(parts)), other())
    article = _element(rng.choice(ARTICLE_WRAPS), "".join(parts))
    for _ in range(rng.choice([0, 0, 1, 2])):
        article = _element(rng.choice(["div", "div class=container", "div id=page", "section", "div class=row"]), "".join(other() for _ in range(rng.randint(0, 2))) + article + "".join(other() for _ in range(rng.randint(0, 2))))
    return "<body>" + "".join(other() for _ in range(rng.randint(0, 4))) + article + "".join(other() for _ in range(rng.randint(0, 4))) + "</body>"


def _labelled(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features, and whether an element holds text of the article."""
    keep = np.zeros(len(page.tags), bool)
    for i in range(len(keep) - 1, -1, -1):
        if page.attributes[i] == KEPT:
            page.attributes[i], keep[i] = "", True
        if keep[i] and i:
            keep[page.parents[i]] = True
    return features(page), keep


def _made_article(rng: random.Random) -> list[str]:
    """A heading and paragraphs of SENTENCES."""
    return [rng.choice(HEADINGS), *(" ".join(rng.choices(SENTENCES, k=rng.randint(1, 7))) for _ in range(rng.randint(1, 15)))]


def fit_extractor(sample: list[str]) -> BoostedTrees:
    """Fit on LAYOUTS pages made of the articles and other texts of ``sample``, html that marks its article, and of built-in ones if these are few."""
    articles, others = [], list(OTHER_TEXTS)
    for html in sample:
        page = parse(html)
        inside = [tag in ("article", "main") for tag in page.tags]
        for i in range(1, len(inside)):
            inside[i] = (inside[i] or inside[page.parents[i]]) and page.tags[i] not in ("nav", "aside", "footer", "form")
        if article := [text for holder, text in page.blocks if inside[holder]]:
            articles.append(article)
        others += [text for holder, text in page.blocks if not inside[holder]]
    rng = random.Random(SEED)
    articles += [_made_article(rng) for _ in range(MIN_ARTICLES - len(articles))]
    others += [article[-1] for article in articles]
    rows = [_labelled(parse(make_layout(articles[k % len(articles)], others, rng))) for k in range(LAYOUTS)]
    return BoostedTrees().fit(np.vstack([x for x, _ in rows]), np.concatenate([y for _, y in rows]).astype(float))


def train_extractor(pages: DataFrame) -> BoostedTrees:
    """Fit on at most MAX_PAGES pages of ``pages(page_id, html)`` that mark their article; text beyond MAX_SAMPLE_CHARS is not sampled."""
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= MAX_SAMPLE_CHARS))
    return fit_extractor([r["html"] for r in first_by_hash(marked, F.xxhash64("page_id"), MAX_PAGES, "html").select("html").collect()])


def decode(page: Page, margin: np.ndarray) -> list[bool]:
    """Which elements stay: the likeliest choice in which nothing stays below an element that goes."""
    stay = -np.logaddexp(0, -margin)
    go = -np.logaddexp(0, margin)
    stay, go = stay.tolist(), go.tolist()
    for i in range(len(stay) - 1, 0, -1):
        stay[page.parents[i]] += max(stay[i], go[i])
        go[page.parents[i]] += go[i]
    kept = [stay[0] >= go[0]]
    for i in range(1, len(stay)):
        kept.append(kept[page.parents[i]] and stay[i] >= go[i])
    return kept


def main_text(text: Column, trees: BoostedTrees) -> Column:
    """The main text of an html column: blocks in page order, joined by one space."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(pages), 200):
            parsed = [parse((html or b"").decode()) for html in text_bytes(pages.slice(start, 200))]
            margins = trees.margin(np.vstack([features(page) for page in parsed]))
            for page, margin in zip(parsed, np.split(margins, np.cumsum([len(p.tags) for p in parsed])[:-1])):
                kept = decode(page, margin)
                out.append(" ".join(text for holder, text in page.blocks if kept[holder]))
        return pa.array(out, pa.string())

    return of(text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``; null and empty html give an empty text."""
    text = main_text(F.col("html"), train_extractor(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_columns(spark, root, "pages", "page_id", "url", "html"))
