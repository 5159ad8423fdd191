"""Labelled pages for training extraction weights: ``html``, ``content_start``, ``content_end``.

Both offsets are zero-based and measured in code points. ``content_end`` is exclusive.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, instr, lit, position


def select_self_labelled_pages(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one ``article`` element and use its span as the label."""
    html_col = col("html")
    start = instr(html_col, "<article")
    end = instr(html_col, "</article>")
    has_one_article = (
        (start > 0)
        & (end > start)
        & (position(lit("<article"), html_col, start + 1) == 0)
    )
    return pages.filter(has_one_article).select(
        html_col, (start - 1).alias("content_start"), (end - 1).alias("content_end")
    )


def generate_layout_examples(
    spark: SparkSession, count: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages in common layouts, most of them without semantic markup.

    Self-labelled pages only cover the easy cases. These provide training data for the rest.
    """
    generator = _LayoutGenerator(random.Random(seed))
    rows = []
    for before, content, after in (generator.page() for _ in range(count)):
        bounds = {"content_start": len(before), "content_end": len(before + content)}
        rows.append({"html": before + content + after, **bounds})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _LayoutGenerator:
    """Generate random HTML fragments. Only word counts matter, so every word is a placeholder."""

    def __init__(self, rng: random.Random) -> None:
        self._pick = rng.choice
        self._between = rng.randint

    def page(self) -> tuple[str, str, str]:
        tag = self._pick(
            ["div", "div", "div", "section", "td", "main", "article", "article"]
        )
        sibling_tag = "td" if tag == "td" else "div"
        wrapper = (
            ("<table><tr>", "</tr></table>") if tag == "td" else ("<div>", "</div>")
        )
        opening, closing = self._pick([wrapper, wrapper, ("", "")])
        before = [self._boilerplate(sibling_tag) for _ in range(self._between(1, 3))]
        after = [self._boilerplate(sibling_tag) for _ in range(self._between(1, 4))]
        article = self._article()
        if tag == "main" or (tag == "article" and "<h1>" in article):
            # Train the model to trust semantic markup even when long comments follow the content.
            after.insert(0, self._pick(["", self._several("<p>{}</p>", 20, 300)]))
        trailing_links = self._pick(["", "", "", self._links()])
        return (
            f"<html><body>{opening}{''.join(before)}<{tag}>",
            article,
            f"{trailing_links}</{tag}>{''.join(after)}{closing}</body></html>",
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["word"] * self._between(min_words, max_words))

    def _several(self, template: str, min_words: int, max_words: int) -> str:
        count = self._between(2, 6)
        return "".join(
            template.format(self._words(min_words, max_words)) for _ in range(count)
        )

    def _links(self) -> str:
        link_list = f"<ul>{self._several('<li><a>{}</a></li>', 1, 6)}</ul>"
        return self._pick(
            [link_list, f"<div>{self._several('<a>{}</a> | ', 1, 3)}</div>"]
        )

    def _boilerplate(self, tag: str) -> str:
        comment = "<div><b>word word</b><p>{}</p></div>"
        variants = [
            self._links(),
            self._words(3, 60),
            f"<p>{self._words(5, 60)} <a>{self._words(1, 3)}</a></p>",
            f"<h3>{self._words(1, 3)}</h3>{self._links()}",
            f"<h3>{self._words(1, 3)}</h3>{self._several(comment, 5, 60)}",
            f"<ul>{self._several('<li>{}</li>', 1, 8)}</ul>",
        ]
        return f"<{tag}>{self._pick(variants)}</{tag}>"

    def _paragraph(self) -> str:
        tag = self._pick(["a", "a", "b", "em"])
        rich_text = f"{self._words(0, 25)} <{tag}>{self._words(1, 4)}</{tag}> {self._words(0, 25)}"
        variants = [
            self._words(1, 6),
            self._words(10, 80),
            rich_text,
            f"<b>{self._words(1, 30)}<br>",
        ]
        return f"<p>{self._pick(variants)}</p>"

    def _block(self) -> str:
        cells = self._several("<td>{}</td>", 1, 4)
        blocks = [
            f"<h2>{self._words(1, 8)}</h2>{self._paragraph()}",
            f"<ul>{self._several('<li>{}</li>', 1, 12)}</ul>",
            f"<blockquote>{self._paragraph()}</blockquote>",
            f"<table><tr>{cells}</tr><tr>{cells}</tr></table><p>{self._words(60, 90)}</p>",
            f"<div><img></div>{self._paragraph()}",
            f"<aside>{self._words(3, 20)}</aside>{self._paragraph()}",
            f"{self._words(1, 60)}<br><br>{self._words(1, 60)}",
        ]
        return self._pick([self._paragraph(), self._pick(blocks)])

    def _ending(self) -> str:
        """Generate an ending with a low text-to-tag ratio, which extraction most easily misses."""
        endings = [
            "<p><b>word<br><p>word</p>",
            "<p>word <a>word</a></p>",
            "<ul><li>word</li></ul>",
            "<table><tr><td>word</td></tr></table>",
            "<aside>word</aside><p>word</p>",
        ]
        return self._pick(endings) + self._pick(["", *endings])

    def _article(self) -> str:
        blocks = [self._block() for _ in range(self._between(0, 10))]
        blocks.insert(self._between(0, len(blocks)), f"<p>{self._words(50, 120)}</p>")
        text = "".join(blocks) + self._pick(["", self._ending()])
        title = self._words(1, 12)
        sections = "".join(f"<section>{block}</section>" for block in blocks)
        if not self._between(0, 4):
            text = text.replace("p>", "div>")
        with_title = f"<h1>{title}</h1>{self._pick([text, text, f'<div>{text}</div>', sections])}"
        return self._pick([text, f"<h2>{title}</h2>{text}", *[with_title] * 4])
