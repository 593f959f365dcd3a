"""The main text of web pages, by deducing the template of each host.

Pages of one host are filled from a template, so its fixed parts recur together.  The tokens
of a page are its containers and their texts.  Tokens of a host with the same occurrence
vector, the same count on every page, form a class.  A class is valid if it spans at least half
of the host's pages and, for texts, has several tokens; beside a marked article one is enough.
Valid classes are nested: a text belongs to the template only if its container does too.  What
remains are the slots.  Slots in containers that name themselves as menus, notices, adverts
and so on are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.columns import written
from transitlake.llm.html_blocks import Block, read_blocks
from transitlake.llm.url_filter import with_host_and_path

MIN_PAGES = 4
MIN_TOKENS = 2


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _tokens(blocks: list[Block]) -> Iterator[tuple[int, int | None, int, int]]:
    """Token, container token (null for a container), least size of its class and count on the page."""
    paths = Counter(b.path for b in blocks)
    texts = Counter((b.path, b.text, b.main) for b in blocks)
    numbers = {p: _number(p) for p in paths}
    beside = 1 if any(b.main for b in blocks) else MIN_TOKENS
    yield from ((numbers[p], None, 1, n) for p, n in paths.items())
    yield from ((_number(p, t), numbers[p], MIN_TOKENS if main else beside, n) for (p, t, main), n in texts.items())


def host_templates(pages: DataFrame) -> DataFrame:
    """The template texts of each host as ``of_host`` and ``template``, a list of text tokens.

    ``pages`` needs ``page_id``, ``host`` and ``html``.  Hosts without such texts have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, page, *token) for page, host, text in zip(*(c.to_pylist() for c in batch.columns))
                    for token in _tokens(read_blocks(text or ""))]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 5))],
                ["host", "page_id", "token", "container", "least", "count"])

    found = pages.select("page_id", "host", "html").filter("host != ''").mapInArrow(
        run, "host string, page_id long, token long, container long, least long, count long")
    vector = F.sum(F.xxhash64("page_id", "count").cast("decimal(38,0)"))
    # The root container is on every page, so its pages are the host's.
    tokens = written(found.groupBy("host", "token", "container").agg(
        F.count("*").alias("pages"), F.max("least").alias("least"), vector.alias("vector")).filter(F.col("pages") >= MIN_PAGES), "page-tokens")
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    classes = tokens.groupBy("host", "pages", "vector").agg(F.count("*").alias("tokens"))
    valid = (tokens.join(classes, ["host", "pages", "vector"]).join(sizes, "host")
             .filter("2 * pages >= all_pages and tokens >= least")
             .select("host", "token", "container"))
    containers = valid.filter("container is null").select("host", F.col("token").alias("container"))
    return (valid.filter("container is not null").join(containers, ["host", "container"])
            .groupBy(F.col("host").alias("of_host")).agg(F.collect_list("token").alias("template")))


def main_text(page: str, template: set[int]) -> str:
    """The slots of a page that hold its main text, with an empty line between blocks."""
    blocks = [b for b in read_blocks(page) if not b.aside]
    kept = [b for b in blocks if not (template and _number(b.path, b.text) in template)]
    if not kept:
        # A page without a text of its own is a copy of others, and its article no template.
        kept = [b for b in blocks if b.main]
    return "\n\n".join(b.text for b in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one
    row per row: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.
    White space inside a block is one space, blocks are parted by an empty line, and character
    references are decoded.  A page without main text, or a null one, has an empty text.
    Without a host in the url, a page is read without a template.
    """
    hosted = with_host_and_path(pages.select("page_id", "url", "html")).drop("path")
    templates = written(host_templates(hosted), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", set(template or ())) for page, template in
                     zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = hosted.join(templates, F.col("host") == F.col("of_host"), "left")
    return joined.select("page_id", "url", "html", "template").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
