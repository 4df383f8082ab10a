"""Main text of web pages: a minimum cut parts the article's blocks from the boilerplate.

Each block's cost comes from a classifier of its shape (length, links,
punctuation) and from what the elements around it are for. Neighbours in the
page and blocks of one container are tied together, so that a short line
inside an article stays and a long one among menus goes.

The classifier learns from the pages themselves: blocks inside articles
against blocks inside menus, footers and adverts, on at most FIT_PAGES pages.
A NULL, empty or text-free page has an empty text. Repeated pages are read
each on their own; columns other than page_id, url and html play no part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cargolens.llm.html_blocks import Block, page_blocks
from cargolens.llm.mincut import label
from cargolens.llm.sampling import hashed_sample

FIT_PAGES = 2_000
PLACE_COST = 4.0
SHAPE_LIMIT = 2.5
NEIGHBOUR_COST = 0.8
CONTAINER_COST = 0.6
TEXT_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"


def shape(block: Block) -> list[float]:
    """Features of a block's text alone."""
    text = block.text
    n = len(text)
    return [1.0, min(np.log1p(n) / 6, 1.5), min(block.linked / n, 1.0), float(text[-1] in ".!?:\"”»…"),
            min(sum(text.count(c) for c in ",;.") * 20 / n, 2.0), float("©" in text), float(block.tag in ("h1", "h2", "h3")),
            float(block.tag == "li")]


def fit_shapes(pages: DataFrame, fit_pages: int = FIT_PAGES) -> np.ndarray:
    """Weights of a logistic classifier of block shapes; both classes weigh the same."""
    sample = hashed_sample(pages.where("html IS NOT NULL"), ["page_id", "url"], fit_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(1 if b.home.place > 0 else -1, shape(b)) for html in batch.column("html").to_pylist()
                     for b in page_blocks(html) if b.home.place]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int32()),
                                              pa.array([s for _, s in found], pa.list_(pa.float64()))], ["place", "shape"])
    seen = sample.select("html").mapInArrow(run, "place int, shape array<double>").groupBy("place", "shape").count().toPandas()
    weights = np.zeros(8)
    if seen["place"].nunique() < 2:
        return weights
    x, good, n = np.stack(seen["shape"]), (seen["place"] > 0).to_numpy(float), seen["count"].to_numpy(float)
    n = n / np.where(good > 0, n[good > 0].sum(), n[good == 0].sum())
    for _ in range(500):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ ((guess - good) * n) + 0.001 * weights)
    return weights


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks that the cut calls content, a line each."""
    blocks = page_blocks(html) if html else []
    if not blocks:
        return ""
    leans = np.clip(np.array([shape(b) for b in blocks]) @ weights, -SHAPE_LIMIT, SHAPE_LIMIT)
    leans += [PLACE_COST * b.home.place for b in blocks]
    homes = {h: len(blocks) + k for k, h in enumerate(dict.fromkeys(b.home.number for b in blocks))}
    edges = [(k, homes[b.home.number], CONTAINER_COST) for k, b in enumerate(blocks)]
    edges += [(k, k + 1, NEIGHBOUR_COST) for k in range(len(blocks) - 1)]
    content = label([*leans.tolist(), *[0.0] * len(homes)], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame, fit_pages: int = FIT_PAGES) -> DataFrame:
    """page_id, url, text and its length of every page."""
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    weights = fit_shapes(pages, fit_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = [main_text(html, weights) for html in some.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column("page_id"), some.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.mapInArrow(run, TEXT_SCHEMA)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page of the folder's `pages`."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
