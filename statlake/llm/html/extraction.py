"""Train the block labeller on a bounded sample of pages, and run it over all of them."""

import math
import pickle
from collections import Counter
from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.batches import map_text_batches
from statlake.llm.html import network
from statlake.llm.html.blocks import (
    ARTICLE,
    FURNITURE,
    PROSE_TAGS,
    Block,
    featurize_blocks,
    extract_leaf_blocks,
)
from statlake.llm.html.layouts import LayoutGenerator

# The vectors and states of a block are much larger than its markup.
PAGE_SLICE_BYTES = 1 << 20


def train_labeller(
    pages: DataFrame,
    sample_pages: int = 200,
    max_page_bytes: int = 200_000,
    seed: int = 0,
) -> network.Weights:
    """Learn from at most ``sample_pages`` distinct pages of ``html`` that have at most ``max_page_bytes`` each.

    The sample is fitted in a task, and only the weights come back.
    """
    fit = F.udf(lambda sample: pickle.dumps(fit_labeller(sample, seed=seed)), "binary")
    sample = _sample_pages(pages, sample_pages, max_page_bytes, seed).agg(
        F.sort_array(F.collect_list("html")).alias("pages")
    )
    return pickle.loads(sample.select(fit("pages")).first()[0])


def fit_labeller(
    sample: Sequence[str],
    layouts: int = 2500,
    width: int = 24,
    epochs: int = 6,
    seed: int = 0,
) -> network.Weights:
    """Train without hand-made labels.

    Blocks of the sample are labelled where their markup leaves no doubt, and the sample's words are set in ``layouts``
    generated pages. With an empty sample, the network learns from generated pages alone.
    """
    parsed = [blocks for html in sample if (blocks := extract_leaf_blocks(html))]
    writer = LayoutGenerator(
        [word for page in parsed for block in page for word in block.text.split()], seed
    )
    labelled = [(page, labels_from_markup(page)) for page in parsed] + [
        writer.labelled_page() for _ in range(layouts)
    ]
    vectors, bounds = featurize_blocks([page for page, _ in labelled])
    return network.fit(
        vectors,
        bounds,
        [label for _, labels in labelled for label in labels],
        width,
        epochs,
        seed,
    )


def extract_main_text(
    pages: DataFrame,
    labeller: network.Weights,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """The columns ``keep``, the main ``text`` of the whole ``html``, and the numbers of all and of main blocks.

    The text is the blocks that the network accepts, in page order and joined by one space. It is empty for null html
    and for a page without such blocks. Every row, repeated or not, gives one row.
    """

    def extract(htmls: pa.Array) -> list[list]:
        parsed = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
        vectors, bounds = featurize_blocks(parsed)
        accepted = network.logits(labeller, vectors, bounds) > 0
        main = [
            [block.text for block in compress(page, accepted[start:])]
            for page, start in zip(parsed, bounds)
        ]
        return [list(map(" ".join, main)), list(map(len, parsed)), list(map(len, main))]

    return map_text_batches(
        pages,
        "html",
        keep,
        "text string, n_blocks long, n_main_blocks long",
        extract,
        PAGE_SLICE_BYTES,
    )


def labels_from_markup(page: Sequence[Block]) -> list[float]:
    """1 for the prose of the page's largest article, 0 for named furniture, and NaN for the rest.

    Markup that shows no article may be misleading altogether, and labels nothing.
    """

    def is_article_prose(block: Block) -> bool:
        in_article = block.element.path & (ARTICLE | FURNITURE) == ARTICLE
        return (
            in_article and block.element.leaf in PROSE_TAGS and block.link_share < 0.5
        )

    def label(block: Block) -> float:
        if is_article_prose(block) and block.element.containers == largest:
            return 1.0
        return 0.0 if sizes and block.element.path & FURNITURE else math.nan

    sizes = Counter()
    for prose in filter(is_article_prose, page):
        sizes[prose.element.containers] += len(prose.text)
    largest = max(sizes, key=sizes.get, default=None)
    return [label(block) for block in page]


def _sample_pages(pages: DataFrame, size: int, max_bytes: int, seed: int) -> DataFrame:
    """The distinct pages that hash lowest. A cut-off that about four times as many pass keeps the shuffle small."""
    html = F.make_valid_utf8(F.col("html").cast("string"))
    eligible = pages.select(html.alias("html")).filter(
        F.octet_length("html") <= max_bytes
    )
    distinct = eligible.agg(F.approx_count_distinct("html")).first()[0]
    lot = F.xxhash64(F.lit(seed), "html") / 2.0**64 + 0.5
    return (
        eligible.filter(lot * distinct <= 4 * size).distinct().orderBy(lot).limit(size)
    )
