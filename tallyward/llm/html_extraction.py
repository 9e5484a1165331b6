"""Extract the main text of web pages using a conditional random field over each page's leaf blocks.

Training reads a bounded sample of labelled pages. Extraction is one pass over the pages, without a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from tallyward.llm.chain_crf import ChainCRF, fit_chain_crf
from tallyward.llm.html_blocks import Block, extract_block_features, extract_leaf_blocks
from tallyward.operators.common.relational import spread

MAX_TRAINING_PAGE_SIZE = 100_000


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for every row, including rows with null or duplicate ids.

    The `html` is parsed in full. Character references are decoded, whitespace within a block is collapsed,
    and the selected blocks are joined with newlines. The text is '' if a page is null or has no main text.
    """

    def extract_page_text(html: str | None) -> str:
        blocks = extract_leaf_blocks(html)
        labels = model.decode(extract_block_features(blocks))
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
        )

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((extract_page_text(page.as_py()) for page in html), pa.string())

    rows = spread(pages.select("page_id", "url", col("html").cast("string")))
    return rows.select("page_id", "url", extract("html").alias("text"))


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> ChainCRF:
    """Fit a model on at most `max_pages` rows of `html` and `labels` (one boolean per leaf block).

    Rows with null labels are skipped. Raises ValueError if a page's label and block counts differ.
    """
    eligible = labelled_pages.select("html", "labels").filter(
        octet_length("html") <= MAX_TRAINING_PAGE_SIZE
    )
    sample = (
        eligible.filter("labels is not null").orderBy(xxhash64("html")).limit(max_pages)
    )
    examples = [
        (extract_block_features(extract_leaf_blocks(html)), labels)
        for html, labels in sample.collect()
    ]
    if any(len(features) != len(labels) for features, labels in examples):
        raise ValueError("A labelled page needs one label for each of its leaf blocks")
    return fit_chain_crf(examples)


def label_by_markup(pages: DataFrame, sample_size: int = 300) -> DataFrame:
    """Sample about `sample_size` pages and return their `html` with `labels` derived from semantic markup.

    Main text is identified by its enclosing `<article>`. Pages without such text get null labels.
    """
    fraction = sample_size / max(pages.count(), 1)
    is_sampled = pmod(xxhash64("html"), lit(2**40)) < fraction * 2**40
    within_size_limit = octet_length("html") <= MAX_TRAINING_PAGE_SIZE
    sample = pages.select("html").filter(is_sampled & within_size_limit).distinct()

    def add_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [
                list(map(_is_marked_main, extract_leaf_blocks(html)))
                for html in batch["html"].to_pylist()
            ]
            labels = pa.array(
                [mask if any(mask) else None for mask in masks], pa.list_(pa.bool_())
            )
            yield batch.append_column("labels", labels)

    return sample.mapInArrow(add_labels, "html string, labels array<boolean>")


def _is_marked_main(block: Block) -> bool:
    element = block.element
    allowed = (
        {"region:content", "region:header"}
        if element.block_tag == "h1"
        else {"region:content"}
    )
    regions = {name for name in element.ancestors if name.startswith("region:")}
    return "in:article" in element.ancestors and regions <= allowed
