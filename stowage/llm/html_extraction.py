"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Article blocks tend to be long with few links, while navigation blocks are short with many. The word count and link
density of a block and its two neighbours are therefore strong features (Kohlschütter et al., "Boilerplate detection
using shallow text features", 2010). They cannot distinguish an article paragraph from a user comment or a cookie
notice, so the tree also uses three structural features from the surrounding markup.

The tree is trained on a small table of labelled blocks and compiled to a column expression, so extraction takes a
single pass over the pages with no shuffle.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from stowage.functions.numbers import null_to_zero
from stowage.llm.frames import restore_columns, stash_columns
from stowage.llm.html_blocks import extract_text_blocks
from stowage.operators.bounded import create_local_dataframe

# Prefix that marks each main-content block in a labelled page.
CONTENT_MARKER = "¶"
PAGE_SEPARATOR = "<!-- page -->"


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Add each page's ``blocks`` and ``closest``, the highest container rank among its non-boilerplate blocks."""
    container_ranks = transform(
        "blocks", lambda block: block["container"] * (1 - block["furniture"])
    )
    parsed = stash_columns(pages, extract_text_blocks("html").alias("blocks"))
    return parsed.withColumn("closest", array_max(container_ranks))


def _build_block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the features for the block at ``index``. Missing neighbours have zero word count and link density."""
    window = {
        "": block,
        "previous_": get("blocks", index - 1),
        "next_": get("blocks", index + 1),
    }
    features = {
        prefix + name: null_to_zero(b[name])
        for prefix, b in window.items()
        for name in ("words", "link_density")
    }
    # 1 inside the page's content container, -1 outside it, and 0 if the page has none.
    in_container = (
        when(col("closest") == 0, 0)
        .when(block["container"] >= col("closest"), 1)
        .otherwise(-1)
    )
    return {
        **features,
        "heading": block["heading"],
        "furniture": block["furniture"],
        "enclosed": in_container,
    }


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled labelled pages into a DataFrame with an ``html`` column."""
    text = (
        files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    )
    return create_local_dataframe(
        spark, [(page,) for page in text.split(PAGE_SEPARATOR)[1:]], "html string"
    ).coalesce(1)


def build_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Build a training set of block features and ``content`` labels from pages annotated with ``CONTENT_MARKER``."""

    def build_example(block: Column, index: Column) -> Column:
        columns = {
            **_build_block_features(block, index),
            "content": block["text"].startswith(CONTENT_MARKER).cast("int"),
        }
        return struct(*(column.alias(name) for name, column in columns.items()))

    return _with_blocks(pages).select(inline(transform("blocks", build_example)))


def train_block_classifier(
    blocks: DataFrame, max_depth: int = 8
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on all rows of ``blocks``, which has the schema returned by ``build_labelled_blocks``."""
    assembler = VectorAssembler(
        inputCols=list(_build_block_features(col("block"), lit(0))),
        outputCol="features",
    )
    estimator = DecisionTreeClassifier(
        labelCol="content", maxDepth=max_depth, maxBins=64, impurity="entropy", seed=0
    )
    return estimator.fit(assembler.transform(blocks))


def _is_content(node, features: list[Column]) -> Column:
    """Compile the fitted subtree rooted at ``node`` to a boolean column expression."""
    if node.numDescendants() == 0:
        return lit(node.prediction() == 1)
    split_condition = features[node.split().featureIndex()] <= node.split().threshold()
    left, right = (
        _is_content(child, features) for child in (node.leftChild(), node.rightChild())
    )
    return when(split_condition, left).otherwise(right)


def extract_main_text(
    pages: DataFrame, classifier: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Add a ``text`` column with all blocks of ``html`` classified as content, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. The text is empty if the page is
    null, empty or has no article. Rows are processed independently, so duplicates are preserved. The default
    classifier is trained on the pages from ``load_example_pages``.
    """
    classifier = classifier or train_block_classifier(
        build_labelled_blocks(load_example_pages(pages.sparkSession))
    )
    root = classifier._call_java("rootNode")
    content = F.filter(
        "blocks",
        lambda block, index: _is_content(
            root, list(_build_block_features(block, index).values())
        ),
    )
    return restore_columns(
        _with_blocks(pages).withColumn("text", array_join(content["text"], "\n")),
        "text",
    )
