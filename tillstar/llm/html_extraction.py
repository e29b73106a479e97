"""Main-text extraction for web pages, using a bidirectional LSTM to classify each block.

Each leaf block is encoded as a feature vector: the selectors on its DOM path, its hashed words, and a
few size and position features. The network processes a page's blocks in both directions, so every
prediction uses the whole page. No heuristics override it; markup rules only label the training pages.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import map_texts
from tillstar.llm.bilstm import BiLSTM
from tillstar.llm.html_blocks import Page, parse_page
from tillstar.llm.html_examples import (
    BOILERPLATE_SELECTORS,
    Example,
    SyntheticPageGenerator,
    self_labelled,
)
from tillstar.llm.learning import Adam, sample_by_hash
from tillstar.llm.words import EncodedWords

NUM_PATH_FEATURES = 192
NUM_WORD_BUCKETS = 64
_BLOCKS_PER_BATCH = 8192
_PAGES_PER_STEP = 24
_MOST_TEXT, _TITLED = "#most-text", "#titled"
_MISLEADING_SELECTORS = {
    "form",
    *(selector for selector in BOILERPLATE_SELECTORS if selector.startswith(".")),
}

# A block's text, the bitmask of selectors on its DOM path, and its numeric features.
BlockFeatures = tuple[str, int, tuple[float, ...]]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier and its mapping from selectors to feature bitmasks."""

    mark_bits: dict[str, int]
    network: BiLSTM

    def main_text(self, html: Column | str) -> Column:
        """Return the article text, one block per line, or an empty string if the page is null or has no article.

        Pages are never truncated, and malformed markup is repaired during parsing. Rows are processed
        independently, so duplicate rows, extra columns and empty DataFrames need no special handling.
        """
        return map_texts(html, self.extract, "string")

    def extract(self, html: pa.Array) -> pa.Array:
        pages = [parse_page(source) for source in html.to_pylist()]
        lengths = np.array([len(page.blocks) for page in pages])
        features = chain.from_iterable(
            _extract_block_features(page, self.mark_bits) for page in pages
        )
        embeddings = [
            self.network.embed(_build_feature_matrix(batch))
            for batch in batched(features, _BLOCKS_PER_BATCH)
        ]
        is_main = (
            self.network.logits(np.vstack(embeddings), lengths) > 0
            if embeddings
            else np.empty(0, bool)
        )
        main_blocks = (
            compress(page.blocks, mask)
            for page, mask in zip(pages, np.split(is_main, np.cumsum(lengths)))
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )


def fit_labeller(
    pages: DataFrame,
    sample_size: int = 300,
    max_page_bytes: int = 300_000,
    num_synthetic_pages: int = 1500,
) -> BlockLabeller:
    """Train on a sample of the `html` column plus `num_synthetic_pages` pages generated from its texts.

    Samples up to `sample_size` pages of at most `max_page_bytes` each, by hash of `page_id`.
    """
    eligible_df = pages.filter(F.octet_length("html") <= max_page_bytes)
    sample_df = sample_by_hash(
        eligible_df, pages.count(), sample_size, "page_id"
    ).select("html")
    sample = [parse_page(html) for (html,) in sample_df.collect()]
    texts = [
        block.text for page in sample for block in page.blocks if block.link_share < 0.5
    ]
    generator = SyntheticPageGenerator(
        [*texts, *("word " * 2**power for power in range(8))], random.Random(0)
    )
    return train(
        [
            *filter(None, map(self_labelled, sample)),
            *(generator.example() for _ in range(num_synthetic_pages)),
        ]
    )


def train(
    examples: Sequence[Example], steps: int = 500, window_size: int = 48, seed: int = 0
) -> BlockLabeller:
    """Train on pages with per-block labels. Each step randomly crops longer pages to `window_size` blocks."""
    rng = np.random.default_rng(seed)
    examples = [(page, labels) for page, labels in examples if labels]
    selector_counts = Counter(
        selector
        for page, _ in examples
        for selector in dict.fromkeys(chain.from_iterable(page.marks))
    )
    vocabulary = [
        _MOST_TEXT,
        _TITLED,
        *(
            selector
            for selector, _ in selector_counts.most_common(NUM_PATH_FEATURES - 3)
        ),
    ]
    # Boilerplate names also share the lowest bit, so rare ones benefit from the examples of all the others.
    selector_bits = {
        selector: 2 << bit | (selector in _MISLEADING_SELECTORS)
        for bit, selector in enumerate(vocabulary)
    }
    features = _build_feature_matrix(
        [
            block
            for page, _ in examples
            for block in _extract_block_features(page, selector_bits)
        ]
    )
    labels = np.concatenate([labels for _, labels in examples]).astype(np.float32)
    lengths = np.array([len(page.blocks) for page, _ in examples])
    page_offsets = np.cumsum(lengths) - lengths

    network = BiLSTM(features.shape[1], 24, rng)
    optimiser = Adam(network.parameters)
    for step in range(steps):
        page_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        window_lengths = np.minimum(lengths[page_indices], window_size)
        window_starts = page_offsets[page_indices] + rng.integers(
            lengths[page_indices] - window_lengths + 1
        )
        block_indices = np.concatenate(
            [
                np.arange(start, start + length)
                for start, length in zip(window_starts, window_lengths)
            ]
        )
        batch = features[block_indices]
        # Drop the word features of half the blocks so the network does not memorise the sampled texts.
        batch[rng.random(len(block_indices)) < 0.5, -NUM_WORD_BUCKETS:] = 0
        optimiser.step(
            network.gradients(batch, window_lengths, labels[block_indices]),
            rate=0.02 * (1 - step / steps),
        )
    return BlockLabeller(selector_bits, network)


def _extract_block_features(
    page: Page, selector_bits: dict[str, int]
) -> Iterator[BlockFeatures]:
    containers = [page.holders[block.element] for block in page.blocks]
    text_lengths = [0.0] * len(page.parents)
    for container, block in zip(containers, page.blocks):
        text_lengths[container] += len(block.text) * (1 - block.link_share)
    path_masks = [0] * len(page.parents)
    for element, (parent, selectors) in enumerate(
        zip(page.parents, _get_contextual_selectors(page, text_lengths))
    ):
        path_masks[element] = path_masks[parent] | sum(
            {selector_bits.get(selector, 0) for selector in selectors}
        )
    max_length = max(1, *text_lengths)
    for block, container, previous, following in zip(
        page.blocks, containers, [None, *containers], [*containers[1:], None]
    ):
        log_length = min(math.log(len(block.text)) / 4 - 1, 1)
        numeric_features = (
            1,
            log_length,
            block.link_share,
            text_lengths[container] / max_length,
            container == previous,
            container == following,
        )
        yield block.text, path_masks[block.element], numeric_features


def _get_contextual_selectors(
    page: Page, text_lengths: list[float]
) -> list[tuple[str, ...]]:
    """Return each element's selectors, adjusted using the length of the text it directly contains.

    The element with the most text and the parents of `h1` headings get synthetic selectors. An element containing
    both an `h1` and most of the text is treated as layout, even if it is named "has-sidebar" or is a form.
    """
    selectors = list(page.marks)
    subtree_lengths = list(text_lengths)
    total_length = sum(text_lengths)
    h1_ancestors = set()
    selectors[text_lengths.index(max(text_lengths))] += (_MOST_TEXT,)
    for element in range(len(selectors) - 1, 0, -1):
        parent = page.parents[element]
        subtree_lengths[parent] += subtree_lengths[element]
        if element in h1_ancestors and 2 * subtree_lengths[element] > total_length:
            selectors[element] = tuple(
                selector
                for selector in selectors[element]
                if selector not in _MISLEADING_SELECTORS
            )
        if page.marks[element][0] == "h1" and _TITLED not in selectors[parent]:
            selectors[parent] += (_TITLED,)
        if page.marks[element][0] == "h1" or element in h1_ancestors:
            h1_ancestors.add(parent)
    return selectors


def _build_feature_matrix(blocks: Sequence[BlockFeatures]) -> np.ndarray:
    texts, path_masks, numeric_features = zip(*blocks)
    packed = np.frombuffer(
        b"".join(mask.to_bytes(NUM_PATH_FEATURES // 8) for mask in path_masks), np.uint8
    )
    words = EncodedWords.as_written(pa.array(texts, pa.large_string()))
    counts = np.bincount(
        words.owners * NUM_WORD_BUCKETS + words.hashes() % NUM_WORD_BUCKETS,
        minlength=len(blocks) * NUM_WORD_BUCKETS,
    )
    term_frequencies = counts.reshape(-1, NUM_WORD_BUCKETS) / (
        words.counts[:, None] + 4
    )
    return np.hstack(
        [
            np.unpackbits(packed).reshape(-1, NUM_PATH_FEATURES),
            numeric_features,
            term_frequencies,
        ],
        dtype=np.float32,
    )
