"""The main text of web pages, by a recurrent labeller of their blocks.

A page is the sequence of its leaf blocks. Each block is a vector for the tags and class names on
its path, a vector for its hashed words, and a few measures such as its share of linked text. A
bidirectional LSTM reads the sequence from both ends, so every block is judged in view of the whole
page. The labeller is trained on a bounded sample; extraction is one scan, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from gaugeworks.llm import bilstm
from gaugeworks.llm.arrays import lengths_to_offsets, row_indices, row_sums
from gaugeworks.llm.descent import Adam, Weights, sigmoid
from gaugeworks.llm.html_blocks import Block, Element, parse_leaf_blocks
from gaugeworks.llm.html_examples import (
    LabelledPage,
    LayoutGenerator,
    label_from_markup,
)
from gaugeworks.llm.tasks import (
    sample_by_hash,
    clean_text_column,
    with_computed_columns,
)
from gaugeworks.llm.words import split_normalised

_PATH_SIZE, _WORD_SIZE, _MEASURES = 16, 4, 11
_WORD_BUCKETS = 4096
# Vectors of rare names and words shrink towards 0, so that they aren't learnt by heart.
_WEIGHT_DECAY = {"path": 1e-5, "word": 1e-4}
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """At most ``sample_pages`` of up to ``max_page_bytes`` are collected to learn from.

    Their text fills ``layouts`` generated pages besides. Larger pages are extracted like any other.
    """

    sample_pages: int = 200
    max_page_bytes: int = 1 << 18
    layouts: int = 2000
    hidden: int = 16
    epochs: int = 6
    batch_pages: int = 32
    rate: float = 0.03
    seed: int = 0


class _FeatureBatch:
    """The blocks of some pages as arrays: path features and word buckets (ragged), and measures."""

    def __init__(
        self, pages: Sequence[Sequence[Block]], path_features: Mapping[str, int]
    ):
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        paths = [
            path for page in pages for path in _iter_path_features(page, path_features)
        ]
        words = split_normalised(
            pa.array([block.text for page in pages for block in page], pa.string())
        )
        path_offsets = lengths_to_offsets([len(path) for path in paths])
        buckets = (words.hashes() % _WORD_BUCKETS).view(np.int64)
        # A path is the sum of its features, and a text the mean of its words.
        self._bags = {
            "path": (
                np.fromiter(chain.from_iterable(paths), np.int64),
                path_offsets,
                1,
            ),
            "word": (buckets, words.offsets, 1 / np.maximum(words.counts, 1)[:, None]),
        }
        measures = [row for page in pages for row in _measures(page)]
        self._measures = np.array(measures, float).reshape(-1, _MEASURES)

    def read(self, weights: Weights) -> bilstm.Reading:
        bags = [
            row_sums(weights[name].take(members, axis=0), offsets) * scale
            for name, (members, offsets, scale) in self._bags.items()
        ]
        return bilstm.Reading(weights, np.hstack([*bags, self._measures]), self.offsets)

    def gradients(self, weights: Weights, labels: np.ndarray) -> Weights:
        """Of the mean cross-entropy. Blocks labelled NaN are read, but not judged."""
        reading = self.read(weights)
        errors = np.nan_to_num(sigmoid(reading.logits) - labels)
        gradients, by_vector = reading.gradients(errors / max(len(errors), 1))
        by_bags = np.split(by_vector, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1)
        for (name, (members, offsets, scale)), by_bag in zip(
            self._bags.items(), by_bags
        ):
            by_member = (by_bag * scale).T.take(row_indices(offsets), axis=1)
            summed = [
                np.bincount(members, column, len(weights[name])) for column in by_member
            ]
            gradients[name] = (
                np.column_stack(summed) + _WEIGHT_DECAY[name] * weights[name]
            )
        return gradients


@dataclass(frozen=True)
class BlockLabeller:
    path_features: Mapping[str, int]
    weights: Weights

    def label(self, pages: Sequence[Sequence[Block]]) -> list[list[bool]]:
        """For each block of each page, whether it is main text."""
        batch = _FeatureBatch(pages, self.path_features)
        main = (batch.read(self.weights).logits >= 0).tolist()
        return [main[start:end] for start, end in pairwise(batch.offsets)]

    def main_texts(self, htmls: pa.Array) -> list[str]:
        pages = [parse_leaf_blocks(page) for page in htmls.to_pylist()]
        return [
            " ".join(block.text for block in compress(page, main))
            for page, main in zip(pages, self.label(pages))
        ]


def train(
    pages: DataFrame, training: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Learn from a sample of the distinct ``html``; without any, from generated pages alone."""
    small = pages.select(clean_text_column("html")).filter(
        octet_length("html").between(1, training.max_page_bytes)
    )
    sample = sample_by_hash(
        small, training.sample_pages, expected=pages.count()
    ).collect()
    found = (label_from_markup(page) for (page,) in sample)
    examples = [example for example in found if example]
    paragraphs = [
        block.text[:1000] for example in examples for block in compress(*example)
    ]
    layouts = LayoutGenerator(paragraphs, training.seed)
    return fit(
        examples + [layouts.example() for _ in range(training.layouts)], training
    )


def fit(
    examples: Sequence[LabelledPage], training: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Train on labelled pages, which may also have been labelled by hand."""
    random = np.random.default_rng(training.seed)
    pages_with = Counter(
        name for example in examples for name in _all_features(example.blocks)
    )
    common = sorted(name for name, pages in pages_with.items() if pages >= 3)
    path_features = {name: number for number, name in enumerate(common)}
    weights = bilstm.init_weights(
        _PATH_SIZE + _WORD_SIZE + _MEASURES, training.hidden, random
    )
    weights["path"] = np.zeros((len(path_features), _PATH_SIZE))
    weights["word"] = np.zeros((_WORD_BUCKETS, _WORD_SIZE))

    shuffled = random.permutation(len(examples))
    batches = []
    for first in range(0, len(examples), training.batch_pages):
        chosen = shuffled[first : first + training.batch_pages]
        pages, labels = zip(*(examples[at] for at in chosen))
        batches.append(
            (_FeatureBatch(pages, path_features), np.array([*chain(*labels)], float))
        )

    optimiser = Adam(weights)
    steps = training.epochs * len(batches)
    for step in range(steps):
        batch, labels = batches[step % len(batches)]
        optimiser.step(
            batch.gradients(weights, labels), training.rate * (1 - step / steps)
        )
    return BlockLabeller(path_features, weights)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text``: the blocks of the whole ``html`` that are labelled main, joined by one space.

    Character references are decoded, and white space within a block becomes one space. A null or
    empty page, or one without main blocks, gives an empty text; a block right on the boundary is
    kept. Equal pages give equal texts, and a column ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    return with_computed_columns(
        pages,
        clean_text_column("html"),
        lambda htmls: [shared.value.main_texts(htmls)],
        "text string",
        _SLICE_BYTES,
    )


def _element_features(element: Element) -> list[str]:
    return [element.tag, *(f".{name}" for name in element.names)]


def _leaf_feature(element: Element) -> str:
    return f">{element.tag}"


def _iter_path_elements(page: Sequence[Block]) -> Iterator[Element]:
    """Every element on the blocks' paths once, parents before their children."""
    seen: set[Element | None] = {None}
    for block in page:
        element, new = block.element, []
        while element not in seen:
            seen.add(element)
            new.append(element)
            element = element.parent
        yield from reversed(new)


def _all_features(page: Sequence[Block]) -> set[str]:
    leaves = {_leaf_feature(block.element) for block in page}
    return leaves.union(*map(_element_features, _iter_path_elements(page)))


def _iter_path_features(
    page: Sequence[Block], known: Mapping[str, int]
) -> Iterator[frozenset[int]]:
    """The numbers of the known features on each block's path.

    A wrapper of the whole page is left out, as its names may describe any part ("has-sidebar").
    """
    forks = [block.element.depth - block.entered for block in page[1:]]
    wrappers = min(forks) if len(forks) > 3 else 0
    paths: dict[Element | None, frozenset[int]] = {None: frozenset()}
    for element in _iter_path_elements(page):
        is_wrapper = element.depth <= wrappers and element.tag in ("div", "form")
        own = [
            known[name]
            for name in _element_features(element)
            if name in known and not is_wrapper
        ]
        paths[element] = paths[element.parent].union(own)
    for block in page:
        leaf = known.get(_leaf_feature(block.element))
        yield paths[block.element] if leaf is None else paths[block.element] | {leaf}


def _measures(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Size, links, punctuation, moves through the tree, and near elements' share of prose."""
    prose = 1 + sum(len(block.text) * (1 - block.linked_share) for block in page)
    for block, following in zip(page, [*page[1:], None]):
        parent = block.element.parent or block.element
        yield (
            min(log1p(len(block.text)), 7) / 2 - 2,
            block.linked_share,
            block.text[-1:] in ".!?。",
            "©" in block.text,
            min(block.left, 4) / 2,
            min(block.entered, 4) / 2,
            min(following.left if following else block.element.depth, 4) / 2,
            min(following.entered if following else 0, 4) / 2,
            block.element.prose / prose,
            parent.prose / prose if parent.parent else 0,
            (parent.parent or parent).prose / prose,
        )
