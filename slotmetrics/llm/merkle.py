"""Document fingerprinting with Merkle trees of four levels: root, sections, paragraphs and sentences.

A paragraph is a line plus its trailing line breaks, and a sentence includes its trailing whitespace, so the leaves
cover the text exactly and only identical texts have equal roots. Sections use content-defined chunking: one ends at a
blank line or at a paragraph selected by its digest. An insertion therefore changes one branch, not all later ones.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from slotmetrics.llm.batches import make_text_udf, to_utf8_bytes
from slotmetrics.llm.spans import make_struct

PARAGRAPHS_PER_SECTION = 8
BRANCH_DIGEST_BYTES = 16
_TREES_PER_SLICE = 256

_PARAGRAPH = re.compile(r"[^\n]*\n(?:[ \t\r]*\n)*|[^\n]+")
_SENTENCE = re.compile(r"[^.!?。！？]*[.!?。！？]+\s*|[^.!?。！？]+")
# Domain separation: each level has its own prefix byte, so leaf text cannot be mistaken for an internal node.
_SENTENCE_TAG = b"\0"
_PARAGRAPH_TAG = b"\1"
_SECTION_TAG = b"\2"
_ROOT_TAG = b"\3"

TREE_SCHEMA = (
    "struct<root: string, section_digests: array<binary>, section_ends: array<int>, "
    "paragraph_digests: array<binary>, paragraph_ends: array<int>, "
    "sentence_digests: array<binary>, sentence_ends: array<int>>"
)
COMPARISON_SCHEMA = (
    "struct<equal: boolean, likeness: double, "
    "removed: array<struct<start: int, end: int>>, added: array<struct<start: int, end: int>>>"
)


class _Tree(NamedTuple):
    root: str
    section_digests: list[bytes]
    section_ends: list[int]
    paragraph_digests: list[bytes]
    paragraph_ends: list[int]
    sentence_digests: list[bytes]
    sentence_ends: list[int]

    def levels(self) -> Iterator[tuple[list[bytes], list[int]]]:
        """Return the digests and end offsets of each level, from sections down to sentences."""
        return zip(self[1::2], self[2::2])


_TREE_ARROW_TYPE = pa.struct(
    zip(
        _Tree._fields, [pa.string(), *[pa.list_(pa.binary()), pa.list_(pa.int32())] * 3]
    )
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON_ARROW_TYPE = pa.struct(
    {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_ARROW_TYPE,
        "added": _SPANS_ARROW_TYPE,
    }
)

Span = tuple[int, int]


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree: the hex ``root`` and the digests and end offsets of each level.

    End offsets are measured in paragraphs for sections, sentences for paragraphs, and code points for sentences. A
    null text is treated as empty. Each invalid UTF-8 byte counts as one code point and is hashed unchanged.
    """
    return make_text_udf(
        lambda texts: pa.array(
            [_build_tree(text) for text in to_utf8_bytes(texts)], _TREE_ARROW_TYPE
        ),
        TREE_SCHEMA,
    )(text)


def fingerprint_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add each row's Merkle ``tree`` and its root hash as ``fingerprint``. Does not shuffle or deduplicate rows."""
    return documents.withColumn("tree", merkle_tree(col(text))).withColumn(
        "fingerprint", col("tree.root")
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees, returning ``equal``, a ``likeness`` score, and the ``removed`` and ``added`` text spans.

    Only unmatched branches are traversed. ``likeness`` is the fraction of both texts' characters in shared sentences,
    so moving a paragraph changes the root but does not count as an edit. Returns null if either tree is null.
    """

    def compare_batch(old_trees, new_trees):
        chunks = (
            slice(start, start + _TREES_PER_SLICE)
            for start in range(0, len(old_trees) + 1, _TREES_PER_SLICE)
        )
        diffs = (
            list(
                map(
                    _diff_trees,
                    _unpack_trees(old_trees[chunk]),
                    _unpack_trees(new_trees[chunk]),
                )
            )
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(rows, _COMPARISON_ARROW_TYPE) for rows in diffs]
        )

    return arrow_udf(compare_batch, COMPARISON_SCHEMA).asNondeterministic()(old, new)


def compare_texts(df: DataFrame, text: str, other_cols: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its root hash, and each of ``other_cols`` with its ``root`` and ``edits`` from ``text``."""
    trees = df.withColumns(
        {name: merkle_tree(col(name)) for name in (text, *other_cols)}
    )
    base_tree, comparisons = col(text), {name: col(name) for name in other_cols}
    comparisons = {
        name: make_struct(root=tree["root"], edits=compare_trees(base_tree, tree))
        for name, tree in comparisons.items()
    }
    return trees.withColumns(comparisons | {text: base_tree["root"]})


def _build_tree(text: bytes) -> _Tree:
    lines = _PARAGRAPH.findall(text.decode("utf-8", "surrogateescape"))
    sentences_by_line = list(map(_SENTENCE.findall, lines))
    sentences = list(chain.from_iterable(sentences_by_line))
    sentence_digests = _hash_contents(
        _SENTENCE_TAG,
        [sentence.encode("utf-8", "surrogateescape") for sentence in sentences],
    )

    paragraph_ends = list(accumulate(map(len, sentences_by_line)))
    paragraph_digests = _parent_digests(
        _PARAGRAPH_TAG, sentence_digests, paragraph_ends
    )
    section_ends = [
        end
        for end, (line, digest) in enumerate(zip(lines, paragraph_digests), 1)
        if end == len(lines)
        or digest[0] % PARAGRAPHS_PER_SECTION == 0
        or line.count("\n") > 1
    ]
    section_digests = _parent_digests(_SECTION_TAG, paragraph_digests, section_ends)
    root = sha256(_ROOT_TAG + b"".join(section_digests)).hexdigest()
    sentence_ends = list(accumulate(map(len, sentences)))
    return _Tree(
        root,
        section_digests,
        section_ends,
        paragraph_digests,
        paragraph_ends,
        sentence_digests,
        sentence_ends,
    )


def _hash_contents(tag: bytes, contents: Iterable[bytes]) -> list[bytes]:
    return [
        sha256(tag + content).digest()[:BRANCH_DIGEST_BYTES] for content in contents
    ]


def _parent_digests(tag: bytes, children: list[bytes], ends: list[int]) -> list[bytes]:
    return _hash_contents(
        tag, [b"".join(children[start:end]) for start, end in pairwise([0, *ends])]
    )


def _unpack_trees(trees: pa.StructArray) -> Iterator[_Tree]:
    """Convert an Arrow batch to trees by column, which is much faster than by value. Null trees have a None root."""

    def to_lists(column: pa.ListArray) -> list[list]:
        values = column.flatten().to_numpy(zero_copy_only=False).tolist()
        offsets = accumulate(
            column.value_lengths().fill_null(0).to_numpy().tolist(), initial=0
        )
        return [values[start:end] for start, end in pairwise(offsets)]

    roots, *levels = trees.flatten()
    return map(_Tree, roots.to_pylist(), *map(to_lists, levels))


def _diff_trees(old: _Tree, new: _Tree) -> tuple | None:
    if old.root is None or new.root is None:
        return None
    if old.root == new.root:
        return True, 1.0, [], []
    # Start with spans covering all sections, then narrow them at each level to the children of unmatched nodes.
    removed, added = [(0, len(old.section_ends))], [(0, len(new.section_ends))]
    for (old_digests, old_ends), (new_digests, new_ends) in zip(
        old.levels(), new.levels()
    ):
        old_nodes = _nodes_in(removed, old_digests)
        new_nodes = _nodes_in(added, new_digests)
        removed = _child_spans(_unmatched_positions(old_nodes, new_nodes), old_ends)
        added = _child_spans(_unmatched_positions(new_nodes, old_nodes), new_ends)
    total_length = sum(old.sentence_ends[-1:] + new.sentence_ends[-1:])
    return (
        False,
        1 - sum(end - start for start, end in removed + added) / total_length,
        removed,
        added,
    )


def _nodes_in(spans: Sequence[Span], digests: list[bytes]) -> dict[int, bytes]:
    return {
        position: digests[position]
        for start, end in spans
        for position in range(start, end)
    }


def _unmatched_positions(
    nodes: dict[int, bytes], other_nodes: dict[int, bytes]
) -> Iterator[int]:
    """Yield the positions in the multiset difference of ``nodes`` and ``other_nodes``, compared by digest."""
    remaining_counts = Counter(other_nodes.values())
    for position, digest in nodes.items():
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            yield position


def _child_spans(positions: Iterable[int], ends: list[int]) -> list[Span]:
    """Return the child spans of the nodes at the given ascending positions, merging adjacent spans."""
    spans = []
    for position in positions:
        start = ends[position - 1] if position else 0
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, ends[position]))
    return spans
