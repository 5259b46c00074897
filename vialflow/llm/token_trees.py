"""Segment trees for updating token counts incrementally as a text is edited.

Byte-pair encoding never merges across pre-tokens, so token counts are additive over segments split at pre-token
boundaries. Each leaf represents one such segment, and each node stores the code point and token counts of its
subtree. An edit retokenizes only the affected leaves and updates their ancestors.
"""

from array import array
from collections.abc import Callable, Sequence
from itertools import zip_longest

import regex

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that depend only on the two adjacent characters, regardless of the rest of the text.
SAFE_BOUNDARY = regex.compile(
    r"[\p{L}\p{N}\p{P}\p{S}](?=[ \t\r\n])|[\p{L}\p{N}](?=\p{P})|\p{L}(?=[0-9])"
)
LEAF_CHARS = 128
# A leaf may grow to this multiple of the target size before the tree is rebuilt with more leaves.
MAX_LEAF_GROWTH = 4

Leaf = tuple[int, int]


def split_into_leaves(text: str, count_tokens: Callable[[str], int]) -> list[Leaf]:
    """Return code point and token counts per segment, ending each at the first safe boundary after ``LEAF_CHARS``."""
    leaves, start = [], 0
    while start < len(text):
        boundary = SAFE_BOUNDARY.search(text, start + LEAF_CHARS - 1)
        end = boundary.end() if boundary else len(text)
        leaves.append((end - start, count_tokens(text[start:end])))
        start = end
    return leaves


class TokenTree:
    """A complete binary tree stored in two arrays. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: array, tokens: array):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> "TokenTree":
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = [*leaves, *[(0, 0)] * (width - len(leaves))]
        chars, tokens = (
            array("i", [0] * width + list(counts)) for counts in zip(*padded)
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialize a tree from the output of ``to_bytes``."""
        return cls(
            array("i", data[: len(data) // 2]), array("i", data[len(data) // 2 :])
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree by concatenating its two arrays."""
        return self.chars.tobytes() + self.tokens.tobytes()

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.tokens[1]

    def edit(
        self,
        text: str,
        start: int,
        end: int,
        replacement: str,
        count_tokens: Callable[[str], int],
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and update the tree. Return the new text and the retokenized character count."""
        # Include one character of context on each side so the region's outer boundaries remain valid.
        first, region_start = self._leaf_at(start - 1)
        last, last_start = self._leaf_at(end)
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.chars[last]]
        )
        self._replace(first, last, split_into_leaves(region, count_tokens))
        return text[:start] + replacement + text[end:], len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        head = leaves[: last - first]
        tail = leaves[last - first :]
        merged_tail = sum(chars for chars, _ in tail), sum(tokens for _, tokens in tail)
        if len(tail) > MAX_LEAF_GROWTH:
            nodes = list(zip(self.chars, self.tokens))
            rebuilt = self.of(
                [
                    *filter(any, nodes[len(nodes) // 2 : first]),
                    *leaves,
                    *filter(any, nodes[last + 1 :]),
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in zip_longest(
            range(first, last + 1), [*head, merged_tail], fillvalue=(0, 0)
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2
