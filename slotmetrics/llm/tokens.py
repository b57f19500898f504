"""Load a public byte-level BPE tokenizer from its ranks file."""

import base64
import os
from itertools import pairwise

import regex
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that the ranks files expect to be applied before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer fails on a single piece of about a million characters.
MAX_PIECE_LENGTH = 200_000


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a ranks file on the driver. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {RANKS_FILE}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def count_tokens(tokenizer: tiktoken.Encoding, text: str) -> int:
    """Count the tokens in a text of any length. Special-token strings are treated as ordinary text.

    Only an unbroken run of more than ``MAX_PIECE_LENGTH`` letters, digits, symbols or spaces is counted in chunks.
    """
    pieces = regex.finditer(SPLIT_PATTERN, text) if len(text) > MAX_PIECE_LENGTH else ()
    split_offsets = [
        offset
        for piece in pieces
        for offset in range(
            piece.start() + MAX_PIECE_LENGTH, piece.end(), MAX_PIECE_LENGTH
        )
    ]
    return sum(
        len(tokenizer.encode_ordinary(text[start:end]))
        for start, end in pairwise([0, *split_offsets, len(text)])
    )
