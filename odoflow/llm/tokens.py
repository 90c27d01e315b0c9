"""Token ids of texts, from the rank file of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's own tokenizer cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder(folder: str | None) -> str:
    """The given folder, else the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(RANK_FILE, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def document_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's token ids as little-endian 32-bit integers, closed by id 0."""
    ids = _encoding(folder).encode_to_numpy(text or "", allowed_special={END_OF_TEXT}, disallowed_special=())
    return np.append(ids, 0).astype("<u4")
