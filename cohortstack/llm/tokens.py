"""Token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

#: The split into words of byte-level BPE files, without backtracking.
_WORD = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such a file's vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextTokenizer:
    """Gives the ids that the ``tokenizers`` library gives for the same file, several times faster.

    The file must be a byte-level BPE whose ids follow the order of its merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            file = json.load(source)
        special = {token["content"]: token["id"] for token in file.get("added_tokens") or []}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): rank for token, rank in file["model"]["vocab"].items() if token not in special
        }
        self.special = list(special)
        self.encoding = tiktoken.Encoding(path, pat_str=_WORD, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Ids of a whole text; a special token spelled out in it gets its own id, as in ``tokenizers``."""
        if any(token in text for token in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")
