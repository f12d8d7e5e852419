"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

# A pair of token IDs is packed into one integer as ``left << ID_BITS | right``.
ID_BITS = 24

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file. Its content ships with tasks, so executors need no access to the file.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {filename}, or set TOKENIZER_DIR to it")
    return Path(directory, filename).read_text(encoding="utf-8")


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a tokenizer.

    Attributes:
        tokens: Maps each regular token ID to its bytes, including any end-of-word suffix.
        merges: Maps each mergeable packed ID pair to its merge rank and merged token ID.
        specials: Maps special tokens, which are matched anywhere in a text, to their IDs.
        word_end: The end-of-word suffix, or empty if the tokenizer has none.
    """

    tokens: dict[int, bytes]
    merges: dict[int, tuple[int, int]]
    specials: dict[str, int]
    word_end: bytes

    @classmethod
    def parse(cls, tokenizer: str) -> "Vocabulary":
        """Parse a vocabulary from the content of a tokenizer JSON file."""
        config = json.loads(tokenizer)
        model = config["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("the tokenizer's model is not plain BPE")

        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        special_tokens = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        ids = {
            token: id_
            for token, id_ in model["vocab"].items()
            if token not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens={
                ids[token]: token.translate(byte_decoder).encode("latin-1")
                for token in ids
            },
            merges={
                ids[left] << ID_BITS | ids[right]: (rank, ids[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            specials=special_tokens,
            word_end=(model.get("end_of_word_suffix") or "").encode(),
        )

    def byte_ids(self, suffix: bytes = b"") -> list[int]:
        """Return the token ID for each of the 256 byte values followed by ``suffix``."""
        ids = {token: id_ for id_, token in self.tokens.items()}
        return [ids[bytes([byte]) + suffix] for byte in range(256)]
