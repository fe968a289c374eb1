"""Byte-level BPE tokenizers, loaded once on the driver and broadcast to the executors."""

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The same whitespace rule, for runs long enough to overflow the encoder's regex stack.
_LONG_WHITESPACE = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{10000,}(?![\S\x1c-\x1f]))"
)
_MAX_CHUNK_CHARS = 100_000


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    chunks = _LONG_WHITESPACE.split(text) if len(text) > _MAX_CHUNK_CHARS else [text]
    return np.concatenate(
        [encoding.encode_to_numpy(chunk, allowed_special="all") for chunk in chunks]
    )


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose ``version`` changes whenever its vocabulary file changes."""

    version: str
    encoding: tiktoken.Encoding

    def encoder(self, spark: SparkSession) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a full text into token ids on the executors.

        No special tokens are added; any that appear literally in the text get their special ids.
        """
        broadcast_encoding = spark.sparkContext.broadcast(self.encoding)
        return lambda text: _encode(broadcast_encoding.value, text)


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable bytes are unchanged, others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _parse_json_vocabulary(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Parse a Hugging Face ``tokenizers`` JSON file into mergeable ranks and special tokens."""
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or spec["normalizer"] or not is_plain_byte_level:
        raise ValueError(
            "Only byte-level BPE without a normalizer or a prefix space is supported."
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("The vocabulary's ids must follow the order of its merges.")
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = _char_to_byte_map()
    ranks = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens


def load_tokenizer(
    filename: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> Tokenizer:
    """Load a ``.json`` or ``.tiktoken`` vocabulary from ``folder`` (default: ``$TOKENIZER_DIR``).

    Both formats use tiktoken, which produces the same ids as ``tokenizers`` six times faster.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    content = path.read_bytes()
    if path.suffix == ".json":
        ranks, special_tokens = _parse_json_vocabulary(content)
    else:
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {}
    version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
    # Match trailing whitespace without the lookahead, so it needs no backtracking stack.
    pattern = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"\s++$|\s+(?!\S)")
    encoding = tiktoken.Encoding(
        version, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    return Tokenizer(version, encoding)
