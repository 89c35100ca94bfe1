"""Encode words to the token ids of a byte-level BPE from the ``tokenizers`` library.

``tokenizers`` spends far longer tracking a word's offsets than applying its merges, so ordinary
words are encoded by tiktoken with the same merges, which is several times faster. Long words fall
back to ``tokenizers``, as do words with characters above U+07FF, where the two libraries may use
different Unicode versions.
"""

import json
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cohortlens.llm.word_cache import SPLIT_PATTERN

ORDINARY_BYTES = 256
OVER_TWO_BYTES_PATTERN = r"[^\x00-\x{7FF}]"
# In the vocabulary, these bytes map to themselves; the rest map to code points from U+0100 up.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class WordEncoder:
    """Word encoder built once from a tokenizer's JSON definition. Call ``start`` in each task."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "the tokenizer must be a plain byte-level BPE with ids in merge order"
            )
        remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
        code_point_to_byte = dict(enumerate(remapped_bytes, start=0x100))
        special_tokens = {token["content"] for token in config["added_tokens"]}
        self._definition = definition
        self._ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }

    def start(self) -> Callable[[pa.StringArray], pa.ListArray]:
        encode_fast = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        ).encode_ordinary
        get_tokenizer = cache(self._tokenizer)

        def encode_fallback(word: str) -> list[int]:
            return get_tokenizer().encode(word, add_special_tokens=False).ids

        def encode(words: pa.StringArray) -> pa.ListArray:
            fallback_mask = pc.or_(
                pc.greater(pc.binary_length(words), ORDINARY_BYTES),
                pc.match_substring_regex(words, OVER_TWO_BYTES_PATTERN),
            )
            pairs = zip(
                *(
                    a.to_numpy(zero_copy_only=False).tolist()
                    for a in (words, fallback_mask)
                )
            )
            token_ids = [
                encode_fallback(word) if use_fallback else encode_fast(word)
                for word, use_fallback in pairs
            ]
            return pa.array(token_ids, pa.list_(pa.int32()))

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Check that words can be encoded independently and token ids can serve as merge ranks."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)
