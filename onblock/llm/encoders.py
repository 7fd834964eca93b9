"""Run a pretrained tokenizer inside Spark tasks using its native library."""

import hashlib
import json
import re
from collections.abc import Callable
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from onblock.llm.batches import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    concat_lists,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_CACHE_BYTES = 64 << 20

# Normalizer and pre-tokenizer configs with known behaviour.
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_STEP = {"type": "Lowercase"}
_CHARACTER_NORMALIZERS = [{"type": "NFC"}, _LOWERCASE_STEP, _COLLAPSE_WHITESPACE_STEP]
_BYTE_LEVEL_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_PRETOKENIZERS = [
    [_BYTE_LEVEL_STEP | {"use_regex": True}],
    [_WORD_SPLIT_STEP, _BYTE_LEVEL_STEP | {"use_regex": False}],
]

# Matches words that the steps above neither split nor modify, apart from case and a leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[sorted(set(range(256)) - _PRINTABLE_BYTES)] = range(
    256, 512 - len(_PRINTABLE_BYTES)
)


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file and the tokenizer's known properties.

    Attributes:
        encodes_words_apart: Words are tokenized independently of each other.
        squeezes_space: Consecutive whitespace produces the same tokens as a single space.
        lowers_case: Words are lowercased before they reach the model.
        drops_space: Leading spaces are stripped before words reach the model.
    """

    library: str
    content: bytes
    encodes_words_apart: bool = False
    squeezes_space: bool = False
    lowers_case: bool = False
    drops_space: bool = False


def read_tokenizer(path: str | Path) -> TokenizerFile:
    """Read a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
    content = Path(path).read_bytes()
    if Path(path).suffix == ".model":
        return TokenizerFile("sentencepiece", content)
    config = json.loads(content)
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    pretokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    is_known_pipeline = pretokenizers in _WORD_PRETOKENIZERS and all(
        step in _CHARACTER_NORMALIZERS for step in normalizers
    )
    if not is_known_pipeline or not all(
        map(_respects_word_boundaries, config["added_tokens"])
    ):
        return TokenizerFile("tokenizers", content)
    return TokenizerFile(
        "tokenizers",
        content,
        encodes_words_apart=True,
        squeezes_space=_COLLAPSE_WHITESPACE_STEP in normalizers,
        lowers_case=_LOWERCASE_STEP in normalizers,
        drops_space=_WORD_SPLIT_STEP in pretokenizers,
    )


def version_digest(tokenizer: TokenizerFile) -> str:
    """Return a SHA-256 digest of the tokenizer file and its library name and version."""
    library_version = f"{tokenizer.library} {version(tokenizer.library)}\n"
    return hashlib.sha256(library_version.encode() + tokenizer.content).hexdigest()


class Encoder:
    """A loaded tokenizer that encodes text without special tokens, truncation or padding.

    Token ids are cached per word when doing so does not change the result.
    """

    def __init__(self, tokenizer: TokenizerFile):
        self._file = tokenizer
        self._library = _load_backend(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if not self._file.encodes_words_apart:
            return self._encode_each(texts)
        words, text_offsets = _split_at_word_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        return concat_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
            text_offsets,
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(unique_words.take(misses), _PLAIN_WORD_PATTERN)
        )
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = unique_words.take(misses[is_plain])
        other_words = unique_words.take(misses[~is_plain])
        encoded = [self._encode_plain(plain_words), self._encode_each(other_words)]
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the model, at a fifth of the full pipeline's cost."""
        words = pc.utf8_lower(words) if self._file.lowers_case else words
        data, offsets = get_string_buffers(
            pc.ascii_ltrim(words, " ") if self._file.drops_space else words
        )
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._library.model.tokenize
        token_ids = []
        token_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            token_ids += [token.id for token in tokenize(byte_level_text[start:end])]
            token_offsets.append(len(token_ids))
        return to_list_array(np.array(token_ids, np.int32), np.array(token_offsets))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._encode_one, texts.to_pylist()), _TOKEN_IDS_TYPE)

    def _encode_one(self, text: str) -> list[int]:
        if self._file.library == "sentencepiece":
            return self._library.encode(text)
        return self._library.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer: TokenizerFile
) -> Callable[[], Encoder]:
    """Return a getter for the `Encoder` and word cache shared by all tasks on a Python worker.

    The encoder is cached in the broadcast value, since a worker loads that value once and runs
    one task at a time.
    """
    worker_state = spark.sparkContext.broadcast({"file": tuple(tokenizer)})

    def get_encoder() -> Encoder:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(
                TokenizerFile(*worker_state.value["file"])
            )
        return worker_state.value["encoder"]

    return get_encoder


def _flatten_steps(step: dict | None, steps_key: str) -> list[dict]:
    return step.get(steps_key, [step]) if step else []


def _respects_word_boundaries(added_token: dict) -> bool:
    """Check that an added token cannot match inside a plain word or across a word boundary."""
    depends_on_context = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not depends_on_context and bool(
        re.fullmatch(r"[<\[][^\s,.]+", added_token["content"])
    )


def _load_backend(tokenizer: TokenizerFile) -> SentencePieceProcessor | Tokenizer:
    if tokenizer.library == "sentencepiece":
        return SentencePieceProcessor(model_proto=tokenizer.content)
    backend = Tokenizer.from_buffer(tokenizer.content)
    backend.no_truncation()
    backend.no_padding()
    return backend


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries; return the pieces and each text's offset in them.

    Splits occur before a space that follows a visible character, between a letter and "," or ".",
    and before a letter that follows a single newline.
    """
    data, offsets = get_string_buffers(texts)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > ord(" ")) & (data < 0x7F)
    # All characters with UTF-8 lead byte 0xC3 are letters, except U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_visible |= is_letter
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (next_bytes == ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
