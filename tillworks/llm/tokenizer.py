"""A common interface for using ``.json``, ``.tiktoken`` and ``.model`` tokenizers in Spark tasks."""

import base64
import hashlib
import json
import os
from collections.abc import Callable
from functools import cache
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tillworks.llm.batches import unflatten, flatten, to_list_array

# The library that loads each vocabulary file format.
LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".tiktoken": "tiktoken",
    ".model": "sentencepiece",
}

# Pre-tokenization patterns for byte-level vocabularies and for those with end-of-word markers.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Bytes that cannot begin a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

_WORD_CACHE_SIZE = 300_000
_ENCODE_BATCH_SIZE = 256
_LONG_WORD_THRESHOLD = 100_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Tokenizer:
    """A tokenizer whose vocabulary file is read on the driver and broadcast to the executors.

    Token IDs match the underlying library's, without added special tokens, truncation or padding. If
    the file guarantees that tokens never span a word boundary, each task encodes every distinct word
    once, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._kind = Path(path).suffix
        if self._kind not in LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is none of {', '.join(LIBRARY_BY_EXTENSION)}")
        content = Path(path).read_bytes()
        library = LIBRARY_BY_EXTENSION[self._kind]
        self.digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        self.id_count, self.end_id = _get_vocab_size_and_eos_id(self._kind, content)
        config = json.loads(content) if self._kind == ".json" else {}
        self.drops_spaces = _is_word_level(config)
        self._by_word = (
            self._kind == ".tiktoken" or self.drops_spaces or _is_byte_level(config)
        )
        self._content = spark.sparkContext.broadcast(content)
        self._encoder = None
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        if not self._by_word:
            return self._call_library(texts)
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & _IS_WORD_START_BYTE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._encode_words(unflatten(data, word_offsets))
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._call_library(encoded.dictionary[num_cached:])]
        )
        self._words, self._word_ids = (
            encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(encoded.indices[num_cached:])

    def _call_library(self, texts: pa.Array) -> pa.ListArray:
        self._encoder = self._encoder or _load_encoder(self._kind, self._content.value)
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        chunks = [pa.array(self._encoder(batch), _TOKEN_IDS_TYPE) for batch in batches]
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()


def _load_encoder(
    extension: str, content: bytes
) -> Callable[[list[str]], list[list[int]]]:
    if extension == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: processor.encode(texts, num_threads=1)
    if extension == ".tiktoken":
        return _build_tiktoken_encoder(_ranks(content))
    # Each task has one core, but by default the library starts a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_tiktoken_encoder(
    ranks: dict[bytes, int],
) -> Callable[[list[str]], list[list[int]]]:
    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_WORD_THRESHOLD:
            return get_encoding(BYTE_LEVEL_SPLIT_PATTERN).encode_ordinary(text)
        # Pre-split here: tiktoken's regex overflows its stack on very long runs of one character class.
        parts = regex.findall(BYTE_LEVEL_SPLIT_PATTERN, text)
        return list(
            chain.from_iterable(map(get_encoding("(?s).+").encode_ordinary, parts))
        )

    return lambda texts: list(map(encode, texts))


def _ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _get_vocab_size_and_eos_id(extension: str, content: bytes) -> tuple[int, int]:
    """Return the vocabulary size and EOS token ID, appending an EOS ID if the file defines none."""
    if extension == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        vocab_size, eos_ids = processor.vocab_size(), [processor.eos_id()]
    elif extension == ".json":
        vocab = tokenizers.Tokenizer.from_buffer(content).get_vocab()
        vocab_size, eos_ids = max(vocab.values()) + 1, [
            vocab.get(token, -1) for token in ("<|endoftext|>", "</s>")
        ]
    else:
        vocab_size, eos_ids = max(_ranks(content).values()) + 1, []
    eos_id = next((token_id for token_id in eos_ids if token_id >= 0), vocab_size)
    return max(vocab_size, eos_id + 1), eos_id


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    matches_expected = (
        expected.items() <= pre_tokenizer.items() and not config["normalizer"]
    )
    return matches_expected and _added_tokens_ignore_spaces(config)


def _is_word_level(config: dict) -> bool:
    first_step, *remaining_steps = (config.get("pre_tokenizer") or {}).get(
        "pretokenizers"
    ) or [{}]
    expected = {
        "pattern": {"Regex": WORD_LEVEL_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizer = config.get("normalizer") or {"normalizers": []}
    per_word_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    return (
        all(first_step.get(name) == value for name, value in expected.items())
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in per_word_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and _added_tokens_ignore_spaces(config)
    )


def _added_tokens_ignore_spaces(config: dict) -> bool:
    return not any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
