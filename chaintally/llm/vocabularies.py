"""Loaders for public tokenizers. Each vocabulary is read once on the driver and broadcast."""

import base64
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chaintally.llm.batches import (
    to_list_array,
    offsets,
    iter_slices,
    to_python_strings,
)

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHED_WORDS = 1_200_000
# Uncached words are tokenized in batches of this size, joined into one string by a rare separator.
_WORDS_PER_CALL = 1024
_WORD_SEPARATOR = "^"
_COUNT_CHUNK_CHARS = 8192

# Pre-tokenization regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the bytes of ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocab_path} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(vocab_path.read_bytes())


def byte_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the contents of a file of base64 tokens and their ranks."""
    lines = map(bytes.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Count the tokens in ``text``, to within about one per ``_COUNT_CHUNK_CHARS`` characters.

    The text is processed in chunks because tiktoken's runtime and stack usage grow superlinearly
    on unbroken runs of letters or spaces.
    """
    starts = range(0, len(text), _COUNT_CHUNK_CHARS)
    return sum(
        len(encoding.encode_ordinary(text[i : i + _COUNT_CHUNK_CHARS])) for i in starts
    )


class Encoder:
    """Encodes texts as token IDs using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer drops whitespace, a text's IDs are the concatenation of its words' IDs. In that
    case, each distinct word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  one,\ttwo\n\n3 words. "
        text_tokens = self._tokenize([probe])
        word_tokens = self._tokenize(probe.split())
        self._drops_spaces = text_tokens.flatten().equals(word_tokens.flatten())
        self._divider = self._tokenize([_WORD_SEPARATOR]).values.to_numpy()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def of(cls, definition_bc: Broadcast) -> "Encoder":
        """Return the worker's encoder, stored on the broadcast so tasks reuse its word cache."""
        if not hasattr(definition_bc, "encoder"):
            definition_bc.encoder = cls(definition_bc.value)
        return definition_bc.encoder

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of uint32 token IDs for each text."""
        if not self._drops_spaces:
            return pa.concat_arrays(
                [
                    self._tokenize(to_python_strings(chunk))
                    for chunk in iter_slices(texts)
                ]
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = offsets(words.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to appear first, so evict the newest entries when the cache is full.
        cached_words = self._words[:MAX_CACHED_WORDS]
        ids = self._ids[:MAX_CACHED_WORDS]
        hits = pc.index_in(cached_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([ids, *map(self._tokenize_words, batches)])
        self._words, self._ids = pa.concat_arrays([cached_words, misses]), ids
        return ids.take(cache_idx)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words as one joined string, which halves the cost of tokenizing each alone.

        Falls back to per-word tokenization if the separator is not a single token or its token ID
        also occurs in the words.
        """
        joined = pc.binary_join(
            to_list_array([len(words)], words), f" {_WORD_SEPARATOR} "
        )
        ids = self._tokenize(to_python_strings(joined)).values.to_numpy()
        splits = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(splits) != len(words) - 1:
            return self._tokenize(to_python_strings(words))
        return to_list_array(
            np.diff(splits, prepend=-1, append=len(ids)) - 1, np.delete(ids, splits)
        )

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return to_list_array(
            list(map(len, ids)), np.fromiter(chain.from_iterable(ids), np.uint32)
        )
