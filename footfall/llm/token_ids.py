"""Tokenize texts in Spark tasks using the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.arrays import lengths_to_offsets, concat_ranges
from footfall.llm.words import Words

# A worker resets its cache when it exceeds this many token IDs. A full cache takes under 100 MB.
IDS_REMEMBERED = 8_000_000

# Uncached words are encoded in batches, each joined into one text with this separator.
_WORDS_PER_TEXT, _DIVIDER = 64, "~"


class TokenEncoder:
    """Encode texts with a broadcast tokenizer, so only the driver needs the tokenizer file.

    If tokenizing word by word gives the same IDs as tokenizing the whole text, workers cache each
    word's IDs. The cache lives in the worker's copy of the broadcast value and persists across tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._by_word = _is_whitespace_invariant(tokenizer)
        self._in_worker = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, without special tokens, and the token count per text."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = Words(texts)
        distinct_words, hashes, word_indices = words.distinct()
        ids, starts, counts = self._recall(distinct_words, hashes)
        counts = counts[word_indices]
        return ids[concat_ranges(starts[word_indices], counts)], np.diff(
            lengths_to_offsets(counts)[words.bounds]
        )

    def _recall(self, words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cache any new words, then return all cached IDs and each word's offset and token count."""
        cache = self._in_worker.value.get("memory")
        if cache is None or len(cache[0]) > IDS_REMEMBERED:
            cache = tuple(
                np.empty(0, dtype) for dtype in ("<u4", np.int64, np.int32, np.int32)
            )
        ids, cached_hashes, starts, counts = cache
        order = np.argsort(hashes)
        positions = np.searchsorted(cached_hashes, hashes[order])
        is_miss = (
            np.searchsorted(cached_hashes, hashes[order], side="right") == positions
        )
        new_ids, new_counts = self._encode_words(words.take(order[is_miss]).to_pylist())
        cached_hashes = np.insert(
            cached_hashes, positions[is_miss], hashes[order[is_miss]]
        )
        starts = np.insert(
            starts, positions[is_miss], len(ids) + lengths_to_offsets(new_counts)[:-1]
        )
        counts = np.insert(counts, positions[is_miss], new_counts)
        ids = np.concatenate([ids, new_ids])
        self._in_worker.value["memory"] = ids, cached_hashes, starts, counts
        positions[order] = positions + np.cumsum(is_miss) - is_miss
        return ids, starts[positions], counts[positions]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode_each`, but batches very short texts to reduce overhead."""
        separator_ids, _ = self._encode_each([_DIVIDER])
        batches = (
            words[n : n + _WORDS_PER_TEXT]
            for n in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids, _ = self._encode_each(
            [f" {_DIVIDER} ".join([*batch, ""]) for batch in batches]
        )
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Each task has one core, but by default the library starts a thread per core on the host.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = self._in_worker.value["tokenizer"]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


def _is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join(
        [" It's one of the\ttwo,  isn't it?\r\n12 34 \v\f 你 好", *added_tokens]
    )
    return encode(probe) == [
        token_id for word in probe.split() for token_id in encode(word)
    ]
