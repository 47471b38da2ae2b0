"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

Each text is split into characters. Adjacent pairs that form a piece enter a priority queue, highest
score first and then leftmost. Each popped candidate is merged unless it is dropped, based on a hash
of the seed, row key, position and piece. The result does not depend on partitioning or random
state, so task retries produce the same ids.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import FIRST_BASE, to_list_array, lengths_to_offsets, mix_bits
from footfall.llm.chunks import apply_chunked_udf

SPACE_MARK = "▁"
# Character runs up to this length use vectorised numpy merging; longer runs use a heap.
SHORT_RUN = 48

_GONE, _BYTES = -1, -2
_NO_MERGE = np.iinfo(np.int32).max


class PieceCodec:
    """Column functions for one SentencePiece model, whose lookup tables are broadcast once.

    Lossless decoding requires a BPE model with byte fallback and no normalisation.
    ``model_file`` only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._tables = spark.sparkContext.broadcast(_build_model_tables(model))

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode text as token ids, skipping each candidate merge with probability ``dropout``.

        Rows with the same text and ``key``, even a null key, get the same ids; a different ``seed``
        gives a different segmentation. Without dropout the ids match SentencePiece's, except that
        a literal space mark is encoded as bytes so that it does not decode to a space. A null text
        returns null, and an empty text returns an empty array.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be between 0 and 1")
        tables = self._tables

        def encode_chunk(chunk: pa.RecordBatch) -> pa.Array:
            keys = chunk["key"].to_numpy().view(np.uint64)
            encoded = _BpeMerger(tables.value, dropout).encode(
                chunk["text"].to_pylist(), keys
            )
            return pc.if_else(chunk["text"].is_null(), None, encoded)

        return apply_chunked_udf(
            encode_chunk, "array<int>", text=text, key=xxhash64(lit(seed), key)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array returns null.

        Control ids are dropped. Unknown, null or out-of-range ids and invalid UTF-8 become U+FFFD.
        """
        tables = self._tables

        def decode_chunk(chunk: pa.RecordBatch) -> pa.Array:
            surfaces = tables.value["surfaces"]
            piece_ids = chunk["ids"].flatten().fill_null(-1).to_numpy()
            piece_ids = np.where(piece_ids < 0, len(surfaces), piece_ids).clip(
                max=len(surfaces) - 1
            )
            counts = chunk["ids"].value_lengths().fill_null(0).to_numpy()
            joined = pc.binary_join(
                to_list_array(surfaces.take(piece_ids), counts), b""
            ).to_pylist()
            dummy_prefix = tables.value["lead"]
            decoded = [
                utf8_bytes.decode(errors="replace").removeprefix(dummy_prefix)
                for utf8_bytes in joined
            ]
            return pc.if_else(
                chunk["ids"].is_null(), None, pa.array(decoded, pa.string())
            )

        return apply_chunked_udf(decode_chunk, "string", ids=ids)


def _build_model_tables(model: SentencePieceProcessor) -> dict:
    """Convert the model to lookup arrays, whose size depends only on the vocabulary."""
    pieces = [model.id_to_piece(piece_id) for piece_id in range(model.vocab_size())]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    vocab = {
        piece: n
        for n, piece in enumerate(pieces)
        if not any(check(n) for check in special_checks)
    }
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    dummy_prefix = model.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
    probe = "  Ａ\tﬁ  "
    if model.normalize(probe).replace(SPACE_MARK, " ") != dummy_prefix + probe:
        raise ValueError("the model normalises text, so it cannot decode without loss")
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError(
            "the model has no byte fallback, so it cannot decode without loss"
        )

    char_to_id = np.full(0x110000, _BYTES, np.int32)
    for piece, piece_id in vocab.items():
        if len(piece) == 1:
            char_to_id[ord(piece.replace(SPACE_MARK, " "))] = piece_id
    merges = {
        vocab[piece[:split_idx]] << 32 | vocab[piece[split_idx:]]: piece_id
        for piece, piece_id in vocab.items()
        for split_idx in range(1, len(piece))
        if piece[:split_idx] in vocab and piece[split_idx:] in vocab
    }
    char_bigrams = {
        vocab[a] << 32 | vocab[b] for piece in vocab for a, b in zip(piece, piece[1:])
    }
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(pieces))])
    surfaces = [
        b"" if model.is_control(n) else "\ufffd".encode() for n in range(len(pieces))
    ]
    for piece, piece_id in vocab.items():
        surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    # The trailing entries are sentinels, selected by index -1 when a lookup misses.
    return {
        "lead": dummy_prefix,
        "of_character": char_to_id,
        "byte_ids": byte_ids,
        "neighbours": np.array(sorted(char_bigrams), np.int64),
        "pairs": np.array(list(merges), np.int64),
        "merged": np.array([*merges.values(), _GONE], np.int32),
        "ranks": np.array(
            [*np.unique(-scores, return_inverse=True)[1], _NO_MERGE], np.int32
        ),
        "surfaces": pa.array([*surfaces, "\ufffd".encode()], pa.binary()),
    }


class _BpeMerger:
    """Applies BPE merges to a chunk of texts.

    Texts are split into runs at each character bigram that occurs in no piece. No merge can cross
    such a boundary, so each run has its own priority queue.
    """

    def __init__(self, tables: dict, dropout: float):
        self._tables = tables
        self._ranks = tables["ranks"]
        self._threshold = round(dropout * 2**32)

    def encode(self, texts: list[str | None], keys: np.ndarray) -> pa.ListArray:
        """Encode each text as token ids using its dropout key."""
        texts = [self._tables["lead"] + text if text else "" for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self._tables["of_character"][code_points]

        is_boundary = np.ones(len(code_points) + 1, bool)
        char_bigrams = pd.Index(self._tables["neighbours"])
        is_boundary[1:-1] = (
            char_bigrams.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
        run_keys = keys[text_idx] + self._steps(starts - text_offsets[text_idx])

        for length in np.unique(lengths[(lengths > 1) & (lengths <= SHORT_RUN)]):
            runs = np.flatnonzero(lengths == length)
            positions = starts[runs, None] + np.arange(length)
            symbols[positions] = self._merge_side_by_side(
                symbols[positions], run_keys[runs]
            )
        for run in np.flatnonzero(lengths > SHORT_RUN):
            positions = slice(starts[run], starts[run] + lengths[run])
            symbols[positions] = self._merge_with_heap(
                symbols[positions], run_keys[run : run + 1]
            )
        return self._spelled(symbols, code_points, text_offsets)

    def _merge_side_by_side(self, runs: np.ndarray, run_keys: np.ndarray) -> np.ndarray:
        """Merge equal-length runs in a vectorised loop, popping each run's top candidate per step."""
        symbols = np.pad(runs, ((0, 0), (1, 1)), constant_values=_GONE)
        flat_symbols = symbols.ravel()
        width = symbols.shape[1]
        prev_idx = np.arange(-1, flat_symbols.size - 1)
        next_idx = np.arange(1, flat_symbols.size + 1)
        candidates = np.full_like(symbols, _GONE)
        candidates[:, 1:-2] = self._merged(runs[:, :-1], runs[:, 1:])
        ranks = self._ranks[candidates]
        candidates = candidates.ravel()
        flat_ranks = ranks.ravel()
        rows = np.arange(len(runs))
        while len(rows):
            columns = ranks.take(rows, axis=0).argmin(axis=1)
            active_idx = np.flatnonzero(flat_ranks[rows * width + columns] != _NO_MERGE)
            rows = rows[active_idx]
            columns = columns[active_idx]
            left = rows * width + columns
            flat_ranks[left] = _NO_MERGE
            left = left[
                self._taken(run_keys[rows] + self._steps(columns - 1), candidates[left])
            ]
            right = next_idx[left]
            flat_symbols[left], flat_symbols[right], flat_ranks[right] = (
                candidates[left],
                _GONE,
                _NO_MERGE,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            changed = np.concatenate([prev_idx[left], left])
            candidates[changed] = merged = self._merged(
                flat_symbols[changed], flat_symbols[next_idx[changed]]
            )
            flat_ranks[changed] = self._ranks[merged]
        return symbols[:, 1:-1]

    def _merge_with_heap(self, run: np.ndarray, run_key: np.ndarray) -> list[int]:
        """Merge one long run in O(n log n), skipping stale heap entries whose symbols changed."""
        symbols = [*run.tolist(), _GONE]
        keys = run_key + self._steps(np.arange(len(run)))
        prev_idx = list(range(-1, len(run)))
        next_idx = list(range(1, len(run) + 2))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair(left: int) -> int:
            return symbols[left] << 32 | symbols[next_idx[left]]

        def push_candidate(left: int) -> None:
            if left >= 0 and (merge := self._merge_of.get(pair := get_pair(left))):
                heapq.heappush(heap, (merge[0], left, pair, merge[1]))

        for left in range(len(run)):
            push_candidate(left)
        while heap:
            _, left, pair, piece_id = heapq.heappop(heap)
            if (
                get_pair(left) == pair
                and self._taken(keys[left : left + 1], np.array([piece_id]))[0]
            ):
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, _GONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:-1]

    def _spelled(
        self, symbols: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the final ids per text, with UTF-8 byte fallback for out-of-vocabulary characters."""
        positions = np.flatnonzero(symbols != _GONE)
        ids = symbols[positions]
        oov_code_points = code_points[positions[ids == _BYTES]]
        ids_per_symbol = np.ones(len(ids), np.int64)
        ids_per_symbol[ids == _BYTES] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, side="right"
        )
        ids = np.repeat(ids, ids_per_symbol)
        utf8_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == _BYTES] = self._tables["byte_ids"][
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return to_list_array(
            ids,
            np.diff(
                lengths_to_offsets(ids_per_symbol)[
                    np.searchsorted(positions, text_offsets)
                ]
            ),
        )

    def _taken(self, keys: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return mix_bits(keys ^ piece_ids.astype(np.uint64)) >> 32 >= self._threshold

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer(self._pair(left, right).ravel())
        return self._tables["merged"][pair_idx].reshape(left.shape)

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self._tables["pairs"])

    @cached_property
    def _merge_of(self) -> dict[int, tuple[int, int]]:
        piece_ids = self._tables["merged"]
        merges = zip(self._ranks[piece_ids].tolist(), piece_ids.tolist())
        return dict(zip(self._tables["pairs"].tolist(), merges))

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    @staticmethod
    def _steps(positions: np.ndarray) -> np.ndarray:
        return positions.astype(np.uint64) * FIRST_BASE
