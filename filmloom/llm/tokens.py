"""Encode batches of texts as token ids using a ``tokenizers`` library tokenizer file."""

import json
import os
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filmloom.llm.ragged import Ragged
from filmloom.llm.words import Words

TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 2**21
REMEMBERED_IDS = 2**23
PARTS_PER_CALL = 256
CLAUSE_PUNCTUATION = ".,;:!?"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is broadcast to executors and built once per Python worker."""

    definition: Broadcast
    end_id: int
    n_ids: int

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> "SharedTokenizer":
        """Load and broadcast a tokenizer file, which only needs to exist on the driver."""
        tokenizer_json = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        n_ids = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
        return cls(
            spark.sparkContext.broadcast({"text": tokenizer_json}), end_id, n_ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as 32-bit token ids followed by ``end_id``. Nulls count as empty."""
        worker_state = self.definition.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["text"])
        ids = worker_state["encoder"].encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))


class Encoder:
    """A caching encoder that returns the same ids as the library, encoding each distinct word once.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a
    letter with the punctuation after it. Texts are split at these boundaries and the parts are
    looked up in a cache. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _uses_byte_level_splitting(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids without adding special tokens."""
        if not self._may_cut:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            packed_ids = [
                np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
            ]
            return Ragged.from_binary(pa.array(packed_ids, pa.large_binary()), "<u4")
        text_bytes = Ragged.from_binary(texts)
        split_points = _find_safe_split_points(text_bytes)
        parts = Ragged(text_bytes.values, split_points).to_binary().dictionary_encode()
        cache_rows = self._look_up(parts.dictionary)
        ids = self._ids.take(cache_rows).take(parts.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(split_points, text_bytes.offsets)]
        )

    def _look_up(self, distinct_parts: pa.Array) -> np.ndarray:
        """Return each part's row in the ``self._ids`` cache, encoding and adding any misses."""
        if len(self._ids.values) > REMEMBERED_IDS:
            self._forget()
        hashes = Words.whole(distinct_parts).hashes().values
        sort_order = hashes.argsort()
        hashes = hashes[sort_order]
        positions = self._hashes.searchsorted(hashes)
        is_new = self._hashes.searchsorted(hashes, "right") == positions
        cache_rows = len(self._ids) + np.cumsum(is_new) - 1
        cache_rows[~is_new] = self._rows[positions[~is_new]]
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(self._rows, positions[is_new], cache_rows[is_new])
        self._learn(
            distinct_parts.take(sort_order[is_new]).cast(pa.large_string()).to_pylist()
        )
        return cache_rows[sort_order.argsort()]

    def _learn(self, parts: list[str]) -> None:
        values = [self._ids.values]
        sizes = [np.zeros(0, np.int64)]
        for batch in batched(parts, PARTS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            values.append(np.array(encoding.ids, "<u4"))
            sizes.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        end_offsets = len(self._ids.values) + np.cumsum(np.concatenate(sizes))
        self._ids = Ragged(
            np.concatenate(values), np.append(self._ids.offsets, end_offsets)
        )

    def _forget(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids = Ragged(np.zeros(0, "<u4"), np.zeros(1, np.int64))


def _uses_byte_level_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_unsafe_added_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(f" \n{CLAUSE_PUNCTUATION}")
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition.get("normalizer")
            or has_unsafe_added_token
        )
    )


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and context-independent token boundaries."""
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = np.logical_or.reduce(
        [data == code for code in CLAUSE_PUNCTUATION.encode()]
    )
    # UTF-8 characters with a lead byte from 0xC3 to 0xDF are never whitespace.
    is_visible_end = is_visible.copy()
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    is_boundary[2:-1] |= is_visible_end[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
