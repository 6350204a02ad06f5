"""Batched byte-level BPE that splits texts at forced token boundaries.

Two bytes that are never adjacent in a vocabulary token cannot be merged. Texts are split at every
such pair and at pre-token boundaries. The resulting fragments are short and repeat often, so each
distinct fragment is encoded once, and a text's ids are the concatenation of its fragments' ids.
"""

import heapq
import json
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import binary_array, sizes_to_offsets, flatten_bytes
from tillstream.llm.tokens.pretokens import pretoken_starts

CACHED_FRAGMENTS = 1 << 18
ID_BYTES = 4

# Vocabulary files map these bytes to the same code points, and the rest to code points from 256 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteCodec:
    """Encoder and decoder for a tokenizer definition. Truncation and padding are ignored."""

    def __init__(self, definition: str):
        config = parse_definition(definition)
        vocabulary = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_byte = dict(enumerate(non_printable, 256))
        ids = {
            text.translate(to_byte).encode("latin-1"): id_
            for text, id_ in vocabulary.items()
        }
        self._added = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._merges = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[vocabulary[left], vocabulary[right]] = (
                rank,
                vocabulary[left + right],
            )
        self.forced_cuts = np.ones((256, 256), bool)
        for pair in {pair for token in ids for pair in pairwise(token)}:
            self.forced_cuts[pair] = False

        tokens = {id_: token for token, id_ in [*ids.items(), *self._added.items()]}
        # Unknown ids decode to the empty sentinel token at the end.
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        )
        self._fragment_ids = lru_cache(CACHED_FRAGMENTS)(self._merge)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_bytes(_decode_utf8_lossy(texts))
        starts = self._fragment_starts(data, text_offsets)
        fragments = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        unique_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._fragment_ids, unique_fragments)), pa.binary())
        ids, id_offsets = flatten_bytes(encoded.take(fragments.indices))
        offsets = id_offsets[np.searchsorted(starts, text_offsets)] // ID_BYTES
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._tokens) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = flatten_bytes(self._tokens.take(ids))
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        return _decode_utf8_lossy(
            binary_array(data, offsets[sizes_to_offsets(lengths)])
        )

    def _fragment_starts(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        buffer = data.tobytes()
        added_token_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._added_pattern.finditer(buffer, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            np.array(added_token_spans, np.int64)
        ] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary[char_starts] = pretoken_starts(
            buffer.decode(), is_boundary[char_starts]
        )
        is_boundary[1:-1] |= self.forced_cuts[data[:-1], data[1:]]
        for start, end in added_token_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary[:-1])

    def _merge(self, fragment: bytes) -> bytes:
        """Encode a fragment by repeatedly merging the lowest-rank pair, leftmost first on ties."""
        if fragment in self._added:
            return array("i", [self._added[fragment]]).tobytes()
        # Doubly linked list. None marks removed symbols and is the sentinel for both ends.
        ids = [*map(self._byte_ids.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = list(range(1, len(ids) + 1))
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is not merge:
                continue
            ids[pos], ids[right] = merge[1], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if merge := left >= 0 and get_merge((ids[left], ids[next_pos[left]])):
                    heapq.heappush(heap, (merge, left))
        return array("i", [id_ for id_ in ids if id_ is not None]).tobytes()


@lru_cache(maxsize=1)
def codec_for(definition: str) -> ByteCodec:
    """Return a per-process codec, so that workers reuse the fragment cache across tasks."""
    return ByteCodec(definition)


def parse_definition(definition: str) -> dict:
    """Parse a tokenizer definition, raising ValueError if this codec cannot reproduce its ids."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    return config


def _decode_utf8_lossy(values: pa.Array) -> pa.Array:
    raw = values.cast(pa.binary()).to_pylist()
    return pa.array([value.decode(errors="replace") for value in raw], pa.string())
