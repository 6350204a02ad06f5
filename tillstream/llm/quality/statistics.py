"""Language-agnostic character, word and line statistics for text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import Words, flatten_bytes, is_run_start, split_words

# Characters are classified by their first UTF-8 byte. Later entries override earlier ones.
CHARACTER_CLASSES = {
    "control": bytes(range(0x80)),
    "punctuation": string.punctuation.encode(),
    "symbol": b"#$%&*+<=>@\\^_|~",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "digit": string.digits.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "space": string.whitespace.encode(),
    "line_feed": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
SHORT_WORD, LONG_WORD = 2, 20


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of finite features per text. Character and word ratios are 0 for empty text."""
    columns = [*_character_statistics(texts), *_word_statistics(split_words(texts))]
    return np.column_stack([*columns, _distinct_line_ratio(texts)]).astype(np.float32)


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the log character count and the fraction of characters in each class."""
    num_classes = len(CHARACTER_CLASSES)
    byte_to_class = np.full(256, num_classes)
    for class_id, class_bytes in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(texts)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * (num_classes + 1), np.diff(offsets))
        + byte_to_class[data]
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * (num_classes + 1))
        .reshape(len(texts), -1)
        .T
    )
    num_chars = counts[:num_classes].sum(axis=0)
    return [np.log1p(num_chars), *(counts[:num_classes] / np.maximum(num_chars, 1))]


def _word_statistics(words: Words) -> list[np.ndarray]:
    """Compute the log word count, word length features, and word and bigram repetition ratios."""
    inverse_counts = 1 / np.maximum(words.counts, 1)

    def mean_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(inverse_counts)) * inverse_counts

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    vocab_size = max(len(words.vocabulary), 1)
    word_keys = words.owners * vocab_size + words.ids
    distinct_keys, frequencies = np.unique(word_keys, return_counts=True)
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, distinct_keys // vocab_size, frequencies)
    bigram_keys = np.sort(
        (word_keys[:-1] * vocab_size + words.ids[1:])[~is_run_start(words.owners)[1:]]
    )
    return [
        np.log1p(words.counts),
        mean_per_word(words.owners, lengths),
        mean_per_word(words.owners, lengths <= SHORT_WORD),
        mean_per_word(words.owners, lengths >= LONG_WORD),
        mean_per_word(distinct_keys // vocab_size),
        max_frequencies * inverse_counts,
        mean_per_word(words.owners, ~is_run_start(word_keys)),
        mean_per_word(bigram_keys // vocab_size**2, ~is_run_start(bigram_keys)),
    ]


def _distinct_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    dict_size = len(encoded.dictionary)
    distinct_keys = np.unique(
        pc.list_parent_indices(lines).to_numpy() * dict_size
        + encoded.indices.to_numpy()
    )
    return (
        np.bincount(distinct_keys // dict_size) / pc.list_value_length(lines).to_numpy()
    )
