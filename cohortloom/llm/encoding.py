"""Tokenize text on executors using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortloom.llm.kernels import lengths_to_offsets

# Per-worker memory budget for the word cache, and the overhead of each dict entry.
CACHE_BYTES = 256 * 2**20
_ENTRY_BYTES = 140
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file on the submitting machine and its end-of-document token id.

    Set `drops_spaces` if the tokenizer discards ASCII whitespace and never uses context across it. A text's
    ids are then the concatenation of its words' ids, so each worker can encode a word once and cache the result.
    """

    path: str
    end_id: int
    drops_spaces: bool = False

    @cached_property
    def definition(self) -> str:
        """The tokenizer file's contents."""
        return Path(self.path).read_text(encoding="utf-8")

    @cached_property
    def id_type(self) -> str:
        """The NumPy dtype for token ids: uint16 if all ids fit, otherwise uint32."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"


class TextEncoder:
    """Encodes whole texts without truncation, padding or added special tokens."""

    def __init__(self, definition: str, id_type: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as bytes."""
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [
            np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings
        ]


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder`, several times faster, for tokenizers that drop whitespace."""

    def __init__(self, definition: str, id_type: str, cache_bytes: int = CACHE_BYTES):
        super().__init__(definition, id_type)
        self._known: dict[bytes, bytes] = {}
        self._cache_bytes = cache_bytes
        self._used_bytes = 0
        probe = [b" One  two,\tthree\r\n4 "]
        if self.encode(probe) != super().encode(probe):
            raise ValueError("This tokenizer does not drop white space.")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as bytes."""
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        dict_array = words.values.view(pa.large_binary()).dictionary_encode()
        encoded = pa.array(
            self._look_up(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, encoded.take(dict_array.indices)),
            pa.scalar(b"", pa.large_binary()),
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._used_bytes > self._cache_bytes:
            self._known, self._used_bytes = {}, 0
        encoded = list(map(self._known.get, words))
        cache_misses = list(
            compress(range(len(words)), [token_ids is None for token_ids in encoded])
        )
        new_words = [words[i] for i in cache_misses]
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        for i, token_ids in zip(
            cache_misses,
            chain.from_iterable(map(self._encode_words, batches)),
            strict=True,
        ):
            encoded[i] = self._known[words[i]] = token_ids
        self._used_bytes += _ENTRY_BYTES * len(new_words) + 2 * sum(map(len, new_words))
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        strings = b" ".join(words).decode(errors="replace").split(" ")
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, self._id_type).tobytes()
        n_ids = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        offsets = lengths_to_offsets(n_ids * self._id_type.itemsize).tolist()
        return [packed[start:end] for start, end in pairwise(offsets)]
