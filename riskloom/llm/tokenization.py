"""Token ids of many texts from a ``tokenizers`` definition, encoding each distinct word once.

A byte-level BPE never merges across the boundaries of its pre-tokenizer. So texts are cut at places
that are always such boundaries, and the ids of each distinct fragment are remembered. The result is
exactly that of encoding the whole texts, which is how tokenizers of any other kind are run.
"""

from __future__ import annotations

import json
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    ragged_ranges,
    string_bytes,
)

MAX_CACHED_IDS = 2**22

_FRAGMENTS_PER_CALL = 256
# Letters from U+00C0 to U+00FF start with this byte, as do two signs with these second bytes.
_LATIN_LEAD = 0xC3
_TIMES_SIGN = 0x97
_DIVISION_SIGN = 0xB7
_OTHER, _SPACE, _PUNCTUATION, _ALPHANUMERIC = range(4)


def supports_fragment_encoding(definition: str) -> bool:
    """Whether the tokenizer is a plain byte-level BPE, whose texts may be cut into fragments."""
    settings = json.loads(definition)
    model = settings["model"]
    splitter = settings.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not settings.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes whole texts, without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-null texts, one after the other, and how many each text has."""
        return self._encode_all(texts.to_pylist(), is_pretokenized=False)

    def _encode_all(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        # One input per call keeps the library on this task's own core.
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([one], is_pretokenized, add_special_tokens=False)[0].ids
            for one in inputs
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum()), lengths


class FragmentEncoder(TextEncoder):
    """Gives the same ids faster, for tokenizers that pass :func:`encodes_by_fragment`."""

    def __init__(self, definition: str):
        super().__init__(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self._added_texts = [token.content for token in added.values()]
        sizes = {
            number: len(token) for token, number in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            number: len(token.content.encode()) for number, token in added.items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        data, bounds = string_bytes(texts)
        is_cut = _fragment_boundaries(data)
        for added in self._added_texts:
            for row in pc.indices_nonzero(pc.match_substring(texts, added)).to_pylist():
                is_cut[bounds[row] : bounds[row + 1]] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)

        fragments = pack_binary_array(data, cuts).dictionary_encode()
        entries = self._remember(fragments.dictionary)
        occurrences = fragments.indices.to_numpy()
        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts).take(occurrences)
        ids = self._ids.take(ragged_ranges(starts.take(occurrences), lengths))
        return ids, np.diff(lengths_to_offsets(lengths)[np.searchsorted(cuts, bounds)])

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """The entry of each distinct fragment, after encoding those that are new."""
        entries = np.full(len(fragments), -1)
        recurring = pc.index_in(self._known, fragments)
        entries[recurring.drop_null()] = pc.indices_nonzero(recurring.is_valid())
        new = fragments.filter(entries < 0)
        entries[entries < 0] = len(self._known) + np.arange(len(new))

        texts = new.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids, _ = self._encode_all(
            list(batched(texts, _FRAGMENTS_PER_CALL)), is_pretokenized=True
        )
        # Every token stands for a known number of bytes, which tells where each fragment ends.
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), string_bytes(new)[1][1:]
        )
        self._known, self._offsets, self._ids = (
            pa.concat_arrays([self._known, new]),
            np.concatenate([self._offsets, len(self._ids) + ends]),
            np.concatenate([self._ids, ids]),
        )
        return entries


def _fragment_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks white space after a visible character, and punctuation after a letter or digit."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[list(b" \t\n\r")] = _SPACE
    kinds[list(string.punctuation.encode())] = _PUNCTUATION
    kinds[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    kind = kinds.take(data)

    lead = data[:-2]
    last = data[1:-1]
    before = kind[1:-1]
    here = kind[2:]
    after_two_bytes = (lead >= _LATIN_LEAD) & (lead < 0xE0)
    after_latin = (
        (lead == _LATIN_LEAD) & (last != _TIMES_SIGN) & (last != _DIVISION_SIGN)
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[2:-1] = (here == _SPACE) & ((before >= _PUNCTUATION) | after_two_bytes)
    is_cut[2:-1] |= (here == _PUNCTUATION) & ((before == _ALPHANUMERIC) | after_latin)
    return is_cut
