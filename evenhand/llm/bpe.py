"""Byte-pair encoding and decoding with a pretrained vocabulary (Sennrich et al. 2016).

The symbols of many words are stored in one flat array. Each iteration looks up the rank of every
adjacent pair by binary search over the sorted pair keys, and merges each word's lowest-ranked pair.
The ``tokenizers`` package is used only for normalization and pre-tokenization, so that its Unicode
tables determine what counts as a letter; it never receives the vocabulary.
"""

import json
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from evenhand.llm.arrays import find, lengths_to_offsets, segment_ids, run_offsets
from evenhand.llm.batches import to_list_array, value_sizes, with_computed_columns
from evenhand.llm.columns import literal_col, text_or_empty
from evenhand.llm.words import split_buffer

MAX_CACHED_FRAGMENTS = 2**19
MAX_CACHE_BYTES = 2**25
_BATCH_BYTES = 2**21
_FRAGMENTS_PER_BATCH = 2**14
_LONG_WORD_REACHES = 4


@dataclass(frozen=True)
class Merges:
    """Merge rules sorted by pair key. The last rank and result are sentinels for "no rule".

    ``layered`` is true if every rule ranks after all rules that produce its inputs, as it does
    after training. A merge then never creates a lower-ranked pair, so all of a word's lowest-ranked
    pairs can merge at once. In that case ``reach`` is the maximum token length in symbols.
    """

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    layered: bool
    reach: int

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the merge table from (left, right, result) token ids in rank order."""
        left, right, results = np.array(rules, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        ranks = np.arange(len(rules))
        token_ranks = np.full(np.max(rules, initial=0).astype(int) + 1, -1)
        np.maximum.at(token_ranks, results, ranks)
        order = np.lexsort((-ranks, keys))
        layered = bool(
            (np.maximum(token_ranks[left], token_ranks[right]) < ranks).all()
        )
        sizes = {}
        for first, second, result in rules:
            sizes[result] = max(
                sizes.get(first, 1) + sizes.get(second, 1), sizes.get(result, 1)
            )
        sorted_rules = (
            keys[order],
            np.append(order, len(rules)),
            np.append(results[order], 0),
        )
        return cls(*sorted_rules, layered, max(sizes.values(), default=1))

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. Takes and returns symbols with the word id of each."""
        no_rule = len(self.keys)
        finished = [(symbols[:0], word_ids[:0])]
        rules = np.full(len(symbols), no_rule)
        stale = np.arange(len(symbols))
        while len(symbols):
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            rules[stale] = find(self.keys, symbols[stale] << 32 | symbols[stale + 1])
            ranks = self.ranks[rules]
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_rule
            finished.append((symbols[~is_active], word_ids[~is_active]))

            is_candidate = ranks == min_ranks
            if (
                self.layered
                and np.diff(offsets).max() > _LONG_WORD_REACHES * self.reach
            ):
                is_candidate |= self._best_within_reach(ranks) & (ranks < no_rule)
            to_merge = self._leftmost(
                np.flatnonzero(is_active & is_candidate), word_ids
            )
            symbols[to_merge] = self.results[rules[to_merge]]
            rules[to_merge] = -1
            is_active[to_merge + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            rules = rules[is_active]
            merged = np.flatnonzero(rules < 0)
            rules[merged] = no_rule
            stale = np.concatenate([merged - 1, merged])
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _best_within_reach(self, ranks: np.ndarray) -> np.ndarray:
        """Flag pairs that are guaranteed to merge, having no lower-ranked pair within ``reach``.

        Merging them early avoids one iteration per rank on very long words. A run of identical
        pairs merges from left to right, so it is flagged either entirely or not at all.
        """
        min_ranks = np.pad(ranks.astype(np.int32), self.reach, "edge")
        window = 1
        while step := min(window, 2 * self.reach + 1 - window):
            min_ranks = np.minimum(min_ranks[step:], min_ranks[:-step])
            window = window + step
        runs = run_offsets(ranks)
        return np.repeat(
            np.logical_and.reduceat(ranks == min_ranks, runs[:-1]), np.diff(runs)
        )

    def _leftmost(self, pairs: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select the pairs to merge in this iteration; every other pair in a run like ``aaaa``."""
        if not self.layered:
            return pairs[run_offsets(word_ids[pairs])[:-1]]
        indices = np.arange(len(pairs))
        runs = run_offsets(pairs - indices)
        return pairs[(indices - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0]


class BytePairTokenizer:
    """A BPE tokenizer built from ``tokenizer.json``. Truncation, padding and templates are ignored.

    Texts are split into fragments where whitespace follows a visible character, and each distinct
    fragment is encoded once. The configured pre-tokenizer must therefore split there too, as the
    standard byte-level and word-level ones do. Unsupported options raise ``ValueError``.
    """

    def __init__(self, description: dict) -> None:
        _check_supported(description)
        model = description["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = Merges.of(rules)
        self._inner_ids = _build_char_id_table(vocabulary, "")
        self._final_ids = _build_char_id_table(vocabulary, suffix)

        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(description | empty_vocab))

        self._decodes_bytes = description.get("decoder") is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {
            id_: to_bytes(token) for token, id_ in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 2)), pa.large_binary()
        )
        self._memory = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a tokenizer from a local file; executors do not need a copy."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping null or unknown ids.

        If no decoder is configured, the raw tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        tokens = self._tokens.take(np.where(in_range, flat_ids, len(self._tokens) - 1))
        offsets = lengths_to_offsets(value_sizes(ids))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(to_list_array(offsets, tokens.drop_null()), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Encode and then decode each text, returning both the ids and the decoded text."""
        ids = self.encode(texts)
        return ids, self.decode(ids)

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Encode distinct fragments, caching results on each worker until the cache is full."""
        cached, cached_ids = self._memory
        matches = pc.index_in(cached, fragments)
        is_miss = np.ones(len(fragments), bool)
        is_miss[matches.drop_null().to_numpy()] = False
        uncached = fragments.filter(is_miss)
        chunks = [cached_ids]
        for start in range(0, len(uncached), _FRAGMENTS_PER_BATCH):
            chunks.append(
                self._encode_fragments(uncached[start : start + _FRAGMENTS_PER_BATCH])
            )
        ids = pa.concat_arrays(chunks)
        if (
            len(ids) <= MAX_CACHED_FRAGMENTS
            and ids.nbytes + uncached.nbytes <= MAX_CACHE_BYTES
        ):
            self._memory = pa.concat_arrays([cached, uncached]), ids
        indices = np.empty(len(fragments), np.int64)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        indices[is_miss] = np.arange(len(cached), len(ids))
        return ids.take(indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        words, offsets, added = self._words(fragments)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[word_ends] = self._final_ids.take(code_points[word_ends], mode="clip")
        symbols[word_ends[list(added)]] = list(added.values())
        ids, word_ids = self._merges.apply(
            symbols[symbols >= 0], segment_ids(lengths)[symbols >= 0]
        )
        return to_list_array(np.searchsorted(word_ids, offsets), ids.astype(np.int32))

    def _words(
        self, fragments: pa.Array
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Return pre-tokenized words, per-fragment offsets, and added-token ids by word index."""
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        words, offsets, added = [], [0], {}
        for fragment in fragments.to_numpy(zero_copy_only=False):
            for piece in self._added_pattern.split(fragment.decode(errors="replace")):
                if piece in self._added:
                    added[len(words)] = self._added[piece]
                    words.append(piece[0])
                else:
                    normalized = (
                        piece if normalizer is None else normalizer.normalize_str(piece)
                    )
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(words))
        return words, offsets, added


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` column, without adding special tokens around the text.

    Null and empty texts produce no tokens. A literal special token in a text is encoded as its id.
    Ties in rank are broken by merging the leftmost pair first. Each row is encoded independently
    and without truncation, so duplicate rows are preserved and empty input gives empty output.
    """
    schema = "token_ids array<int>"
    return with_computed_columns(
        docs, text_or_empty(text), tokenizer.encode, schema, _BATCH_BYTES
    )


def decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column. Null and empty lists decode to an empty string."""
    return with_computed_columns(
        docs, literal_col(ids), tokenizer.decode, "decoded string"
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""
    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, text_or_empty(text), tokenizer.round_trip, schema, _BATCH_BYTES
    )


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a visible character below U+0800."""
    content = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).drop_null().to_pylist()), "u1"
    )
    text_offsets = lengths_to_offsets(value_sizes(texts))
    is_visible = (content > 0x20) & (content < 0x7F)
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return split_buffer(content, offsets), np.searchsorted(offsets, text_offsets)


def _build_char_id_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of character + ``suffix``; missing and final entries are -1."""
    char_ids = {
        ord(token[0]): n
        for token, n in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 is unchanged; others start at U+0100."""
    visible = list(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


_BYTE_ALPHABET = _build_byte_alphabet()


def _token_to_bytes(token: str) -> bytes:
    if all(char in _BYTE_ALPHABET for char in token):
        return bytes(map(_BYTE_ALPHABET.get, token))
    return token.encode()


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer")
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    unsupported = [option for option in options if model.get(option)]
    if model.get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if not pre_tokenizer or re.search(
        '"add_prefix_space": true|Metaspace', json.dumps(pre_tokenizer)
    ):
        unsupported.append("a pre-tokenizer that is absent or adds spaces")
    if re.search(
        '"type": "(Strip|Prepend)"', json.dumps(description.get("normalizer"))
    ):
        unsupported.append("a normalizer that changes the ends of a text")
    if (description.get("decoder") or {"type": "ByteLevel"})["type"] != "ByteLevel":
        unsupported.append("a decoder other than ByteLevel")
    for token in description["added_tokens"]:
        if any(
            token.get(option)
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            unsupported.append(f"the matching options of {token['content']}")
        if re.search(r"\S[ \n]", token["content"]):
            unsupported.append(f"white space inside {token['content']}")
    if unsupported:
        raise ValueError(
            f"This tokenizer needs what is not supported: {', '.join(unsupported)}"
        )
