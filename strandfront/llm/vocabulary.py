"""Load a byte-pair encoding (BPE) vocabulary and its pre-tokenization rules from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from strandfront.llm.batches import (
    get_bytes_and_offsets,
    list_array_from_offsets,
    binary_array_from_offsets,
)

NO_TOKEN = -1

# The two supported pre-tokenizer patterns: the first keeps whitespace, the second drops it.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# A plain word is UTF-8 encoded Latin-1 letters, with an optional leading space and trailing punctuation.
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD_PATTERN = (
    rf"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+[{_PUNCTUATION}]*$"
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merges stored as arrays, with the rules for pre-tokenizing text into pieces."""

    composes: bool
    lowers: bool
    piece_pattern: regex.Pattern
    recent_splitter: pre_tokenizers.Split
    special_pattern: regex.Pattern
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Vocabulary:
        """Load a byte-level BPE tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable.

        Raises ``ValueError`` if the file has settings that this implementation would encode differently.
        """
        spec = json.loads(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text("utf-8")
        )
        model = spec["model"]
        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        pattern = _pre_tokenizer_pattern(spec)
        _require_supported(spec, pattern)

        token_ids = model["vocab"]
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        special_tokens = sorted(special_ids, key=len, reverse=True)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            token_ids[left] << 32 | token_ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        ranks[np.iinfo(np.int64).max] = len(merges)
        return cls(
            composes={"type": "NFC"} in steps,
            lowers={"type": "Lowercase"} in steps,
            piece_pattern=regex.compile(pattern),
            recent_splitter=pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ),
            special_pattern=regex.compile(
                f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
            ),
            special_ids=special_ids,
            byte_ids=np.array([token_ids[char] for char in alphabet], np.int32),
            last_byte_ids=np.array(
                [token_ids[char + suffix] for char in alphabet], np.int32
            ),
            sorted_pairs=np.array(sorted(ranks)),
            pair_ranks=np.array([ranks[pair] for pair in sorted(ranks)]),
            merged_ids=np.array(
                [token_ids[left + right] for left, right in merges], np.int32
            ),
            spellings=_build_decode_table(
                token_ids, special_ids, alphabet if spec["decoder"] else None
            ),
            separator=b"" if spec["decoder"] else b" ",
        )

    @property
    def no_rank(self) -> int:
        """Sentinel rank for a pair that cannot be merged; greater than every valid rank."""
        return len(self.merged_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], self.no_rank
        )

    def rank(self, left: int, right: int) -> int:
        pair = int(left) << 32 | int(right)
        index = self.sorted_pairs.searchsorted(pair)
        return (
            self.pair_ranks[index] if self.sorted_pairs[index] == pair else self.no_rank
        )

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text, given as bytes. Texts that are a single plain word take a vectorised fast path."""
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(False)
        for token in self.special_ids:
            is_word = is_word & ~pc.match_substring(texts, token).to_numpy(False)
        fallback_pieces = [
            self._pieces(text.decode(errors="replace"))
            for text in texts.filter(~is_word).to_numpy(False)
        ]
        arrays = [
            pa.array(fallback_pieces, pa.list_(pa.large_string())),
            self._word_pieces(texts.filter(is_word)),
        ]
        indices = (
            np.where(
                is_word, len(fallback_pieces) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays(arrays).take(indices)

    def _word_pieces(self, words: pa.Array) -> pa.ListArray:
        """Split each plain word into a piece of letters and a piece of trailing punctuation, if any."""
        words = words.cast(pa.large_string())
        words = pc.utf8_lower(words) if self.lowers else words
        words = (
            pc.ascii_ltrim(words, " ")
            if self.piece_pattern.pattern == _WORD_PATTERN
            else words
        )
        data, offsets = get_bytes_and_offsets(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            offsets[:-1]
            + pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)).to_numpy()
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return list_array_from_offsets(
            binary_array_from_offsets(data, boundaries).cast(pa.large_string()),
            np.searchsorted(boundaries, offsets),
        )

    def _pieces(self, text: str) -> list[str]:
        """Split text into special tokens and the normalised pieces between them, preserving order."""
        pieces = []
        for i, part in enumerate(self.special_pattern.split(text)):
            pieces += [part] if i % 2 else self._split(part)
        return pieces

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            if "Cn" in map(unicodedata.ucd_3_2_0.category, text):
                return self._split_recent(text)
            text = unicodedata.normalize("NFC", text) if self.composes else text
        # ``tokenizers`` lowercases each character independently, so a capital sigma never becomes a final sigma.
        return self.piece_pattern.findall(
            text.replace("Σ", "σ").lower() if self.lowers else text
        )

    def _split_recent(self, text: str) -> list[str]:
        """Normalise and split with ``tokenizers``, since libraries disagree on characters newer than Unicode 3.2."""
        text = normalizers.NFC().normalize_str(text) if self.composes else text
        text = normalizers.Lowercase().normalize_str(text) if self.lowers else text
        return [piece for piece, _ in self.recent_splitter.pre_tokenize_str(text)]


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _pre_tokenizer_pattern(spec: dict) -> str:
    match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            return pattern
    raise ValueError("the tokenizer's pre-tokenizer is not supported")


def _require_supported(spec: dict, pattern: str) -> None:
    model = spec["model"]
    steps = _get_stage_steps(spec["normalizer"], "normalizers")
    # Collapsing whitespace is a no-op when the pattern drops whitespace anyway.
    supported_steps = [
        {"type": "NFC"},
        *[_COLLAPSE_WHITESPACE] * (pattern == _WORD_PATTERN),
        {"type": "Lowercase"},
    ]

    def is_supported_token(token: dict) -> bool:
        has_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        has_whitespace = regex.search("[ \n]", token["content"])
        return not (
            has_options or has_whitespace or regex.fullmatch(pattern, token["content"])
        )

    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": steps == [step for step in supported_steps if step in steps],
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "list of added tokens": all(map(is_supported_token, spec["added_tokens"])),
    }
    for component, is_supported in checks.items():
        if not is_supported:
            raise ValueError(f"the tokenizer's {component} is not supported")


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _build_decode_table(
    token_ids: dict[str, int], special_ids: dict[str, int], alphabet: list[str] | None
) -> pa.Array:
    """Map each token id to its bytes, via ``alphabet`` if given. Special tokens always decode to their UTF-8 text."""
    id_to_bytes = {token_id: token.encode() for token, token_id in token_ids.items()}
    if alphabet:
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in token_ids.items()
        }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())
