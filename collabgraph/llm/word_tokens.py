"""Batch encoding of texts into token ids using a `tokenizers` vocabulary."""

import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from collabgraph.llm.merge_rounds import MergeTable
from collabgraph.llm.ragged import Ragged, dictionary_encode_words

# Expected tokenizer file config for a lowercasing BPE tokenizer with an end-of-word suffix.
_WORD_END = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL_SETTINGS = {
    "type": "BPE",
    "dropout": None,
    "end_of_word_suffix": _WORD_END,
    "ignore_merges": False,
}

_LETTER, _DIGIT, _SIGN = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _SIGN
        )
        for byte in range(256)
    ],
    np.uint8,
)


class TextTokenizer:
    """Produces the same ids as `tokenizers` for the tokenizer file at `path`, without adding special tokens.

    An end-of-word BPE tokenizer encodes each word independently, so only the distinct words in a batch are encoded.
    Plain words take a fast path using vectorized BPE merges, which is several times faster.
    """

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        self._loaded = None
        tokenizer = Tokenizer.from_str(self._source)
        config = json.loads(self._source)
        self.n_ids = tokenizer.get_vocab_size()
        self._plain_words = (
            _PlainWordEncoder(tokenizer, config)
            if _is_end_of_word_bpe(config)
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._plain_words is None:
            return self._by_library(texts)
        words, word_indices = dictionary_encode_words(texts)
        is_plain = self._plain_words.among(words)
        encoded_parts = self._plain_words.encode(
            words.filter(is_plain)
        ), self._by_library(words.filter(~is_plain))
        word_to_row = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged.stacked(encoded_parts).spell(
            Ragged(word_to_row[word_indices.values], word_indices.offsets)
        )

    def _by_library(self, texts: pa.Array) -> Ragged:
        if len(texts) and self._loaded is None:
            self._loaded = Tokenizer.from_str(self._source)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        token_ids = [
            self._loaded.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged.of_rows(token_ids, np.int32)


class _PlainWordEncoder:
    """Encodes words of cased letters up to Cyrillic, digits and ASCII punctuation, with no apostrophes or added tokens."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [
                (vocab[a], vocab[b], vocab[a + b], rank)
                for rank, (a, b) in enumerate(pairs)
            ]
        )
        # Byte-level alphabet: visible bytes map to themselves, the rest to consecutive code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        alphabet = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + _WORD_END] for char in alphabet], np.int32
        )

        cased_letters = [
            chr(code)
            for code in range(0x80, 0x500)
            if unicodedata.category(chr(code)) in ("Ll", "Lu")
        ]
        case_pairs = zip(cased_letters, pc.utf8_lower(cased_letters).to_pylist())
        allowed_chars = {
            letter
            for letter, lower in case_pairs
            if tokenizer.normalizer.normalize_str(letter) == lower
        }
        allowed_chars |= set(map(chr, range(33, 127)))
        allowed_chars -= {
            "'",
            *(token["content"][0] for token in config["added_tokens"]),
        }
        self._pattern = (
            "^["
            + "".join(f"\\x{{{ord(char):x}}}" for char in sorted(allowed_chars))
            + "]+$"
        )

    def among(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> Ragged:
        """Apply BPE merges separately to each pre-token: a run of letters, a run of punctuation or a single digit."""
        word_bytes = Ragged.of_bytes(pc.utf8_lower(words))
        byte_kinds = _BYTE_KINDS[word_bytes.values]
        pretokens, pretoken_indices = word_bytes.distinct_parts(
            (byte_kinds == _DIGIT) | (byte_kinds != np.roll(byte_kinds, 1))
        )
        symbol_ids = self._inner_ids[pretokens.values]
        last_positions = pretokens.offsets[1:] - 1
        symbol_ids[last_positions] = self._final_ids[pretokens.values[last_positions]]
        return self._merges.merge(Ragged(symbol_ids, pretokens.offsets)).spell(
            pretoken_indices
        )


def _is_end_of_word_bpe(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and all(
            config["model"].get(key) == value for key, value in _MODEL_SETTINGS.items()
        )
        and not config["model"].get("continuing_subword_prefix")
        and all(
            token["special"] and " " not in token["content"]
            for token in config["added_tokens"]
        )
    )
