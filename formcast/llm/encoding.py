"""Encode texts as packed token ids within a task, using a ``tokenizers`` tokenizer file.

The library spends most of its time on normalisation and pre-tokenization, which it repeats for
every occurrence of a word. A tokenizer that discards whitespace gives a word the same ids in any
context, so in that case each distinct word is encoded once and the ids are concatenated per text.
"""

import json
import re
from array import array
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc

# Normaliser and pre-tokenizer config of a byte-level tokenizer that lowercases and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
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

# Byte-level models map bytes that are unprintable in Latin-1 to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_LATIN_SPELLING = [
    chr(n).encode().decode("latin-1").translate(_BYTE_SPELLING) for n in range(256)
]

# A task clears its cache once it exceeds this many entries (about 100 MB).
_REMEMBERED_PIECES = 750_000
_LONGEST_REMEMBERED = 64

# ``array`` typecode for each token id width in bytes.
ID_TYPES = {2: "H", 4: "I"}


def _supports_word_level_encoding(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALISERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and not config["model"].get("dropout")
        and all(
            not t["normalized"] and t["content"].split() == [t["content"]]
            for t in added_tokens
        )
    )


class _TokenIdCache(dict):
    """Cache of the packed token ids that ``model`` produces for recently seen pre-tokens."""

    def __init__(self, model, typecode: str):
        self._tokenize = model.tokenize
        self._id_type = typecode

    def __missing__(self, pretoken: str) -> bytes:
        byte_level = (
            pretoken if pretoken.isascii() else pretoken.translate(_LATIN_SPELLING)
        )
        packed = array(
            self._id_type, [token.id for token in self._tokenize(byte_level)]
        ).tobytes()
        if len(pretoken) <= _LONGEST_REMEMBERED:
            self[pretoken] = packed
        return packed

    def of_all(self, pretokens: pa.Array) -> pa.Array:
        if len(self) > _REMEMBERED_PIECES:
            self.clear()
        packed = list(map(self.__getitem__, pretokens.to_numpy(zero_copy_only=False)))
        return pa.array(packed, pa.binary())


def _encode_by_word(
    texts: pa.Array, encode_batch: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct whitespace-delimited word once and concatenate the results per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = pc.dictionary_encode(words.values)
    packed = encode_batch(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, packed), b"")


class Encoder:
    """Encodes texts with the tokenizer in ``vocabulary``, without truncating or adding special tokens.

    Ids are packed as unsigned integers of ``id_bytes`` bytes, and ``end_id`` is appended to every
    text. With ``literal_specials``, special tokens in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: bytes, end_id: int, literal_specials: bool = False):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = self._packed([end_id])

        config = json.loads(vocabulary)
        self._by_word = _supports_word_level_encoding(config)
        self._merged = _TokenIdCache(self._tokenizer.model, ID_TYPES[self.id_bytes])
        special_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._unusual = "|".join([r"[^!-~\xC0-\xFF]", *special_patterns])

    def _packed(self, ids: list[int]) -> bytes:
        return array(ID_TYPES[self.id_bytes], ids).tobytes()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        packed = [self._packed(encode([text])[0].ids) for text in texts.to_pylist()]
        return pa.array(packed, pa.binary())

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, with an Arrow fast path for printable Latin-1, which only needs lowercasing."""
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        lowercased = pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        needs_split = pc.invert(pc.utf8_is_alpha(lowercased))
        delimited = pc.replace_substring_regex(
            lowercased.filter(needs_split), _WORD_PATTERN, r"\0 "
        )
        packed = _encode_by_word(
            pc.replace_with_mask(lowercased, needs_split, delimited),
            self._merged.of_all,
        )
        return pc.replace_with_mask(
            packed, needs_fallback, self._whole(words.filter(needs_fallback))
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text. ``texts`` must not contain nulls."""
        packed = (
            _encode_by_word(texts, self._words) if self._by_word else self._whole(texts)
        )
        return [ids + self._end for ids in packed.to_pylist()]
