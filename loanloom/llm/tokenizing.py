"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from loanloom.errors import MissingInputError
from loanloom.llm.batches import build_binary_array, flatten_binary_array

ID_TYPE = np.dtype("<u4")
# Limit the number and length of cached words to bound each worker's memory use.
CACHED_WORDS = 550_000
CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 1000

# Latin, Greek and Cyrillic letters, which Unicode normalisation never composes with each other.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = f"It's  a probe:\n\n 12 Äpfel, l'été  – 你好 (ok). camelCase {_LETTERS[:150]} \t end \n"


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


class DocumentTokenizer:
    """Tokenizer that encodes full texts without special tokens and appends ``end_id`` to each.

    Most words repeat, so each distinct word is tokenized once, along with its leading whitespace.
    Words made only of plain letters are passed directly to the underlying model. This matches
    encoding the full text if the tokenizer splits after each run of letters and never inside one,
    as standard byte-level and word-level tokenizers do. For other tokenizers, pass
    ``by_words=False``. The constructor encodes a probe text and raises an error on a mismatch.

    The vocabulary file is read on construction and serialised with this object, so executors do
    not need access to it.
    """

    def __init__(self, path: str, end_id: int, by_words: bool = True):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id, self.by_words = end_id, by_words
        self._known: dict[bytes, bytes] = {}
        self._spelling = _get_letter_encodings(self._tokenizer) if by_words else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        ids, _ = self.encode(pa.array([_PROBE_TEXT.encode()]))
        if (
            ids[:-1].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the tokens of {path} reach across words; pass by_words=False"
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as concatenated ids and offsets (each text's start, then the end)."""
        data, offsets = flatten_binary_array(contents)
        bounds = (
            _find_word_boundaries(data, offsets)
            if self.by_words
            else np.unique(offsets)
        )
        words = build_binary_array(data, bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
            words.indices
        )
        id_bytes, word_offsets = flatten_binary_array(encoded)
        starts = word_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize
        ids = np.insert(id_bytes.view(np.uint32), starts[1:], self.end_id)
        return ids.astype(ID_TYPE, copy=False), starts + np.arange(len(starts))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        # Evict the most recently added words, since they tend to be the rarest.
        if len(self._known) > CACHED_WORDS:
            self._known = dict(islice(self._known.items(), CACHED_WORDS * 3 // 4))
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for indices in batched(cache_misses, WORDS_PER_CALL):
            texts = [words[i].decode(errors="replace") for i in indices]
            for i, token_ids in zip(indices, self._encode_each(texts)):
                ids[i] = array("I", token_ids).tobytes()
                if len(words[i]) <= CACHED_WORD_BYTES:
                    self._known[words[i]] = ids[i]
        return ids

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        plain_matches = list(map(self._plain_word.fullmatch, texts))
        model = self._tokenizer.model
        fallback_texts = [
            text for text, is_plain in zip(texts, plain_matches) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        for text, is_plain in zip(texts, plain_matches):
            if is_plain:
                yield [
                    token.id for token in model.tokenize(text.translate(self._spelling))
                ]
            else:
                yield next(encodings).ids


def _get_letter_encodings(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map each letter, and a word's leading space, to its normalised and pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    if not tokenizer.pre_tokenizer:
        return {}
    letter_pieces = {ord(letter): pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    encodings = {
        code: pieces[0][1:-1]
        for code, pieces in letter_pieces.items()
        if len(pieces) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **encodings}


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets together with the unambiguous word boundaries.

    A boundary is a space or line feed after a character that cannot be whitespace, or a comma or
    full stop after a lowercase ASCII letter. In UTF-8, non-ASCII whitespace starts with byte C2,
    E1, E2 or E3.
    """
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
