"""Token ids of whole texts with a word-level tokenizer file.

The tokenizers this module serves drop white space and never build a token across
it, so a text's ids are its words' ids in order. Texts are taken in groups: each
distinct word of a group is looked up once, and encoded only if it is new. A Python
worker keeps the ids of up to about ``MAX_WORDS`` words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_WORDS = 100_000
GROUP_BYTES = 1 << 22
#: A letter that stays one letter in small, and the full stop or comma that ends the word.
LAST_LETTER = (
    r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}])"
    r"([.,])( |$)")
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.raw = [i.to_bytes(4, "little") for i in range(len(self.ends_word))]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        texts = texts.fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            yield from self._encode_group(texts.slice(start, stop - start))

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        texts = pc.replace_substring(texts, "\n", " ")
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        # A full stop or comma after a letter is a token of its own, so it can be a word.
        parts = pc.split_pattern(pc.replace_substring_regex(texts, LAST_LETTER, r"\1 \2\3"), " ")
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = list(map(self.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self) > MAX_WORDS:  # frequent words are among those of any group
            self.clear()
            self.update((w, ids) for w, ids in zip(words, found) if ids is not None)
        for i, ids in zip(new, self._learn([words[i] for i in new])):
            found[i] = ids
        ends = parts.offsets.to_pylist()
        for start, stop in zip(ends, ends[1:]):
            yield b"".join([found[i] for i in coded.indices[start:stop].to_numpy().tolist()])

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode new words. Small letters a to z need none of the steps before the model."""
        plain, others = [], []
        for word in words:
            (plain if word.isascii() and word.isalpha() and word.islower() else others).append(word)
        tokenize, raw = self.tokenizer.model.tokenize, self.raw
        for word in plain:
            self[word] = b"".join([raw[token.id] for token in tokenize(word)])
        letters = [w for w in others if w.isalpha() and len(w.lower()) == len(w)]
        if letters:  # each is one run of letters: one call, cut after the ids that end a word
            found, = self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) == len(letters):
                joined, start = ids.tobytes(), 0
                for word, end in zip(letters, ends.tolist()):
                    self[word] = joined[start:end]
                    start = end
        rest = [w for w in others if w not in self]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self[word] = b"".join([raw[i] for i in found.ids])
        return [self[w] for w in words]


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file)."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
