"""Fast, exact tokenisation with a word-level vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: ASCII marks that never join with a letter before them; the apostrophe can.
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
#: Words that are kept encoded; the first ones are the frequent ones.
_MOST_WORDS = 100_000


def vocabulary(path: str | None = None) -> str:
    """Content of the vocabulary file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    White space separates tokens in these vocabularies, so a text's ids are
    those of its words one after the other.  A batch's distinct words are
    encoded once, and kept for the batches that follow.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        # The byte-level alphabet writes bytes that aren't printable as characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.alphabet = "".join(chr(b if b in shown else next(others)) for b in range(256))
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_sentence[[i for t, i in self.tokenizer.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True

    def __missing__(self, word: str) -> bytes:
        # Python puts another sigma at the end of a word than the tokenizer.
        simple = word.isascii() or unicodedata.is_normalized("NFC", word) and "\u03a3" not in word
        plain = word.lower() if simple else self.normalize(word)
        if plain.isalpha():  # one token group, for which the merges alone are much faster
            if not plain.isascii():
                plain = codecs.charmap_decode(plain.encode(), "strict", self.alphabet)[0]
            ids = array("I", [t.id for t in self.merge(plain)]).tobytes()
        elif (stem := word.rstrip(_MARKS)) and stem != word and stem.lower().isalpha():
            return self[stem] + self[word[len(stem):]]  # kept by their parts
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < _MOST_WORDS:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (nulls have none) in a row, and where each text's ids end."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        known = [self[w] for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), "<u4")
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        word_ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        return flat[places], np.concatenate(([0], ends))[word_ends]


def token_pieces(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``ids`` that end at ``ends``, as little-endian unsigned 32-bit integers.

    They share one buffer.  ``pa.array`` would also take views of each piece,
    but it never gives up the memory behind a ``memoryview``.
    """
    offsets = pa.array(np.concatenate(([0], ends)) * 4, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4", copy=False))])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder that all tasks of a worker process share."""
    return WordEncoder(vocabulary)
