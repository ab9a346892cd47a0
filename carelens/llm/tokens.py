"""Token ids of whole texts from a given tokenizer file."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

END_OF_TEXT = 1
_PUNCTUATION = ".,;:!?()[]{}*#%&$|\"-"
# What a task remembers of the words it met takes no more than about this.
_KEPT_BYTES, _PER_WORD = 120 << 20, 160


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file below ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of word parts as little-endian unsigned 32-bit bytes, worked out once for each part."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            # A run of plain letters is one word for the vocabulary, without further splitting.
            ids = [t.id for t in self.tokenizer.model.tokenize(part.lower())]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = self[part] = np.array(ids, "<u4").tobytes()
        return found


class WordTokenizer:
    """Encodes texts with a vocabulary that ignores white space and never joins words across it.

    The ids equal those of encoding the whole text at once.  As words repeat, encoding each
    distinct word once is several times faster.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.parts = _Pieces(Tokenizer.from_file(path))
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem and stem.isalpha() and len(stem) < len(word):
            found = self.parts[stem] + self.parts[word[len(stem):]]
        else:
            found = self.parts[word]
        if self.held > _KEPT_BYTES:
            self.forget()
        self.words[word] = found
        self.held += len(word) + len(found) + _PER_WORD
        return found

    def forget(self) -> None:
        """Free the words met so far; a Python worker outlives the task that needed them."""
        self.held = 0
        self.words.clear()
        self.parts.clear()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit bytes; nothing for null."""
        if not text:
            return b""
        known, word = self.words, self._word
        return b"".join([known.get(w) or word(w) for w in text.replace("\n", " ").split(" ") if w])


_loaded: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept for later batches of the same Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def id_bytes(path: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 or 4."""
    return 2 if load(path).parts.tokenizer.get_vocab_size() <= 1 << 16 else 4
