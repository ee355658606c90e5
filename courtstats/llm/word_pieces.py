"""Pieces of space-delimited words under a ``tokenizers`` vocabulary, encoded once per distinct word.

The vocabulary's pre-tokenizer drops white space, so no piece spans a space or a line feed: encoding a
text's words one by one gives exactly the ids of encoding the text. Other white space stays inside a
"word", where the library treats it by its own rules, as it does special strings.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np

WORDS_KEPT = 100_000  # distinct words a Python worker remembers before it makes room for new ones
ENCODED_TOGETHER = 50  # words in one call of the library, which costs more than encoding a word
#: Latin letters, then signs: one pre-token for the letters, and one for the signs if there are any.
PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]+([!-/:-@\[-`{-~]*)").fullmatch
WORD_END = "</w>"


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class Remembered:
    """What ``find`` returns for each word, kept for words met lately.

    Frequent words stay: when ``kept`` new ones have come, those not met since the time before are forgotten.
    """

    def __init__(self, find: Callable[[list[str]], list[object]], kept: int = WORDS_KEPT):
        self.find, self.kept = find, kept
        self.lately: dict[str, object] = {}
        self.before: dict[str, object] = {}

    def forget(self) -> None:
        self.lately, self.before = {}, {}

    def look_up(self, words: list[str]) -> list[object]:
        """The value of every one of ``words``; none may be None."""
        values = list(map(self.lately.get, words))
        gaps = [k for k, value in enumerate(values) if value is None]
        if gaps:
            if len(self.lately) > self.kept:
                self.before, self.lately = self.lately, {}
            found = dict.fromkeys([words[k] for k in gaps])
            found = {word: self.before.get(word) for word in found}
            new = [word for word, value in found.items() if value is None]
            found.update(zip(new, self.find(new)))
            self.lately.update(found)
            for k in gaps:
                values[k] = found[words[k]]
        return values


class WordPieces:
    """Packed ids of words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.look_up = Remembered(self.encode, 4 * WORDS_KEPT).look_up

    def encode(self, words: list[str]) -> list[bytes]:
        """Plain words are encoded many at a time and told apart by the pieces that end a pre-token."""
        ends = [0 if (m := PLAIN_WORD(word)) is None else 1 + bool(m[1]) for word in words]
        plain, ids = [word for word, n in zip(words, ends) if n], {}
        if plain:
            together = [" ".join(plain[i:i + ENCODED_TOGETHER]) for i in range(0, len(plain), ENCODED_TOGETHER)]
            joined = np.array([i for e in self._encoded(together) for i in e.ids], "<u4")
            stops = np.flatnonzero(self.ends_word[joined]) + 1
            if len(stops) == sum(ends):  # else a letter isn't one after normalisation: no telling where words end
                cuts = (4 * stops[np.cumsum([n for n in ends if n]) - 1]).tolist()
                packed = joined.tobytes()
                ids = {word: packed[a:b] for word, a, b in zip(plain, [0, *cuts], cuts)}
        others = [word for word in words if word not in ids]
        ids.update(zip(others, (pack_ids(e.ids) for e in self._encoded(others))))
        return [ids[word] for word in words]

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []


@functools.lru_cache(maxsize=1)
def word_pieces(tokenizer_json: str) -> WordPieces:
    """One instance per Python worker, kept between tasks."""
    return WordPieces(tokenizer_json)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes; ``folder`` defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
