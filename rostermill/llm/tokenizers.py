"""Encoding whole texts with published vocabularies inside Spark tasks."""

from __future__ import annotations

import json
import os
import pathlib
import string
import unicodedata
from collections.abc import Callable

import numpy as np

from rostermill.llm.ngrams import word_lists


MARKS = string.punctuation.encode()


class WordCache(dict):
    """Token ids of single words, as little-endian 32-bit integers.

    A vocabulary that marks word ends never joins text across white space, so
    a text's ids are those of its words in a row. Prose repeats its words, and
    looking one up is far cheaper than encoding it. Words not seen before are
    learned together. When the cache is full it starts afresh, which bounds
    its memory and changes no result.
    """

    def __init__(self, tokenizer, limit: int = 1_000_000, portion: int = 200_000, together: int = 1000):
        super().__init__()
        self.tokenizer, self.limit, self.portion, self.together = tokenizer, limit, portion, together
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words are looked up a portion at a time, however long a text is."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting, n = [], 0
        for ids, text in zip(found, texts):
            for words in word_lists(text.encode()):
                waiting.append((ids, words))
                n += len(words)
                if n >= self.portion:
                    self._look_up(waiting)
                    waiting, n = [], 0
        self._look_up(waiting)
        return [b"".join(ids) for ids in found]

    def _look_up(self, waiting: list[tuple[list[bytes], list[bytes]]]) -> None:
        every = set().union(*(words for _, words in waiting))
        unseen = {w for w in every if w not in self}
        if len(self) + len(unseen) > self.limit:
            self.clear()
            unseen = every
        self.learn(unseen)
        for ids, words in waiting:
            ids.append(b"".join([self[w] for w in words]))

    def learn(self, words: set[bytes]) -> None:
        """Add ``words``. Letters and the marks behind them are cut apart by the tokenizer, so they are learned apart."""
        parts = {}
        for word in words:
            head = word.rstrip(MARKS)
            if head.isalpha():
                parts[word] = head.lower(), word[len(head):]
            elif head and only_letters(head.decode()):
                parts[word] = head, word[len(head):]
            else:
                parts[word] = b"", word
        heads = [head for head in {head for head, _ in parts.values()} if head and head not in self]
        for i in range(0, len(heads), self.together):
            some = heads[i:i + self.together]
            ids = np.array(self._ids(b" ".join(some).decode()), dtype="<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) != len(some):  # letters of a newer Unicode version than the tokenizer's
                self.update((h, self._packed(h)) for h in some)
                continue
            raw = ids.tobytes()
            self.update(zip(some, (raw[4 * a:4 * b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        self[b""] = b""
        self.update((rest, self._packed(rest)) for rest in {rest for _, rest in parts.values()} if rest not in self)
        self.update({word: self[head] + self[rest] for word, (head, rest) in parts.items()})

    def _packed(self, word: bytes) -> bytes:
        return np.array(self._ids(word.decode()), dtype="<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def only_letters(text: str) -> bool:
    """Whether ``text`` is made of letters and stays so when it is composed and lower-cased."""
    return text.isalpha() and unicodedata.normalize("NFC", text).lower().isalpha()


def text_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids (little-endian 32-bit), without added special tokens.

    ``path`` is a ``tokenizers`` .json file or a ``sentencepiece`` .model file.
    Each Spark task is one of many on its machine, so the libraries' own
    threads are switched off.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pack = lambda ids: np.array(ids, dtype="<u4").tobytes()
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [pack(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(pathlib.Path(path).read_text())
    lower_case = '"Lowercase"' in json.dumps(settings.get("normalizer"))
    if settings["model"].get("end_of_word_suffix") and lower_case:
        return WordCache(tokenizer).encode
    return lambda texts: [pack(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
